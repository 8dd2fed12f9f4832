"""Ordered event logs applied per key: key-value request logs and
capacity-limited occupancy.

Spark tables are unordered, so every log carries a ``seq`` column that
orders the events of one key, and an id whose repeats are exact copies
(they are dropped: a copy sorts next to its original).

Scale. A single key may hold a large share of all events, so the running
computations do not use one window per key. Events are cut into seq
buckets (``bucket_span`` consecutive seq values) and scanned inside each
``(key, bucket)``; a small per-bucket summary is scanned per key to give
each bucket its carry-in, which is joined back. That is a parallel prefix
scan: the hot key is spread over as many tasks as it has buckets. It works
for state that composes associatively: running sums, running minima
(occupancy) and last-write-wins (key-value stores). Ledgers, whose rule is
of another kind, are in :mod:`tallyframe.operators.ledger`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SPAN = 1 << 22

UNBOUNDED = Window.unboundedPreceding


def _bucket(seq: str, span: int) -> Column:
    return F.floor(F.col(seq) / F.lit(span)).cast("bigint")


def _drop_copies(df: DataFrame, keys: list[str], seq: str, event_id: str,
                 also: tuple[str, ...] = (), seen: dict[str, Column] | None = None) -> DataFrame:
    """Drop exact repeats: in ``keys`` order by ``seq, event_id`` a copy
    follows its original directly. ``also`` adds sort columns that copies
    share anyway (so every reader of the result needs the same columns).
    ``seen`` adds columns whose windows still see the copies."""
    w = Window.partitionBy(*keys).orderBy(seq, event_id, *also)
    dup = F.coalesce(F.lag(event_id).over(w) == F.col(event_id), F.lit(False))
    return df.withColumn("_dup", dup).withColumns(seen or {}).filter(~F.col("_dup")).drop("_dup")


# ---------------------------------------------------------------- occupancy

def occupancy_timeline(events: DataFrame, capacity: int, unit: str = "unit_id", seq: str = "seq",
                       event_id: str = "event_id", ts: str = "ts", is_arrival: str = "is_arrival",
                       n: str = "n", bucket_span: int = DEFAULT_BUCKET_SPAN, moves: bool = False) -> DataFrame:
    """State of each capacity-limited unit after each distinct event:
    ``unit_id, seq, ts, capacity, occupied, waiting, served, arrived``. With
    ``moves`` also ``n``, the patients that arrive at this ``seq`` (null at a
    discharge), ``admitted``, how many patients the event gives a place, and
    ``tied``, whether the event before it has the same ``seq``.

    Arrivals of ``n`` wait when places are full; a discharge frees
    ``min(n, occupied)`` places, which waiting patients fill. With
    ``B = occupied + waiting`` this is Lindley's recursion
    ``B' = max(0, B + delta)`` with ``delta = n`` for arrivals and
    ``-min(n, C)`` for discharges, whose closed form is
    ``B = S - min(0, min prefix of S)`` for the running sum ``S``; then
    ``occupied = min(B, C)`` and ``served = arrived - B``.
    A null ``n`` counts as 0.
    """
    cap = F.lit(int(capacity)).cast("bigint")
    ev = events.select(
        F.col(unit).alias("unit_id"), F.col(seq).alias("seq"), F.col(event_id).alias("_eid"),
        F.col(ts).alias("ts"), F.col(is_arrival).alias("_arr"),
        F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("_n"),
    ).withColumn("_b", _bucket("seq", bucket_span)).filter(F.col("_b").isNotNull())
    arriving = F.max(F.when(F.col("_arr"), F.col("_n"))).over(Window.partitionBy("unit_id", "_b", "seq"))
    ev = _drop_copies(ev, ["unit_id", "_b"], "seq", "_eid", also=("ts",), seen={"n": arriving} if moves else None)
    ev = ev.withColumn("_delta", F.when(F.col("_arr"), F.col("_n")).otherwise(-F.least(F.col("_n"), cap)))
    ev = ev.withColumn("_in", F.when(F.col("_arr"), F.col("_n")).otherwise(F.lit(0).cast("bigint")))
    run = Window.partitionBy("unit_id", "_b").orderBy("seq").rowsBetween(UNBOUNDED, Window.currentRow)
    ev = (ev.withColumn("_s", F.sum("_delta").over(run))
            .withColumn("_a", F.sum("_in").over(run)))
    ev = ev.withColumn("_m", F.min("_s").over(run))
    if moves:
        ev = ev.withColumn("tied", F.lag("seq").over(Window.partitionBy("unit_id", "_b").orderBy("seq")) == F.col("seq"))

    # Carry-in of every bucket from the buckets before it (a small table).
    # The copy-dropping sort reads ``ts``, so the summary and the rows it is
    # joined to read the same columns and share one shuffle of the events.
    summary = ev.groupBy("unit_id", "_b").agg(
        F.sum("_delta").alias("_tot"), F.min("_s").alias("_mn"), F.sum("_in").alias("_atot"))
    before = Window.partitionBy("unit_id").orderBy("_b").rowsBetween(UNBOUNDED, -1)
    summary = (summary
               .withColumn("_s0", F.coalesce(F.sum("_tot").over(before), F.lit(0).cast("bigint")))
               .withColumn("_a0", F.coalesce(F.sum("_atot").over(before), F.lit(0).cast("bigint"))))
    summary = summary.withColumn("_m0", F.coalesce(F.min(F.col("_s0") + F.col("_mn")).over(before),
                                                    F.lit(0).cast("bigint")))
    summary = summary.select("unit_id", "_b", "_s0", "_a0", "_m0")

    out = ev.join(summary, ["unit_id", "_b"])
    s = F.col("_s0") + F.col("_s")
    low = F.least(F.lit(0).cast("bigint"), F.col("_m0"), F.col("_s0") + F.col("_m"))
    backlog = s - low
    arrived = F.col("_a0") + F.col("_a")
    waited = F.greatest(backlog - F.col("_delta") - cap, F.lit(0))  # waiting before the event
    admitted = waited + F.col("_in") - (backlog - F.least(backlog, cap))
    return out.select(
        "unit_id", "seq", "ts", cap.alias("capacity"),
        F.least(backlog, cap).alias("occupied"),
        (backlog - F.least(backlog, cap)).alias("waiting"),
        (arrived - backlog).alias("served"),
        arrived.alias("arrived"),
        *(["n", admitted.alias("admitted"), "tied"] if moves else []),
    )


def waiting_times(events: DataFrame, capacity: int, patients_span: int = 1 << 16, **columns) -> DataFrame:
    """When the last patient of each arrival gets a place: ``unit_id, seq, n,
    admitted_seq, wait_seconds`` (both null if some never do).

    Patients get places in order of arrival. So an arrival is served at the first
    event after which as many patients have been admitted in all as had arrived
    with it. Both running totals never fall; they are merged in stretches of
    ``patients_span`` patients, and an event goes to every stretch in which it
    admits patients, so each stretch holds all that its arrivals look for.
    """
    timeline = occupancy_timeline(events, capacity, moves=True, **columns)
    total = F.col("served") + F.col("occupied")
    event = F.struct((total - F.col("admitted") + 1).alias("low"), total.alias("total"), F.lit(None).cast("bigint").alias("n"))
    arrival = F.struct(F.col("arrived").alias("low"), F.col("arrived").alias("total"), F.col("n"))
    # An event that admits nobody repeats the total before it. It is left out, unless
    # that total is 0 or both events have the same seq.
    needed = (F.col("admitted") > 0) | (total == 0) | F.col("tied")
    rows = timeline.select("unit_id", "seq", "ts", F.inline(F.array(
        F.when(needed, event), F.when(F.col("n") > 0, arrival)))).where("total is not null")
    stretches = F.sequence(F.floor(F.col("low") / patients_span), F.floor(F.col("total") / patients_span))
    rows = rows.select("unit_id", F.explode(stretches).alias("_b"), "total", "seq", "ts", "n")
    order = Window.partitionBy("unit_id", "_b").orderBy(F.desc("total"), F.asc_nulls_first("n"), F.desc("seq"), F.desc("ts"))
    at = F.last(F.when(F.col("n").isNull(), F.struct("seq", "ts")), ignorenulls=True).over(order.rowsBetween(UNBOUNDED, 0))
    rows = rows.withColumn("at", at).where("n is not null")
    seconds = (F.unix_micros("at.ts") - F.unix_micros("ts")) / F.lit(1e6)
    return rows.select("unit_id", "seq", "n", F.col("at.seq").alias("admitted_seq"),
                       F.when(F.col("at").isNotNull(), F.greatest(seconds, F.lit(0.0))).alias("wait_seconds"))


def occupancy_summary(timeline: DataFrame) -> DataFrame:
    """Final counters per unit (state after its highest seq), the number of
    events, and whether ``occupied + waiting + served = arrived``."""
    last = F.max_by(F.struct("occupied", "waiting", "served", "arrived"), F.col("seq"))
    agg = timeline.groupBy("unit_id").agg(F.count(F.lit(1)).alias("events"), last.alias("_l"))
    return agg.select(
        "unit_id", "events", "_l.occupied", "_l.waiting", "_l.served", "_l.arrived",
        ((F.col("_l.occupied") + F.col("_l.waiting") + F.col("_l.served")) == F.col("_l.arrived"))
        .alias("conserved"),
    )


def occupancy_peaks(timeline: DataFrame) -> DataFrame:
    """Per unit: events, peak occupied, peak waiting and the smallest seq
    after which waiting reached its peak."""
    top_wait = F.max(F.struct(F.col("waiting"), (-F.col("seq")).alias("_neg_seq")))
    agg = timeline.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("occupied").alias("peak_occupied"), top_wait.alias("_w"))
    return agg.select("unit_id", "events", "peak_occupied", F.col("_w.waiting").alias("peak_waiting"),
                      (-F.col("_w._neg_seq")).alias("peak_waiting_seq"))


def unit_start(events: DataFrame, unit: str = "unit_id", ts: str = "ts") -> DataFrame:
    """Earliest event time of every unit (late rows included)."""
    return events.groupBy(F.col(unit).alias("unit_id")).agg(F.min(ts).alias("_t0"))


def occupancy_pressure(timeline: DataFrame, starts: DataFrame) -> DataFrame:
    """``unit_id, seq, elapsed_s, pressure``: seconds since the unit's first
    event and whether the queue or the occupied places dominate."""
    joined = timeline.join(starts, "unit_id")
    elapsed = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("_t0"))) / F.lit(1e6)
    pressure = (F.when(F.col("waiting") > F.col("occupied"), F.lit("waiting"))
                .when(F.col("occupied") > F.col("waiting"), F.lit("occupied"))
                .otherwise(F.lit("equal")))
    return joined.select("unit_id", "seq", elapsed.alias("elapsed_s"), pressure.alias("pressure"))


# ---------------------------------------------------------- key-value logs

KV_PUT, KV_DELETE, KV_GET, KV_END = 1, 2, 3, 0


def _kv_applied(log: DataFrame, store: str, seq: str, request_id: str, op: str, key: str,
                value: str) -> DataFrame:
    """Requests of each store up to and including its first end-of-session
    (op 0); null keys and values become -1."""
    reqs = log.select(
        F.col(store).alias("store_id"), F.col(seq).alias("seq"), F.col(request_id).alias("_rid"),
        F.col(op).alias("op"), F.coalesce(F.col(key), F.lit(-1)).alias("key"),
        F.coalesce(F.col(value), F.lit(-1)).alias("value"),
    )
    # One row per store that ended its session; joined back without
    # shuffling the log when it is small.
    ends = reqs.filter(F.col("op") == KV_END).groupBy("store_id").agg(F.min("seq").alias("_end"))
    cut = reqs.join(ends, "store_id", "left")
    return cut.filter(F.col("_end").isNull() | (F.col("seq") <= F.col("_end"))).drop("_end")


def kv_replay_detail(log: DataFrame, store: str = "store_id", seq: str = "seq",
                     request_id: str = "request_id", op: str = "op", key: str = "key",
                     value: str = "value", bucket_span: int = DEFAULT_BUCKET_SPAN) -> DataFrame:
    """Every distinct applied request with its answer and whether its key was
    present: ``store_id, seq, op, key, response, hit``.

    Put (1) and delete (2) answer 1, get (3) the current value or 0, any
    other op 0. The current value of a key is its last write before the
    request in seq order, found by a bucketed last-write scan.
    """
    reqs = _kv_applied(log, store, seq, request_id, op, key, value).withColumn(
        "_b", _bucket("seq", bucket_span)).filter(F.col("_b").isNotNull())
    reqs = _drop_copies(reqs, ["store_id", "key", "_b"], "seq", "_rid")
    write = (F.when(F.col("op") == KV_PUT, F.struct(F.lit(True).alias("p"), F.col("value").alias("v")))
             .when(F.col("op") == KV_DELETE, F.struct(F.lit(False).alias("p"), F.lit(None).cast("int").alias("v"))))
    reqs = reqs.withColumn("_w", write)
    run = Window.partitionBy("store_id", "key", "_b").orderBy("seq").rowsBetween(UNBOUNDED, Window.currentRow)
    reqs = reqs.withColumn("_cur", F.last("_w", ignorenulls=True).over(run))

    # Every bucket gets a row (its last write, or null), so buckets without
    # writes still receive the carry from earlier buckets.
    last_in_bucket = reqs.groupBy("store_id", "key", "_b").agg(
        F.max_by("_w", F.when(F.col("_w").isNotNull(), F.col("seq"))).alias("_lw"))
    before = Window.partitionBy("store_id", "key").orderBy("_b").rowsBetween(UNBOUNDED, -1)
    carry = last_in_bucket.withColumn("_carry", F.last("_lw", ignorenulls=True).over(before)).select(
        "store_id", "key", "_b", "_carry")

    out = reqs.join(carry, ["store_id", "key", "_b"])
    current = F.coalesce(F.col("_cur"), F.col("_carry"))
    present = F.coalesce(current.getField("p"), F.lit(False))
    response = (F.when(F.col("op").isin(KV_PUT, KV_DELETE), F.lit(1))
                .when(F.col("op") == KV_GET, F.when(present, current.getField("v")).otherwise(F.lit(0)))
                .otherwise(F.lit(0)))
    return out.select("store_id", "seq", "op", "key", response.cast("int").alias("response"),
                      ((F.col("op") == KV_GET) & present).alias("hit"))


def kv_responses(log: DataFrame, **kwargs) -> DataFrame:
    """``store_id, seq, op, key, response`` for every distinct applied request."""
    return kv_replay_detail(log, **kwargs).drop("hit")


def kv_snapshot(log: DataFrame, store: str = "store_id", seq: str = "seq", request_id: str = "request_id",
                op: str = "op", key: str = "key", value: str = "value") -> DataFrame:
    """Final contents ``store_id, key, value``: the last put by seq wins and a
    later delete removes the key. One keyed aggregation; copies need no
    removal because they carry the same seq."""
    reqs = _kv_applied(log, store, seq, request_id, op, key, value)
    writes = reqs.filter(F.col("op").isin(KV_PUT, KV_DELETE))
    last = writes.groupBy("store_id", "key").agg(
        F.max_by(F.struct(F.col("op"), F.col("value")), F.col("seq")).alias("_l"))
    return last.filter(F.col("_l.op") == KV_PUT).select("store_id", "key", F.col("_l.value").alias("value"))


def kv_store_stats(detail: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per store: request mix, get hits and keys left at the end."""
    mix = detail.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("op") == KV_PUT).alias("puts"),
        F.count_if(F.col("op") == KV_DELETE).alias("deletes"),
        F.count_if(F.col("op") == KV_GET).alias("gets"),
        F.count_if(F.col("hit")).alias("get_hits"),
        F.count_if(~F.col("op").isin(KV_PUT, KV_DELETE, KV_GET)).alias("other_ops"),
    )
    keys = snapshot.groupBy("store_id").agg(F.count(F.lit(1)).alias("final_keys"))
    return mix.join(keys, "store_id", "left").select(
        "store_id", "requests", "puts", "deletes", "gets", "get_hits", "other_ops",
        F.coalesce("final_keys", F.lit(0)).cast("bigint").alias("final_keys"))
