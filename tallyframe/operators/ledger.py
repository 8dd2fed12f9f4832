"""Bounded stock ledgers: counters that accept or reject commands in seq order.

Whether a command is accepted depends on all before it, so a ledger can't be
summed up. What a stretch of commands does to *every* possible balance can be
written down, though: balances fall into intervals that shift together, and as
soon as two balances meet they stay together. Each account is therefore cut into
seq buckets. The buckets' balance maps are found in parallel and chained into the
balance that each bucket starts with; then all buckets are replayed in parallel.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTCOMES = ("account_id bigint, seq bigint, command_id bigint, accepted boolean, reason string, balance bigint")
DEFAULT_BUCKET_SPAN = 1 << 22

#: After so many commands, balances that have met are put together.
REGROUP = 16

#: Balances from the first to the second number shift by the third.
Pieces = list[tuple[int, int, int]]


def apply_command(balance: int, command: str | None, amount: int, low: int, high: int) -> tuple[int, str]:
    """The balance after one command, and ``ok`` or why it was rejected."""
    if command == "ADD":
        return (balance + amount, "ok") if balance + amount <= high else (balance, "overflow")
    if command == "REMOVE":
        return (balance - amount, "ok") if balance - amount >= low else (balance, "underflow")
    return balance, "unknown"


def _shift(pieces: Pieces, command: str, amount: int, low: int, high: int) -> Pieces:
    """What one more command does to the balances of ``pieces``."""
    out = []
    for first, last, by in pieces:
        if command == "ADD":
            edge = high - amount - by  # the largest balance that takes the command
            if first <= edge:
                out.append((first, min(last, edge), by + amount))
            if last > edge:
                out.append((max(first, edge + 1), last, by))
        else:
            edge = low + amount - by  # the smallest one
            if first < edge:
                out.append((first, min(last, edge - 1), by))
            if last >= edge:
                out.append((max(first, edge), last, by - amount))
    return out


def _reached(pieces: Pieces) -> Pieces:
    """The balances that ``pieces`` lead to, as disjoint intervals that have not shifted yet."""
    out: list[list[int]] = []
    for first, last in sorted((first + by, last + by) for first, last, by in pieces):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return [(first, last, 0) for first, last in out]


def _then(pieces: Pieces, later: Pieces) -> Pieces:
    """``pieces`` followed by ``later``, which covers all balances they lead to."""
    starts, out = [p[0] for p in later], []
    for first, last, by in pieces:
        at = bisect_right(starts, first + by) - 1
        while at < len(later) and later[at][0] <= last + by:
            start, end, more = later[at]
            start, end = max(first, start - by), min(last, end - by)
            if out and out[-1][2] == by + more and out[-1][1] + 1 == start:
                out[-1] = (out[-1][0], end, by + more)
            else:
                out.append((start, end, by + more))
            at += 1
    return out


def balance_map(commands: Iterator[tuple[str | None, int]], low: int, high: int, least: int, most: int) -> Pieces:
    """What a run of commands does to every balance from ``least`` to ``most``."""
    parts, pieces = [], [(least, most, 0)]
    for n, (command, amount) in enumerate(commands, 1):
        if command in ("ADD", "REMOVE"):
            pieces = _shift(pieces, command, amount, low, high)
        if n % REGROUP == 0:
            parts.append(pieces)
            pieces = _reached(pieces)
    while parts:
        pieces = _then(parts.pop(), pieces)
    return pieces


def _groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Rows of each account and bucket, without copies of a command. Rows come sorted."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ["account_id", "_b", *columns])))

    def distinct(group):
        last = None
        for row in group:
            if row[3] != last:
                last = row[3]
                yield row[2:]

    for key, group in groupby(rows, lambda row: row[:2]):
        yield key, distinct(group)


def _maps(low: int, high: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (account, bucket), rows in _groups(batches, ["seq", "command_id", "command", "amount", "least", "most"]):
            first = next(rows)
            pieces = balance_map(((row[2], row[3]) for row in chain([first], rows)), low, high, *first[4:])
            yield pa.RecordBatch.from_arrays(
                [pa.array([account], pa.int64()), pa.array([bucket], pa.int64()),
                 pa.array([[p[0] for p in pieces]], pa.list_(pa.int64())),
                 pa.array([[p[2] for p in pieces]], pa.list_(pa.int64()))], ["account_id", "_b", "starts", "shifts"])
    return run


def _carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The balance after each bucket of an account, from its opening balance on."""
    account = balance = None
    for batch in batches:
        out = []
        for key, bucket, opening, starts, shifts in zip(*(batch.column(c).to_pylist() for c in
                                                          ["account_id", "next_b", "opening", "starts", "shifts"])):
            if key != account:
                account, balance = key, opening
            balance += shifts[bisect_right(starts, balance) - 1]
            out.append((key, bucket, balance))
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], pa.int64()) for i in range(3)],
                                         ["account_id", "_b", "opening"])


def _replay(low: int, high: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in OUTCOMES.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.int64()]
        out: list[tuple] = []
        rows = lambda: pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], names)
        for (account, _), commands in _groups(batches, ["seq", "command_id", "command", "amount", "opening"]):
            balance = None
            for seq, command_id, command, amount, opening in commands:
                balance, reason = apply_command(opening if balance is None else balance, command, amount, low, high)
                out.append((account, seq, command_id, reason == "ok", reason, balance))
                if len(out) == 10_000:
                    yield rows()
                    out.clear()
        if out:
            yield rows()
    return run


def bounded_ledger(commands: DataFrame, opening: DataFrame, low: int = 1, high: int = 1000,
                   account: str = "account_id", seq: str = "seq", command_id: str = "command_id",
                   command: str = "command", amount: str = "amount",
                   bucket_span: int | None = DEFAULT_BUCKET_SPAN) -> DataFrame:
    """Apply commands to bounded counters in seq order, from the opening
    balance: ``account_id, seq, command_id, accepted, reason, balance``.

    ``ADD`` is accepted when the balance stays at most ``high`` (else
    ``overflow``), ``REMOVE`` when it stays at least ``low`` (else
    ``underflow``); anything else is ``unknown``. A rejection leaves the
    balance unchanged. Opening balances may lie outside the bounds. Accounts
    without an opening balance are ignored, and repeated commands count once.

    Tasks take ``bucket_span`` consecutive seq values of an account each; with
    None every account is replayed in one piece. The result is the same.
    """
    bucket = F.lit(0) if bucket_span is None else F.floor(F.col(seq) / F.lit(bucket_span))
    cmds = commands.select(
        F.col(account).alias("account_id"), bucket.cast("bigint").alias("_b"), F.col(seq).alias("seq"),
        F.col(command_id).alias("command_id"), F.col(command).alias("command"), F.col(amount).cast("bigint").alias("amount"))
    opens = opening.select(F.col(account).alias("account_id"), F.col("balance").cast("bigint").alias("opening"))
    order = ["account_id", "_b", "seq", "command_id"]
    if bucket_span is None:
        starts = opens.withColumn("_b", F.lit(0).cast("bigint"))
    else:
        # No balance leaves the range of the bounds and the opening balance, unless amounts are negative.
        slack = F.sum(F.greatest(-F.col("amount"), F.lit(0)))
        buckets = cmds.groupBy("account_id").agg(F.collect_set("_b").alias("all"), slack.alias("slack")).join(opens, "account_id")
        buckets = buckets.withColumn("all", F.array_sort("all"))
        first = buckets.select("account_id", F.col("all")[0].alias("_b"), "opening")
        # Every bucket but an account's last one needs a balance map.
        pairs = F.arrays_zip(F.slice("all", 1, F.size("all") - 1).alias("_b"), F.slice("all", 2, F.size("all")).alias("next_b"))
        followed = buckets.select("account_id", "opening", (F.least("opening", F.lit(low)) - F.col("slack")).alias("least"),
                                  (F.greatest("opening", F.lit(high)) + F.col("slack")).alias("most"), F.inline(pairs))
        mapped = (cmds.join(followed.select("account_id", "_b", "least", "most"), ["account_id", "_b"])
                  .repartition("account_id", "_b").sortWithinPartitions(*order)
                  .mapInArrow(_maps(int(low), int(high)), "account_id bigint, _b bigint, starts array<bigint>, shifts array<bigint>"))
        chained = (mapped.join(followed, ["account_id", "_b"]).repartition("account_id").sortWithinPartitions("account_id", "_b")
                   .mapInArrow(_carry, "account_id bigint, _b bigint, opening bigint"))
        starts = first.unionByName(chained)
    return (cmds.join(starts, ["account_id", "_b"]).repartition("account_id", "_b").sortWithinPartitions(*order)
            .mapInArrow(_replay(int(low), int(high)), OUTCOMES))


def ledger_balances(outcomes: DataFrame, opening: DataFrame) -> DataFrame:
    """Closing balance of every opening account (its opening balance when
    it has no commands)."""
    last = outcomes.groupBy("account_id").agg(F.max_by("balance", "seq").alias("_last"))
    return opening.join(last, "account_id", "left").select(
        "account_id", F.coalesce("_last", F.col("balance")).cast("bigint").alias("balance"))


def ledger_outcome_counts(outcomes: DataFrame, opening: DataFrame) -> DataFrame:
    """Per opening account: commands and how many got each reason."""
    counts = outcomes.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("commands"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in ("ok", "overflow", "underflow", "unknown")])
    cols = ["commands", "ok", "overflow", "underflow", "unknown"]
    return opening.select("account_id").join(counts, "account_id", "left").select(
        "account_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def silences(outcomes: DataFrame, idle: str = "60 seconds") -> DataFrame:
    """Times of at least ``idle`` without commands: ``account_id, since, until, balance``.

    ``outcomes`` has the event time of each command in ``ts_us``. An account's last
    silence has no end; it counts once the newest command of any account is
    ``idle`` later. An account's commands are ordered day by day, so that a busy
    one fills several tasks.
    """
    limit = F.expr(f"unix_micros(timestamp_micros(0) + interval {idle})")
    rows = outcomes.select("account_id", "seq", "balance", "ts_us", F.floor(F.col("ts_us") / 86_400_000_000).alias("day"))
    days = rows.groupBy("account_id", "day").agg(F.min("ts_us").alias("first"))
    days = days.withColumn("later", F.lead("first").over(Window.partitionBy("account_id").orderBy("day"))).drop("first")
    rows = rows.withColumn("near", F.lead("ts_us").over(Window.partitionBy("account_id", "day").orderBy("ts_us", "seq")))
    rows = rows.join(days, ["account_id", "day"]).withColumn("until", F.coalesce("near", "later"))
    newest = rows.agg(F.max("ts_us").alias("newest"))
    return rows.crossJoin(F.broadcast(newest)).where(F.coalesce("until", "newest") - F.col("ts_us") >= limit).select(
        "account_id", F.timestamp_micros("ts_us").alias("since"), F.timestamp_micros("until").alias("until"), "balance")
