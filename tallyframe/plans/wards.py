"""Jobs over ``ward_events`` (event_id, unit_id, seq, ts, is_arrival, n):
arrivals at and discharges from capacity-limited care units, applied per
unit in seq order with capacity ``C`` for every unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import eventlog
from tallyframe.sources.readers import read_table
from tallyframe.sources.sinks import write_csv

TABLE = "ward_events"
DEFAULT_CAPACITY = 20


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE).select("event_id", "unit_id", "seq", "ts", "is_arrival", "n")


def ward_occupancy_report(spark: SparkSession, base_dir: str, capacity: int = DEFAULT_CAPACITY,
                          bucket_span: int = eventlog.DEFAULT_BUCKET_SPAN) -> DataFrame:
    """State after every distinct event: unit_id, seq, ts, capacity,
    occupied, waiting, served, arrived."""
    return eventlog.occupancy_timeline(_events(spark, base_dir), capacity, bucket_span=bucket_span)


def ward_waiting_times(spark: SparkSession, base_dir: str, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """How long each arrival waits until its last patient has a place: unit_id,
    seq, n, admitted_seq, wait_seconds."""
    return eventlog.waiting_times(_events(spark, base_dir), capacity)


def write_ward_occupancy_report(spark: SparkSession, input_dir: str, output_dir: str,
                                capacity: int = DEFAULT_CAPACITY) -> None:
    """One CSV per unit with header ``time,total_beds,in,out,treatments,
    infections``; time is milliseconds since the unit's earliest event."""
    events = _events(spark, input_dir)
    timeline = eventlog.occupancy_timeline(events, capacity).join(eventlog.unit_start(events), "unit_id")
    rows = timeline.select(
        "unit_id", "seq",
        ((F.unix_micros("ts") - F.unix_micros("_t0")) / 1000).cast("bigint").alias("time"),
        F.col("capacity").alias("total_beds"), F.col("occupied").alias("in"),
        F.col("waiting").alias("out"), F.col("served").alias("treatments"),
        F.col("arrived").alias("infections"))
    ordered = rows.repartition("unit_id").sortWithinPartitions("unit_id", "seq").drop("seq")
    write_csv(ordered, output_dir, header=True, partition_by=["unit_id"])


def occupancy_summary(spark: SparkSession, base_dir: str, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Final counters of every unit and whether patients are conserved."""
    return eventlog.occupancy_summary(ward_occupancy_report(spark, base_dir, capacity))


def occupancy_peaks(spark: SparkSession, base_dir: str, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Peak occupancy, peak queue and when the queue first peaked."""
    return eventlog.occupancy_peaks(ward_occupancy_report(spark, base_dir, capacity))


def occupancy_pressure(spark: SparkSession, base_dir: str, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Each snapshot labelled by whether the queue or the occupied places
    dominate, on an elapsed-seconds axis."""
    events = _events(spark, base_dir)
    return eventlog.occupancy_pressure(eventlog.occupancy_timeline(events, capacity),
                                       eventlog.unit_start(events))


# DuckDB oracle: a recursive query applies the events of each unit one by one.
_STEPS = """
WITH RECURSIVE e AS (SELECT DISTINCT event_id, unit_id, seq, ts, is_arrival, coalesce(n, 0) AS n FROM ward_events),
o AS (SELECT e.*, row_number() OVER (PARTITION BY unit_id ORDER BY seq) AS rn FROM e),
rec(unit_id, rn, seq, ts, occupied, waiting, served, arrived) AS (
  SELECT unit_id, 0, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ), 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT
  FROM (SELECT DISTINCT unit_id FROM e)
  UNION ALL
  SELECT o.unit_id, o.rn, o.seq, o.ts,
    CASE WHEN o.is_arrival THEN least(rec.occupied + rec.waiting + o.n, 20)
         ELSE rec.occupied - least(o.n, rec.occupied)
              + least(rec.waiting, 20 - (rec.occupied - least(o.n, rec.occupied))) END,
    CASE WHEN o.is_arrival THEN rec.occupied + rec.waiting + o.n - least(rec.occupied + rec.waiting + o.n, 20)
         ELSE rec.waiting - least(rec.waiting, 20 - (rec.occupied - least(o.n, rec.occupied))) END,
    CASE WHEN o.is_arrival THEN rec.served ELSE rec.served + least(o.n, rec.occupied) END,
    CASE WHEN o.is_arrival THEN rec.arrived + o.n ELSE rec.arrived END
  FROM rec JOIN o ON o.unit_id = rec.unit_id AND o.rn = rec.rn + 1
),
s AS (SELECT * FROM rec WHERE rn > 0)
"""
WARD_OCCUPANCY_REPORT_SQL = _STEPS + """
SELECT unit_id, seq, ts, CAST(20 AS BIGINT) AS capacity, occupied, waiting, served, arrived FROM s"""
OCCUPANCY_SUMMARY_SQL = _STEPS + """
SELECT unit_id, count(*) AS events, arg_max(occupied, seq) AS occupied, arg_max(waiting, seq) AS waiting,
  arg_max(served, seq) AS served, arg_max(arrived, seq) AS arrived,
  arg_max(occupied + waiting + served = arrived, seq) AS conserved
FROM s GROUP BY 1"""
OCCUPANCY_PEAKS_SQL = _STEPS + """
SELECT unit_id, count(*) AS events, max(occupied) AS peak_occupied, max(waiting) AS peak_waiting,
  min(seq) FILTER (waiting = mw) AS peak_waiting_seq
FROM (SELECT *, max(waiting) OVER (PARTITION BY unit_id) AS mw FROM s) GROUP BY 1"""
OCCUPANCY_PRESSURE_SQL = _STEPS + """
SELECT s.unit_id, s.seq, (epoch_us(s.ts) - epoch_us(t.t0)) / 1e6 AS elapsed_s,
  CASE WHEN waiting > occupied THEN 'waiting' WHEN occupied > waiting THEN 'occupied' ELSE 'equal' END AS pressure
FROM s JOIN (SELECT unit_id, min(ts) AS t0 FROM ward_events GROUP BY 1) t ON s.unit_id = t.unit_id"""
WARD_WAITING_TIMES_SQL = _STEPS + """
SELECT a.unit_id, a.seq, e.n, min(t.seq) AS admitted_seq, CASE WHEN count(t.seq) > 0 THEN
  greatest(0, (epoch_us(arg_min(t.ts, t.seq)) - epoch_us(a.ts)) / 1e6) END AS wait_seconds
FROM s a JOIN e ON e.unit_id = a.unit_id AND e.seq = a.seq AND e.is_arrival AND e.n > 0
LEFT JOIN s t ON t.unit_id = a.unit_id AND t.seq >= a.seq AND t.served + t.occupied >= a.arrived
GROUP BY a.unit_id, a.seq, a.ts, e.n"""
