"""Jobs over ``kv_requests`` (request_id, store_id, seq, ts, op, key, value):
request logs of key-value stores, applied per store in seq order.

Put (1) sets a value, delete (2) removes the key, get (3) reads it; op 0
ends the store's session and every later request of that store is ignored.
Rows repeating a request_id are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import eventlog
from tallyframe.operators.sketches import approx_distinct
from tallyframe.session import job_folder
from tallyframe.sources.readers import read_table
from tallyframe.streaming.compaction import ChangeTable

TABLE = "kv_requests"
COLUMNS = ("request_id", "store_id", "seq", "op", "key", "value")


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE).select(*COLUMNS)


def kv_snapshot_compaction(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Current contents ``store_id, key, value, batch_id`` of the update log
    ``kv_changes``, folded into the table in ``folder`` (by default a new one)."""
    table = ChangeTable(spark, folder or job_folder(spark, "kv_snapshot_compaction"))
    table.land(read_table(spark, base_dir, "kv_changes"))
    table.fold()
    return table.read()


def write_kv_snapshot_compaction(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Fold the update log into the table in ``output_dir/table``, which later runs go
    on with, and write how many stored rows readers had to read before and after."""
    table = ChangeTable(spark, f"{output_dir}/table")
    table.land(read_table(spark, input_dir, "kv_changes"))
    report = table.fold()
    table.clean()
    spark.createDataFrame([tuple(report.values())], ", ".join(f"{c} bigint" for c in report)).coalesce(1).write.mode(
        "overwrite").option("header", "true").csv(f"{output_dir}/rows_read")


def kv_store_replay(spark: SparkSession, base_dir: str,
                    bucket_span: int = eventlog.DEFAULT_BUCKET_SPAN) -> DataFrame:
    """The answer to every distinct applied request:
    store_id, seq, op, key, response."""
    return eventlog.kv_responses(_log(spark, base_dir), bucket_span=bucket_span)


def kv_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final contents of every store: store_id, key, value."""
    return eventlog.kv_snapshot(_log(spark, base_dir))


def write_kv_store_replay(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the responses and the final contents as Parquet."""
    kv_store_replay(spark, input_dir).write.mode("overwrite").parquet(f"{output_dir}/responses")
    kv_snapshot(spark, input_dir).write.mode("overwrite").parquet(f"{output_dir}/snapshot")


def kv_store_stats(spark: SparkSession, base_dir: str,
                   bucket_span: int = eventlog.DEFAULT_BUCKET_SPAN) -> DataFrame:
    """Per store: requests, puts, deletes, gets, get_hits, other_ops,
    final_keys."""
    log = _log(spark, base_dir)
    detail = eventlog.kv_replay_detail(log, bucket_span=bucket_span)
    return eventlog.kv_store_stats(detail, eventlog.kv_snapshot(log))


def approx_kv_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct non-null keys asked about per store."""
    log = read_table(spark, base_dir, TABLE).select("store_id", "key")
    return log.groupBy("store_id").agg(approx_distinct(F.col("key")).alias("distinct_keys"))


# DuckDB oracles: the current value of a key comes from an ASOF join with the
# latest earlier write instead of a running window.
_APPLIED = """
WITH r AS (SELECT DISTINCT request_id, store_id, seq, op, coalesce(key, -1) AS key,
                  coalesce(value, -1) AS value FROM kv_requests),
ends AS (SELECT store_id, min(seq) AS e FROM r WHERE op = 0 GROUP BY 1),
a AS (SELECT r.* FROM r LEFT JOIN ends USING (store_id) WHERE e IS NULL OR seq <= e),
w AS (SELECT store_id, key, seq AS wseq, op AS wop, value AS wval FROM a WHERE op IN (1, 2)),
j AS (SELECT a.*, w.wop, w.wval FROM a ASOF LEFT JOIN w
      ON a.store_id = w.store_id AND a.key = w.key AND a.seq > w.wseq),
snap AS (SELECT store_id, key, arg_max(wop, wseq) AS lop, arg_max(wval, wseq) AS lval FROM w GROUP BY 1, 2)
"""
KV_STORE_REPLAY_SQL = _APPLIED + """
SELECT store_id, seq, op, key,
  CAST(CASE WHEN op IN (1, 2) THEN 1 WHEN op = 3 AND wop = 1 THEN wval ELSE 0 END AS INTEGER) AS response
FROM j"""
KV_SNAPSHOT_SQL = _APPLIED + "SELECT store_id, key, lval AS value FROM snap WHERE lop = 1"
KV_STORE_STATS_SQL = _APPLIED + """
SELECT j.store_id, count(*) AS requests, count(*) FILTER (op = 1) AS puts, count(*) FILTER (op = 2) AS deletes,
  count(*) FILTER (op = 3) AS gets, count(*) FILTER (op = 3 AND wop = 1) AS get_hits,
  count(*) FILTER (op NOT IN (1, 2, 3)) AS other_ops,
  coalesce(max(k.final_keys), 0) AS final_keys
FROM j LEFT JOIN (SELECT store_id, count(*) AS final_keys FROM snap WHERE lop = 1 GROUP BY 1) k
  ON j.store_id = k.store_id
GROUP BY 1"""
KV_SNAPSHOT_COMPACTION_SQL = """
SELECT store_id, key, value, batch_id FROM kv_changes
QUALIFY row_number() OVER (PARTITION BY store_id, key ORDER BY batch_id DESC, entry_id DESC) = 1 AND NOT removed"""
