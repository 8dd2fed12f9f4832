"""Stored tables merged batch by batch as input lands (inserts, updates
and deletes), including batches with events older than ones already merged.

Rows are dealt to buckets by a hash of their key. Layout of a stored table folder:

* ``log/batch_id=N/bucket=B``  the rows of batch N;
* ``snapshot/v=N/bucket=B``    a bucket of the table as batch N left it;
* ``_commits/N``               written last: which version of each bucket is current.

Batch N recomputes the keys it touches (stores or accounts) from their
logged rows, so a late event takes its seq place. Only the buckets of these keys
are read and written again; all others stay as they are. Writing a batch again
(after a restart) overwrites the same folders, so no batch is applied twice.
The merge runs in ``foreachBatch`` of a file stream, whose checkpoint
records which batches are done.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import eventlog, ledger
from tallyframe.sources.files import list_names, read_text_file, write_text_file

#: Parts of a stored table that are rewritten on their own.
BUCKETS = 64


def current_versions(spark: SparkSession, table: str, before: int | None = None) -> dict[str, int] | None:
    """The version of each bucket that has rows, as of the last committed batch
    (the last one ``before`` a batch, if given); None if there is none."""
    done = [int(n) for n in list_names(spark, f"{table}/_commits") if n.isdigit() and (before is None or int(n) < before)]
    return json.loads(read_text_file(spark, f"{table}/_commits/{max(done)}")) if done else None


def _read_buckets(spark: SparkSession, table: str, schema: str, versions: dict[str, int]) -> DataFrame:
    paths = [f"{table}/snapshot/v={version}/{bucket}" for bucket, version in versions.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_snapshot(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The stored table as of its last committed batch (empty before any)."""
    return _read_buckets(spark, table, schema, current_versions(spark, table) or {})


def merger(table: str, key: str, log_schema: str, snapshot_schema: str,
           recompute: Callable[[SparkSession, DataFrame], DataFrame],
           initial: Callable[[SparkSession], DataFrame] | None = None):
    """``foreachBatch`` function merging a batch into the stored table.

    ``recompute(spark, log)`` returns the snapshot rows of the keys present
    in ``log`` (every logged row of those keys); ``initial`` gives the table
    before the first batch.
    """
    def write(rows: DataFrame, path: str) -> set[str]:
        """Write rows by bucket; returns the names of the buckets that have any."""
        dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))
        # Joins small parts and splits large ones, so a busy bucket has several writers.
        dealt.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(path)
        return {name for name in list_names(rows.sparkSession, path) if name.startswith("bucket=")}

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = write(batch, f"{table}/log/batch_id={batch_id}")
        logged = spark.read.schema(log_schema + ", batch_id bigint, bucket int").parquet(f"{table}/log").filter(
            (F.col("batch_id") <= batch_id) & F.col("bucket").isin([int(name.split("=")[1]) for name in changed]))
        touched = logged.filter(F.col("batch_id") == batch_id).select(key).distinct()
        versions = current_versions(spark, table, before=batch_id)
        if versions is None and initial:
            previous = initial(spark)
        else:
            previous = _read_buckets(spark, table, snapshot_schema, {b: v for b, v in (versions or {}).items() if b in changed})
        kept = previous.join(touched, key, "left_anti")
        fresh = recompute(spark, logged.drop("batch_id", "bucket").join(touched, key, "left_semi"))
        written = write(kept.unionByName(fresh.select(*previous.columns)), f"{table}/snapshot/v={batch_id}")
        unchanged = {b: v for b, v in (versions or {}).items() if b not in changed}
        write_text_file(spark, f"{table}/_commits/{batch_id}", json.dumps(unchanged | dict.fromkeys(sorted(written), batch_id)))

    return merge


KV_LOG = "request_id bigint, store_id string, seq bigint, op int, key int, value int"
KV_SNAPSHOT = "store_id string, key int, value int"


def kv_snapshot_merger(table: str):
    """Merge request batches into a stored key-value snapshot."""
    return merger(table, "store_id", KV_LOG, KV_SNAPSHOT,
                  lambda spark, log: eventlog.kv_snapshot(log))


LEDGER_LOG = "command_id bigint, account_id bigint, seq bigint, command string, amount bigint"
BALANCES = "account_id bigint, balance bigint"


def ledger_balance_merger(table: str, opening: DataFrame, low: int = 1, high: int = 1000):
    """Merge command batches into a stored balance table. Before the first
    batch every opening account holds its opening balance."""
    def recompute(spark: SparkSession, log: DataFrame) -> DataFrame:
        accounts = opening.join(log.select("account_id").distinct(), "account_id", "left_semi")
        outcomes = ledger.bounded_ledger(log, accounts, low, high)
        return ledger.ledger_balances(outcomes, accounts)

    return merger(table, "account_id", LEDGER_LOG, BALANCES, recompute,
                  initial=lambda spark: opening.select("account_id", "balance"))
