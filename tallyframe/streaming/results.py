"""Result tables of streaming jobs kept as an update log.

Each micro-batch writes the rows it changed to ``<table>/updates/batch_id=N``
and overwrites that folder only, so a batch that is replayed after a restart
replaces its own earlier attempt instead of adding to it. The table reads as
the newest row of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.files import list_names


def updates_path(table: str) -> str:
    return f"{table}/updates"


def batch_writer(table: str):
    """``foreachBatch`` function that records a micro-batch's changed rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_path(table)}/batch_id={batch_id}")

    return write


def read_latest(spark: SparkSession, table: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current result table: the newest row of every key over all
    update batches (one keyed aggregation)."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    if "updates" not in list_names(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema + ", batch_id bigint").parquet(updates_path(table))
    values = [c for c in cols if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*cols)
