"""Counting streams: running counts and sums kept by Spark's streaming
aggregation, whose state lives in the checkpoint.

Each micro-batch is combined map-side before the shuffle (a hot key adds one
partial row per task), and only the keys the batch changed are written to
the result table. The file source records every file it handed out, so a
restarted query neither skips nor repeats input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators import graph, kmers, text
from tallyframe.session import ROCKSDB_STATE_STORE
from tallyframe.sources.readers import stream_table
from tallyframe.streaming.results import batch_writer, read_latest


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def run_stream(result: DataFrame, table: str, checkpoint: str, output_mode: str = "update",
               available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Start ``result`` into an update-log table. With ``available_now`` the
    query processes what has landed (in as many micro-batches as the source
    limits allow) and stops; otherwise it keeps running on a timer. State is
    kept in RocksDB, on the executors' disks and in the checkpoint."""
    conf = result.sparkSession.conf
    provider = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB_STATE_STORE)
    writer = (result.writeStream.outputMode(output_mode)
              .foreachBatch(batch_writer(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    try:
        query = writer.start()  # takes a copy of the settings
    finally:
        conf.set(STATE_STORE, provider)
    if available_now:
        query.awaitTermination()
    return query


# Result schemas of the counting streams.
COMPLAINT_COUNTS = "airline string, negativereason string, count bigint"
KMER_COUNTS = "kmer string, count bigint"
NUMERONYM_COUNTS = "numeronym string, count bigint"
IN_DEGREES = "node string, in_degree bigint"
EXPECTED_DEGREES = "node string, expected_degree double"


def complaint_counts(posts: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    kept = text.confident_reasons(posts, "negativereason", "negativereason_confidence", min_confidence)
    return kept.groupBy("airline", "negativereason").agg(F.count(F.lit(1)).alias("count"))


def kmer_count_stream(fragments: DataFrame, ks: Sequence[int] = (2, 3, 4)) -> DataFrame:
    return kmers.kmer_counts(fragments, "sequence", ks)


def numeronym_count_stream(lines: DataFrame, min_length: int = 3) -> DataFrame:
    return text.numeronym_counts(lines, "text", min_count=0, min_length=min_length)


def in_degree_stream(lines: DataFrame) -> DataFrame:
    return graph.in_degree(graph.link_edges(lines))


def expected_degree_stream(links: DataFrame, threshold: float = 0.0) -> DataFrame:
    return graph.expected_degree(links, threshold)


def start_counting(spark: SparkSession, source: str, build: Callable[[DataFrame], DataFrame], table: str,
                   checkpoint: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True, schema=None) -> StreamingQuery:
    """Stream the Parquet files under ``source`` through ``build`` into the
    update-log table ``table``."""
    stream = stream_table(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    return run_stream(build(stream), table, checkpoint, available_now=available_now)


def read_counts(spark: SparkSession, table: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current result table of a counting stream."""
    return read_latest(spark, table, keys, schema)
