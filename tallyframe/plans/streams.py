"""Streaming jobs over the project's tables.

Each job reads its table as a file stream, keeps its state in a checkpoint
and writes a result table below the session's shared folder
(``spark.checkpoint.dir``). Called with a ``run_id`` the folders are
stable, so calling again resumes from the checkpoint and processes only
files that landed since; without one every call starts a fresh run. The
functions run the stream over what has landed and return the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ledger import silences
from tallyframe.session import job_folder
from tallyframe.sources.readers import read_table, stream_table, table_path
from tallyframe.streaming import aggregates as agg
from tallyframe.streaming import sequential as seq
from tallyframe.streaming import upserts
from tallyframe.streaming.results import read_latest


def _folders(spark: SparkSession, job: str, run_id: str | None) -> tuple[str, str]:
    base = job_folder(spark, job, run_id)
    return f"{base}/table", f"{base}/checkpoint"


def _source(base_dir: str, table: str, source: str | None) -> str:
    return source or table_path(base_dir, table)


def _stream(spark: SparkSession, base_dir: str, table: str, source: str | None,
            max_files_per_trigger: int | None) -> DataFrame:
    """The table's files as a stream, typed by the table's own schema."""
    schema = read_table(spark, base_dir, table).schema
    return stream_table(spark, _source(base_dir, table, source), schema, max_files_per_trigger)


def complaint_counts_stream(spark: SparkSession, base_dir: str, min_confidence: float = 0.5,
                            run_id: str | None = None, source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Confident complaint counts per airline and reason."""
    table, ckpt = _folders(spark, "complaint_counts_stream", run_id)
    agg.start_counting(spark, _source(base_dir, "airline_posts", source), schema=read_table(spark, base_dir, "airline_posts").schema,
                       build=lambda s: agg.complaint_counts(s, min_confidence), table=table, checkpoint=ckpt,
                       max_files_per_trigger=max_files_per_trigger)
    return agg.read_counts(spark, table, ["airline", "negativereason"], agg.COMPLAINT_COUNTS)


def kmer_counts_stream(spark: SparkSession, base_dir: str, ks: tuple[int, ...] = (2, 3, 4), run_id: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Overlapping k-mer counts of lengths ``ks``. A run keeps its lengths."""
    table, ckpt = _folders(spark, "kmer_counts_stream", run_id)
    agg.start_counting(spark, _source(base_dir, "dna_fragments", source), schema=read_table(spark, base_dir, "dna_fragments").schema,
                       build=lambda s: agg.kmer_count_stream(s, ks), table=table, checkpoint=ckpt,
                       max_files_per_trigger=max_files_per_trigger)
    return agg.read_counts(spark, table, ["kmer"], agg.KMER_COUNTS)


def numeronym_counts_stream(spark: SparkSession, base_dir: str, min_count: int = 10, min_length: int = 3,
                            run_id: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Numeronym counts; the table keeps every numeronym, the view those
    reaching ``min_count``."""
    table, ckpt = _folders(spark, "numeronym_counts_stream", run_id)
    agg.start_counting(spark, _source(base_dir, "book_lines", source), schema=read_table(spark, base_dir, "book_lines").schema,
                       build=lambda s: agg.numeronym_count_stream(s, min_length), table=table, checkpoint=ckpt,
                       max_files_per_trigger=max_files_per_trigger)
    counts = agg.read_counts(spark, table, ["numeronym"], agg.NUMERONYM_COUNTS)
    return counts.filter(F.col("count") >= min_count)


def in_degree_stream(spark: SparkSession, base_dir: str, run_id: str | None = None,
                     source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """In-degree of every page that is the target of a link."""
    table, ckpt = _folders(spark, "in_degree_stream", run_id)
    agg.start_counting(spark, _source(base_dir, "web_links", source), schema=read_table(spark, base_dir, "web_links").schema,
                       build=agg.in_degree_stream, table=table, checkpoint=ckpt,
                       max_files_per_trigger=max_files_per_trigger)
    return agg.read_counts(spark, table, ["node"], agg.IN_DEGREES)


def expected_degree_stream(spark: SparkSession, base_dir: str, threshold: float = 0.0,
                           run_id: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Expected degree of every protein over rows with ``p >= threshold``."""
    table, ckpt = _folders(spark, "expected_degree_stream", run_id)
    agg.start_counting(spark, _source(base_dir, "protein_links", source), schema=read_table(spark, base_dir, "protein_links").schema,
                       build=lambda s: agg.expected_degree_stream(s, threshold), table=table, checkpoint=ckpt,
                       max_files_per_trigger=max_files_per_trigger)
    return agg.read_counts(spark, table, ["node"], agg.EXPECTED_DEGREES)


def kv_responses_stream(spark: SparkSession, base_dir: str, run_id: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Answers to key-value requests, corrected when late requests arrive."""
    table, ckpt = _folders(spark, "kv_responses_stream", run_id)
    stream = _stream(spark, base_dir, "kv_requests", source, max_files_per_trigger)
    agg.run_stream(seq.kv_responses_stream(stream), table, ckpt, output_mode="append")
    return read_latest(spark, table, ["store_id", "seq"], seq.KV_OUTPUT)


def ward_occupancy_stream(spark: SparkSession, base_dir: str, capacity: int = 20, run_id: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Occupancy snapshots, corrected when late events arrive."""
    table, ckpt = _folders(spark, "ward_occupancy_stream", run_id)
    stream = _stream(spark, base_dir, "ward_events", source, max_files_per_trigger)
    agg.run_stream(seq.occupancy_stream(stream, capacity), table, ckpt, output_mode="append")
    return read_latest(spark, table, ["unit_id", "seq"], seq.WARD_OUTPUT)


def stock_ledger_stream(spark: SparkSession, base_dir: str, low: int = 1, high: int = 1000, run_id: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Command outcomes of the bounded ledger. The result table also shows when
    accounts were silent (see ``read_idle_reports``)."""
    table, ckpt = _folders(spark, "stock_ledger_stream", run_id)
    stream = _stream(spark, base_dir, "stock_commands", source, max_files_per_trigger)
    opening = read_table(spark, base_dir, "opening_stock").select("account_id", "balance")
    agg.run_stream(seq.bounded_ledger_stream(stream, opening, low, high), table, ckpt, output_mode="append")
    return read_latest(spark, table, ["account_id", "seq"], seq.LEDGER_OUTPUT).drop("ts_us")


def read_idle_reports(spark: SparkSession, table: str, idle: str = "60 seconds") -> DataFrame:
    """Silences in a ledger stream's result table: ``account_id, since, until,
    balance``. An account's last silence has no end; it counts once the newest
    command of any account is ``idle`` later."""
    return silences(read_latest(spark, table, ["account_id", "seq"], seq.LEDGER_OUTPUT), idle)


def _merge_stream(spark: SparkSession, source: DataFrame, columns: list[str], table: str, checkpoint: str,
                  merge, max_files_per_trigger: int | None) -> None:
    stream = source.select(*columns)
    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def kv_snapshot_upsert(spark: SparkSession, base_dir: str, run_id: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored key-value snapshot, merged batch by batch as requests land."""
    table, ckpt = _folders(spark, "kv_snapshot_upsert", run_id)
    cols = [c.split()[0] for c in upserts.KV_LOG.split(", ")]
    _merge_stream(spark, _stream(spark, base_dir, "kv_requests", source, max_files_per_trigger), cols, table, ckpt,
                  upserts.kv_snapshot_merger(table), max_files_per_trigger)
    return upserts.read_snapshot(spark, table, upserts.KV_SNAPSHOT)


def ledger_balance_upsert(spark: SparkSession, base_dir: str, low: int = 1, high: int = 1000,
                          run_id: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored closing balances, merged batch by batch as commands land."""
    table, ckpt = _folders(spark, "ledger_balance_upsert", run_id)
    opening = read_table(spark, base_dir, "opening_stock").select("account_id", "balance")
    cols = [c.split()[0] for c in upserts.LEDGER_LOG.split(", ")]
    _merge_stream(spark, _stream(spark, base_dir, "stock_commands", source, max_files_per_trigger), cols, table, ckpt,
                  upserts.ledger_balance_merger(table, opening, low, high), max_files_per_trigger)
    return upserts.read_snapshot(spark, table, upserts.BALANCES)
