"""Running vectorised Python inside Spark tasks, and storing interim tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import job_folder, ship_package


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with the package made importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts the lineage: later steps survive the loss of any executor
    without running the earlier ones again, and several readers share one
    computation. The files stay until the shared folder is cleaned.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_group(batches: Iterator[pa.RecordBatch], key: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """Re-cut batches sorted by ``key`` into tables that never split a group.

    A table holds whole groups, at least ``rows`` rows where there are that
    many, so many small groups are handled by one vectorised call.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        cut = int((keys != keys[-1]).nonzero()[0][-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
        held, count = table.slice(cut).to_batches(), table.num_rows - cut
    if count:
        yield pa.Table.from_batches(held)


def split_by_ids(df: DataFrame, col: str, ids: DataFrame, bits: int = 1 << 26) -> tuple[DataFrame, DataFrame]:
    """Rows that may have one of ``ids`` in ``col``, and rows that surely do not.

    The ids (one column, ``id``) are marked by hash in a bitmap of at most
    ``bits`` bits, which every executor gets. So only the first part, which has
    all rows with such an id and few others, needs a join, and the long texts
    of the second part are never shuffled. With very many ids the first part
    grows; no row is ever in the wrong part.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(bits)) + 1
    maps = ids.select(place(F.col("id")).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    bit = F.bitmap_bit_position(place(F.col(col)))
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = df.join(F.broadcast(maps), F.bitmap_bucket_number(place(F.col(col))) == F.col("bucket"), "left")
    marked = marked.withColumn("bitmap", F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False)))
    return marked.where("bitmap").select(*df.columns), marked.where("not bitmap").select(*df.columns)
