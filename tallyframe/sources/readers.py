"""Readers. Parquet tables are the primary input; the text readers accept the
line-oriented formats (plain text, tab-separated links, space-separated
weighted edges, request logs) so the same operators run on either."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files landing under ``path`` as a stream.

    The file source records every file it has handed out in the checkpoint,
    so a restarted query never reads a file twice. Without a schema, the
    schema of the files already present is used.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if not _is_folder(spark, path):
        # A single file: a one-name glob lets the source list just that file
        # in its parent folder.
        folder, name = os.path.split(path.rstrip("/"))
        path = f"{folder}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder: ``line_no, line``.

    ``line_no`` is unique and increases with the position inside a split;
    it is not dense, which keeps the read free of any global numbering step.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             sep: str = ",") -> DataFrame:
    """CSV with a header line; types are inferred only when no schema is given."""
    reader = spark.read.option("header", "true").option("sep", sep)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


KEY_VALUE_SCHEMA = "key string, value double"


def _weighted_lines(spark: SparkSession, path: str) -> DataFrame:
    fields = F.split("value", " ", -1)
    return spark.read.text(path).select("value", fields.alias("f"), F.get(fields, F.lit(2)).try_cast("double").alias("p"))


def read_weighted_edges(spark: SparkSession, path: str) -> DataFrame:
    """Edges of ``a b p`` lines: ``protein_a, protein_b, p``. Further fields are ignored, and
    lines without a readable third one are left to :func:`weighted_edge_rejects`."""
    return _weighted_lines(spark, path).where("p is not null").select(
        F.col("f")[0].alias("protein_a"), F.col("f")[1].alias("protein_b"), "p")


def weighted_edge_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The lines that :func:`read_weighted_edges` can't read, as ``line``."""
    return _weighted_lines(spark, path).where("p is null").select(F.col("value").alias("line"))


def read_key_values(spark: SparkSession, path: str, schema: str = KEY_VALUE_SCHEMA) -> DataFrame:
    """Read ``key<TAB>value`` lines back, e.g. one phase's output for the next."""
    return spark.read.schema(schema).option("sep", "\t").option("quote", "").csv(path)


def read_command_log(spark: SparkSession, path: str) -> DataFrame:
    """Request files of ``op [key [value]]`` lines, one store per file.

    ``store_id`` is the file's path below ``path`` without extension (its name, if
    ``path`` is the file) and ``seq`` the line number within the file. Missing
    operands become -1.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    qualified = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop)
    root = (qualified if _is_folder(spark, path) else qualified.getParent()).toUri().getPath().rstrip("/") + "/"
    # Metadata paths start with the scheme and escape some characters.
    below = F.expr("substring(regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), '^[a-z0-9]+:/+', '/'), "
                   f"{len(root) + 1})")
    df = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.regexp_replace(below, r"\.[^./]*$", "").alias("store_id"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.split(F.trim(F.col("value")), r"\s+").alias("f"),
    )
    seq = F.row_number().over(Window.partitionBy("store_id").orderBy("_block", "_pos"))

    def operand(i: int) -> Column:
        return F.coalesce(F.get(F.col("f"), i).try_cast("int"), F.lit(-1))

    return df.select(
        "store_id",
        seq.cast("bigint").alias("seq"),
        operand(0).alias("op"),
        operand(1).alias("key"),
        operand(2).alias("value"),
    )

