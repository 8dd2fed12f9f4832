"""Jobs over ``matrix_rows`` (row_id, matrix_name, i, vals): the matrix ``A``
stored by row and the vector ``x`` stored as one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import linalg
from tallyframe.sources.readers import read_table

TABLE = "matrix_rows"
MATRIX = "A"
VECTOR = "x"


def _rows(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE).filter(F.col("matrix_name") == name).select("i", "vals")


def matvec_dense_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """``i, value``: one product value per row of ``A``."""
    return linalg.matvec_dense(_rows(spark, base_dir, MATRIX), _rows(spark, base_dir, VECTOR))


def write_matvec_dense_report(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the result vector as Parquet ordered by ``i``."""
    matvec_dense_report(spark, input_dir).orderBy("i").write.mode("overwrite").parquet(output_dir)


def matvec_sparse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same product from cells, so no row or vector must fit one task."""
    a = _rows(spark, base_dir, MATRIX)
    cells = linalg.dense_to_cells(a)
    vector = linalg.dense_to_cells(_rows(spark, base_dir, VECTOR)).select("j", "value")
    return linalg.matvec(cells, vector, row_ids=a.select("i"))


# DuckDB oracle: cells from unnest, joined on position.
_CELLS = """
WITH a AS (SELECT i, unnest(vals) AS v, unnest(range(len(vals))) AS j FROM matrix_rows WHERE matrix_name = 'A'),
x AS (SELECT unnest(vals) AS v, unnest(range(len(vals))) AS j FROM matrix_rows WHERE matrix_name = 'x')
"""
MATVEC_SQL = _CELLS + """
SELECT a.i, CAST(coalesce(sum(a.v * x.v), 0) AS BIGINT) AS value FROM a LEFT JOIN x ON a.j = x.j GROUP BY a.i"""
