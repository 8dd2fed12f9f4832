"""Matrix-vector products over tables.

``matvec_dense`` multiplies a table of row arrays by a one-row vector: the
vector is a one-row aggregate (its row count is fixed at one), broadcast to
every task, and each row's dot product is computed in place, so the matrix
is never shuffled. ``matvec`` works on ``(i, j, value)`` cells and a
``(j, value)`` vector, so neither a matrix row nor the vector has to fit in
one task; the join on ``j`` is left to adaptive execution, which broadcasts
the vector only when its measured size is small, and then leaves the cells
where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matvec_dense(rows: DataFrame, vector: DataFrame, i: str = "i", vals: str = "vals") -> DataFrame:
    """``i, value = sum_j rows[i][j] * x[j]`` in 64-bit integers.

    ``vector`` must hold exactly one row with the ``vals`` array; a matrix
    row whose length differs from the vector's fails the job.
    """
    x = vector.agg(F.count(F.lit(1)).alias("_nx"), F.first(vals).alias("_x"))
    joined = rows.select(i, vals).crossJoin(F.broadcast(x))
    dot = F.aggregate(F.zip_with(F.col(vals), F.col("_x"), lambda a, b: a.cast("bigint") * b.cast("bigint")),
                      F.lit(0).cast("bigint"), lambda acc, y: acc + y)
    value = (F.when(F.col("_nx") != 1, F.raise_error(F.lit("the vector must be exactly one row")))
             .when(F.size(vals) != F.size("_x"),
                   F.raise_error(F.concat(F.lit("matrix row "), F.col(i).cast("string"),
                                          F.lit(" and the vector differ in length"))))
             .otherwise(dot))
    return joined.select(F.col(i).alias("i"), value.cast("bigint").alias("value"))


def dense_to_cells(rows: DataFrame, i: str = "i", vals: str = "vals") -> DataFrame:
    """Cells ``i, j, value`` of a table of row arrays (0-based ``j``)."""
    return rows.select(F.col(i).alias("i"), F.posexplode(vals).alias("j", "value")).select(
        "i", F.col("j").cast("bigint").alias("j"), F.col("value").cast("bigint").alias("value"))


def matvec(cells: DataFrame, vector: DataFrame, row_ids: DataFrame | None = None) -> DataFrame:
    """``i, value`` from cells ``i, j, value`` and a vector ``j, value``.

    Absent cells and absent vector entries count as 0; zero cells are
    dropped before the join. ``row_ids`` (column ``i``) lists the rows that
    must appear even when all their cells are zero or absent.
    """
    nz = cells.filter(F.col("value") != 0)
    x = vector.filter(F.col("value") != 0).select("j", F.col("value").alias("_xj"))
    # Cells outside the vector's range add nothing. They wait for this range (one
    # row), so the vector's size is known before Spark decides to shuffle them.
    ends = x.agg(F.min("j").alias("_first"), F.max("j").alias("_last"))
    nz = nz.join(F.broadcast(ends), F.col("j").between(F.col("_first"), F.col("_last")))
    prod = (nz.join(x, "j").groupBy("i")
            .agg(F.sum(F.col("value").cast("bigint") * F.col("_xj").cast("bigint")).alias("value")))
    if row_ids is None:
        return prod
    return row_ids.select("i").join(prod, "i", "left").select(
        "i", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))
