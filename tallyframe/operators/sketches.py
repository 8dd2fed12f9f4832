"""Bounded-memory summaries: heavy hitters, distinct counts and quantiles.

All three are mergeable sketches kept by JVM-side aggregate functions, so
each task folds its rows into a summary of bounded size and only the
summaries reach the shuffle, however skewed the input is.

* Heavy hitters: ``approx_top_k``, a frequent-items sketch with
  ``max_items_tracked`` counters; every estimate is within about
  ``3.5 * N / max_items_tracked`` of the true count for ``N`` items.
* Distinct counts: a HyperLogLog sketch (``hll_sketch_agg``).
* Quantiles: ``percentile_approx`` (merged quantile summaries).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, k: int, max_items_tracked: int = 10000) -> DataFrame:
    """Approximate ``k`` most frequent non-null values of ``col``:
    ``item, est_count`` (at most ``k`` rows)."""
    top = df.select(F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(max_items_tracked)})").alias("_top"))
    items = top.select(F.inline("_top")).filter(F.col("item").isNotNull())
    return items.select(F.col("item").cast("string").alias("item"), F.col("count").cast("bigint").alias("est_count"))


def approx_distinct(col: Column, lg_k: int = 16) -> Column:
    """Distinct count from a mergeable HyperLogLog sketch, as a double.

    With ``2^lg_k`` slots the relative standard error is about
    ``1.04 / sqrt(2^lg_k)`` (0.4% at the default), and small sets are kept
    exactly until the sketch fills. Nulls are ignored; a group without
    values estimates 0. The sketch is a few KB per group, so partial
    aggregation stays cheap and sketches merge across tasks.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("double")


def approx_quantiles(df: DataFrame, col: str, probabilities, accuracy: int = 10000) -> DataFrame:
    """One row per probability ``q``: a value of ``col`` whose rank is within
    ``1/accuracy`` of ``q`` (Greenwald-Khanna summaries merged across tasks)."""
    probs = [float(q) for q in probabilities]
    arr = F.percentile_approx(F.col(col), F.array(*[F.lit(q) for q in probs]), accuracy)
    qs = F.array(*[F.lit(q) for q in probs])
    return df.agg(arr.alias("_v")).select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("v"))))
