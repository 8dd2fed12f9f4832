"""Degree statistics of directed multigraphs and probabilistic undirected
graphs given as edge tables.

Degrees are one explode of both endpoints and one keyed aggregation: a hub
that takes part in a large share of all edges contributes one partial row
per task to the shuffle. Comparisons with the mean use a one-row aggregate
joined by broadcast (its size is fixed at one row), and the exact form
``degree * nodes >= degree_sum`` avoids dividing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import drop_trailing_cr


def parse_link_lines(lines: DataFrame, line: str = "line", comment: str = "#") -> DataFrame:
    """Split raw ``src<TAB>dst[<TAB>...]`` lines: every non-comment line with
    a ``_fields`` array (trailing carriage return removed)."""
    body = drop_trailing_cr(F.col(line))
    return (lines.filter(~F.col(line).startswith(comment))
            .withColumn("_fields", F.split(body, "\t", -1)))


def link_edges(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Edges ``src, dst`` (plus ``extra_fields``) from raw link lines; lines
    with fewer than two fields give none."""
    parsed = parse_link_lines(lines, line)
    return parsed.filter(F.size("_fields") >= 2).select(
        *keep,
        F.col("_fields")[0].alias("src"),
        F.col("_fields")[1].alias("dst"),
        (F.size("_fields") - 2).cast("int").alias("extra_fields"),
    )


def malformed_link_lines(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Non-comment lines with fewer than two fields, kept raw for quarantine."""
    parsed = parse_link_lines(lines, line)
    return parsed.filter(F.size("_fields") < 2).select(*keep, line)


def out_degree(edges: DataFrame, src: str = "src") -> DataFrame:
    """Edges leaving each node that has any: ``node, out_degree``."""
    return edges.groupBy(F.col(src).alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degree(edges: DataFrame, dst: str = "dst") -> DataFrame:
    """Edges entering each node that has any: ``node, in_degree``."""
    return edges.groupBy(F.col(dst).alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))


def total_degree(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, in_degree, out_degree, degree`` over both endpoints in one
    shuffle (equal to a full outer join of in- and out-degrees)."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col(src).alias("node"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col(dst).alias("node"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )))
    agg = ends.groupBy("node").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))
    return agg.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def degree_stats(degrees: DataFrame, degree: str = "degree") -> DataFrame:
    """One row: ``nodes, degree_sum, mean_degree`` (mean null without nodes)."""
    return degrees.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.coalesce(F.sum(degree), F.lit(0)).alias("degree_sum"),
    ).withColumn("mean_degree", F.try_divide(F.col("degree_sum").cast("double"), F.col("nodes")))


def at_or_above_mean(degrees: DataFrame, degree: str = "degree") -> DataFrame:
    """Rows whose degree reaches the mean, compared as
    ``degree * nodes >= degree_sum``; adds the one-row stats columns."""
    stats = degree_stats(degrees, degree)
    joined = degrees.crossJoin(F.broadcast(stats))
    return joined.filter(F.col(degree) * F.col("nodes") >= F.col("degree_sum"))


def high_degree_count(degrees: DataFrame, degree: str = "degree") -> DataFrame:
    """One row: ``mean_degree, count`` of nodes at or above the mean."""
    stats = degree_stats(degrees, degree)
    joined = degrees.crossJoin(F.broadcast(stats))
    counted = joined.agg(
        F.count_if(F.col(degree) * F.col("nodes") >= F.col("degree_sum")).alias("count"))
    return stats.crossJoin(counted).select("mean_degree", "count")


def degree_distribution(degrees: DataFrame, degree: str = "degree") -> DataFrame:
    """How many nodes have each degree value: ``degree, nodes``."""
    return degrees.groupBy(degree).agg(F.count(F.lit(1)).alias("nodes"))


def top_by(df: DataFrame, value: str, k: int, key: str = "node") -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``key`` ascending."""
    return df.orderBy(F.desc(value), F.asc(key)).limit(k)


def kept_probable_edges(links: DataFrame, threshold: float = 0.0, p: str = "p") -> DataFrame:
    """Rows whose probability is not null, not NaN and at least ``threshold``."""
    return links.filter(F.col(p).isNotNull() & ~F.isnan(p) & (F.col(p) >= F.lit(threshold)))


def expected_degree(links: DataFrame, threshold: float = 0.0, a: str = "protein_a",
                    b: str = "protein_b", p: str = "p") -> DataFrame:
    """``node, expected_degree``: the sum of ``p`` over kept rows touching the
    node, once per endpoint (a self-pair adds ``2p``)."""
    kept = kept_probable_edges(links, threshold, p)
    ends = kept.select(F.explode(F.array(F.col(a), F.col(b))).alias("node"), F.col(p).alias("p"))
    return ends.groupBy("node").agg(F.sum("p").alias("expected_degree"))


def expected_degree_sweep(links: DataFrame, thresholds: Sequence[float], a: str = "protein_a",
                          b: str = "protein_b", p: str = "p") -> DataFrame:
    """``threshold, node, expected_degree`` for every threshold in one scan:
    each row is exploded to the thresholds it reaches."""
    reached = F.array(*[F.when(F.col(p) >= F.lit(float(t)), F.lit(float(t))) for t in thresholds])
    valid = links.filter(F.col(p).isNotNull() & ~F.isnan(p))
    per = valid.select(
        F.explode(reached).alias("threshold"),
        F.col(a).alias("_a"), F.col(b).alias("_b"), F.col(p).alias("p"),
    ).filter(F.col("threshold").isNotNull())
    ends = per.select("threshold", F.explode(F.array("_a", "_b")).alias("node"), "p")
    return ends.groupBy("threshold", "node").agg(F.sum("p").alias("expected_degree"))


def neighbour_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``degree, nodes, mean_neighbour_degree``: the mean degree of the neighbours of
    all nodes of each degree, each counted as often as it is a neighbour.

    Links are counted by their target and the degree of their source before the
    target's degree is joined, so a hub has one row for each degree of its sources.
    """
    degrees = total_degree(edges, src, dst).select("node", "degree")
    ends = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.count(F.lit(1)).alias("links"))
    ends = ends.join(degrees.select(F.col("node").alias("src"), F.col("degree").alias("from")), "src")
    ends = ends.groupBy("dst", "from").agg(F.sum("links").alias("links"))
    ends = ends.join(degrees.select(F.col("node").alias("dst"), F.col("degree").alias("to")), "dst")
    sums = ends.select("links", F.inline(F.array(
        F.struct(F.col("from").alias("degree"), F.col("to").alias("other")), F.struct(F.col("to").alias("degree"), F.col("from").alias("other")))))
    sums = sums.groupBy("degree").agg(F.sum(F.col("links") * F.col("other")).alias("total"), F.sum("links").alias("links"))
    nodes = degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("nodes"))
    return nodes.join(sums, "degree").select("degree", "nodes", (F.col("total") / F.col("links")).alias("mean_neighbour_degree"))
