"""Jobs over ``web_links`` (line_no, line): raw ``FromNodeId<TAB>ToNodeId``
lines of a directed link graph with ``#`` comments and malformed lines.

Node ids stay exact text. Every job parses the lines in the scan stage and
aggregates once on the node id; the hot page that is the target of a tenth
of all links is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import graph, network
from tallyframe.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from tallyframe.sources.readers import read_table
from tallyframe.sources.sinks import write_csv, write_tuples

TABLE = "web_links"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE).select("line_no", "line")


def edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """``src, dst`` of every well-formed link line; repeats kept."""
    return graph.link_edges(_lines(spark, base_dir)).select("src", "dst")


def parse_web_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed edge table: ``line_no, src, dst, extra_fields``."""
    return graph.link_edges(_lines(spark, base_dir), keep=["line_no"])


def web_link_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: non-comment lines with fewer than two fields."""
    return graph.malformed_link_lines(_lines(spark, base_dir), keep=["line_no"])


def write_parsed_web_links(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the edge table and the quarantine as Parquet."""
    parse_web_links(spark, input_dir).write.mode("overwrite").parquet(f"{output_dir}/edges")
    web_link_rejects(spark, input_dir).write.mode("overwrite").parquet(f"{output_dir}/rejects")


def out_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.out_degree(edges(spark, base_dir))


def in_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.in_degree(edges(spark, base_dir))


def total_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.total_degree(edges(spark, base_dir))


def mean_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.degree_stats(total_degree(spark, base_dir))


def high_degree_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.high_degree_count(total_degree(spark, base_dir))


def degree_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.degree_distribution(total_degree(spark, base_dir))


def web_degree_report(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """``report, node, value`` rows: ``top_in`` and ``top_out`` (the ``k``
    nodes with most incoming / outgoing links) and ``high_degree`` (every
    node whose total degree reaches the mean)."""
    # A node has incoming links if its degree exceeds its out-degree, and the
    # other way round. Said like this, every list reads both counts, so all of
    # them share one scan of the links and one shuffle.
    degrees = total_degree(spark, base_dir)
    top_in = graph.top_by(degrees.filter(F.col("degree") > F.col("out_degree")), "in_degree", k).select(
        F.lit("top_in").alias("report"), "node", F.col("in_degree").alias("value"))
    top_out = graph.top_by(degrees.filter(F.col("degree") > F.col("in_degree")), "out_degree", k).select(
        F.lit("top_out").alias("report"), "node", F.col("out_degree").alias("value"))
    high = graph.at_or_above_mean(degrees).select(
        F.lit("high_degree").alias("report"), "node", F.col("degree").alias("value"))
    return top_in.unionByName(top_out).unionByName(high)


def write_web_degree_report(spark: SparkSession, input_dir: str, output_dir: str, k: int = 10) -> None:
    """Write the two top lists and the high-degree nodes as ``(node,value)``
    text, and a one-line CSV summary with the mean degree, the number of
    high-degree nodes and the number of malformed lines skipped."""
    degrees = total_degree(spark, input_dir).persist()
    try:
        write_tuples(graph.top_by(degrees.filter(F.col("in_degree") > 0), "in_degree", k)
                     .select("node", "in_degree").coalesce(1), f"{output_dir}/top_in",
                     order_by=[F.desc("in_degree"), "node"])
        write_tuples(graph.top_by(degrees.filter(F.col("out_degree") > 0), "out_degree", k)
                     .select("node", "out_degree").coalesce(1), f"{output_dir}/top_out",
                     order_by=[F.desc("out_degree"), "node"])
        high = graph.at_or_above_mean(degrees)
        write_tuples(high.select("node", "degree"), f"{output_dir}/high_degree")
        summary = graph.high_degree_count(degrees).crossJoin(
            web_link_rejects(spark, input_dir).agg(F.count(F.lit(1)).alias("malformed_lines")))
        write_csv(summary.select(F.col("mean_degree"), F.col("count").alias("high_degree_nodes"),
                                 "malformed_lines"), f"{output_dir}/summary", header=True)
    finally:
        degrees.unpersist()


def approx_top_in_degree(spark: SparkSession, base_dir: str, k: int = 10,
                         max_items_tracked: int = 10000) -> DataFrame:
    """Approximate ``k`` pages with most incoming links (bounded memory)."""
    return heavy_hitters(edges(spark, base_dir), "dst", k, max_items_tracked).select(
        F.col("item").alias("node"), F.col("est_count").alias("est_in_degree"))


def approx_degree_quantiles(spark: SparkSession, base_dir: str,
                            probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate quantiles of the total-degree distribution."""
    return approx_quantiles(total_degree(spark, base_dir), "degree", probabilities).select(
        F.col("q").cast("double").alias("q"), F.col("v").cast("bigint").alias("degree"))


def approx_distinct_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct pages appearing in any link."""
    e = edges(spark, base_dir)
    nodes = e.select(F.explode(F.array("src", "dst")).alias("node"))
    return nodes.agg(approx_distinct(F.col("node")).alias("distinct_nodes"))


def page_rank(spark: SparkSession, base_dir: str, damping: float = 0.85) -> DataFrame:
    """Importance of every page: ``node, score``, each within 0.1% of the exact score."""
    return network.page_scores(edges(spark, base_dir), damping)


def degree_assortativity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean degree of the neighbours of pages of each degree."""
    return graph.neighbour_degrees(edges(spark, base_dir))


# DuckDB oracles. Lines are split with string_split; degrees come from a
# full outer join of separate in- and out-degree counts.
_EDGES = r"""
WITH l AS (SELECT line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
           FROM web_links WHERE NOT starts_with(line, '#')),
e AS (SELECT line_no, f[1] AS src, f[2] AS dst, CAST(len(f) - 2 AS INTEGER) AS extra_fields FROM l WHERE len(f) >= 2),
ind AS (SELECT dst AS node, count(*) AS in_degree FROM e GROUP BY 1),
outd AS (SELECT src AS node, count(*) AS out_degree FROM e GROUP BY 1),
tot AS (SELECT coalesce(ind.node, outd.node) AS node, coalesce(in_degree, 0) AS in_degree,
               coalesce(out_degree, 0) AS out_degree,
               coalesce(in_degree, 0) + coalesce(out_degree, 0) AS degree
        FROM ind FULL OUTER JOIN outd ON ind.node = outd.node),
st AS (SELECT count(*) AS nodes, coalesce(sum(degree), 0) AS degree_sum FROM tot)
"""

PARSE_WEB_LINKS_SQL = _EDGES + "SELECT line_no, src, dst, extra_fields FROM e"
OUT_DEGREE_SQL = _EDGES + "SELECT node, out_degree FROM outd"
IN_DEGREE_SQL = _EDGES + "SELECT node, in_degree FROM ind"
TOTAL_DEGREE_SQL = _EDGES + "SELECT node, in_degree, out_degree, degree FROM tot"
MEAN_DEGREE_SQL = _EDGES + """SELECT nodes, CAST(degree_sum AS BIGINT) AS degree_sum,
  CASE WHEN nodes > 0 THEN degree_sum / nodes END AS mean_degree FROM st"""
HIGH_DEGREE_COUNT_SQL = _EDGES + """SELECT CASE WHEN nodes > 0 THEN degree_sum / nodes END AS mean_degree,
  (SELECT count(*) FROM tot, st s2 WHERE tot.degree * s2.nodes >= s2.degree_sum) AS count FROM st"""
DEGREE_DISTRIBUTION_SQL = _EDGES + "SELECT degree, count(*) AS nodes FROM tot GROUP BY 1"
WEB_DEGREE_REPORT_SQL = _EDGES + """
SELECT * FROM (SELECT 'top_in' AS report, node, in_degree AS value FROM ind ORDER BY in_degree DESC, node LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'top_out', node, out_degree FROM outd ORDER BY out_degree DESC, node LIMIT 10)
UNION ALL
SELECT 'high_degree', node, degree FROM tot, st WHERE degree * nodes >= degree_sum
"""
WEB_LINK_REJECTS_SQL = r"""
SELECT line_no, line FROM web_links
WHERE NOT starts_with(line, '#') AND len(string_split(regexp_replace(line, '\r$', ''), chr(9))) < 2"""
DEGREE_ASSORTATIVITY_SQL = _EDGES + """, b AS (SELECT src AS a, dst AS b FROM e UNION ALL SELECT dst, src FROM e)
SELECT x.degree, count(DISTINCT a) AS nodes, avg(y.degree) AS mean_neighbour_degree
FROM b JOIN tot x ON x.node = a JOIN tot y ON y.node = b GROUP BY 1"""
