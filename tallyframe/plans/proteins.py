"""Jobs over ``protein_links`` (protein_a, protein_b, p): expected degrees of
an undirected interaction network whose edges exist with probability ``p``.

A row counts when ``p`` is not null, not NaN and at least the threshold;
out-of-range values are not corrected. Repeated rows and both orientations
each add. Hub proteins are combined map-side before the one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import graph, network
from tallyframe.sources.files import remove_own_output
from tallyframe.sources.readers import read_key_values, read_table
from tallyframe.sources.sinks import write_csv, write_key_values

TABLE = "protein_links"
DEFAULT_THRESHOLDS = (0.0, 0.5, 0.8, 0.95)


def _links(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE).select("protein_a", "protein_b", "p")


def expected_degree(spark: SparkSession, base_dir: str, threshold: float = 0.0) -> DataFrame:
    """``node, expected_degree`` over rows with ``p >= threshold``."""
    return graph.expected_degree(_links(spark, base_dir), threshold)


def mean_expected_degree(spark: SparkSession, base_dir: str, threshold: float = 0.0) -> DataFrame:
    """One row: ``nodes, degree_sum, mean_degree`` at a threshold."""
    degrees = expected_degree(spark, base_dir, threshold)
    return degrees.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.coalesce(F.sum("expected_degree"), F.lit(0.0)).alias("degree_sum"),
    ).withColumn("mean_degree", F.try_divide(F.col("degree_sum"), F.col("nodes")))


def protein_clusters(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Groups of proteins that rows with ``p >= threshold`` connect: ``node``, the
    smallest protein of its ``cluster`` and the cluster's ``size``."""
    links = _links(spark, base_dir).where(F.col("p").isNotNull() & ~F.isnan("p") & (F.col("p") >= threshold))
    found = network.connected_components(links, "protein_a", "protein_b").withColumnRenamed("component", "cluster")
    sizes = found.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "cluster").select("node", "cluster", "size")


def protein_expected_degree_report(spark: SparkSession, base_dir: str, threshold: float = 0.0) -> DataFrame:
    """Proteins whose expected degree is at least the mean expected degree."""
    degrees = expected_degree(spark, base_dir, threshold)
    return graph.at_or_above_mean(degrees, "expected_degree").select("node", "expected_degree")


def write_protein_expected_degree_report(spark: SparkSession, input_dir: str, output_dir: str,
                                         threshold: float = 0.0) -> None:
    """Three phases through files, as a chain of batch jobs would run them:
    expected degrees to ``node<TAB>value`` text, their mean from that text,
    then the nodes at or above the mean, published in node order. The two
    intermediate folders this run made are removed at the end."""
    phase1 = f"{output_dir}/_phase1_expected_degree"
    phase2 = f"{output_dir}/_phase2_mean"
    write_key_values(expected_degree(spark, input_dir, threshold), phase1)
    degrees = read_key_values(spark, phase1, "node string, expected_degree double")
    stats = degrees.agg(F.count(F.lit(1)).alias("nodes"),
                        F.coalesce(F.sum("expected_degree"), F.lit(0.0)).alias("degree_sum"))
    write_csv(stats.withColumn("mean_degree", F.try_divide(F.col("degree_sum"), F.col("nodes"))),
              phase2, header=True)
    mean = spark.read.option("header", "true").schema(
        "nodes bigint, degree_sum double, mean_degree double").csv(phase2)
    high = degrees.crossJoin(F.broadcast(mean)).filter(
        F.col("expected_degree") * F.col("nodes") >= F.col("degree_sum"))
    write_key_values(high.select("node", "expected_degree"), f"{output_dir}/result")
    write_csv(mean, f"{output_dir}/mean", header=True)
    remove_own_output(spark, phase1)
    remove_own_output(spark, phase2)


def expected_degree_threshold_sweep(spark: SparkSession, base_dir: str,
                                    thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per threshold: ``threshold, nodes, degree_sum, mean_degree, high_nodes``
    from one scan. Thresholds without kept rows report 0 nodes and a null mean."""
    per = graph.expected_degree_sweep(_links(spark, base_dir), thresholds)
    stats = per.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("nodes"), F.sum("expected_degree").alias("degree_sum"))
    # One row per threshold: the table is bounded by the parameter list.
    high = (per.join(F.broadcast(stats), "threshold")
            .groupBy("threshold")
            .agg(F.count_if(F.col("expected_degree") * F.col("nodes") >= F.col("degree_sum")).alias("high_nodes")))
    wanted = spark.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    out = wanted.join(F.broadcast(stats), "threshold", "left").join(F.broadcast(high), "threshold", "left")
    return out.select(
        "threshold",
        F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes"),
        F.coalesce("degree_sum", F.lit(0.0)).alias("degree_sum"),
        F.try_divide(F.col("degree_sum"), F.col("nodes")).alias("mean_degree"),
        F.coalesce("high_nodes", F.lit(0)).cast("bigint").alias("high_nodes"),
    )


def _reason() -> F.Column:
    p = F.col("p")
    return (F.when(p.isNull(), F.lit("null"))
            .when(F.isnan(p), F.lit("nan"))
            .when((p < 0) | (p > 1), F.lit("out_of_range")))


def validate_protein_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows (``0 <= p <= 1``), unchanged, repeats kept."""
    return _links(spark, base_dir).filter(_reason().isNull())


def protein_link_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: rows with a null, NaN or out-of-range ``p`` and the reason."""
    links = _links(spark, base_dir)
    return links.withColumn("reason", _reason()).filter(F.col("reason").isNotNull())


def write_validated_protein_links(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write valid rows and the quarantine as Parquet."""
    validate_protein_links(spark, input_dir).write.mode("overwrite").parquet(f"{output_dir}/valid")
    protein_link_rejects(spark, input_dir).write.mode("overwrite").parquet(f"{output_dir}/rejects")


# DuckDB oracles: endpoints are stacked with UNION ALL instead of exploded.
_ENDS = """
WITH k AS (SELECT protein_a, protein_b, p FROM protein_links WHERE p IS NOT NULL AND NOT isnan(p) AND p >= {t}),
ends AS (SELECT protein_a AS node, p FROM k UNION ALL SELECT protein_b, p FROM k),
deg AS (SELECT node, sum(p) AS expected_degree FROM ends GROUP BY 1)
"""
EXPECTED_DEGREE_SQL = _ENDS.format(t=0) + "SELECT node, expected_degree FROM deg"
MEAN_EXPECTED_DEGREE_SQL = _ENDS.format(t=0) + """
SELECT count(*) AS nodes, coalesce(sum(expected_degree), 0) AS degree_sum,
       CASE WHEN count(*) > 0 THEN sum(expected_degree) / count(*) END AS mean_degree FROM deg"""
PROTEIN_EXPECTED_DEGREE_REPORT_SQL = _ENDS.format(t=0) + """
SELECT node, expected_degree FROM deg
WHERE expected_degree >= (SELECT sum(expected_degree) / count(*) FROM deg)"""
VALIDATE_PROTEIN_LINKS_SQL = """
SELECT protein_a, protein_b, p FROM protein_links
WHERE p IS NOT NULL AND NOT isnan(p) AND p BETWEEN 0 AND 1"""
EXPECTED_DEGREE_THRESHOLD_SWEEP_SQL = """
WITH t AS (SELECT CAST(unnest([0.0, 0.5, 0.8, 0.95]) AS DOUBLE) AS threshold),
k AS (SELECT threshold, protein_a, protein_b, p FROM protein_links, t
      WHERE p IS NOT NULL AND NOT isnan(p) AND p >= threshold),
ends AS (SELECT threshold, protein_a AS node, p FROM k UNION ALL SELECT threshold, protein_b, p FROM k),
deg AS (SELECT threshold, node, sum(p) AS ed FROM ends GROUP BY 1, 2),
st AS (SELECT threshold, count(*) AS nodes, sum(ed) AS degree_sum FROM deg GROUP BY 1)
SELECT t.threshold, coalesce(st.nodes, 0) AS nodes, coalesce(st.degree_sum, 0) AS degree_sum,
       st.degree_sum / st.nodes AS mean_degree,
       (SELECT count(*) FROM deg d WHERE d.threshold = t.threshold AND d.ed * st.nodes >= st.degree_sum) AS high_nodes
FROM t LEFT JOIN st ON t.threshold = st.threshold
"""
PROTEIN_LINK_REJECTS_SQL = """
SELECT protein_a, protein_b, p,
       CASE WHEN p IS NULL THEN 'null' WHEN isnan(p) THEN 'nan' ELSE 'out_of_range' END AS reason
FROM protein_links WHERE p IS NULL OR isnan(p) OR p < 0 OR p > 1"""
# The clusters grow from each protein along its links until nothing is added.
PROTEIN_CLUSTERS_SQL = """
WITH RECURSIVE k AS (SELECT protein_a AS a, protein_b AS b FROM protein_links WHERE p IS NOT NULL AND NOT isnan(p) AND p >= 0.8),
e AS (SELECT a, b FROM k UNION SELECT b, a FROM k),
r(node, seen) AS (SELECT a, a FROM e UNION SELECT r.node, e.b FROM r JOIN e ON e.a = r.seen),
c AS (SELECT node, min(seen) AS cluster FROM r GROUP BY 1)
SELECT node, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM c"""
