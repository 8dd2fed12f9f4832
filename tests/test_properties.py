"""Laws that hold on any input, checked on the medium-scale tables."""

from pyspark.sql import functions as F

from conftest import rows_of
from tallyframe.operators import eventlog, graph, kmers, text
from tallyframe.plans import ledger, proteins, wards, web


def test_degree_sums(spark, medium):
    edges = web.edges(spark, medium)
    n = edges.count()
    assert web.in_degree(spark, medium).agg(F.sum("in_degree")).first()[0] == n
    assert web.out_degree(spark, medium).agg(F.sum("out_degree")).first()[0] == n
    stats = web.mean_degree(spark, medium).first()
    assert stats.degree_sum == 2 * n
    hist = web.degree_distribution(spark, medium).agg(F.sum("nodes"), F.sum(F.col("degree") * F.col("nodes"))).first()
    assert tuple(hist) == (stats.nodes, stats.degree_sum)


def test_expected_degree_sum(spark, medium):
    links = spark.read.parquet(f"{medium}/protein_links.parquet")
    kept = graph.kept_probable_edges(links, 0.8).agg(F.sum("p")).first()[0]
    total = proteins.expected_degree(spark, medium, 0.8).agg(F.sum("expected_degree")).first()[0]
    assert abs(total - 2 * kept) < 1e-6
    sweep = rows_of(proteins.expected_degree_threshold_sweep(spark, medium))
    nodes = [r[1] for r in sorted(sweep)]
    assert nodes == sorted(nodes, reverse=True)


def test_results_do_not_depend_on_partitioning(spark, medium):
    lines = spark.read.parquet(f"{medium}/book_lines.parquet").select("text")
    a = rows_of(text.numeronym_counts(lines, "text"))
    b = rows_of(text.numeronym_counts(lines.repartition(13), "text"))
    assert a == b
    frags = spark.read.parquet(f"{medium}/dna_fragments.parquet").select("sequence")
    assert rows_of(kmers.kmer_counts(frags, "sequence")) == rows_of(kmers.kmer_counts(frags.repartition(5), "sequence"))
    ev = spark.read.parquet(f"{medium}/ward_events.parquet")
    assert rows_of(eventlog.occupancy_timeline(ev, 20)) == rows_of(eventlog.occupancy_timeline(ev.repartition(7), 20))


def test_ledger_and_occupancy_laws(spark, medium):
    out = ledger.stock_ledger_replay(spark, medium)
    bad = out.filter((F.col("balance") < 1) | (F.col("balance") > 1000)).count()
    assert bad == 0
    counts = ledger.ledger_outcome_counts(spark, medium)
    assert counts.filter(F.col("ok") + F.col("overflow") + F.col("underflow") + F.col("unknown")
                         != F.col("commands")).count() == 0
    tl = wards.ward_occupancy_report(spark, medium)
    assert tl.filter((F.col("occupied") + F.col("waiting") + F.col("served") != F.col("arrived"))
                     | (F.col("occupied") > F.col("capacity"))
                     | ((F.col("waiting") > 0) & (F.col("occupied") != F.col("capacity")))).count() == 0
    assert wards.occupancy_summary(spark, medium).filter(~F.col("conserved")).count() == 0
