"""Jobs over ``dna_fragments`` (fragment_id, genome, line_no, sequence):
k-mer counts overall, per genome, without the last window, and the most
frequent k-mers of each length.

Counting combines map-side, so the shuffle carries one row per distinct
k-mer and task however many windows a task produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.kmers import kmer_counts, kmer_counts_with_length, nearest_profiles
from tallyframe.operators.text import top_k_per_group
from tallyframe.session import ship_package
from tallyframe.sources.readers import read_table
from tallyframe.sources.sinks import write_key_values

TABLE = "dna_fragments"
DEFAULT_KS = (2, 3, 4)


def _fragments(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE).select(*cols)


def kmer_report(spark: SparkSession, base_dir: str, ks: Sequence[int] = DEFAULT_KS) -> DataFrame:
    """Every overlapping window of each length in ``ks``, counted."""
    return kmer_counts(_fragments(spark, base_dir, "sequence"), "sequence", ks)


def write_kmer_report(spark: SparkSession, input_dir: str, output_dir: str,
                      ks: Sequence[int] = DEFAULT_KS) -> None:
    """Write ``kmer<TAB>count`` lines in k-mer order."""
    write_key_values(kmer_report(spark, input_dir, ks), output_dir)


def kmer_report_without_last_window(spark: SparkSession, base_dir: str,
                                    ks: Sequence[int] = DEFAULT_KS) -> DataFrame:
    """The counts with the window ending at each row's last symbol left out,
    to compare with published counts made under that rule."""
    return kmer_counts(_fragments(spark, base_dir, "sequence"), "sequence", ks, include_last=False)


def kmer_counts_by_genome(spark: SparkSession, base_dir: str, ks: Sequence[int] = DEFAULT_KS) -> DataFrame:
    """Window counts per genome."""
    return kmer_counts(_fragments(spark, base_dir, "genome", "sequence"), "sequence", ks, by=["genome"])


def top_kmers_per_length(spark: SparkSession, base_dir: str, ks: Sequence[int] = DEFAULT_KS,
                         n: int = 10) -> DataFrame:
    """The ``n`` most frequent k-mers of each length, ranked by count then text."""
    counts = kmer_counts_with_length(_fragments(spark, base_dir, "sequence"), "sequence", ks)
    top = top_k_per_group(counts, ["k"], "kmer", n)
    rank = F.row_number().over(Window.partitionBy("k").orderBy(F.desc("count"), F.asc("kmer")))
    return top.select(F.col("k").cast("int").alias("k"), rank.cast("int").alias("rank"), "kmer", "count")


def nearest_genomes(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """For each genome the one with the most similar make-up of k-mers, as a
    first step to grouping genomes."""
    ship_package(spark)
    return nearest_profiles(kmer_counts_by_genome(spark, base_dir, [k]))


def _kmer_sql(group: str = "", include_last: bool = True, ks: Sequence[int] = DEFAULT_KS) -> str:
    upper = "length(seq) - k + 2" if include_last else "length(seq) - k + 1"
    select_group = f"{group}, " if group else ""
    group_by = "GROUP BY 1, 2" if group else "GROUP BY 1"
    ks_list = ", ".join(str(int(k)) for k in ks)
    return rf"""
WITH s AS (SELECT {select_group}regexp_replace(sequence, '\r$', '') AS seq FROM dna_fragments),
ks AS (SELECT unnest([{ks_list}]) AS k),
w AS (SELECT {select_group}k, seq, unnest(range(1, {upper})) AS i FROM s, ks)
SELECT {select_group}substr(seq, i, k) AS kmer, count(*) AS count FROM w {group_by}
"""


# DuckDB oracles: windows are cut with substr over a range of start positions.
KMER_COUNTS_SQL = _kmer_sql()
KMER_COUNTS_WITHOUT_LAST_SQL = _kmer_sql(include_last=False)
KMER_COUNTS_BY_GENOME_SQL = _kmer_sql(group="genome")
TOP_KMERS_PER_LENGTH_SQL = r"""
WITH s AS (SELECT regexp_replace(sequence, '\r$', '') AS seq FROM dna_fragments),
ks AS (SELECT unnest([2, 3, 4]) AS k),
w AS (SELECT k, seq, unnest(range(1, length(seq) - k + 2)) AS i FROM s, ks),
c AS (SELECT k, substr(seq, i, k) AS kmer, count(*) AS count FROM w GROUP BY 1, 2),
r AS (SELECT k, row_number() OVER (PARTITION BY k ORDER BY count DESC, kmer) AS rank, kmer, count FROM c)
SELECT CAST(k AS INTEGER) AS k, CAST(rank AS INTEGER) AS rank, kmer, count FROM r WHERE rank <= 10
"""
NEAREST_GENOMES_SQL = rf"""
WITH c AS ({_kmer_sql(group="genome", ks=[4])}),
n AS (SELECT genome, sqrt(sum(count * count)) AS length FROM c GROUP BY 1),
p AS (SELECT a.genome, b.genome AS nearest, sum(a.count * b.count) AS product
      FROM c a JOIN c b ON a.kmer = b.kmer AND a.genome <> b.genome GROUP BY 1, 2),
s AS (SELECT x.genome, y.genome AS nearest, coalesce(product, 0) / (x.length * y.length) AS similarity
      FROM n x JOIN n y ON x.genome <> y.genome
      LEFT JOIN p ON p.genome = x.genome AND p.nearest = y.genome)
SELECT genome, nearest, similarity FROM s
QUALIFY row_number() OVER (PARTITION BY genome ORDER BY round(similarity, 9) DESC, nearest) = 1
"""
