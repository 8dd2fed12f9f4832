"""Overlapping k-mer counts over a sequence column.

A row's sequence is split once into an array of code points; the row is
then exploded into start positions and each window is assembled by element
access. A row of length L costs O(L * k) for each k, and everything stays in
whole-stage codegen: no lambda functions (they run interpreted) and no
``substring`` (it scans UTF-8 text from the start on each call, which turns
the rare very long rows quadratic). Windows never cross rows. Symbols are
compared exactly, so case and ``N`` runs are ordinary symbols.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import stored
from tallyframe.functions.text import drop_trailing_cr


def symbols(seq: Column) -> Column:
    """The code points of a sequence without its trailing carriage return;
    (?s) lets '.' match line breaks too."""
    return F.regexp_extract_all(drop_trailing_cr(seq), F.lit(r"(?s)(.)"), 1)


def kmer_occurrences(df: DataFrame, col: str, ks: Sequence[int] = (2, 3, 4),
                     include_last: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One row per window: ``*keep, k, kmer``.

    With ``include_last=False`` the window ending at the last symbol is left
    out, so a row needs ``k + 1`` symbols to give any window of length ``k``.
    """
    ks = [int(k) for k in ks]
    slack = 0 if include_last else 1
    chars = df.select(*keep, col).select(*keep, symbols(F.col(col)).alias("_c"))
    chars = chars.withColumn("_n", F.size("_c"))
    starts = chars.filter(F.col("_n") >= min(ks) + slack).select(
        *keep, "_c", "_n", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i"))
    windows = [
        F.when(F.col("_i") + (k - 1 + slack) <= F.col("_n"),
               F.struct(F.lit(k).alias("k"),
                        F.concat(*[F.element_at("_c", F.col("_i") + j) for j in range(k)]).alias("kmer")))
        for k in ks
    ]
    return (starts.select(*keep, F.explode(F.array(*windows)).alias("_w"))
            .filter(F.col("_w").isNotNull()).select(*keep, "_w.k", "_w.kmer"))


def kmer_counts(df: DataFrame, col: str, ks: Sequence[int] = (2, 3, 4), include_last: bool = True,
                by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each window text (optionally per ``by`` group)."""
    occ = kmer_occurrences(df, col, ks, include_last, keep=by)
    return occ.groupBy(*by, "kmer").agg(F.count(F.lit(1)).alias("count"))


def kmer_counts_with_length(df: DataFrame, col: str, ks: Sequence[int] = (2, 3, 4),
                            include_last: bool = True) -> DataFrame:
    """``k, kmer, count``: the counts of ``kmer_counts`` with the window length."""
    occ = kmer_occurrences(df, col, ks, include_last)
    return occ.groupBy("k", "kmer").agg(F.count(F.lit(1)).alias("count"))


#: Genomes of one block; a task compares two blocks.
BLOCK = 256
#: K-mers whose counts a task lays out as a matrix at a time.
COLUMNS = 1 << 14


def _best_matches(profiles: pd.DataFrame) -> pd.DataFrame:
    """The most similar other genome of each genome in ``genome, kmer, count``."""
    row, genomes = pd.factorize(profiles["genome"], sort=True)
    column, kmers = pd.factorize(profiles["kmer"])
    order = np.argsort(column, kind="stable")
    row, column, count = row[order], column[order], profiles["count"].to_numpy(np.float64)[order]
    products = np.zeros((len(genomes), len(genomes)))
    for first in range(0, len(kmers), COLUMNS):
        here = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        counts = np.zeros((len(genomes), min(COLUMNS, len(kmers) - first)))
        counts[row[here], column[here] - first] = count[here]
        products += counts @ counts.T
    length = np.sqrt(products.diagonal())
    similarity = np.minimum(products / np.outer(length, length), 1.0)
    np.fill_diagonal(similarity, -1.0)
    # Genomes are in ascending order, and argmax takes the first of equal values.
    best = similarity.round(9).argmax(axis=1)
    found = pd.DataFrame({"genome": genomes, "nearest": genomes[best], "similarity": similarity[np.arange(len(best)), best]})
    return found[found["similarity"] >= 0]


def nearest_profiles(profiles: DataFrame, block: int = BLOCK) -> DataFrame:
    """``genome, nearest, similarity``: the genome whose k-mer counts point most
    nearly the same way, by the cosine of the angle between them.

    ``profiles`` has a row ``genome, kmer, count`` for each k-mer of a genome.
    Similarities that agree in nine decimals are ties, which the smallest name
    wins. A genome on its own has no match and no row.

    Genomes are dealt to blocks of about ``block``. Each pair of blocks is
    compared in one task, which passes on only the best match of each genome, so
    tasks stay equally large however many genomes there are.
    """
    profiles = stored(profiles.select("genome", "kmer", "count"), "genome-profiles")
    blocks = -(-profiles.select("genome").distinct().count() // block)
    own = F.pmod(F.xxhash64("genome"), F.lit(max(blocks, 1))).cast("int")
    # Every pair of blocks also compares the genomes within each of the two.
    others = F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))
    dealt = profiles.withColumn("own", own).withColumn("other", F.explode(others))
    if blocks > 1:
        dealt = dealt.filter("own != other")
    pair = [F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")]
    found = dealt.select("genome", "kmer", "count", *pair).groupBy("one", "two").applyInPandas(
        _best_matches, "genome string, nearest string, similarity double")
    best = F.min(F.struct((-F.round("similarity", 9)).alias("order"), "nearest", "similarity")).alias("best")
    return found.groupBy("genome").agg(best).select("genome", "best.nearest", "best.similarity")
