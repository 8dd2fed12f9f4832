"""The most similar genome, on made-up fragments."""

import random

import duckdb
import pytest

from conftest import rows_of
from tallyframe.operators.kmers import nearest_profiles
from tallyframe.plans import dna


@pytest.fixture(scope="module")
def fragments(spark, tmp_path_factory):
    rng = random.Random(11)
    rows = []
    for g in range(30):
        # Groups of three share their favourite symbols.
        symbols = "ACGT" + "ACGTN"[g // 3 % 5] * (g // 3 + 1)
        rows += [(f"g{g:02}", "".join(rng.choice(symbols) for _ in range(200)) + "\r" * (i % 2)) for i in range(5)]
    rows += [("same b", "ACGTACGT"), ("same a", "ACGTACGT"), ("Same", "ACGTACGT"), ("lower", "acgtacgt"), ("short", "ACG"), ("none", "")]
    folder = str(tmp_path_factory.mktemp("genomes"))
    numbered = [(i, genome, i, text) for i, (genome, text) in enumerate(rows)]
    spark.createDataFrame(numbered, "fragment_id long, genome string, line_no long, sequence string").write.parquet(
        f"{folder}/dna_fragments.parquet")
    return folder


@pytest.mark.parametrize("block", [1, 7, 256])
def test_nearest_genomes_match_the_plain_join(spark, fragments, block):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW dna_fragments AS SELECT * FROM read_parquet('{fragments}/dna_fragments.parquet/*.parquet')")
    want = sorted((g, n, round(s, 6)) for g, n, s in con.execute(dna.NEAREST_GENOMES_SQL).fetchall())
    got = rows_of(nearest_profiles(dna.kmer_counts_by_genome(spark, fragments, [4]), block))
    assert got == want and len(got) == 34
    nearest = {genome: other for genome, other, _ in got}
    assert (nearest["same a"], nearest["same b"], nearest["Same"]) == ("Same", "Same", "same a")
    # Nothing is like the lower-case genome, so the smallest name wins.
    assert nearest["lower"] == "Same"


def test_nearest_genomes_need_two(spark):
    schema = "genome string, kmer string, count long"
    assert nearest_profiles(spark.createDataFrame([], schema)).collect() == []
    assert nearest_profiles(spark.createDataFrame([("g", "ACGT", 2)], schema)).collect() == []
