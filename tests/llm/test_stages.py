"""Pipeline stages on made-up documents whose extra columns have names that operators use."""

import os
import random
import tempfile

import pytest

import corpus_pipeline
from tallyframe.llm import stages

SCHEMA = "doc_id long, text string, source string, id string, bucket string, bitmap string, row string, n_hit string, score string"


def words(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") * 2 + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    base = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    item = words(1000, 20)
    texts = {i: words(i) for i in range(40)} | {40: words(3), 41: words(4) + " end", 42: words(42) + " " + item, 43: None, 44: "",
                                                45: words(45) + " you zorgling", 46: "password: hunter2hunter2"}
    texts |= {i: words(i) + (" you zorgling" if i % 2 else "") for i in range(100, 300)}
    spark.createDataFrame([(i, t, f"s{i % 3}", *"abcdef") for i, t in texts.items()], SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(100, 300)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def kept(spark, tables, stage) -> dict:
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    out = stage(spark, docs, tables)
    assert out.columns == docs.columns
    rows = out.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) and all(tuple(r)[3:] == tuple("abcdef") for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_near_copies(spark, tables):
    assert set(kept(spark, tables, stages.drop_near_copies)) == {*range(47), *range(100, 300)} - {40, 41}


def test_contaminated(spark, tables):
    assert set(kept(spark, tables, stages.drop_contaminated)) == {*range(47), *range(100, 300)} - {42}


def test_toxic(spark, tables):
    assert set(kept(spark, tables, stages.drop_toxic)) == {*range(45), 46, *range(100, 300, 2)}


def test_credentials(spark, tables):
    found = kept(spark, tables, stages.redact_credentials)
    assert "hunter2" not in found[46] and found[0] == words(0) and found[43] is None and len(found) == 247


def test_whole_pipeline(spark, tables):
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "toxicity"
    assert corpus_pipeline.run(spark, tables).count() > 0
