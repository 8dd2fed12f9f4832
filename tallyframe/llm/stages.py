"""Stages of a corpus pipeline: each takes documents and returns those to go on with.

A stage is a function of ``(spark, docs, base_dir)``. ``docs`` has at least
``doc_id``, ``text`` and ``source``; all other columns are passed through.
Documents without text stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.benchmarks import find_benchmark_passages
from tallyframe.llm.credentials import find_credentials, redact
from tallyframe.llm.mixing import mix_texts
from tallyframe.llm.similar import similar_documents
from tallyframe.llm.tasks import map_batches, split_by_ids, store
from tallyframe.llm.toxicity import fit_grammar, labelled_sample, score_toxicity
from tallyframe.sources.readers import read_table


def _with_row(docs: DataFrame) -> DataFrame:
    """``text``, and ``row``, which carries all other columns through an operator as if it were an id."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` from an operator's ``id`` and ``text``."""
    return [F.col("text") if c == "text" else F.col(f"id.`{c}`").alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score below 0.5, by a grammar learned from the labelled ones among them."""
    grammar = fit_grammar(labelled_sample(docs, read_table(spark, base_dir, "labels")))
    scored = score_toxicity(_with_row(docs), grammar, "row", keep_text=True)
    return scored.where("score < 0.5").select(*_columns(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, with the smallest id, of each group that shares 80% of its five-word shingles.

    Rows equal in id and text count as one document. Of rows that share an id
    but not the text, all stay if one does.
    """
    found = store(similar_documents(docs).select("id", F.col("component").eqNullSafe(F.col("id")).alias("kept")), "near-copies")
    by_id = found.groupBy("id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    doubtful = by_id.where("not kept or rows > 1")
    # The other columns travel as one, so that their names can't clash with those used here.
    rows = _with_row(docs).withColumn("doc_id", F.col("row.doc_id"))
    some, others = split_by_ids(rows, "doc_id", doubtful.select("id"))
    dropped = by_id.where("not kept").select("id")
    some = some.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")), "left_anti").dropDuplicates(["doc_id", "text"])
    return some.unionByName(others).select(F.col("row").alias("id"), "text").select(*_columns(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = find_benchmark_passages(_with_row(docs), read_table(spark, base_dir, "benchmark"), "row")
    return found.where("n_hit = 0").select(*_columns(docs))


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("spans").to_pylist()
        texts = [redact(t.as_py(), s) for t, s in zip(batch.column("text"), spans)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])


def redact_credentials(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with credentials in the text replaced by a mark; ``n_chars`` follows the text."""
    found = find_credentials(_with_row(docs), "row", keep_text=True)
    clean = map_batches(found, _redact, f"id {found.schema['id'].dataType.simpleString()}, text string")
    kept = clean.select(*_columns(docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Blocks of text from all sources, in proportion to their targets."""
    return mix_texts(docs)
