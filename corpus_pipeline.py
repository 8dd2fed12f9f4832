"""Pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run``
writes it as Parquet in the shared folder and hands it to the next stage. All
stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm import stages
from tallyframe.llm.tasks import store
from tallyframe.sources.readers import read_table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near copies", stages.drop_near_copies),
    ("benchmark decontamination", stages.drop_contaminated),
    ("credentials", stages.redact_credentials),
    ("source mix", stages.mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
