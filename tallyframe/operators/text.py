"""Word statistics over text columns: tokens, numeronyms, mean word length,
per-label top words and per-group top reasons.

All of them are one explode followed by one keyed aggregation; Spark combines
counts map-side before the shuffle, so a very frequent word or a label that
holds most rows costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numbers import round_half_up
from tallyframe.functions.text import numeronym, words


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(df: DataFrame, col: str, profile: str, keep: Sequence[str] = (),
             with_position: bool = False) -> DataFrame:
    """One row per non-empty token of ``col`` under a tokenizer profile.

    ``keep`` columns are carried along; ``with_position`` adds the 1-based
    index of the word among the kept words of its row.
    """
    arr = words(F.col(col), profile)
    if with_position:
        return df.select(*keep, F.posexplode(arr).alias("position", "word")).withColumn(
            "position", (F.col("position") + 1).cast("int"))
    return df.select(*keep, F.explode(arr).alias("word"))


def numeronyms(df: DataFrame, col: str, min_length: int = 3, keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence of at least ``min_length`` letters, with its
    numeronym (``letters`` profile)."""
    toks = tokenize(df, col, "letters", keep=keep)
    return toks.filter(F.length("word") >= min_length).select(*keep, numeronym(F.col("word")).alias("numeronym"))


def numeronym_counts(df: DataFrame, col: str, min_count: int = 0, min_length: int = 3,
                     by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each numeronym (optionally per ``by`` group), keeping
    counts of at least ``min_count``."""
    counts = numeronyms(df, col, min_length, keep=by).groupBy(*by, "numeronym").count()
    if min_count > 1:
        counts = counts.filter(F.col("count") >= min_count)
    return counts


def avg_word_length(df: DataFrame, col: str, digits: int = 2) -> DataFrame:
    """Mean word length per initial (``no_punct`` profile), longest first.

    Lengths and initials count Unicode code points; the ordering uses the
    unrounded mean, the output the rounded one.
    """
    toks = tokenize(df, col, "no_punct")
    agg = toks.groupBy(F.substring("word", 1, 1).alias("initial")).agg(
        (F.sum(F.length("word")) / F.count(F.lit(1))).alias("_mean"))
    return agg.orderBy(F.desc("_mean"), "initial").select(
        "initial", round_half_up(F.col("_mean"), digits).alias("avg_length"))


def top_k_per_group(counts: DataFrame, group: Sequence[str], item: str, k: int,
                    count_col: str = "count") -> DataFrame:
    """Keep the ``k`` rows with the largest count in each group, ties broken
    by ``item`` ascending. Spark plans this as a per-task group limit before
    the shuffle, so only ``k`` rows per group and task move."""
    w = Window.partitionBy(*group).orderBy(F.desc(count_col), F.asc(item))
    return counts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def word_counts_by(df: DataFrame, text: str, by: str, profile: str = "message") -> DataFrame:
    """Occurrences of each word per value of ``by``."""
    return tokenize(df, text, profile, keep=[by]).groupBy(by, "word").count()


def top_words_by_label(df: DataFrame, text: str, label: str, labels: Sequence[str] | None = None,
                       k: int = 5) -> DataFrame:
    """The ``k`` most frequent ``message`` words per label in one pass over
    all labels; ``labels`` restricts (case-sensitively) which labels count."""
    if labels is not None:
        df = df.filter(F.col(label).isin(list(labels)))
    counts = word_counts_by(df, text, label)
    return top_k_per_group(counts, [label], "word", k).select(label, "word", "count")


def confident_reasons(df: DataFrame, reason: str, confidence: str, min_confidence: float = 0.5) -> DataFrame:
    """Rows with a non-empty reason whose confidence is strictly above the
    threshold (a null confidence is not)."""
    return df.filter(F.col(reason).isNotNull() & (F.col(reason) != "")
                     & (F.col(confidence) > F.lit(min_confidence)))


def reason_counts(df: DataFrame, group: str, reason: str, confidence: str,
                  min_confidence: float = 0.5) -> DataFrame:
    """Confident rows per group and reason, with each reason's share of its
    group's confident rows."""
    counts = confident_reasons(df, reason, confidence, min_confidence).groupBy(group, reason).count()
    total = F.sum("count").over(Window.partitionBy(group))
    return counts.withColumn("share", F.col("count") / total)


def top_reason_by_group(df: DataFrame, group: str, reason: str, confidence: str,
                        min_confidence: float = 0.5) -> DataFrame:
    """Most frequent confident reason per group (ties: smallest reason)."""
    counts = confident_reasons(df, reason, confidence, min_confidence).groupBy(group, reason).count()
    return top_k_per_group(counts, [group], reason, 1).select(group, reason, "count")
