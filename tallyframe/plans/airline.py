"""Jobs over ``airline_posts``: short customer posts with a sentiment label,
an optional complaint reason with its confidence, and the airline.

Word counts for all labels (or airlines) come from one pass and one
shuffle; the per-group top-k keeps at most k rows per group and task before
the shuffle, so the airline with a third of all posts does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators import classify, text
from tallyframe.session import job_folder
from tallyframe.sources.readers import read_table
from tallyframe.sources.sinks import write_csv

TABLE = "airline_posts"
SENTIMENT_LABELS = ("positive", "negative", "neutral")


def _posts(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE).select(*cols)


def sentiment_top_words_report(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words per sentiment label: airline_sentiment,
    word, count."""
    posts = _posts(spark, base_dir, "airline_sentiment", "text")
    return text.top_words_by_label(posts, "text", "airline_sentiment", SENTIMENT_LABELS, k)


def write_sentiment_top_words_report(spark: SparkSession, input_dir: str, output_dir: str, k: int = 5) -> None:
    """One CSV with header per label, each under its own folder."""
    write_csv(sentiment_top_words_report(spark, input_dir, k), output_dir, header=True,
              partition_by=["airline_sentiment"])


def airline_sentiment_trend(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Each airline's posts per UTC day, how many are negative, and the share of
    negative ones on that day and over the ``days`` calendar days that end with it.
    Posts without a readable time or a known label are left out."""
    posts = _posts(spark, base_dir, "tweet_id", "airline", "airline_sentiment", "tweet_created").dropDuplicates(["tweet_id"])
    posts = posts.where(F.col("airline_sentiment").isin(*SENTIMENT_LABELS))
    created = F.try_to_timestamp("tweet_created", F.lit("yyyy-MM-dd HH:mm:ss Z"))
    number = F.floor(F.unix_seconds(created) / 86_400).cast("int")
    daily = posts.withColumn("number", number).where("number is not null").groupBy("airline", "number").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("airline_sentiment") == "negative").alias("negative"))
    week = Window.partitionBy("airline").orderBy("number").rangeBetween(1 - days, 0)
    return daily.select("airline", F.date_add(F.lit("1970-01-01").cast("date"), F.col("number")).alias("day"), "posts", "negative",
                        (F.col("negative") / F.col("posts")).alias("negative_share"),
                        (F.sum("negative").over(week) / F.sum("posts").over(week)).alias("week_share"))


def top_words_by_airline(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent message words per airline."""
    posts = _posts(spark, base_dir, "airline", "text")
    return text.top_words_by_label(posts, "text", "airline", None, k)


def airline_top_complaint_report(spark: SparkSession, base_dir: str, min_confidence: float = 0.5) -> DataFrame:
    """Most frequent confident complaint reason per airline."""
    posts = _posts(spark, base_dir, "airline", "negativereason", "negativereason_confidence")
    return text.top_reason_by_group(posts, "airline", "negativereason", "negativereason_confidence",
                                    min_confidence)


def write_airline_top_complaint_report(spark: SparkSession, input_dir: str, output_dir: str,
                                       min_confidence: float = 0.5) -> None:
    """Write the report as one CSV with header."""
    report = airline_top_complaint_report(spark, input_dir, min_confidence)
    write_csv(report.orderBy("airline").coalesce(1), output_dir, header=True)


def complaint_reason_counts(spark: SparkSession, base_dir: str, min_confidence: float = 0.5) -> DataFrame:
    """Confident complaint reasons per airline with their share."""
    posts = _posts(spark, base_dir, "airline", "negativereason", "negativereason_confidence")
    return text.reason_counts(posts, "airline", "negativereason", "negativereason_confidence", min_confidence)


HOLDOUT_MODULUS = 5


def sentiment_classifier(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Learn the sentiment label from post text and predict it for the
    held-out posts (``tweet_id % 5 == 0``), whose labels are never read.

    Posts are deduplicated by tweet_id first. The fitted model is saved
    below the shared folder (``<job>/model``) for later scoring runs.
    """
    posts = _posts(spark, base_dir, "tweet_id", "airline_sentiment", "text").dropDuplicates(["tweet_id"])
    held_out = (F.col("tweet_id") % HOLDOUT_MODULUS) == 0
    model = classify.fit_sentiment_model(posts.filter(~held_out))
    model.write().overwrite().save(f"{job_folder(spark, 'sentiment_classifier', run_id)}/model")
    return classify.score_posts(model, posts.filter(held_out).select("tweet_id", "text"))


# DuckDB oracles. Words are extracted as letter runs after the deletion step
# instead of split on whitespace.
_WORDS = r"""
WITH w AS (
  SELECT airline, airline_sentiment,
         unnest(regexp_extract_all(regexp_replace(lower(text), '[^A-Za-z \t\n\x0B\f\r]', '', 'g'), '[A-Za-z]+')) AS word
  FROM airline_posts WHERE text IS NOT NULL
)
"""
SENTIMENT_TOP_WORDS_SQL = _WORDS + """
SELECT airline_sentiment, word, count FROM (
  SELECT airline_sentiment, word, count(*) AS count,
         row_number() OVER (PARTITION BY airline_sentiment ORDER BY count(*) DESC, word) AS r
  FROM w WHERE airline_sentiment IN ('positive', 'negative', 'neutral') GROUP BY 1, 2)
WHERE r <= 5"""
TOP_WORDS_BY_AIRLINE_SQL = _WORDS + """
SELECT airline, word, count FROM (
  SELECT airline, word, count(*) AS count,
         row_number() OVER (PARTITION BY airline ORDER BY count(*) DESC, word) AS r
  FROM w GROUP BY 1, 2)
WHERE r <= 5"""
_REASONS = """
WITH c AS (
  SELECT airline, negativereason, count(*) AS count FROM airline_posts
  WHERE negativereason IS NOT NULL AND negativereason <> '' AND negativereason_confidence > 0.5
  GROUP BY 1, 2)
"""
AIRLINE_TOP_COMPLAINT_SQL = _REASONS + """
SELECT airline, arg_max(negativereason, (count, -rank_in)) AS negativereason, max(count) AS count FROM (
  SELECT *, dense_rank() OVER (PARTITION BY airline ORDER BY negativereason) AS rank_in FROM c)
GROUP BY 1"""
COMPLAINT_REASON_COUNTS_SQL = _REASONS + """
SELECT airline, negativereason, count, count / sum(count) OVER (PARTITION BY airline) AS share FROM c"""
AIRLINE_SENTIMENT_TREND_SQL = """
WITH p AS (SELECT DISTINCT ON (tweet_id) airline, airline_sentiment AS label,
             CAST(try_strptime(tweet_created, '%Y-%m-%d %H:%M:%S %z') AT TIME ZONE 'UTC' AS DATE) AS day FROM airline_posts),
d AS (SELECT airline, day, count(*) AS posts, count(*) FILTER (label = 'negative') AS negative FROM p
      WHERE label IN ('positive', 'negative', 'neutral') AND day IS NOT NULL GROUP BY 1, 2)
SELECT airline, day, posts, negative, negative / posts AS negative_share,
  (SELECT sum(w.negative) / sum(w.posts) FROM d w WHERE w.airline = d.airline AND w.day BETWEEN d.day - 6 AND d.day) AS week_share
FROM d"""
