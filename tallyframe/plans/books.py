"""Jobs over ``book_lines`` (line_id, book_id, line_no, text): word tokens,
numeronym counts, mean word length by initial and approximate top numeronyms.

Each job reads only the columns it needs; the tokenizer, filter and partial
count run in one codegen stage before a single shuffle on the output key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.sketches import heavy_hitters
from tallyframe.operators.text import avg_word_length, numeronym_counts, numeronyms, tokenize
from tallyframe.sources.readers import read_table
from tallyframe.sources.sinks import write_key_values, write_tuples

TABLE = "book_lines"


def _lines(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE).select(*cols)


def book_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lower-case ASCII word occurrence with its line and 1-based
    position among the kept words of that line."""
    df = _lines(spark, base_dir, "line_id", "text")
    return tokenize(df, "text", "letters", keep=["line_id"], with_position=True).select(
        "line_id", "position", "word")


def numeronym_report(spark: SparkSession, base_dir: str, min_count: int = 10,
                     min_length: int = 3) -> DataFrame:
    """Numeronym occurrences over all books, those with at least ``min_count``."""
    df = _lines(spark, base_dir, "text")
    return numeronym_counts(df, "text", min_count=min_count, min_length=min_length)


def write_numeronym_report(spark: SparkSession, input_dir: str, output_dir: str,
                           min_count: int = 10) -> None:
    """Write ``numeronym<TAB>count`` lines in numeronym order."""
    write_key_values(numeronym_report(spark, input_dir, min_count), output_dir)


def numeronym_counts_by_book(spark: SparkSession, base_dir: str, min_length: int = 3) -> DataFrame:
    """Numeronym occurrences per book."""
    df = _lines(spark, base_dir, "book_id", "text")
    return numeronym_counts(df, "text", min_count=1, min_length=min_length, by=["book_id"])


def word_length_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean word length per initial, longest first, rounded half up to two
    decimals."""
    return avg_word_length(_lines(spark, base_dir, "text"), "text")


def write_word_length_report(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write ``(initial,avg_length)`` lines, longest mean first."""
    # The result has one row per initial; a single part file keeps its order.
    write_tuples(word_length_report(spark, input_dir).coalesce(1), output_dir)


def approx_top_numeronyms(spark: SparkSession, base_dir: str, k: int = 100,
                          min_length: int = 3, max_items_tracked: int = 10000) -> DataFrame:
    """Approximate ``k`` most frequent numeronyms in one bounded-memory pass."""
    occ = numeronyms(_lines(spark, base_dir, "text"), "text", min_length)
    return heavy_hitters(occ, "numeronym", k, max_items_tracked).select(
        F.col("item").alias("numeronym"), "est_count")


def distinctive_book_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each book apart: ``book_id, rank, word, count, score``.

    The score is the word's count in the book times the logarithm of how rare
    books with it are. Scores that agree to six decimals rank by word.
    """
    words = tokenize(_lines(spark, base_dir, "book_id", "text"), "text", "letters", keep=["book_id"])
    counts = words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("count"))
    books = counts.agg(F.count_distinct("book_id").alias("books"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("with_word")).crossJoin(F.broadcast(books)).where("with_word < books")
    scored = counts.join(spread, "word").withColumn("score", F.col("count") * F.ln(F.col("books") / F.col("with_word")))
    order = Window.partitionBy("book_id").orderBy(F.round("score", 6).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "book_id", "rank", "word", "count", "score")


# Oracles for DuckDB over the same table: pieces are extracted as runs of
# non-separators rather than split, then stripped of non-letters.
NUMERONYM_COUNTS_SQL = r"""
WITH pieces AS (
  SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS piece FROM book_lines
), w AS (
  SELECT lower(regexp_replace(piece, '[^A-Za-z]', '', 'g')) AS word FROM pieces
)
SELECT substr(word, 1, 1) || CAST(length(word) - 2 AS VARCHAR) || substr(word, length(word), 1) AS numeronym,
       count(*) AS count
FROM w WHERE length(word) >= 3
GROUP BY 1 HAVING count(*) >= 10
"""

NUMERONYM_COUNTS_BY_BOOK_SQL = r"""
WITH pieces AS (
  SELECT book_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS piece FROM book_lines
), w AS (
  SELECT book_id, lower(regexp_replace(piece, '[^A-Za-z]', '', 'g')) AS word FROM pieces
)
SELECT book_id,
       substr(word, 1, 1) || CAST(length(word) - 2 AS VARCHAR) || substr(word, length(word), 1) AS numeronym,
       count(*) AS count
FROM w WHERE length(word) >= 3
GROUP BY 1, 2
"""

BOOK_TOKENS_SQL = r"""
WITH l AS (
  SELECT line_id,
         list_filter(list_transform(regexp_extract_all(text, '[^ \t\n\r\f]+'),
                                    lambda p: lower(regexp_replace(p, '[^A-Za-z]', '', 'g'))),
                     lambda x: x <> '') AS ws
  FROM book_lines
)
SELECT line_id, CAST(unnest(range(1, len(ws) + 1)) AS INTEGER) AS position, unnest(ws) AS word
FROM l WHERE len(ws) > 0
"""

WORD_LENGTH_SQL = r"""
WITH pieces AS (
  SELECT unnest(regexp_extract_all(regexp_replace(lower(text), '[[:punct:]0-9]', '', 'g'), '[^ \r\n]+')) AS word
  FROM book_lines
)
SELECT substr(word, 1, 1) AS initial,
       floor(sum(length(word)) / count(*) * 100 + 0.5) / 100 AS avg_length
FROM pieces
GROUP BY 1
ORDER BY sum(length(word)) / count(*) DESC, 1
"""
DISTINCTIVE_BOOK_WORDS_SQL = r"""
WITH w AS (SELECT book_id, unnest(list_transform(regexp_extract_all(text, '[^ \t\n\r\f]+'),
                                                 lambda p: lower(regexp_replace(p, '[^A-Za-z]', '', 'g')))) AS word FROM book_lines),
c AS (SELECT book_id, word, count(*) AS count FROM w WHERE word <> '' GROUP BY 1, 2),
s AS (SELECT *, count * ln((SELECT count(DISTINCT book_id) FROM c) / count(*) OVER (PARTITION BY word)) AS score FROM c)
SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank,
  word, count, score FROM s WHERE score > 0 QUALIFY rank <= 10
"""
