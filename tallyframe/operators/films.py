"""Typing of raw film CSV lines with nine positional fields:
id, title, year, duration, genres, premiere, score, votes, countries.

Lines are cut at every comma followed by an even number of double quotes
(so commas inside a quoted field do not cut), in one pass over the line; lines giving other than nine
fields are quarantined. List fields are quoted and comma-separated when
they hold several items. Parsing is pure column expressions: no UDF and
no exception path, so bad values become nulls inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import decimal_number, whole_number
from tallyframe.functions.text import strip_control

FIELD_COUNT = 9
HEADER_FIRST_FIELD = "id"
FILM_COLUMNS = ("line_no", "film_id", "title", "year", "duration", "genres", "score", "countries")


def cut_fields(line: Column) -> Column:
    """The quote-aware fields of a CSV line (an empty line has one field).

    The line is taken apart at its quotes. Commas in a part with an odd number
    of quotes after it are masked while the rest of the commas cut.
    """
    parts = F.split(F.replace(line, F.lit("\x01"), F.lit("\x01a")), '"', -1)

    def mask(parts: Column) -> Column:
        return F.array_join(F.transform(parts, lambda part, i: F.when(
            (F.size(parts) - i) % 2 == 0, F.replace(part, F.lit(","), F.lit("\x01b"))).otherwise(part)), '"')

    # The outer array hands the parts over as a value; as an expression they
    # would be made again for every part.
    masked = F.element_at(F.transform(F.array(parts), mask), 1)
    return F.transform(F.split(masked, ",", -1), lambda field: F.replace(
        F.replace(field, F.lit("\x01b"), F.lit(",")), F.lit("\x01a"), F.lit("\x01")))


def film_list(field: Column) -> Column:
    """A list field: null when empty; a quoted field loses its first and last
    characters and is split at commas; otherwise it is one item. Items are
    trimmed of characters up to U+0020 and empty items dropped."""
    return F.when(field == "", F.lit(None).cast("array<string>")).when(
        field.startswith('"'),
        F.array_remove(F.split(_trim_items(F.substring(field, F.lit(2), F.length(field) - 2)), ",", -1), ""),
    ).otherwise(F.array_remove(F.array(strip_control(field)), ""))


def _trim_items(text: Column) -> Column:
    # Trim around every comma and at both ends, so each item comes out trimmed.
    return strip_control(F.regexp_replace(text, r"[\x00-\x20]*,[\x00-\x20]*", ","))


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def film_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every line with its ``_fields`` array and ``field_count``.

    The fields come out of a generator, so that later filters and columns read
    them instead of cutting the line again.
    """
    cut = F.inline(F.array(F.struct(cut_fields(F.col(line)).alias("_fields"))))
    return lines.select("*", cut).withColumn("field_count", F.size("_fields").cast("int"))


def clean_film_records(lines: DataFrame, line: str = "line", integer_scores: bool = False) -> DataFrame:
    """Typed films from lines with exactly nine fields, header dropped.

    Whole numbers are an optional sign and ASCII digits; the ``-1`` sentinel
    and other text are null. With ``integer_scores`` the score must be a
    whole number too (``8.5`` becomes null), the stricter rule some
    published counts were made with.
    """
    f = F.col("_fields")
    good = film_fields(lines, line).filter(
        (F.col("field_count") == FIELD_COUNT) & (f[0] != HEADER_FIRST_FIELD))
    score = whole_number(f[6], "int").cast("double") if integer_scores else decimal_number(f[6])
    return good.select(
        "line_no",
        f[0].alias("film_id"),
        _unquote(f[1]).alias("title"),
        whole_number(f[2], "int").alias("year"),
        whole_number(F.substring_index(f[3], " ", 1), "int").alias("duration"),
        film_list(f[4]).alias("genres"),
        score.alias("score"),
        film_list(f[8]).alias("countries"),
    )


def film_record_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines giving other than nine fields: ``line_no, field_count, line``."""
    return film_fields(lines, line).filter(F.col("field_count") != FIELD_COUNT).select(
        "line_no", "field_count", line)


def duration_by_country(films: DataFrame) -> DataFrame:
    """Each listed country is credited the film's full duration; films
    missing duration or countries are skipped."""
    kept = films.filter(F.col("duration").isNotNull() & F.col("countries").isNotNull())
    return (kept.select(F.explode("countries").alias("country"), "duration")
            .groupBy("country").agg(F.sum("duration").cast("bigint").alias("total_duration")))


def top_rated_by_year_genre(films: DataFrame, min_score: float = 8) -> DataFrame:
    """Films scoring strictly above ``min_score``, counted once per listed
    genre and year: ``year, genre, year_genre, count``."""
    kept = films.filter(F.col("year").isNotNull() & (F.col("score") > F.lit(float(min_score)))
                        & F.col("genres").isNotNull())
    counts = (kept.select("year", F.explode("genres").alias("genre"))
              .groupBy("year", "genre").agg(F.count(F.lit(1)).alias("count")))
    return counts.select("year", "genre", F.concat_ws("_", F.col("year").cast("string"), "genre")
                         .alias("year_genre"), "count")
