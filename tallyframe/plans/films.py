"""Jobs over ``film_records`` (line_no, line): raw lines of a film CSV export
with nine positional fields, a header line and malformed lines.

The typed table is derived in the scan stage (one pass of column
expressions); the reports explode a list field and aggregate once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import films
from tallyframe.sources.readers import read_table
from tallyframe.sources.sinks import write_key_values

TABLE = "film_records"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE).select("line_no", "line")


def clean_film_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed film table: line_no, film_id, title, year, duration, genres,
    score, countries."""
    return films.clean_film_records(_lines(spark, base_dir))


def film_record_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of lines that do not have exactly nine fields."""
    return films.film_record_rejects(_lines(spark, base_dir))


def write_clean_film_records(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the typed table and the quarantine as Parquet."""
    clean_film_records(spark, input_dir).write.mode("overwrite").parquet(f"{output_dir}/films")
    film_record_rejects(spark, input_dir).write.mode("overwrite").parquet(f"{output_dir}/rejects")


def film_duration_by_country_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total running time per country."""
    return films.duration_by_country(clean_film_records(spark, base_dir))


def write_film_duration_by_country_report(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write ``country<TAB>total`` lines in country order."""
    write_key_values(film_duration_by_country_report(spark, input_dir), output_dir)


def film_top_rated_year_genre_report(spark: SparkSession, base_dir: str, min_score: float = 8) -> DataFrame:
    """Films scoring above ``min_score`` (decimal scores) per year and genre."""
    return films.top_rated_by_year_genre(clean_film_records(spark, base_dir), min_score)


def write_film_top_rated_year_genre_report(spark: SparkSession, input_dir: str, output_dir: str,
                                           min_score: float = 8) -> None:
    """Write ``year_genre<TAB>count`` lines in key order."""
    report = film_top_rated_year_genre_report(spark, input_dir, min_score)
    write_key_values(report.select("year_genre", "count"), output_dir)


def film_top_rated_integer_scores(spark: SparkSession, base_dir: str, min_score: float = 8) -> DataFrame:
    """The same counts accepting only whole-number scores (``8.5`` is not a
    score), to compare with published counts made under that rule."""
    typed = films.clean_film_records(_lines(spark, base_dir), integer_scores=True)
    return films.top_rated_by_year_genre(typed, min_score)


# DuckDB oracle: cut positions are found by counting the quotes after every
# comma, instead of a look-ahead pattern.
_FIELDS = r"""
WITH pos AS (
  SELECT line_no, line,
         list_filter(range(1, length(line) + 1),
           lambda i: substr(line, i, 1) = ',' AND
                     (length(substr(line, i + 1)) - length(replace(substr(line, i + 1), '"', ''))) % 2 = 0) AS cuts
  FROM film_records
), f AS (
  SELECT line_no, line,
         list_transform(range(0, len(cuts) + 1),
           lambda j: substr(line,
                            CASE WHEN j = 0 THEN 1 ELSE cuts[j] + 1 END,
                            (CASE WHEN j = len(cuts) THEN length(line) + 1 ELSE cuts[j + 1] END)
                            - (CASE WHEN j = 0 THEN 1 ELSE cuts[j] + 1 END))) AS f
  FROM pos
), typed AS (
  SELECT line_no, f,
    f[1] AS film_id,
    CASE WHEN length(f[2]) >= 2 AND starts_with(f[2], '"') AND ends_with(f[2], '"')
         THEN substr(f[2], 2, length(f[2]) - 2) ELSE f[2] END AS title,
    nullif(CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS INTEGER) END, -1) AS year,
    nullif(CASE WHEN regexp_matches(split_part(f[4], ' ', 1), '^[+-]?[0-9]+$')
                THEN TRY_CAST(split_part(f[4], ' ', 1) AS INTEGER) END, -1) AS duration,
    CASE WHEN f[5] = '' THEN NULL
         WHEN starts_with(f[5], '"') THEN list_filter(list_transform(string_split(
                CASE WHEN length(f[5]) >= 2 THEN substr(f[5], 2, length(f[5]) - 2) ELSE '' END, ','),
                lambda s: regexp_replace(s, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda s: s <> '')
         ELSE list_filter([regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')], lambda s: s <> '') END AS genres,
    nullif(CASE WHEN regexp_matches(f[7], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f[7] AS DOUBLE) END, -1) AS score,
    nullif(CASE WHEN regexp_matches(f[7], '^[+-]?[0-9]+$') THEN TRY_CAST(f[7] AS INTEGER) END, -1) AS int_score,
    CASE WHEN f[9] = '' THEN NULL
         WHEN starts_with(f[9], '"') THEN list_filter(list_transform(string_split(
                CASE WHEN length(f[9]) >= 2 THEN substr(f[9], 2, length(f[9]) - 2) ELSE '' END, ','),
                lambda s: regexp_replace(s, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda s: s <> '')
         ELSE list_filter([regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')], lambda s: s <> '') END AS countries
  FROM f WHERE len(f) = 9 AND f[1] <> 'id'
)
"""

CLEAN_FILM_RECORDS_SQL = _FIELDS + """
SELECT line_no, film_id, title, year, duration, genres, score, countries FROM typed"""
FILM_RECORD_REJECTS_SQL = _FIELDS.split("), typed AS")[0] + """)
SELECT line_no, CAST(len(f) AS INTEGER) AS field_count, line FROM f WHERE len(f) <> 9"""
FILM_DURATION_BY_COUNTRY_SQL = _FIELDS + """
SELECT country, CAST(sum(duration) AS BIGINT) AS total_duration
FROM (SELECT unnest(countries) AS country, duration FROM typed WHERE duration IS NOT NULL AND countries IS NOT NULL)
GROUP BY 1"""
FILM_TOP_RATED_SQL = _FIELDS + """
SELECT year, genre, CAST(year AS VARCHAR) || '_' || genre AS year_genre, count(*) AS count
FROM (SELECT year, unnest(genres) AS genre FROM typed WHERE year IS NOT NULL AND score > 8 AND genres IS NOT NULL)
GROUP BY 1, 2"""
FILM_TOP_RATED_INTEGER_SQL = _FIELDS + """
SELECT year, genre, CAST(year AS VARCHAR) || '_' || genre AS year_genre, count(*) AS count
FROM (SELECT year, unnest(genres) AS genre FROM typed WHERE year IS NOT NULL AND int_score > 8 AND genres IS NOT NULL)
GROUP BY 1, 2"""
