"""Raw text and CSV files as the tables that the report jobs read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.readers import read_lines, read_weighted_edges, table_path, weighted_edge_rejects

#: The column that holds the lines of each text file.
LINES = {"book_lines": "text", "dna_fragments": "sequence", "film_records": "line", "web_links": "line"}
#: Columns of CSV files that are not text.
NUMBERS = {"airline_posts": {"tweet_id": "bigint", "airline_sentiment_confidence": "double", "negativereason_confidence": "double"},
           "movie_catalogue": {"movieId": "bigint"}}


def read_whole_csv(spark: SparkSession, path: str, numbers: Mapping[str, str]) -> DataFrame:
    """A CSV with header whose cells keep commas, doubled quotes, spaces and line breaks.

    An empty cell is an empty text, or null in a column of ``numbers`` (name and type).
    A file with line breaks in cells can't be split, so each file is one task.
    """
    cells = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
             .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return cells.select(*(F.col(f"`{c}`").try_cast(numbers[c]).alias(c) if c in numbers
                          else F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in cells.columns))


def import_files(spark: SparkSession, files: Mapping[str, str], folder: str) -> str:
    """Turn raw files into Parquet tables in ``folder``, which is returned for the jobs to read.

    ``files`` gives the file or folder of each table. Interaction lines that can't be
    read go to the table ``protein_link_lines_set_aside`` as they are.
    """
    for name, path in files.items():
        if name == "protein_links":
            table = read_weighted_edges(spark, path)
            weighted_edge_rejects(spark, path).write.mode("overwrite").parquet(table_path(folder, "protein_link_lines_set_aside"))
        elif name in LINES:
            table = read_lines(spark, path).withColumnRenamed("line", LINES[name])
        elif name in NUMBERS:
            table = read_whole_csv(spark, path, NUMBERS[name])
        else:
            raise ValueError(f"no raw format is known for {name}")
        table.write.mode("overwrite").parquet(table_path(folder, name))
    return folder
