"""Load movie files with lines in the format `movieid1_title_genre`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.sources.text import LoadCounts, TextFiles, line_status, load_lines
from fragmentkit.sources.warehouse import Warehouse

MOVIE_COLUMNS = ("movieid1", "title", "genre")

# The null marker and the valid line format: an ID, then a title and genre of at most 100 characters each.
NULL_FIELD = r"\N"
MOVIE_LINE_PATTERN = r"\A(?:\d{1,18}|\\N)_[^_]{0,100}_[^_]{0,100}\z"


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Add `status` and the `MOVIE_COLUMNS`. Quotes, spaces and backslashes are treated as literal characters."""
    line = F.col("line")
    movieid, title, genre = (
        F.nullif(F.get(F.split(line, "_"), i), F.lit(NULL_FIELD)) for i in range(3)
    )
    return lines.withColumns(
        {
            "status": line_status(line.rlike(MOVIE_LINE_PATTERN), line == ""),
            "movieid1": movieid.try_cast("bigint"),
            "title": title,
            "genre": genre,
        }
    )


def load_movies(
    warehouse: Warehouse, table: str, source: str | TextFiles
) -> LoadCounts:
    """Overwrite a table with the valid lines from movie files, and quarantine the rejected lines."""
    parsed_df = parse_movie_lines(TextFiles.of(source).lines(warehouse.spark))
    return load_lines(warehouse, table, parsed_df, MOVIE_COLUMNS)
