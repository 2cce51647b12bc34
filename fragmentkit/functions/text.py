"""Text normalisation and report line formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def normalize_text_key(name: str) -> Column:
    """Trim and lowercase a column for matching, returning null if the result is empty."""
    return F.when(F.trim(name) != "", F.lower(F.trim(name)))


def concat_delimited(
    *col_names: str, separator: str = ",", trailing: bool = False
) -> Column:
    """Concatenate columns into a delimited line without quoting. Nulls become empty fields."""
    fields = [
        F.expr(f"coalesce(cast({quoted(name)} AS string), '')") for name in col_names
    ]
    if trailing:
        fields.append(F.lit(""))
    return F.concat_ws(separator, *fields)


def natural_sort_key(text: Column) -> Column:
    """Build a natural sort key by zero-padding numbers to 20 digits, so `part-9` sorts before `part-10`."""
    padded = F.regexp_replace(text, r"\d+", "0" * 20 + "$0")
    return F.regexp_replace(padded, r"0*(\d{20,})", "$1")
