"""Console output for debugging and monitoring jobs."""

from collections.abc import Sequence
from typing import TextIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_LINES = 20


def format_record(columns: Sequence[str], separator: str = ":") -> Column:
    """Concatenate columns into a delimited string such as `id:name:sex`, rendering null values as `null`."""
    return F.concat_ws(
        separator,
        *[F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in columns]
    )


def print_records(
    df: DataFrame,
    separator: str = ":",
    max_lines: int = DEFAULT_MAX_LINES,
    out: TextIO | None = None,
) -> None:
    """Print the column names and the first `max_lines` records."""
    print(separator.join(df.columns), file=out)
    for (line,) in df.select(format_record(df.columns, separator)).take(max_lines):
        print(line, file=out)


def print_lines(df: DataFrame, out: TextIO | None = None) -> None:
    """Print and flush each value of a single string column in order, fetching one partition at a time."""
    for (text,) in df.toLocalIterator():
        print(text, file=out, flush=True)
