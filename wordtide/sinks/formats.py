"""File formats shared by the sinks, each with matching reader and writer options."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from wordtide.storage import generate_unique_name


class FileFormat:
    """Base class for file formats. Reads and writes Parquet by default."""

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def reader(
        self, base_reader: DataFrameReader | DataStreamReader
    ) -> DataFrameReader | DataStreamReader:
        return base_reader.format("parquet")


class DelimitedFormat(FileFormat):
    """Headerless UTF-8 delimited text with RFC 4180 quoting that round-trips losslessly.

    Nulls are written as empty fields and empty strings as a pair of quotes. Leading and trailing
    whitespace, delimiters, quotes, backslashes and line breaks are all preserved.
    """

    # Quoted line breaks make a file unsplittable, so keep each file small enough for a single task.
    MAX_RECORDS_PER_FILE = 2_000_000

    def __init__(self, delimiter: str = ","):
        self._dialect = {
            "sep": delimiter,
            "quote": '"',
            "escape": '"',
            # If unset, this defaults to U+0000, and that character would be dropped from the data.
            "charToEscapeQuoteEscaping": '"',
            "lineSep": "\n",
            "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(
            **self._dialect, maxRecordsPerFile=self.MAX_RECORDS_PER_FILE
        )

    def reader(
        self, base_reader: DataFrameReader | DataStreamReader
    ) -> DataFrameReader | DataStreamReader:
        # Spark reads a field equal to `nullValue` as null even when quoted, so use a sentinel that matches no real data.
        return base_reader.format("csv").options(
            **self._dialect,
            multiLine=True,
            mode="FAILFAST",
            nullValue=generate_unique_name(),
        )


PARQUET = FileFormat()
COMMA_DELIMITED = DelimitedFormat()
