"""Batch and streaming readers for Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.session import get_input_bytes, parallelism
from wordtide.sources.schemas import SCHEMAS
from wordtide.storage import Location

_BYTES_PER_SPLIT = 64 << 20


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`. It may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at `path` with the declared schema of table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return read_records(spark, get_table_path(data_dir, name), name)


def repartition_small_scan(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a scan across all cores before expensive text processing, if it has less than one split per core.

    Larger inputs are returned unchanged, without a shuffle.
    """
    n_cores = parallelism(df.sparkSession)
    return (
        df.repartition(n_cores, id_col)
        if get_input_bytes(df) < n_cores * _BYTES_PER_SPLIT
        else df
    )


def stream_records(
    spark: SparkSession, path: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files at `path`, oldest first and at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    location = Location(spark, path)
    if location.is_file():
        # The file source only accepts folders and glob patterns, so match a single file with a glob.
        folder, _, file_name = location.uri().rpartition("/")
        return reader.parquet(f"{folder}/{{{file_name}}}")
    return reader.parquet(location.path)
