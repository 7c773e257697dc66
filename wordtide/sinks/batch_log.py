"""An append-only table with exactly-once batch writes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.sinks.formats import PARQUET, FileFormat
from wordtide.storage import Location


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


class BatchLog:
    """A log with one `batch=<id>` folder per batch, which any Spark reader can load as a partitioned table.

    Each batch is written to a hidden staging folder and committed with an atomic rename. Batches that
    are already committed are skipped.
    """

    def __init__(
        self, folder: Location, schema: str, file_format: FileFormat = PARQUET
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.file_format = file_format

    def has(self, batch_id: int) -> bool:
        return self._batch(batch_id).exists()

    def n_batches(self) -> int:
        return len(self.folder.names())

    def append(self, df: DataFrame, batch_id: int) -> None:
        if self.has(batch_id):
            return
        staging_dir = self.folder.new_child("_draft-")
        self.file_format.writer(df.to(self.schema)).save(staging_dir.path)
        staging_dir.move_to(self._batch(batch_id))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the given batch, or all batches if `batch_id` is None."""
        if batch_id is not None:
            return self.read_batches([batch_id])
        return self._load([self.folder] if self.n_batches() else [])

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._load([self._batch(batch_id) for batch_id in batch_ids])

    def _load(self, sources: list[Location]) -> DataFrame:
        spark = self.folder.spark
        if not sources:
            return create_empty_df(spark, self.schema)
        reader = self.file_format.reader(spark.read).schema(self.schema)
        return reader.load([source.path for source in sources]).select(
            self.schema.names
        )

    def _batch(self, batch_id: int) -> Location:
        return self.folder / f"batch={batch_id}"
