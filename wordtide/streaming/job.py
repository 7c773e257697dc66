"""Base class for streaming jobs, covering input, output directory, checkpointing and batch replay."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordtide.sources.tables import stream_records
from wordtide.storage import Location, generate_unique_name

Source = str | DataFrame


class StreamJob(ABC):
    """A job that incrementally updates the tables under `output` from micro-batches.

    After a failure, Spark replays the unfinished batch with the same id. Every sink is idempotent and skips
    batches it has already committed, so for exactly-once results `process` only has to write its state
    after any output derived from that state.
    """

    input_table: str

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = Location(spark, output)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the outputs with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its outputs."""

    def start(
        self,
        source: Source,
        checkpoint: str,
        every_s: int | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job with a trigger interval of `every_s` seconds, or `availableNow` if it is None.

        `source` is a directory of Parquet files, or any streaming DataFrame with the input's columns.
        """
        self._pair_with(Location(self.spark, checkpoint))
        if not isinstance(source, DataFrame):
            source = self.open(source, max_files)
        trigger = (
            {"availableNow": True}
            if every_s is None
            else {"processingTime": f"{every_s} seconds"}
        )
        return (
            self.prepare(source)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", str(checkpoint))
            .trigger(**trigger)
            .start()
        )

    def drain(
        self,
        source: Source,
        checkpoint: str,
        max_files: int | None = None,
        every_s: int | None = None,
    ) -> DataFrame:
        """Process all available input, optionally with a trigger interval of `every_s`, and return the result."""
        query = self.start(source, checkpoint, every_s, max_files)
        try:
            if every_s is None:
                query.awaitTermination()
            else:
                query.processAllAvailable()
        finally:
            query.stop()
        self.finish()
        return self.result()

    def open(self, path: str, max_files: int | None = None) -> DataFrame:
        """Read the files at `path` as a stream with the input's declared schema."""
        return stream_records(self.spark, path, self.input_table, max_files)

    def finish(self) -> None:
        """Hook that runs after `drain` has processed all available input."""

    @cached_property
    def job_id(self) -> str:
        """A unique id for this output directory that is stable across restarts."""
        marker = self.output / "_job_id"
        if not marker.exists():
            marker.publish_text(generate_unique_name())
        return marker.read_text()

    def _pair_with(self, checkpoint: Location) -> None:
        """Bind the output to one checkpoint. Batch ids from another would cause silently skipped or missed batches."""
        id_marker = checkpoint / "_output_id"
        started_marker = self.output / "_started"
        if not id_marker.exists() and not started_marker.exists():
            id_marker.publish_text(self.job_id)
        if not id_marker.exists() or id_marker.read_text() != self.job_id:
            raise ValueError(
                f"the checkpoint {checkpoint.path} does not belong to the output {self.output.path}"
            )
        started_marker.make_folder()
