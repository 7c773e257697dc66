"""A partitioned, bucketed catalog table of uncompressed ORC files with exactly-once batch writes."""

import hashlib
import json
import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.session import is_broadcastable, repartition_for_work
from wordtide.sinks.versioned import parse_partition_value
from wordtide.storage import Location, generate_unique_name

ROWS_PER_FILE = 5_000_000
COMPACTED_FILE_BYTES = 256 << 20
_GENERATION_PREFIX = "generation-"


class BucketedTable:
    """An external table under `folder`, partitioned by an integer column and bucketed by another column.

    The table is registered as `name` if it is not in the catalog, and partitions are created dynamically.
    Data files are stored in the latest `generation-<n>` folder; compaction creates the next generation.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        partition: str,
        bucket_by: str,
        n_buckets: int,
        name: str | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.partition = partition
        self.bucket_by = bucket_by
        self.n_buckets = n_buckets
        self.name = (
            name or f"table_{hashlib.sha256(folder.uri().encode()).hexdigest()[:16]}"
        )
        self._register()

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(self.schema.names)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently.

        The batch is fully staged in its own folder before its files are moved into the table. That
        folder remains as a commit marker, and a retry completes any pending moves.
        """
        batches_dir = self.folder / "_batches"
        commit_dir = batches_dir / str(batch_id)
        is_replay = commit_dir.exists()
        if not is_replay:
            staging_dir = batches_dir.new_child("draft-")
            self._write(rows, staging_dir, self._pieces_by_rows(rows))
            staging_dir.move_to(commit_dir)
        # Partition recovery lists the whole table, so run it only for new partitions or on a replay,
        # which cannot tell whether the previous attempt registered them.
        if self._move_in(commit_dir) or is_replay:
            self.spark.catalog.recoverPartitions(self.name)
        else:
            self.spark.catalog.refreshTable(self.name)

    def compact(self, file_bytes: int = COMPACTED_FILE_BYTES) -> DataFrame:
        """Rewrite the table with one file per bucket, or several of about `file_bytes` in a large partition.

        The new generation is committed with a single rename and the old one is left untouched, so an
        interruption cannot lose or duplicate data. Returns each partition's files_before and files_after.
        """
        generation_dir = self._generation()
        files_before = self.file_counts()
        partition_sizes = {
            parse_partition_value(name): (generation_dir / name).size()
            for name in generation_dir.names()
        }
        files_per_bucket = {
            value: min(
                math.ceil(size / self.n_buckets / file_bytes),
                files_before[value] // self.n_buckets,
            )
            for value, size in partition_sizes.items()
        }
        staging_dir = (self.folder / "_compactions").new_child("draft-")
        self._write(
            self.read(),
            staging_dir,
            {value: n for value, n in files_per_bucket.items() if n > 1},
        )
        staging_dir.move_to(self._generation(ahead=1))
        self._register()
        files_after = self.file_counts()
        columns = [
            list(files_after),
            [files_before[value] for value in files_after],
            list(files_after.values()),
        ]
        names = [self.partition, "files_before", "files_after"]
        return self.spark.createDataFrame(
            pa.table([pa.array(column, pa.int64()) for column in columns], names)
        )

    def file_counts(self) -> dict[int | None, int]:
        """Return the number of data files in each partition."""
        generation_dir = self._generation()
        return {
            parse_partition_value(name): len((generation_dir / name).names())
            for name in generation_dir.names()
        }

    def _generation(self, ahead: int = 0) -> Location:
        generation_ids = [
            int(name.removeprefix(_GENERATION_PREFIX))
            for name in self.folder.names()
            if name.startswith(_GENERATION_PREFIX)
        ]
        return (
            self.folder
            / f"{_GENERATION_PREFIX}{max(generation_ids, default=0) + ahead}"
        )

    def _register(self) -> None:
        """Create or update the catalog entry so that it points to the latest generation."""
        generation_dir = self._generation()
        if not self.spark.catalog.tableExists(self.name):
            generation_dir.make_folder()
            self.spark.sql(
                f"CREATE TABLE {self.name} ({self.schema.toDDL()}) USING orc OPTIONS (compression 'none') "
                f"PARTITIONED BY ({self.partition}) CLUSTERED BY ({self.bucket_by}) INTO {self.n_buckets} BUCKETS "
                f"LOCATION {generation_dir.sql_literal()}"
            )
            if generation_dir.names():
                self.spark.catalog.recoverPartitions(self.name)
            return
        registered_uri = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )["location"]
        if not registered_uri.startswith(f"{self.folder.uri()}/{_GENERATION_PREFIX}"):
            raise ValueError(
                f"the table {self.name} already exists at {registered_uri}"
            )
        if registered_uri != generation_dir.uri():
            for name in generation_dir.names():
                value = parse_partition_value(name)
                self.spark.sql(
                    f"ALTER TABLE {self.name} PARTITION ({self.partition} = {'NULL' if value is None else value}) "
                    f"SET LOCATION {(generation_dir / name).sql_literal()}"
                )
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {generation_dir.sql_literal()}"
            )

    def _pieces_by_rows(self, rows: DataFrame) -> dict[int | None, int]:
        """Return the number of files per bucket for partitions whose largest bucket exceeds `ROWS_PER_FILE`."""
        if is_broadcastable(rows):
            return {}
        oversized_buckets = (
            rows.groupBy(self.partition, self._bucket())
            .count()
            .filter(F.col("count") > ROWS_PER_FILE)
        )
        return dict(
            oversized_buckets.groupBy(self.partition)
            .agg(F.ceil(F.max("count") / ROWS_PER_FILE))
            .collect()
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.bucket_by), F.lit(self.n_buckets))

    def _write(
        self,
        rows: DataFrame,
        target: Location,
        files_per_bucket: Mapping[int | None, int],
    ) -> None:
        """Write partitioned, bucketed files, salting each bucket by its partition's count in `files_per_bucket`."""
        n_salts = F.try_element_at(
            F.from_json(F.lit(json.dumps(files_per_bucket)), "map<string, int>"),
            F.coalesce(F.col(self.partition).cast("string"), F.lit("null")),
        )
        # Duplicate rows hash to the same value, so include the Spark partition ID to spread them out.
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *self.schema.names),
            F.coalesce(n_salts, F.lit(1)),
        )
        staging_table = f"draft_{generate_unique_name()}"
        (
            repartition_for_work(
                rows.to(self.schema),
                self.partition,
                self._bucket(),
                *([salt] if files_per_bucket else []),
            )
            .write.format("orc")
            .options(compression="none", path=target.uri())
            .partitionBy(self.partition)
            .bucketBy(self.n_buckets, self.bucket_by)
            .saveAsTable(staging_table)
        )
        # Spark only supports bucketing for table writes. The staging table is external, so dropping it keeps the files.
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _move_in(self, batch_dir: Location) -> bool:
        """Move a batch's files into the table and return whether any new partition was created."""
        generation_dir = self._generation()
        existing_partitions = set(generation_dir.names())
        batch_partitions = batch_dir.names()
        for partition in batch_partitions:
            if partition in existing_partitions:
                for name in (batch_dir / partition).names():
                    (batch_dir / partition / name).move_to(
                        generation_dir / partition / name
                    )
            else:
                (batch_dir / partition).move_to(generation_dir / partition)
        return not existing_partitions.issuperset(batch_partitions)
