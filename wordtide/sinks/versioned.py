"""Versioned Parquet tables with atomic overwrites of the whole table or of selected partitions."""

import json
from collections import deque
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wordtide.session import repartition_for_write
from wordtide.sinks.batch_log import create_empty_df
from wordtide.storage import Location, Owned

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Number of recent versions to retain, so that in-flight reads of them can finish.
RETAINED_VERSIONS = 20


def parse_partition_value(folder_name: str) -> int | None:
    """Parse the integer value from a partition folder name such as `age=18`."""
    value = folder_name.partition("=")[2]
    return None if value == NULL_PARTITION else int(value)


class VersionedTable:
    """A copy-on-write Parquet table, updated by writing new folders and then committing a manifest.

    Each manifest `_versions/<n>.json` records the data folder of each partition, the last committed batch ID
    and the writer's metadata (`notes`). Nothing is modified in place, so an interrupted write leaves the
    previous version readable, and replayed batches are detected. Concurrent writers are not supported.

    `partition` names an integer column of the schema. Folders written by this instance are deleted once
    they expire; folders from earlier runs are only reported, by `unused_folders`.
    """

    def __init__(self, folder: Location, schema: str, partition: str | None = None):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.partition = partition
        self._version = -1
        self._pointer: dict[str, Any] = {"batch_id": -1, "folders": {}, "notes": {}}
        self._pointers = folder / "_versions"
        self._own_folders: list[Owned] = []
        self._own_versions: deque[tuple[Owned, set[str]]] = deque()

    @property
    def notes(self) -> dict[str, Any]:
        """Small metadata values committed together with the data."""
        return self._current()["notes"]

    def exists(self) -> bool:
        self._current()
        return self._version >= 0

    def is_empty(self) -> bool:
        return not self._current()["folders"]

    def has(self, batch_id: int | None) -> bool:
        """Return whether the batch is already committed. Assumes that batch IDs increase monotonically."""
        return batch_id is not None and batch_id <= self._current()["batch_id"]

    def partitions(self) -> list[int | None]:
        return [parse_partition_value(name) for name in self._current()["folders"]]

    def paths(self, partitions: Iterable[int | None] | None = None) -> list[str]:
        """Return the data paths of the current version, optionally limited to the given partitions."""
        selected = None if partitions is None else set(partitions)
        return [
            (self.folder / data_dir / partition_dir).path
            for partition_dir, data_dir in self._current()["folders"].items()
            if selected is None or parse_partition_value(partition_dir) in selected
        ]

    def read(self, partitions: Iterable[int | None] | None = None) -> DataFrame:
        spark = self.folder.spark
        paths = self.paths(partitions)
        if not paths:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(self.schema.names)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[int | None] | None = None,
        batch_id: int | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Overwrite the whole table with `rows`, or only the given partitions and those present in `rows`."""
        rows = rows.to(self.schema)
        if self.partition:
            writer = repartition_for_write(rows, self.partition).write.partitionBy(
                self.partition
            )
        else:
            writer = rows.write
        self.publish(writer.parquet, partitions, batch_id, notes)

    def publish(
        self,
        write_fn: Callable[[str], None],
        partitions: Iterable[int | None] | None = None,
        batch_id: int | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Commit a version like `replace`, but call `write_fn` to write the files under a new path."""
        if self.has(batch_id):
            return
        previous = self._current()
        manifest_file = self._pointers / f"{self._version + 1}.json"
        target = self.folder.new_child("write=")
        write_fn(target.path)

        overwritten = None if partitions is None else set(partitions)
        folders = {
            partition_dir: data_dir
            for partition_dir, data_dir in previous["folders"].items()
            if overwritten is not None
            and parse_partition_value(partition_dir) not in overwritten
        }
        folders.update(
            dict.fromkeys(target.names() if self.partition else [""], target.name)
        )
        manifest = {
            "batch_id": previous["batch_id"] if batch_id is None else batch_id,
            "folders": folders,
            "notes": {**previous["notes"], **(notes or {})},
        }
        self._own_versions.append(
            (manifest_file.publish_text(json.dumps(manifest)), set(folders.values()))
        )
        self._own_folders.append(target)
        self._remove_aged_out()

    def unused_folders(self) -> list[str]:
        """Return the folders not referenced by the current version, for a retention job to delete."""
        referenced = set(self._current()["folders"].values())
        data_dirs = (name for name in self.folder.names() if name.startswith("write="))
        return [
            (self.folder / name).path for name in data_dirs if name not in referenced
        ]

    def _current(self) -> dict[str, Any]:
        latest = max(
            (int(name.removesuffix(".json")) for name in self._pointers.names()),
            default=-1,
        )
        if latest > self._version:
            self._pointer = json.loads((self._pointers / f"{latest}.json").read_text())
            self._version = latest
        return self._pointer

    def _remove_aged_out(self) -> None:
        while len(self._own_versions) > RETAINED_VERSIONS:
            manifest_file, _ = self._own_versions.popleft()
            manifest_file.remove()
        referenced = {name for _, names in self._own_versions for name in names}
        for folder in [
            folder for folder in self._own_folders if folder.name not in referenced
        ]:
            folder.remove()
            self._own_folders.remove(folder)
