"""Paths on the cluster's file system, and scratch space in its shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str, file_system=None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = file_system or self._path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", self._system)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def new_child(self, prefix: str) -> "Owned":
        """Return a child path named `prefix` plus a unique random suffix."""
        return Owned(
            self.spark, f"{self.path}/{prefix}{generate_unique_name()}", self._system
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def sql_literal(self) -> str:
        """Return the fully qualified URI, quoted for a LOCATION clause."""
        escaped = self.uri().replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"

    def names(self, include_hidden: bool = False) -> list[str]:
        """List the sorted entry names. Those Spark ignores for a leading underscore require `include_hidden`."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(
            name
            for name in names
            if not name.startswith("." if include_hidden else ("_", "."))
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Atomically rename to `target`, whose parent must exist. Raises rather than overwrite an existing target."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> "Owned":
        """Atomically create a small text file, so that readers never see a partial write."""
        tmp = Location(
            self.spark,
            f"{self.path.rpartition('/')[0]}/_draft-{generate_unique_name()}",
            self._system,
        )
        with closing(self._system.create(tmp._path, False)) as stream:
            stream.write(text.encode())
        tmp.move_to(self)
        return Owned(self.spark, self.path, self._system)


class Owned(Location):
    """A file or folder created by this run. Only these locations can be deleted."""

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def hand_over(self, name: str, target_dir: Location) -> "Owned":
        """Move the entry `name` into `target_dir` and return its new location, still owned by this run."""
        (self / name).move_to(target_dir / name)
        return Owned(self.spark, f"{target_dir.path}/{name}", self._system)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def generate_unique_name() -> str:
    return uuid.uuid4().hex


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local mode may fall back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wordtide-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a scratch folder under the checkpoint folder. It is deleted when the application exits."""
    folder = get_shared_folder(spark).new_child("output-")
    folder.make_folder()
    folder.remove_on_exit()
    return folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the checkpoint folder and return a scan that is valid until the application exits.

    This truncates lineage in a way that survives executor loss. Downstream steps also get column
    pruning, filter pushdown and accurate size statistics from the Parquet files.
    """
    return _materialize_to_parquet(
        rows, get_shared_folder(rows.sparkSession).new_child("step-")
    )


@contextmanager
def checkpointed_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `checkpointed`, but delete the files after the `with` block, so streaming jobs do not accumulate them."""
    folder = get_shared_folder(rows.sparkSession).new_child("step-")
    try:
        yield _materialize_to_parquet(rows, folder)
    finally:
        folder.remove()


def _materialize_to_parquet(rows: DataFrame, folder: Owned) -> DataFrame:
    rows.write.parquet(folder.path)
    folder.remove_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
