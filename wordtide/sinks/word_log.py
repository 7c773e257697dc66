"""The word log: a database table with one (word, 1) row per occurrence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.conform import fitting_rows, misfits
from wordtide.sinks.database import Database, DatabaseTable
from wordtide.sinks.layered import LayeredTable, summed
from wordtide.storage import Location, is_single_process, create_scratch_folder

DEFAULT_TABLE = "seg"
SCHEMA = "word VARCHAR(255) NOT NULL, count INT"
SETTINGS_PREFIX = "spark.wordtide.jdbc."
TABLE_SETTING = "spark.wordtide.log.table"


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database at `spark.wordtide.jdbc.url`, if set. Other keys with that prefix are JDBC options."""
    options = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    return Database(options.pop("url"), options) if "url" in options else None


def open_embedded_database(
    spark: SparkSession, folder: Location | None = None
) -> Database:
    """Open the Derby database in `folder`, or create one. It runs in-process, so it requires local mode."""
    if not is_single_process(spark):
        raise ValueError(
            f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    scheme, _, path = (
        ((folder or create_scratch_folder(spark)) / "_database").uri().partition(":")
    )
    # Writes finish before any read starts, so readers do not need row locks.
    options = {"sessionInitStatement": "SET ISOLATION READ UNCOMMITTED"}
    return Database(
        f"jdbc:derby:{'directory' if scheme == 'file' else 'memory'}:{path};create=true",
        options,
    )


class WordLog:
    """JDBC sink for word occurrences. Creates the table if missing and validates rows against its actual schema."""

    def __init__(
        self, spark: SparkSession, database: Database, table_name: str = DEFAULT_TABLE
    ):
        self.table = DatabaseTable(spark, database, table_name)
        self.table.create_if_missing(SCHEMA)
        self._target = self.table.schema()
        self._word = next(
            field for field in self._target if field.name.lower() == "word"
        )

    @classmethod
    def open(cls, output: Location) -> "WordLog":
        """Open the table named by `TABLE_SETTING` in the configured database, or an embedded one under `output`."""
        spark = output.spark
        database = get_configured_database(spark) or open_embedded_database(
            spark, output
        )
        return cls(spark, database, spark.conf.get(TABLE_SETTING, DEFAULT_TABLE))

    def stand_in(self, word: Column) -> Column:
        """Return a surrogate (`#` plus SHA-256 digest) to log for a word too long for the table, otherwise null."""
        max_length = getattr(self._word.dataType, "length", None)
        digest = F.concat(F.lit("#"), F.sha2(word, 256))
        if max_length and max_length < 65:
            raise ValueError(
                f"{self.table.name} is too narrow to hold stand-ins for long words"
            )
        return F.when(F.length(word) > F.lit(max_length), digest)

    def append(self, counts_df: DataFrame, load_id: str) -> None:
        """Insert each `word` `cnt` times, idempotently per `load_id`. Words reported by `rejects` are skipped."""
        self.table.append(self.entries(counts_df), load_id, copies="cnt")

    def entries(self, counts_df: DataFrame) -> DataFrame:
        """Return the counts whose word is valid for the table, with the table's columns plus `cnt`."""
        return fitting_rows(
            counts_df.dropna(subset="word").withColumn("count", F.lit(1)),
            self._target,
            keep=["cnt"],
        )

    def rejects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose word is null or too long for the table. Words are never truncated."""
        entries_df = df.withColumn("count", F.lit(1))
        too_long_df = misfits(
            entries_df.filter(F.col("word").isNotNull()), self._target
        ).select(df.columns)
        return too_long_df.withColumn("reason", F.lit("too_long")).unionByName(
            df.filter(F.col("word").isNull()).withColumn("reason", F.lit("null_word"))
        )

    def counts(self) -> DataFrame:
        """Return the word counts (word, cnt) over the whole log."""
        return self.table.value_counts(self._word.name).withColumnRenamed(
            "value", "word"
        )


class RunningCounts:
    """Appends micro-batches to a word log and maintains its counts incrementally, so reads avoid a full scan.

    The counts are stored with the number of commit records (receipts) they cover. The log is scanned once
    initially, and again only if its commit record count differs, as it does after a load by another job.
    Rows that other programs insert without a commit record are only reflected after the next recount.
    """

    def __init__(self, log: WordLog, folder: Location, job_id: str):
        self.log = log
        self.job_id = job_id
        self._totals = LayeredTable(folder, "word STRING, cnt BIGINT", ["word"], summed)
        if not self._totals.versions.exists():
            self._recount()

    def append(self, counts_df: DataFrame, batch_id: int) -> None:
        """Idempotently append a batch that has one row per `word` with its `cnt`."""
        load_id = f"{self.job_id}-{batch_id}"
        self.log.append(counts_df, load_id)
        n_new_commits = self.log.table.n_receipts(load_id)
        commit_counts = [
            n_commits + n_new_commits
            for n_commits in self._totals.versions.notes["receipts"]
        ]
        self._totals.append(
            self.log.entries(counts_df), batch_id, {"receipts": commit_counts}
        )

    def read(self) -> DataFrame:
        """Return the word counts (word, cnt) over the whole log, recounting first if they are stale."""
        if self._totals.versions.notes["receipts"] != self._receipts():
            self._recount()
        return self._totals.read().filter(F.col("cnt") > 0)

    def _receipts(self) -> list[int]:
        """Return the number of commit records in the log: in total, and for this job."""
        return [
            self.log.table.n_receipts(pattern, as_pattern=True)
            for pattern in ("%", f"{self.job_id}-%")
        ]

    def _recount(self) -> None:
        # Read these first, so that a load that commits during the scan triggers another recount.
        commit_counts = self._receipts()
        delta_df = self.log.counts().union(
            self._totals.read().withColumn("cnt", -F.col("cnt"))
        )
        self._totals.append(
            summed(delta_df, ["word"]).filter(F.col("cnt") != 0),
            notes={"receipts": commit_counts},
        )
