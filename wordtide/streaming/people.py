"""Jobs that ingest person records into warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.people import (
    get_latest_records,
    classify_record,
    with_numeric_age,
)
from wordtide.session import cached
from wordtide.sinks.batch_log import BatchLog
from wordtide.sinks.bucketed import BucketedTable
from wordtide.sinks.formats import COMMA_DELIMITED
from wordtide.sinks.layered import LayeredTable
from wordtide.sources.schemas import SCHEMAS
from wordtide.storage import Location
from wordtide.streaming.job import StreamJob

PERSON_SCHEMA = "id BIGINT, name STRING, sex STRING, age INT"
LANDING_SCHEMA = "seq BIGINT, id BIGINT, name STRING, sex STRING, age STRING"
PERSON_BUCKETS = 3


def open_person_table(
    location: Location, name: str | None = None, schema: str = PERSON_SCHEMA
) -> BucketedTable:
    """Open the person table: uncompressed ORC, partitioned by age, with three buckets on id."""
    return BucketedTable(
        location,
        schema,
        partition="age",
        bucket_by="id",
        n_buckets=PERSON_BUCKETS,
        name=name,
    )


def open_landing_area(location: Location) -> BatchLog:
    """Open the landing area that stages person records as comma-delimited files for `PersonFilesLoadJob`."""
    return BatchLog(location, LANDING_SCHEMA, COMMA_DELIMITED)


class PersonIngestJob(StreamJob):
    """Appends every record to the person table exactly once. Unparseable ages go to the null partition."""

    input_table = "person_records"

    def __init__(self, spark: SparkSession, output: str, table: str | None = None):
        super().__init__(spark, output)
        self.table = open_person_table(self.output / "people", table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_numeric_age(stream).select(self.table.schema.names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class PersonFilesLoadJob(StreamJob):
    """Loads each landed file once: valid records into the person table, the rest into `quarantine`."""

    def __init__(self, spark: SparkSession, output: str, table: str | None = None):
        super().__init__(spark, output)
        self.table = open_person_table(
            self.output / "people", table, f"seq BIGINT, {PERSON_SCHEMA}"
        )
        self.quarantine = BatchLog(
            self.output / "quarantine", f"{LANDING_SCHEMA}, outcome STRING"
        )

    def open(self, path: str, max_files: int | None = None) -> DataFrame:
        reader = COMMA_DELIMITED.reader(self.spark.readStream).schema(LANDING_SCHEMA)
        rate_limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
        return reader.options(recursiveFileLookup=True, **rate_limit_options).load(
            str(path)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("outcome", classify_record())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = F.col("outcome") == "loaded"
        with cached(batch):
            self.quarantine.append(batch.filter(~is_valid), batch_id)
            self.table.append(with_numeric_age(batch.filter(is_valid)), batch_id)

    def result(self) -> DataFrame:
        loaded = self.table.read().withColumn("outcome", F.lit("loaded"))
        return loaded.unionByName(with_numeric_age(self.quarantine.read()))


class LatestPersonJob(StreamJob):
    """Maintains each person's latest record in `latest`, partitioned by age. Records with no id are quarantined.

    Each batch is appended as a layer. Once all input is processed the layers are compacted, which leaves
    each person in a single partition.
    """

    input_table = "person_records"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"seq BIGINT, ts TIMESTAMP, {PERSON_SCHEMA}"
        self.table = LayeredTable(
            self.output / "latest",
            schema,
            ["id"],
            lambda df, _: get_latest_records(df),
            "age",
        )
        self.quarantine = BatchLog(
            self.output / "quarantine", f"{SCHEMAS['person_records']}, reason STRING"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        has_id = F.col("id").isNotNull()
        self.quarantine.append(
            batch.filter(~has_id).withColumn("reason", F.lit("missing_id")), batch_id
        )
        self.table.append(
            get_latest_records(with_numeric_age(batch.filter(has_id))), batch_id
        )

    def finish(self) -> None:
        self.table.compact()

    def result(self) -> DataFrame:
        return self.table.read().select("id", "seq", "name", "sex", "age")
