"""Ingestion, maintenance and reporting queries for the person table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.numbers import hash_bucket
from wordtide.operators import conform, people
from wordtide.plans.common import run_job_on_table, resolve_output_folder
from wordtide.sinks.batch_log import BatchLog
from wordtide.sinks.conforming import append_conforming, create_table
from wordtide.sources.schemas import SCHEMAS
from wordtide.sources.tables import read_table, repartition_small_scan
from wordtide.storage import generate_unique_name
from wordtide.streaming.people import (
    LatestPersonJob,
    PersonFilesLoadJob,
    PersonIngestJob,
    open_landing_area,
    open_person_table,
)

NARROW_PERSON_SCHEMA = "seq BIGINT, id BIGINT NOT NULL, age TINYINT, name VARCHAR(64)"


def _read_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_records")


def person_ingest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the records into the partitioned, bucketed ORC table, and read it back."""
    return run_job_on_table(
        PersonIngestJob(spark, resolve_output_folder(spark, output).path), data_dir
    )


def person_files_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the records as comma-delimited files, load them into the table, and return each record's outcome."""
    folder = resolve_output_folder(spark, output)
    landing_area = open_landing_area(folder / "landing")
    landing_area.append(
        repartition_small_scan(_read_person_records(spark, data_dir), "seq"), batch_id=0
    )
    return PersonFilesLoadJob(spark, folder.path).drain(
        landing_area.folder.path, (folder / "_checkpoint").path
    )


def person_latest_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the record stream into a table that keeps the latest record per person."""
    return run_job_on_table(
        LatestPersonJob(spark, resolve_output_folder(spark, output).path), data_dir
    )


def person_table_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None, n_appends: int = 3
) -> DataFrame:
    """Append the records in several batches, compact the table, and report row and file counts per partition."""
    table = open_person_table(resolve_output_folder(spark, output) / "people")
    records = people.with_numeric_age(_read_person_records(spark, data_dir))
    for batch_id in range(n_appends):
        table.append(
            records.filter(hash_bucket(n_appends, "seq") == batch_id), batch_id
        )
    file_stats = table.compact()
    row_stats = (
        table.read()
        .groupBy("age")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids"))
    )
    return row_stats.join(
        file_stats, row_stats["age"].eqNullSafe(file_stats["age"])
    ).drop(file_stats["age"])


def person_partition_scan(
    spark: SparkSession, data_dir: str, output: str | None = None, age: int = 18
) -> DataFrame:
    """Write the records to the person table and aggregate a single age partition by person."""
    table = open_person_table(resolve_output_folder(spark, output) / "people")
    table.append(
        people.with_numeric_age(_read_person_records(spark, data_dir)), batch_id=0
    )
    return people.summarize_people(table.read(), age)


def person_age_sex_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct people by age and sex, with subtotals."""
    return people.build_age_sex_report(_read_person_records(spark, data_dir))


def conform_to_target_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
    load_id: int = 0,
) -> DataFrame:
    """Append records that conform to a catalog table's schema, quarantine the rest, and return both sets.

    Loads are idempotent per `load_id`. If `table` is omitted, a table with `NARROW_PERSON_SCHEMA` is
    created in the output folder.
    """
    folder = resolve_output_folder(spark, output)
    if table is None:
        table = f"people_{generate_unique_name()}"
        create_table(folder / "people", table, NARROW_PERSON_SCHEMA)
    quarantine = BatchLog(
        folder / "quarantine", f"{SCHEMAS['person_records']}, bad_column STRING"
    )
    target_schema = append_conforming(
        _read_person_records(spark, data_dir), table, quarantine, load_id
    )
    return conform.conform(quarantine.read(), target_schema).unionByName(
        spark.table(table), allowMissingColumns=True
    )
