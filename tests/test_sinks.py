"""Test that sinks round-trip data, write batches idempotently and recover from interrupted writes."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.orc
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.samples import EDGE_CASE_TEXTS
from wordtide.plans import people, people_sql, web, web_sql
from wordtide.sinks import bucketed, versioned
from wordtide.sinks.batch_log import BatchLog
from wordtide.sinks.conforming import append_conforming, create_table
from wordtide.sinks.formats import COMMA_DELIMITED
from wordtide.sinks.versioned import VersionedTable
from wordtide.sinks.word_log import WordLog
from wordtide.storage import Location
from wordtide.streaming.people import open_person_table

COUNTS_SCHEMA = "word STRING, cnt BIGINT"


def counts(spark, *rows):
    return spark.createDataFrame(pa.table(list(zip(*rows)), ["word", "cnt"]))


def create_persons_df(spark, *rows):
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["id", "name", "sex", "age"])
    )


def create_failing_counts_df(spark):
    cnt = F.when(F.col("id") < 9, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    return spark.range(10).select(
        F.col("id").cast("string").alias("word"), cnt.alias("cnt")
    )


def test_delimited_files_round_trip_arbitrary_text(spark, folder):
    rng = random.Random(1)
    alphabet = 'a,"\\\n\r\t #\0﻿'
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3000)),
    ]
    rows = [(None, None), ("", ""), *zip(texts, reversed(texts))]
    log = BatchLog(folder, "first STRING, second STRING", COMMA_DELIMITED)
    log.append(
        spark.createDataFrame(pa.table(list(zip(*rows)), ["first", "second"])), 0
    )
    assert collect_sorted_rows(log.read()) == sort_rows(rows)


def test_batch_log_append_is_atomic_and_idempotent(spark, folder):
    log = BatchLog(folder, COUNTS_SCHEMA)
    assert collect_sorted_rows(log.read()) == []
    log.append(counts(spark, ("aa", 1)), 0)
    log.append(counts(spark, ("aa", 1)), 0)
    with pytest.raises(SparkRuntimeException):
        log.append(create_failing_counts_df(spark), 1)
    log.append(counts(spark, ("bb", 2)), 1)
    assert (
        collect_sorted_rows(log.read())
        == collect_sorted_rows(spark.read.parquet(folder.path).drop("batch"))
        == [("aa", 1), ("bb", 2)]
    )


def test_retention_deletes_only_expired_versions_from_current_run(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(versioned, "RETAINED_VERSIONS", 1)
    previous_run_table = VersionedTable(folder, COUNTS_SCHEMA)
    previous_run_table.replace(counts(spark, ("first", 1)))
    [retained_path] = previous_run_table.paths()
    table = VersionedTable(folder, COUNTS_SCHEMA)
    for word in ("second", "third"):
        table.replace(counts(spark, (word, 1)))
    assert collect_sorted_rows(previous_run_table.read()) == [("third", 1)]
    assert table.unused_folders() == [retained_path]


def test_backfill_is_idempotent_for_plain_parquet_readers(spark, odd_data, folder):
    for _ in range(2):
        web.web_word_count_backfill(spark, odd_data, folder.path)
    parquet_df = spark.read.parquet((folder / "hourly_word_counts").path).withColumn(
        "hour_s", F.expr("bigint(hour_s)")
    )
    assert_matches_sql(parquet_df, odd_data, web_sql.HOURLY_WEB_WORD_COUNTS)


def test_append_conforming_is_idempotent_and_quarantines_invalid_rows(spark, folder):
    create_table(folder / "table", "short_words", "word VARCHAR(2), cnt BIGINT")
    quarantine = BatchLog(folder / "quarantine", COUNTS_SCHEMA)
    for load_id in (0, 1, 1):
        append_conforming(
            counts(spark, ("aa", load_id), ("long", load_id)),
            "short_words",
            quarantine,
            load_id,
        )
    assert collect_sorted_rows(spark.table("short_words")) == [("aa", 0), ("aa", 1)]
    assert collect_sorted_rows(quarantine.read()) == [("long", 0), ("long", 1)]


def test_person_table_is_bucketed_uncompressed_orc_and_prunes_partitions(spark, folder):
    rows = [
        (1, "aa", "man", 18),
        (1, "aa", "man", 18),
        (2, "bb", "woman", 19),
        (3, "cc", "woman", None),
    ]
    table = open_person_table(folder)
    for _ in range(2):
        table.append(create_persons_df(spark, *rows), batch_id=0)
    spark.sql(f"DROP TABLE {table.name}")
    table = open_person_table(folder)

    assert collect_sorted_rows(table.read()) == rows
    assert table.file_counts() == {18: 1, 19: 1, None: 1}
    assert {
        pyarrow.orc.ORCFile(file).compression
        for file in Path(folder.path).rglob("*.orc")
    } == {"UNCOMPRESSED"}
    assert (
        "CLUSTERED BY (id)\nINTO 3 BUCKETS"
        in spark.sql(f"SHOW CREATE TABLE {table.name}").first()[0]
    )
    # Corrupt a file in the age=19 partition: with partition pruning, reading age 18 must not open it.
    next(Path(folder.path).glob("generation-0/age=19/*.orc")).write_bytes(b"broken")
    assert collect_sorted_rows(table.read().filter("age = 18 AND id = 1")) == rows[:2]


@pytest.mark.usefixtures("as_if_large")
def test_hot_bucket_is_written_by_multiple_tasks(spark, folder, monkeypatch):
    monkeypatch.setattr(bucketed, "ROWS_PER_FILE", 100)
    duplicates_df = spark.range(1000, numPartitions=8).selectExpr(
        "7 AS id", "'aa' AS name", "'man' AS sex", "18 AS age"
    )
    table = open_person_table(folder)
    table.append(
        duplicates_df.union(create_persons_df(spark, (7, "aa", "man", 19))), batch_id=0
    )
    assert table.file_counts()[18] > table.file_counts()[19] == 1
    assert table.read().count() == 1001


def test_compaction_merges_files_and_preserves_rows(spark, odd_data, folder):
    report_df = people.person_table_compaction(spark, odd_data, folder.path)
    assert_matches_sql(
        report_df.select("age", "n_rows", "n_ids"),
        odd_data,
        people_sql.PARTITION_CONTENTS,
    )
    file_counts = collect_sorted_rows(report_df.select("files_before", "files_after"))
    assert all(1 <= after <= min(before, 3) for before, after in file_counts)
    assert (9, 3) in file_counts
    assert_matches_sql(
        open_person_table(folder / "people").read(),
        odd_data,
        people_sql.INGESTED_PEOPLE,
    )


@pytest.mark.parametrize("is_published", [False, True])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, folder, monkeypatch, is_published
):
    def fail_on_move(source, target, original_move=Location.move_to):
        if is_published:
            original_move(source, target)
        raise OSError("made-up failure")

    rows = [(1, "aa", "man", 18), (2, "bb", "woman", None)]
    open_person_table(folder).append(create_persons_df(spark, *rows), batch_id=0)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Location, "move_to", fail_on_move)
        open_person_table(folder).compact()
    table = open_person_table(folder)
    for batch_id in (0, 1):
        table.append(create_persons_df(spark, *rows), batch_id)
    assert collect_sorted_rows(table.read()) == sort_rows(rows * 2)
