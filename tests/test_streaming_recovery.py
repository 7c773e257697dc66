"""Tests that batch boundaries, failures between commits and restarts do not change a streaming job's final result."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, collect_sorted_rows, fetch_sql_rows
from wordtide.plans import calls_sql, people_sql, timers_sql, windows_sql
from wordtide.sinks.word_log import WordLog
from wordtide.sources.tables import read_table, get_table_path
from wordtide.storage import Location
from wordtide.streaming.calls import RequestResponseJob, ResponseCorrelationJob
from wordtide.streaming.closing import ClosedWindowTopWordsJob, TrendingConsoleJob
from wordtide.streaming.people import (
    LatestPersonJob,
    PersonFilesLoadJob,
    PersonIngestJob,
    open_landing_area,
)
from wordtide.streaming.rankings import TrendingWordsJob, WindowTopWordsJob
from wordtide.streaming.sketches import HeavyWordsJob, WindowVocabularyJob
from wordtide.streaming.timers import FeedTicksJob, TimerJob
from wordtide.streaming.windows import (
    CountWindowsJob,
    LatenessCountsJob,
    TrailingCountsJob,
)

# Input file boundaries, as fractions of the table's row count. The third file is empty.
SPLIT_FRACTIONS = (0, 0.35, 0.8, 0.8, 1)
MAX_FAILURES = 4


class ReplayHarness:
    """Replays a table through a job file by file, injecting a failure after each commit of one batch."""

    def __init__(self, spark, data_dir, work_dir, monkeypatch):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = work_dir
        self.monkeypatch = monkeypatch

    def run(self, job_class, *args, deliver=None, failing_part=1, **kwargs):
        def create_job():
            return job_class(self.spark, str(self.folder / "output"), *args, **kwargs)

        def drain(job):
            job.drain(
                str(self.folder / "input"), str(self.folder / "checkpoint"), max_files=1
            )
            return job

        deliver = deliver or (lambda part: self.deliver(job_class.input_table, part))
        for part in range(failing_part):
            deliver(part)
            drain(create_job())
        deliver(failing_part)
        n_failures = 0
        with self.monkeypatch.context() as patch:
            patch.setattr(Location, "move_to", _move_and_fail)
            while n_failures < MAX_FAILURES:
                try:
                    drain(create_job())
                    break
                except (StreamingQueryException, OSError) as exc:
                    assert "made-up failure" in str(exc)
                    n_failures += 1
        assert n_failures > 0
        for part in range(failing_part + 1, len(SPLIT_FRACTIONS) - 1):
            deliver(part)
        return drain(create_job())

    def part(self, table_name, part):
        table = pq.read_table(get_table_path(self.data_dir, table_name))
        return table[
            int(SPLIT_FRACTIONS[part] * len(table)) : int(
                SPLIT_FRACTIONS[part + 1] * len(table)
            )
        ]

    def deliver(self, table_name, part, input_subdir="input"):
        path = self.folder / input_subdir / f"{part}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(self.part(table_name, part), path)
        os.utime(path, (1_700_000_000 + part,) * 2)

    def check(self, job, sql):
        assert_matches_sql(job.result(), self.data_dir, sql)

    def count(self, from_clause):
        return fetch_sql_rows(self.data_dir, f"SELECT count(*) FROM {from_clause}")[0][
            0
        ]


def _move_and_fail(source, target, move=Location.move_to):
    move(source, target)
    if target.name not in ("_job_id", "_output_id"):
        raise OSError("made-up failure")


@pytest.fixture
def replay(spark, odd_data, tmp_path, monkeypatch):
    return ReplayHarness(spark, odd_data, tmp_path, monkeypatch)


def test_window_top_words(replay):
    replay.check(
        replay.run(WindowTopWordsJob, block_s=120), windows_sql.WINDOW_TOP_WORDS
    )


@pytest.mark.parametrize("failing_part", [0, 1])
def test_trending_words(replay, failing_part):
    replay.check(
        replay.run(TrendingWordsJob, failing_part=failing_part, block_s=120),
        windows_sql.CUMULATIVE_LEADERS,
    )


def test_counts_with_lateness(replay):
    job = replay.run(LatenessCountsJob, block_s=120)
    replay.check(job, windows_sql.COUNTS_WITHOUT_LATE_ROWS)
    n_counted = sum(cnt for *_, cnt in collect_sorted_rows(job.result())) // 5
    n_valid = replay.count("word_events WHERE ts IS NOT NULL AND word IS NOT NULL")
    assert 0 < job.too_late.read().count() == n_valid - n_counted


def test_closed_window_top_words(replay):
    replay.check(
        replay.run(ClosedWindowTopWordsJob), windows_sql.CLOSED_WINDOW_TOP_WORDS
    )


def test_trending_console(replay):
    replay.check(replay.run(TrendingConsoleJob), windows_sql.FINAL_TRENDING_REPORTS)


def test_count_windows(replay):
    replay.check(replay.run(CountWindowsJob), windows_sql.FEED_COUNT_WINDOW_LEADERS)


@pytest.mark.usefixtures("as_if_large")
def test_trailing_counts(replay):
    job = replay.run(TrailingCountsJob)
    replay.check(job, windows_sql.TRAILING_COUNTS_ON_ARRIVAL)
    assert job.recent.read().count() < job.result().count() / 2


def test_timer_transcript(replay):
    replay.check(replay.run(TimerJob, block_s=120), timers_sql.TIMER_TRANSCRIPT)


def test_feed_ticks(spark, odd_data, replay):
    job = replay.run(
        FeedTicksJob, read_table(spark, odd_data, "tick_settings"), block_s=120
    )
    replay.check(job, timers_sql.FIRED_FEED_TICKS)


def test_person_ingest(replay):
    replay.check(replay.run(PersonIngestJob), people_sql.INGESTED_PEOPLE)


def test_person_files_load(spark, tmp_path, replay):
    def write_to_landing_area(part):
        records_df = spark.createDataFrame(replay.part("person_records", part))
        open_landing_area(Location(spark, str(tmp_path / "input"))).append(
            records_df.coalesce(1), part
        )

    job = replay.run(PersonFilesLoadJob, deliver=write_to_landing_area)
    replay.check(job, people_sql.LOAD_OUTCOMES)
    assert ("18.5", "bad_age") in collect_sorted_rows(
        job.quarantine.read().select("age", "outcome")
    )


def test_latest_person(replay):
    job = replay.run(LatestPersonJob)
    replay.check(job, people_sql.LATEST_PEOPLE)
    assert job.quarantine.read().count() == replay.count(
        "person_records WHERE id IS NULL"
    )


def test_request_response(replay):
    replay.check(replay.run(RequestResponseJob), calls_sql.RESPONSES)


@pytest.mark.usefixtures("as_if_large")
def test_response_correlation_with_results_in_reverse_order(tmp_path, replay):
    def write_inputs(part):
        replay.deliver("call_requests", part)
        replay.deliver("call_results", 3 - part, "results")

    job = replay.run(
        ResponseCorrelationJob,
        str(tmp_path / "results"),
        deliver=write_inputs,
        block_s=120,
    )
    replay.check(job, calls_sql.MATCHES_WITHIN_LIMIT)


def test_window_vocabulary_is_exact_at_low_cardinality(replay):
    exact_sql = f"SELECT window_end_s, n_rows, n_words AS approx_words FROM ({windows_sql.WINDOW_WORD_STATISTICS})"
    replay.check(replay.run(WindowVocabularyJob), exact_sql)


def test_heavy_hitters_are_exact_at_low_cardinality(replay):
    exact_sql = """
        SELECT epoch_us(ts) // 3600000000 * 3600 AS hour_s, word, count(*) AS approx_cnt,
            CAST(sum(count(*)) OVER (PARTITION BY hour_s) AS BIGINT) AS hour_rows
        FROM word_events WHERE ts IS NOT NULL AND word IS NOT NULL
        GROUP BY hour_s, word QUALIFY approx_cnt >= 0.0075 * hour_rows"""
    replay.check(replay.run(HeavyWordsJob), exact_sql)
