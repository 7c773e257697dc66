"""Tests for the incremental output and input validation of individual streaming jobs."""

import io
import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.samples import create_arrow_table, at, create_df, write_tables
from wordtide.operators.sliding import SlidingWindow
from wordtide.plans.timers import wall_clock_heartbeat
from wordtide.plans.web import web_word_count_job
from wordtide.plans.windows import wall_clock_trending_words
from wordtide.sinks.word_log import WordLog, open_embedded_database
from wordtide.streaming.calls import RequestResponseJob
from wordtide.streaming.closing import ClosedWindowTopWordsJob, TrendingConsoleJob
from wordtide.streaming.rankings import ArrivalTopWordsJob, TrendingWordsJob
from wordtide.streaming.timers import TimerJob
from wordtide.streaming.windows import CountWindowsJob


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def send(tmp_path):
    """Return a function that runs rows through a job as its next micro-batch and collects the result."""
    input_dir = tmp_path / "input"
    input_dir.mkdir()

    def run_batch(job, rows):
        pq.write_table(
            create_arrow_table(job.input_table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        return collect_sorted_rows(
            job.drain(str(input_dir), str(tmp_path / "checkpoint"))
        )

    return run_batch


def words(*events, first_seq=0):
    return [
        (seq, at(second), "feed", word)
        for seq, (second, word) in enumerate(events, first_seq)
    ]


def test_closed_windows_are_emitted_once_and_ignore_late_rows(spark, output, send):
    job = ClosedWindowTopWordsJob(spark, output, SlidingWindow(10, 10), wait_s=5)
    assert send(job, words((1, "aa"), (2, "aa"), (35, "aa"), (36, "aa"))) == [
        (10, 1, "aa", 2)
    ]
    assert send(job, words((3, "aa"), (61, "aa"), first_seq=4)) == [
        (10, 1, "aa", 2),
        (40, 1, "aa", 2),
    ]
    assert collect_sorted_rows(job.too_late.read().select("seq")) == [(4,)]


def test_window_can_close_mid_batch(spark, output, send):
    job = ClosedWindowTopWordsJob(spark, output, SlidingWindow(10, 10), wait_s=5)
    assert send(job, words((1, "aa"), (15, "cc"), (2, "bb"), (3, "bb"))) == [
        (10, 1, "aa", 1)
    ]


def test_reports_are_printed_when_windows_close(spark, output, send):
    job = TrendingConsoleJob(
        spark, output, SlidingWindow(10, 10), wait_s=5, out=io.StringIO()
    )
    first_report = "Top3:\n\taa:2\n--------->"
    second_report = "Top3:\n\taa:2\n\tbb:1\n--------->"
    send(job, words((1, "aa"), (2, "aa"), (15, "bb")))
    assert job.out.getvalue() == f"{first_report}\n"
    assert send(job, words((24, "cc"), (25, "cc"), first_seq=3)) == [
        (10, 1, 2, first_report),
        (20, 2, 4, second_report),
    ]
    assert job.out.getvalue() == f"{first_report}\n{second_report}\n"


def test_web_word_count_writes_long_word_to_all_sinks_and_resumes_on_rerun(
    spark, tmp_path, output
):
    long_word, url = "x" * 10_000, "http://a.example/"
    page = (1, url, at(0), 200, 5, None, f"<p>fox {long_word} fox")
    tables = {
        "url_messages": [(0, 0, None, url.encode())],
        "page_fetches": [page],
        "lexicon": [],
        "stop_words": [],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    for _ in range(2):
        assert collect_sorted_rows(web_word_count_job(spark, data_dir, output)) == [
            ("fox", 2, 2, 1),
            (long_word, 1, 1, 1),
        ]
    with pytest.raises(ValueError, match="not the log"):
        web_word_count_job(
            spark, data_dir, output, WordLog(spark, open_embedded_database(spark))
        )


def test_trending_words_retains_historical_counts_without_rewriting_old_blocks(
    spark, output, send
):
    job = TrendingWordsJob(spark, output, top=2, block_s=100)
    send(job, words((1, "old"), (2, "old"), (3, "gone")))
    first_block_paths = job.rankings.versions.paths([0])
    result = send(job, words((1005, "new"), (1006, "gone")))
    assert result[-2:] == [(1050, 1, "gone", 10), (1050, 2, "old", 10)]
    assert (1010, 1, "old", 10) in result
    assert job.rankings.versions.paths([0]) == first_block_paths


def test_arrival_windows_use_processing_time_instead_of_event_time(spark, output, send):
    start_time = time.time()
    events = [(1, None, "f", "aa"), (2, at(5), "f", "aa"), (3, None, "f", "bb")]
    result = send(ArrivalTopWordsJob(spark, output), events)
    assert Counter(row[1:] for row in result) == {(1, "aa", 2): 5, (2, "bb", 1): 5}
    assert start_time < result[0][0] <= time.time() + 10


def test_words_expire_from_arrival_windows_as_new_files_arrive(spark, tmp_path):
    input_dir = tmp_path / "word_events.parquet"
    input_dir.mkdir()
    for i in range(3):
        pq.write_table(
            create_arrow_table("word_events", words((0, f"word{i}"))),
            input_dir / f"{i}.parquet",
        )
        os.utime(input_dir / f"{i}.parquet", (1_700_000_000 + i,) * 2)
    result = collect_sorted_rows(
        wall_clock_trending_words(
            spark, str(tmp_path), window=SlidingWindow(1, 1), every_s=2
        )
    )
    assert [row[1:] for row in result] == [(1, f"word{i}", 1) for i in range(3)]


def test_timer_transcript_of_one_sentence_per_second(spark, output, send):
    result = send(
        TimerJob(spark, output), words(*[(second, "flow") for second in range(1, 15)])
    )
    assert [line for *_, line in result] == [
        *["flow"] * 4,
        "__system5",
        "1",
        *["flow"] * 5,
        "__system5",
        "2",
        "===>__system10",
        *["flow"] * 5,
        "__system5",
        "3",
    ]


def test_heartbeats_continue_on_idle_stream_and_across_restart(spark, tmp_path, output):
    sentences = [
        (seq, None, feed, None)
        for seq, feed in enumerate(["plain", "plain", "fast", "rare", None])
    ]
    settings = [("fast", 1), ("silent", 2), ("plain", 0), ("rare", 3600)]
    data_dir = write_tables(
        tmp_path / "data", {"sentence_events": sentences, "tick_settings": settings}
    )
    n_fired_first_run = (
        wall_clock_heartbeat(spark, data_dir, output, duration_s=2)
        .filter("fired")
        .count()
    )
    ticks = collect_sorted_rows(
        wall_clock_heartbeat(spark, data_dir, output, duration_s=3)
    )
    assert 3 <= n_fired_first_run < sum(fired for *_, fired in ticks)
    assert {feed for feed, *_, fired in ticks if fired} == {"fast", "silent", "plain"}
    for feed, period_s, n_rows in (
        ("fast", 1, 1),
        ("silent", 2, 0),
        ("plain", 5, 2),
        ("rare", 3600, 1),
    ):
        feed_ticks = [tick[:-1] for tick in ticks if tick[0] == feed]
        first_tick_ms = feed_ticks[0][3]
        assert feed_ticks == [
            (
                feed,
                period_s,
                index + 1,
                first_tick_ms + index * period_s * 1000,
                0 if index else n_rows,
            )
            for index in range(len(feed_ticks))
        ]


def test_request_response_job_accepts_any_column_function_as_handler(
    spark, output, send
):
    job = RequestResponseJob(spark, output, "shout", F.upper)
    requests = [
        (1, None, "shout", "word", {"host": "caller.example", "port": 9}),
        (2, None, "test", "word", None),
    ]
    assert send(job, requests) == [(1, "WORD", "caller.example", 9)]


def test_running_job_picks_up_new_files(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path / "in", {"call_requests": [(1, None, "test", "first", None)]}
    )
    job = RequestResponseJob(spark, output)
    query = job.start(input_dir, str(tmp_path / "checkpoint"), every_s=1)
    try:
        query.processAllAvailable()
        next_batch = [(1, None, "test", "first", None), (-65, None, "test", "", None)]
        create_df(spark, "call_requests", next_batch).write.mode("append").parquet(
            input_dir
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [
        (-65, "!!!!", None, None),
        (1, "first!!!!", None, None),
    ]


def test_rejects_batch_with_out_of_order_seq(spark, output, send):
    job = CountWindowsJob(spark, output, size=2)
    assert send(job, [(5, None, "f", "aa"), (6, None, "f", "aa")]) == [
        ("f", 0, 5, 6, "aa", 2)
    ]
    with pytest.raises(StreamingQueryException, match="seq order"):
        send(job, [(4, None, "f", "aa")])


def test_rejects_mismatched_output_and_checkpoint(spark, tmp_path, output, send):
    send(RequestResponseJob(spark, output), [(1, None, "test", "word", None)])
    for output_dir, checkpoint in (
        (output, "new-checkpoint"),
        (str(tmp_path / "new-output"), "checkpoint"),
    ):
        with pytest.raises(ValueError, match="does not belong"):
            RequestResponseJob(spark, output_dir).drain(
                str(tmp_path / "input"), str(tmp_path / checkpoint)
            )
