"""Tests that the console job avoids redundant micro-batch scans and window recomputation."""

import io

from tests.compare import collect_sorted_rows
from tests.samples import at, create_df
from tests.work import ReadCounter
from wordtide.operators.sliding import SlidingWindow, window_counts
from wordtide.streaming import closing
from wordtide.streaming.closing import TrendingConsoleJob


def process_batch(job, batch_id, *events):
    rows = [
        (seq, None if event_time_s is None else at(event_time_s), None, word)
        for seq, event_time_s, word in events
    ]
    job.process(
        job.prepare(create_df(job.spark, "word_events", rows).coalesce(1)), batch_id
    )


def test_batch_is_scanned_at_most_six_times_and_windows_are_computed_once(
    spark, folder, monkeypatch
):
    n_rows = 1000
    batch_counter = ReadCounter(spark)
    window_counter = ReadCounter(spark)
    events_df = spark.range(n_rows).selectExpr(
        "id AS seq", "timestamp_seconds(id) AS ts", "'f' AS feed", "'aa' AS word"
    )
    monkeypatch.setattr(
        closing,
        "window_counts",
        lambda *args, **kwargs: window_counter.watch(window_counts(*args, **kwargs)),
    )
    job = TrendingConsoleJob(spark, folder.path, out=io.StringIO())
    job.process(batch_counter.watch(job.prepare(events_df)), 0)
    window_ends_s = range(10, 900, 10)
    assert collect_sorted_rows(job.result().drop("report")) == [
        (end_s, end_s // 10, end_s + 100) for end_s in window_ends_s
    ]
    assert collect_sorted_rows(job.totals.read()) == [
        ("aa", sum(min(end_s, 50) for end_s in window_ends_s))
    ]
    assert n_rows <= batch_counter.n_rows <= 6 * n_rows
    assert window_counter.n_rows == len(range(10, n_rows + 50, 10))


def test_totals_count_each_closed_window_once_with_duplicate_null_and_late_events(
    spark, folder
):
    job = TrendingConsoleJob(
        spark, folder.path, SlidingWindow(30, 10), top=1, wait_s=7, out=io.StringIO()
    )
    process_batch(
        job,
        0,
        (1, -39, "aa"),
        (1, -39, "aa"),
        (2, None, "aa"),
        (3, 900, None),
        (4, -12, ""),
        (5, -80, "late"),
    )
    assert collect_sorted_rows(job.totals.read()) == [("aa", 4)]
    process_batch(job, 1, (6, None, None))
    process_batch(job, 2, (7, -20, "late"), (8, -19, "aa"), (9, 7, "open"))
    assert collect_sorted_rows(job.totals.read()) == [("", 2), ("aa", 8)]
    assert collect_sorted_rows(job.too_late.read().select("seq", "late_us")) == [
        (5, 68_000_000),
        (7, 8_000_000),
    ]
    assert collect_sorted_rows(job.result()) == [
        (*window_fields, f"Top1:\n\taa:{total}\n--------->")
        for *window_fields, total in [
            (-30, 1, 4, 2),
            (-20, 2, 4, 4),
            (-10, 3, 9, 7),
            (0, 4, 9, 8),
        ]
    ]


def test_event_sharing_seq_with_late_event_does_not_close_windows(spark, folder):
    job = TrendingConsoleJob(
        spark, folder.path, SlidingWindow(10, 10), wait_s=5, out=io.StringIO()
    )
    process_batch(job, 0, (1, 1, "aa"), (2, 16, "bb"), (2, 2, "bb"), (3, 17, "cc"))
    assert collect_sorted_rows(job.result()) == [
        (10, 1, 3, "Top3:\n\taa:1\n--------->")
    ]
