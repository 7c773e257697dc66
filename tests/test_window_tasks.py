"""Tests that late-row detection and pane aggregation scale by adding tasks, keeping the rows per task bounded."""

import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.samples import at, write_tables
from wordtide import session
from wordtide.operators import ordered
from wordtide.operators.lateness import with_lateness
from wordtide.operators.sliding import SlidingWindow, window_counts
from wordtide.plans import windows
from wordtide.plans.common import run_job_on_table, word_events
from wordtide.streaming import closing, rankings

N_WORDS = 4000
ROWS_PER_TASK = 400


@pytest.fixture
def many_words(tmp_path):
    """Write one pane of distinct words, plus a much later event that closes its windows."""
    events = [(seq, at(1), "feed", f"w{seq}") for seq in range(N_WORDS)] + [
        (N_WORDS, at(1000), "feed", "x")
    ]
    return write_tables(tmp_path / "data", {"word_events": events})


def record_rows_per_task(monkeypatch, module):
    """Patch `module.window_counts` and return a list that collects its output row count per task on every call."""
    task_sizes = []

    def window_counts_spy(*args, **kwargs):
        counts_df = window_counts(*args, **kwargs)
        task_sizes.extend(
            n_rows
            for _, n_rows in counts_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return counts_df

    monkeypatch.setattr(module, "window_counts", window_counts_spy)
    monkeypatch.setattr(session, "_ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    return task_sizes


def test_sliding_counts_partitions_scale_with_panes_per_window(
    spark, many_words, monkeypatch
):
    monkeypatch.setattr(
        session,
        "_BYTES_PER_TASK",
        session.get_input_bytes(word_events(spark, many_words)) // 4,
    )
    assert (
        windows.sliding_counts(spark, many_words).rdd.getNumPartitions()
        == 4 * SlidingWindow().n_panes
    )


def test_panes_of_unknown_size_default_to_shuffle_partition_count(spark):
    rdd = spark.sparkContext.parallelize([(10, "aa", 1)])
    panes_df = spark.createDataFrame(rdd, "pane_end_s BIGINT, word STRING, cnt BIGINT")
    assert window_counts(
        panes_df, SlidingWindow(600, 10)
    ).rdd.getNumPartitions() == session.shuffle_width(spark)


@pytest.mark.parametrize(
    "job, leading", [(rankings.TrendingWordsJob, 5), (rankings.WindowTopWordsJob, 1)]
)
def test_rankings_keep_rows_per_task_bounded(
    spark, many_words, folder, monkeypatch, job, leading
):
    task_sizes = record_rows_per_task(monkeypatch, rankings)
    ranked_df = run_job_on_table(job(spark, folder.path), many_words)
    assert tuple(ranked_df.filter("window_end_s = 50 AND rnk = 1").first()) == (
        50,
        1,
        "w0",
        leading,
    )
    assert sum(task_sizes) == 5 * (N_WORDS + 1)
    assert max(task_sizes) < 2 * ROWS_PER_TASK


def test_reports_keep_rows_per_task_bounded(spark, many_words, folder, monkeypatch):
    task_sizes = record_rows_per_task(monkeypatch, closing)
    reports_df = run_job_on_table(
        closing.TrendingConsoleJob(spark, folder.path, out=io.StringIO()), many_words
    )
    expected_last_report = (
        50,
        5,
        N_WORDS,
        "Top3:\n\tw0:5\n\tw1:5\n\tw10:5\n--------->",
    )
    assert (
        tuple(reports_df.orderBy(F.desc("report_no")).first()) == expected_last_report
    )
    assert sum(task_sizes) == 5 * (N_WORDS + 1)
    assert max(task_sizes) < 2 * ROWS_PER_TASK


@pytest.mark.parametrize("n_rows", [12 * ROWS_PER_TASK, 48 * ROWS_PER_TASK])
def test_lateness_keeps_rows_per_task_bounded(spark, monkeypatch, n_rows):
    monkeypatch.setattr(ordered, "_ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    events_df = spark.range(n_rows).selectExpr(
        "id AS seq", "timestamp_seconds(IF(id % 7 = 6, id - 200, id)) AS ts"
    )
    result = (
        with_lateness(events_df)
        .select("seq", "late_us", F.spark_partition_id().alias("task"))
        .collect()
    )
    expected = [(seq, 199_000_000 if seq % 7 == 6 else 0) for seq in range(n_rows)]
    assert sorted((row.seq, row.late_us) for row in result) == expected
    assert max(Counter(row.task for row in result).values()) < 2 * ROWS_PER_TASK


def test_large_scan_numbers_rows_per_group_without_extra_shuffle(spark, monkeypatch):
    df = spark.range(4800).selectExpr("id AS seq", "NULLIF(id % 3, 0) AS feed")
    small_scan_df = ordered.with_row_number(df, ["feed"], ["seq"], "place")
    monkeypatch.setattr(ordered, "_ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    large_scan_df = ordered.with_row_number(df, ["feed"], ["seq"], "place")
    plans = [
        scan_df._jdf.queryExecution().executedPlan().toString()
        for scan_df in (small_scan_df, large_scan_df)
    ]
    assert plans[0].count("Exchange") == plans[1].count("Exchange")
    assert sorted(map(tuple, large_scan_df.collect())) == [
        (seq, seq % 3 or None, seq // 3 + 1) for seq in range(4800)
    ]
    assert large_scan_df.rdd.getNumPartitions() == 12
