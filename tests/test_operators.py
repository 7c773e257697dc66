"""Unit tests for operators, using small inputs and non-default settings."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.samples import at, create_df, make_edge_case_tables, write_tables
from wordtide.operators import calls, cumulative, sliding, trailing
from wordtide.operators.count_windows import build_count_windows
from wordtide.operators.sliding import SlidingWindow
from wordtide.operators.window_functions import apply_window_function
from wordtide.plans import web, web_sql
from wordtide.session import overridden

EVENTS = [(1, "aa"), (2, "aa"), (3, "bb"), (12, "cc"), (13, "bb"), (55, "dd")]


def word_events(spark, events):
    return create_df(
        spark,
        "word_events",
        [
            (seq, at(event_s), "feed", word)
            for seq, (event_s, word) in enumerate(events)
        ],
    )


def window_counts(spark, events, window):
    return sliding.window_counts(
        sliding.count_words_per_pane(word_events(spark, events), window), window
    )


def test_ranking_report_retains_top_words_after_they_leave_window(spark):
    top_words_df = cumulative.leaders(window_counts(spark, EVENTS, SlidingWindow()))
    reports = dict(collect_sorted_rows(cumulative.format_ranking_reports(top_words_df)))
    assert reports[10] == "Top3:\n\taa:2\n\tbb:1\n--------->"
    assert reports[70] == "Top3:\n\taa:10\n\tbb:10\n\tcc:5\n--------->"


def test_cumulative_top_words_track_rank_changes_over_many_hours(spark):
    rng = random.Random(2)
    events = [
        (rng.randrange(-20_000, 20_000), rng.choice("abcdefghij")) for _ in range(300)
    ]
    totals, expected = Counter(), []
    for end in range(-20_100, 21_000, 300):
        window_words = [word for event_s, word in events if end - 600 <= event_s < end]
        totals.update(window_words)
        ranked = (
            sorted(totals, key=lambda word: (-totals[word], word))[:4]
            if window_words
            else []
        )
        expected += [(end, i + 1, word, totals[word]) for i, word in enumerate(ranked)]
    assert (
        collect_sorted_rows(
            cumulative.leaders(
                window_counts(spark, events, SlidingWindow(600, 300)), n=4
            )
        )
        == expected
    )


def test_cumulative_top_words_scale_to_decades_of_windows(spark):
    # One window every five hours. The first word ranks highest until the second overtakes it.
    counts_df = spark.range(40_000).selectExpr(
        "id * 18000 AS window_end_s",
        "if(id = 0, 'first', 'second') AS word",
        "if(id = 0, 30000L, 1L) AS cnt",
    )
    summary_df = (
        cumulative.leaders(counts_df, n=1)
        .groupBy("word")
        .agg(F.count("*"), F.max("total"))
    )
    assert collect_sorted_rows(summary_df) == [
        ("first", 30_001, 30_000),
        ("second", 9_999, 39_999),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_trailing_counts_match_brute_force_with_skewed_panes(spark):
    rng = random.Random(6)
    events = [(rng.randrange(-60, 60), rng.choice("abc")) for _ in range(150)] + [
        (13, "a"),
        (-35, "b"),
    ] * 60
    trailing_windows = [
        [word for other_s, word in events if 0 <= event_s - other_s < 10]
        for event_s, _ in events
    ]
    expected = [
        (seq, len(words), words.count(events[seq][1]))
        for seq, words in enumerate(trailing_windows)
    ]
    assert (
        collect_sorted_rows(
            trailing.compute_trailing_counts(
                word_events(spark, events), max_pane_rows=50
            )
        )
        == expected
    )


def test_window_function_can_return_any_number_of_rows_across_batches(spark):
    def skip_first_word(batches):
        return [(word,) for batch in batches for word in batch["word"].to_pylist()][1:]

    with overridden(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        events_df = word_events(spark, EVENTS)
        result_df = apply_window_function(
            events_df, SlidingWindow(10, 10), skip_first_word, "word STRING"
        )
        assert collect_sorted_rows(result_df) == [(10, "aa"), (10, "bb"), (20, "bb")]


def test_window_assignments_support_arbitrary_aggregations(spark):
    windowed_df = sliding.assign_rows_to_windows(
        word_events(spark, EVENTS), SlidingWindow()
    )
    words_by_status_df = (
        windowed_df.filter("window_end_s = 60")
        .groupBy("status")
        .agg(F.sort_array(F.collect_list("word")))
    )
    assert collect_sorted_rows(words_by_status_df) == [
        ("expired", ["aa", "aa", "bb"]),
        ("kept", ["bb", "cc"]),
        ("new", ["dd"]),
    ]


def test_trailing_top_words_handle_multiple_arrow_batches_and_pre_epoch_timestamps(
    spark,
):
    rng = random.Random(4)
    events = [
        (rng.randrange(-300, 300) / 10, f"w{rng.randrange(40)}") for _ in range(600)
    ]
    expected = []
    for seq, (event_s, _) in enumerate(events):
        word_counts = Counter(
            word
            for other_s, word in events
            if 0 <= (at(event_s) - at(other_s)).total_seconds() < 7
        )
        top_word = min(word_counts, key=lambda word: (-word_counts[word], word))
        expected.append((seq, top_word, word_counts[top_word]))
    with overridden(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 5):
        assert (
            collect_sorted_rows(
                trailing.get_trailing_top_words(word_events(spark, events), length_s=7)
            )
            == expected
        )


def test_window_length_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindow(50, 15)
    with pytest.raises(ValueError, match="multiple"):
        build_count_windows(word_events(spark, EVENTS), size=10, slide=0)


def test_backfill_overwrites_only_requested_hours(spark, odd_data, tmp_path, folder):
    all_rows = sorted(fetch_sql_rows(odd_data, web_sql.HOURLY_WEB_WORD_COUNTS))
    hour = all_rows[0][0]
    no_messages_dir = write_tables(
        tmp_path / "data", {**make_edge_case_tables(), "url_messages": []}
    )
    web.web_word_count_backfill(spark, odd_data, folder.path)
    remaining_rows = collect_sorted_rows(
        web.web_word_count_backfill(spark, no_messages_dir, folder.path, hour, hour)
    )
    assert [] != remaining_rows == [row for row in all_rows if row[0] != hour]
    assert (
        collect_sorted_rows(
            web.web_word_count_backfill(spark, odd_data, folder.path, hour, hour)
        )
        == all_rows
    )


def test_unmatched_results_include_reason(spark):
    requests_df = create_df(
        spark, "call_requests", [(1, at(0), "test", "word", None)] * 2
    )
    results = [
        (10, 1, at(1), None),
        (11, 1, None, None),
        (12, 2, at(1), None),
        (13, None, at(1), None),
    ] * 2
    unmatched_df = calls.find_unmatched_results(
        requests_df, create_df(spark, "call_results", results)
    )
    assert collect_sorted_rows(unmatched_df.select("result_id", "reason")) == [
        (11, "missing_ts"),
        (12, "unknown_request"),
        (13, "missing_request_id"),
    ]
