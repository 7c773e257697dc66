"""Query tests on small synthetic inputs with hand-computed expected results."""

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import at, write_tables
from wordtide.plans import calls, text, timers, web, windows


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, columns, **tables):
        return collect_sorted_rows(
            query(spark, write_tables(tmp_path, tables)).select(columns.split())
        )

    return run_query


def make_event_rows(*events, feed="f", first_seq=0):
    return [
        (seq, at(second), feed, value)
        for seq, (second, value) in enumerate(events, first_seq)
    ]


def make_fetch_row(
    fetch_id, page, html=None, second=0, status=200, to=None, elapsed_ms=5
):
    return (
        fetch_id,
        f"http://{page}",
        at(second),
        301 if to else status,
        elapsed_ms,
        to,
        html,
    )


def test_trailing_windows_include_ties_and_exclude_lower_bound(answer):
    rows = make_event_rows(
        (0, "a"), (5, "b"), (5, "a"), (10, "a"), (14.999999, "b"), (30, "a"), (6, None)
    )
    actual = answer(
        windows.trailing_window_counts, "seq n_rows n_same", word_events=rows
    )
    assert actual == [(0, 1, 1), (1, 3, 1), (2, 3, 2), (3, 3, 2), (4, 4, 2), (5, 1, 1)]


def test_count_windows_skip_null_words_and_incomplete_window(answer):
    rows = [
        (seq * seq, None, None, word)
        for seq, word in enumerate([*"aaaaaaa", None, *"bbb", *"b" * 9, "", *"cc"])
    ]
    actual = answer(windows.count_windows, "window_no word cnt", word_events=rows[::-1])
    assert actual == [(0, "a", 7), (0, "b", 3), (1, "", 1), (1, "b", 9)]


def test_rising_words_compare_against_previous_non_overlapping_window(answer):
    rows = make_event_rows(
        (1, "a"), (2, "b"), (51, "a"), (52, "a"), (53, "a"), (54, "b"), (55, "c")
    )
    actual = answer(
        windows.rising_words, "window_end_s rnk word cnt prev_cnt", word_events=rows
    )
    assert actual == [
        *[
            (end, *rest)
            for end in range(10, 60, 10)
            for rest in [(1, "a", 1, 0), (2, "b", 1, 0)]
        ],
        *[
            (end, *rest)
            for end in range(60, 110, 10)
            for rest in [(1, "a", 3, 1), (2, "c", 1, 0)]
        ],
    ]


def test_word_turnover_requires_absence_from_entire_window(answer):
    rows = make_event_rows(
        (1, "stays"), (50, "stays"), (1, "returns"), (2, "returns"), (60, "returns")
    )
    assert answer(
        windows.window_word_turnover, "word window_end_s movement cnt", word_events=rows
    ) == [
        ("returns", 10, "entered", 2),
        ("returns", 60, "left", 2),
        ("returns", 70, "entered", 1),
        ("returns", 120, "left", 1),
        ("stays", 10, "entered", 1),
        ("stays", 110, "left", 1),
    ]


def test_longest_distinct_run_uses_arrival_order_and_breaks_ties_by_earliest(answer):
    rows = make_event_rows((9, "a"), (8, "b"), (7, "a"), (6, "c"), (5, "b"), (15, "d"))
    columns = "window_end_s n_rows stretch_rows first_seq last_seq"
    actual = answer(windows.custom_window_function, columns, word_events=rows)
    assert actual == [
        (10, 5, 3, 1, 3),
        *[(end, 6, 4, 2, 5) for end in (20, 30, 40, 50)],
        (60, 1, 1, 5, 5),
    ]


TICK_TABLES = {
    "sentence_events": [
        *make_event_rows((0, "x"), (21, "x"), feed="slow"),
        *make_event_rows((4, "x"), (5, "x"), (15, "x"), first_seq=2),
    ],
    "tick_settings": [("slow", 7), ("f", -1), ("absent", 3)],
}


def test_configured_tick_period_overrides_default(answer):
    assert answer(
        timers.tick_overrides, "feed period_s num tick_s n_rows", **TICK_TABLES
    ) == [
        *[("f", 5, *tick) for tick in [(1, 5, 1), (2, 10, 1), (3, 15, 0), (4, 20, 1)]],
        *[
            ("slow", 7, *tick)
            for tick in [(1, 7, 1), (2, 14, 0), (3, 21, 0), (4, 28, 1)]
        ],
    ]


def test_idle_periods_span_whole_tick_intervals_between_events(answer):
    actual = answer(
        timers.feed_silences, "feed start_s end_s n_ticks period_s", **TICK_TABLES
    )
    assert actual == [("f", 10, 15, 1, 5), ("slow", 7, 21, 2, 7)]


def test_bundle_closes_at_twenty_rows_or_on_tick(answer):
    rows = make_event_rows(*[(1, "x")] * 20, (5, "on the tick"), (4, None))
    actual = answer(
        timers.tick_sentence_bundles,
        "bundle_no first_seq closed_by sentences",
        sentence_events=rows,
    )
    assert actual == [
        (1, 0, "size", ["x"] * 20),
        (2, 21, "tick", [""]),
        (3, 20, "tick", ["on the tick"]),
    ]


def test_offset_audit_counts_gaps_redeliveries_and_invalid_utf8(answer):
    messages = [
        (62, b"a"),
        (63, b"\xff"),
        (63, b"\xff"),
        (64, None),
        (67, "�".encode()),
        (200, b""),
    ]
    columns = (
        "first_offset next_offset n_messages n_redelivered n_missing n_gaps n_bad_text"
    )
    actual = answer(
        web.topic_offset_audit,
        columns,
        url_messages=[(offset, 0, None, payload) for offset, payload in messages],
    )
    assert actual == [(62, 201, 5, 1, 134, 2, 1)]


REDIRECT_CHAIN = [
    make_fetch_row(
        hops, f"{hops}", "<p>End end", to=f"http://{hops - 1}" if hops else None
    )
    for hops in range(22)
]


def test_follows_redirects_up_to_twenty_hops(answer):
    rows = [
        *REDIRECT_CHAIN,
        make_fetch_row(30, "loop", to="http://loop"),
        make_fetch_row(31, "lost", "old"),
        make_fetch_row(32, "lost", to="http://gone"),
    ]
    resolved = answer(
        web.redirect_resolution, "url outcome final_url hops", page_fetches=rows
    )
    actual = {url[7:]: rest for url, *rest in resolved}
    assert actual == {
        **{f"{hops}": ["resolved", "http://0", hops] for hops in range(21)},
        "21": ["too_many", None, None],
        "loop": ["too_many", None, None],
        "lost": ["dead_end", "http://gone", 1],
    }


def test_fetch_reports_first_matching_outcome(answer):
    rows = [
        *REDIRECT_CHAIN,
        make_fetch_row(30, "ftp", to="ftp://x"),
        make_fetch_row(31, "slow", to="http://0", elapsed_ms=10_001),
    ]
    rows += [
        make_fetch_row(32, "bare", "<h1>title"),
        make_fetch_row(33, "error", "<p>sorry", status=500),
    ]
    pages = ["20", "20", "21", "ftp", "slow", "bare", "error", "unknown", "/malformed"]
    messages = [
        (offset, 0, None, f"http://{page}".encode())
        for offset, page in enumerate(pages)
    ]
    tables = {
        "url_messages": [*messages, messages[0]],
        "page_fetches": rows,
        "lexicon": [],
        "stop_words": [],
    }
    assert [
        (url[7:], *rest)
        for url, *rest in answer(
            web.web_fetch_count_job, "url outcome word cnt", **tables
        )
    ] == [
        ("20", "ok", "end", 4),
        ("21", "too_many", None, 0),
        ("bare", "ok", None, 0),
        ("error", "fetch_failed", None, 0),
        ("ftp", "bad_redirect", None, 0),
        ("slow", "timeout", None, 0),
        ("unknown", "not_found", None, 0),
    ]


def test_as_of_join_matches_message_to_latest_successful_fetch(answer):
    rows = [
        make_fetch_row(1, "a", "x", 10),
        make_fetch_row(2, "a", "y", 10),
        make_fetch_row(3, "a", "z", 20, status=404),
        make_fetch_row(0, "a", "w", 30),
    ]
    messages = [(second, 0, at(second), b" http://a\n") for second in (9, 10, 25, 31)]
    actual = answer(
        web.page_as_of_message,
        "msg_offset fetch_id age_us",
        url_messages=messages,
        page_fetches=rows,
    )
    assert actual == [
        (9, None, None),
        (10, 2, 0),
        (25, 2, 15_000_000),
        (31, 0, 1_000_000),
    ]


def test_new_word_candidates_are_frequent_with_diverse_neighbours(answer):
    # Of the 17 characters, 甲 occurs 6 times and 乙 5 times; the bigram 甲乙 occurs 5 times.
    rows = make_event_rows(
        *[
            (0, sentence)
            for sentence in [
                "一甲乙二",
                "三甲乙四",
                "甲乙, 甲乙",
                "五甲乙",
                "甲六",
                None,
            ]
        ]
    )
    actual = answer(
        text.new_word_candidates,
        "candidate cnt n_left n_right cohesion",
        sentence_events=rows,
        lexicon=[],
    )
    assert actual == [("甲乙", 5, 3, 2, pytest.approx(5 * 17 / (6 * 5)))]


def test_latency_percentiles_use_nearest_rank(answer):
    requests = [
        (request_id, at(100), "f", None, None) for request_id in (1, 1, 2, 3, 4, 5)
    ]
    requests.append((6, at(0), None, None, None))
    responses = [(1, 99), (2, 102), (2, 101), (3, 103), (4, 400)]
    results = [
        (result_id, request_id, at(second), None)
        for result_id, (request_id, second) in enumerate(responses)
    ]
    columns = "function_name n_requests n_late n_unanswered p50_us p99_us max_us"
    actual = answer(
        calls.function_latency_report,
        columns,
        call_requests=requests,
        call_results=results,
    )
    assert actual == [
        ("f", 5, 1, 1, 1_000_000, 300_000_000, 300_000_000),
        (None, 1, 0, 1, None, None, None),
    ]


def test_search_ranks_pages_containing_all_terms(answer):
    pages = {
        "a": "red fox",
        "b": "red red fox",
        "c": "fox red",
        "d": "red fox the",
        "e": "red red red red",
    }
    actual = answer(
        calls.search_requests,
        "request_id rnk url hits",
        call_requests=[
            (1, None, "search", "The RED fox fox", None),
            (2, None, "search", "the", None),
        ],
        page_fetches=[
            make_fetch_row(fetch_id, page, f"<p>{words}")
            for fetch_id, (page, words) in enumerate(pages.items())
        ],
        lexicon=[],
        stop_words=[("THE",)],
    )
    assert actual == [
        (1, 1, "http://b", 3),
        (1, 2, "http://a", 2),
        (1, 3, "http://c", 2),
    ]
