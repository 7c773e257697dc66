"""Test that approximate results are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.compare import collect_sorted_rows, fetch_sql_rows
from wordtide.plans import calls_sql, delivery_sql, estimates, windows_sql

HOUR_START_SQL = "epoch_us(ts) // 3600000000 * 3600"


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, odd_data, data_root):
    return odd_data if request.param == "odd" else str(data_root / request.param)


def test_approx_window_vocabulary_within_error_bounds(spark, data_dir):
    sql = f"SELECT window_end_s, n_rows, n_words FROM ({windows_sql.WINDOW_WORD_STATISTICS})"
    exact = sorted(fetch_sql_rows(data_dir, sql))
    result = collect_sorted_rows(estimates.approx_window_vocabulary(spark, data_dir))
    assert [row[:2] for row in result] == [row[:2] for row in exact]
    assert [row[2] for row in result] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=2
    )


def test_approx_heavy_words_within_error_bounds(spark, data_dir):
    sql = f"SELECT {HOUR_START_SQL}, word, count(*) FROM word_events WHERE ts IS NOT NULL AND word IS NOT NULL GROUP BY ALL"
    exact, totals = {}, Counter()
    for hour, word, cnt in fetch_sql_rows(data_dir, sql):
        exact[hour, word] = cnt
        totals[hour] += cnt
    result = collect_sorted_rows(estimates.approx_heavy_words(spark, data_dir))
    assert {row[:2] for row in result} >= {
        key for key, cnt in exact.items() if cnt >= 0.01 * totals[key[0]]
    }
    for hour, word, hour_rows, approx_cnt in result:
        assert hour_rows == totals[hour]
        assert (
            abs(approx_cnt - exact[hour, word])
            <= 0.005 * hour_rows
            <= exact[hour, word]
        )


def test_approx_vocabulary_rollup_within_error_bounds(spark, data_dir):
    sql = f"""
        SELECT ['feed_hour', 'feed', 'hour', 'all'][grouping(feed, hour_s) + 1],
            feed, hour_s, count(*), count(DISTINCT word)
        FROM (SELECT feed, word, {HOUR_START_SQL} AS hour_s FROM word_events WHERE ts IS NOT NULL AND feed || word IS NOT NULL)
        GROUP BY CUBE (feed, hour_s)"""
    exact = {row[:4]: row[4] for row in fetch_sql_rows(data_dir, sql)}
    result = {
        row[:4]: row[4]
        for row in collect_sorted_rows(
            estimates.approx_vocabulary_rollup(spark, data_dir)
        )
    }
    assert result == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_word_count_lookups_within_error_bounds(spark, data_dir):
    exact = Counter(dict(fetch_sql_rows(data_dir, delivery_sql.WORD_COUNTS)))
    sql = "SELECT DISTINCT arg FROM call_requests WHERE function_name = 'word_count' AND arg IS NOT NULL"
    requested_words = fetch_sql_rows(data_dir, sql)
    result = collect_sorted_rows(estimates.approx_word_count_lookups(spark, data_dir))
    assert [row[:1] for row in result] == sorted(requested_words)
    errors = [approx_cnt - exact[word] for word, approx_cnt in result]
    assert min(errors) >= 0
    assert sum(error <= 1 + exact.total() / 10_000 for error in errors) >= 0.99 * len(
        errors
    )


def test_approx_latency_quantiles_within_error_bounds(spark, data_dir):
    sql = f"""
        SELECT function_name, asked_us // 3600000000 * 3600, list(latency_us ORDER BY latency_us)
        FROM ({calls_sql.CORRELATED_REQUESTS}) WHERE latency_us IS NOT NULL GROUP BY ALL"""
    exact = {
        (name, hour): latencies
        for name, hour, latencies in fetch_sql_rows(data_dir, sql)
    }
    result = collect_sorted_rows(estimates.approx_latency_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(latencies) for key, latencies in exact.items()
    }
    for name, hour, n, p50_us, p99_us in result:
        assert p50_us <= p99_us
        for quantile, value in ((0.5, p50_us), (0.99, p99_us)):
            ranks = range(
                bisect_left(exact[name, hour], value) + 1,
                bisect_right(exact[name, hour], value) + 1,
            )
            assert any(abs(rank - quantile * n) <= 1 + 0.005 * n for rank in ranks)
