"""DuckDB SQL reference implementations of the request queries."""

from wordtide.plans.common_sql import (
    STOP_WORDS,
    TIMED_WORDS_CTE,
    build_page_words_cte,
    build_segmentation_cte,
    top,
    window_counts,
)

_CALLS_CTE = "requests AS (SELECT DISTINCT * FROM call_requests), results AS (SELECT DISTINCT * FROM call_results)"

RESPONSES = f"""
WITH {_CALLS_CTE}
SELECT request_id, arg || '!!!!' AS result, reply_to.host AS reply_host, reply_to.port AS reply_port
FROM requests WHERE function_name = 'test'"""

CORRELATED_REQUESTS = f"""
WITH {_CALLS_CTE},
earliest AS (
    SELECT * FROM results WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, result_id) = 1)
SELECT request_id, function_name, epoch_us(q.ts) AS asked_us, result_id, reply_ref,
    epoch_us(r.ts) - asked_us AS latency_us,
    CASE WHEN result_id IS NULL THEN 'unanswered' WHEN latency_us > 30000000 THEN 'late' ELSE 'answered' END AS outcome
FROM requests q LEFT JOIN earliest r USING (request_id)"""

FIRST_RESULTS = (
    f"SELECT * EXCLUDE (function_name, asked_us) FROM ({CORRELATED_REQUESTS})"
)

FUNCTION_LATENCY_REPORT = f"""
SELECT function_name, n_requests, n_late, n_unanswered, sorted[(len(sorted) * 50 + 99) // 100] AS p50_us,
    sorted[(len(sorted) * 99 + 99) // 100] AS p99_us, sorted[-1] AS max_us
FROM (
    SELECT function_name, count(*) AS n_requests, count(*) FILTER (outcome = 'late') AS n_late,
        count(*) FILTER (outcome = 'unanswered') AS n_unanswered,
        list(latency_us ORDER BY latency_us) FILTER (latency_us IS NOT NULL) AS sorted
    FROM ({CORRELATED_REQUESTS}) GROUP BY function_name)"""

MATCHES_WITHIN_LIMIT = f"""
WITH {_CALLS_CTE}
SELECT coalesce(q.request_id, r.request_id) AS request_id, result_id,
    CASE WHEN result_id IS NULL THEN 'timed_out' WHEN q.request_id IS NULL THEN 'stray' ELSE 'matched' END AS outcome,
    epoch_us(r.ts) - epoch_us(q.ts) AS latency_us
FROM (SELECT * FROM requests WHERE ts IS NOT NULL) q
FULL JOIN (SELECT * FROM results WHERE ts IS NOT NULL) r
ON q.request_id = r.request_id AND epoch_us(r.ts) BETWEEN epoch_us(q.ts) AND epoch_us(q.ts) + 30000000"""

WORD_COUNT_ANSWERS = f"""
WITH {_CALLS_CTE}, {TIMED_WORDS_CTE},
seen AS (SELECT word, us, sum(count(*)) OVER (PARTITION BY word ORDER BY us) AS n FROM timed GROUP BY word, us)
SELECT request_id, if(arg IS NULL OR ts IS NULL, NULL, CAST(coalesce(n, 0) AS BIGINT)) AS cnt
FROM (SELECT * FROM requests WHERE function_name = 'word_count') q
ASOF LEFT JOIN seen ON arg = word AND epoch_us(ts) >= us"""

WINDOW_COUNT_ANSWERS = f"""
WITH {_CALLS_CTE}, {TIMED_WORDS_CTE}, {window_counts()},
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_end_s ORDER BY cnt DESC, word) AS rnk FROM counts)
SELECT request_id, window_end_s, if(window_end_s IS NULL, NULL, coalesce(cnt, 0)) AS cnt, rnk
FROM (
    SELECT request_id, arg AS word, epoch_us(ts) // 10000000 * 10 AS window_end_s
    FROM requests WHERE function_name = 'window_count')
LEFT JOIN ranked USING (window_end_s, word)"""

_SEARCHES = (
    "SELECT request_id AS id, arg AS text FROM requests WHERE function_name = 'search'"
)

SEARCH_ANSWERS = f"""
WITH RECURSIVE {_CALLS_CTE}, {build_page_words_cte()}, {build_segmentation_cte('asked', _SEARCHES)},
terms AS (
    SELECT id, word, count(*) OVER (PARTITION BY id) AS n_terms
    FROM (SELECT DISTINCT id, word FROM asked WHERE word NOT IN {STOP_WORDS})),
matches AS (
    SELECT id AS request_id, url, CAST(sum(cnt) AS BIGINT) AS hits
    FROM terms JOIN page_words USING (word) GROUP BY id, url, n_terms HAVING count(*) = n_terms)
{top('matches', 'request_id', 'hits DESC, url')}"""
