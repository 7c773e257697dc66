"""DuckDB reference SQL for the web queries."""

from wordtide.plans.common_sql import (
    IS_SUCCESSFUL_FETCH,
    IS_LATEST_FETCH,
    build_page_words_cte,
    build_paragraphs_cte,
    top,
)

# DuckDB only decodes valid UTF-8. These patterns match hex-encoded UTF-8 sequences, including truncated ones.
_UTF8_CONTINUATION_PATTERN = "[89AB]."
_UTF8_SEQUENCE_PATTERN = "|".join(
    [
        f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_PATTERN}",
        f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_PATTERN})(?:{_UTF8_CONTINUATION_PATTERN})?",
        f"(?:F0[9AB].|F48.|F[123]{_UTF8_CONTINUATION_PATTERN})(?:{_UTF8_CONTINUATION_PATTERN}){{0,2}}",
        "..",
    ]
)

_MESSAGES_CTE = rf"""
messages AS (
    SELECT topic_partition, msg_offset, ts, regexp_replace(
        coalesce(try(decode(payload)), array_to_string(list_transform(
            regexp_extract_all(hex(payload), '{_UTF8_SEQUENCE_PATTERN}'),
            lambda part: coalesce(try(decode(unhex(part))), chr(65533))), '')),
        '^[\x00- ]+|[\x00- ]+$', '', 'g') AS url
    FROM (SELECT DISTINCT * FROM url_messages))"""

_WEB_URL_PATTERN = "(?i)^https?://[^/:?#]"

_RESOLVED_CTE = f"""{_MESSAGES_CTE},
resolved AS (
    SELECT topic_partition, msg_offset, ts, url, if(is_valid, fetch_id, NULL) AS fetch_id, CASE
        WHEN is_valid IS NOT TRUE THEN 'malformed_url'
        WHEN newest.fetch_id IS NULL THEN 'not_found'
        WHEN elapsed_ms > 10000 THEN 'timeout'
        WHEN {IS_SUCCESSFUL_FETCH} THEN 'ok'
        ELSE 'fetch_failed' END AS outcome
    FROM (SELECT *, regexp_matches(url, '{_WEB_URL_PATTERN}') AS is_valid FROM messages)
    LEFT JOIN (SELECT * FROM page_fetches QUALIFY {IS_LATEST_FETCH}) newest USING (url))"""

_HOST = "lower(regexp_extract(url, '://([^/:?#]*)', 1))"

URL_RESOLUTION = f"WITH {_RESOLVED_CTE} SELECT * EXCLUDE (ts) FROM resolved"

FETCH_OUTCOMES_BY_HOST = f"""
WITH {_RESOLVED_CTE}
SELECT {_HOST} AS host, count(*) AS n_messages, count(DISTINCT url) AS n_urls,
    count(*) FILTER (outcome = 'ok') AS n_ok, count(*) FILTER (outcome = 'not_found') AS n_not_found,
    count(*) FILTER (outcome = 'timeout') AS n_timeout, count(*) FILTER (outcome = 'fetch_failed') AS n_failed
FROM resolved WHERE outcome <> 'malformed_url' GROUP BY ALL"""

PAGE_AS_OF_MESSAGE = f"""
WITH {_MESSAGES_CTE},
good AS (SELECT url, fetched_at, max(fetch_id) AS fetch_id FROM page_fetches WHERE {IS_SUCCESSFUL_FETCH} GROUP BY ALL)
SELECT topic_partition, msg_offset, fetch_id, epoch_us(ts) - epoch_us(fetched_at) AS age_us
FROM messages m ASOF LEFT JOIN good g ON m.url = g.url AND m.ts >= g.fetched_at"""

TOPIC_OFFSET_AUDIT = """
WITH offsets AS (
    SELECT topic_partition, msg_offset, count(*) AS n,
        bool_or(payload IS NOT NULL AND try(decode(payload)) IS NULL) AS is_bad,
        msg_offset - lag(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) - 1 AS gap
    FROM url_messages GROUP BY topic_partition, msg_offset)
SELECT topic_partition, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset, count(*) AS n_messages,
    CAST(sum(n - 1) AS BIGINT) AS n_redelivered, CAST(coalesce(sum(gap), 0) AS BIGINT) AS n_missing,
    count(*) FILTER (gap > 0) AS n_gaps, count(*) FILTER (is_bad) AS n_bad_text
FROM offsets GROUP BY topic_partition"""

REDIRECT_RESOLUTION = f"""
WITH RECURSIVE stored AS (
    SELECT url, if(http_status BETWEEN 300 AND 399, redirect_to, NULL) AS target FROM page_fetches QUALIFY {IS_LATEST_FETCH}),
walk AS (
    SELECT url, url AS reached, CAST(0 AS BIGINT) AS n FROM stored
    UNION ALL
    SELECT w.url, s.target, n + 1 FROM walk w JOIN stored s ON s.url = w.reached WHERE s.target IS NOT NULL AND n < 20)
SELECT w.url,
    CASE WHEN s.url IS NULL THEN 'dead_end' WHEN s.target IS NULL THEN 'resolved' ELSE 'too_many' END AS outcome,
    if(s.target IS NULL, reached, NULL) AS final_url, if(s.target IS NULL, n, NULL) AS hops
FROM (SELECT url, arg_max(reached, n) AS reached, max(n) AS n FROM walk GROUP BY url) w
LEFT JOIN stored s ON s.url = w.reached"""

PAGE_PARAGRAPHS = f"""
WITH {build_paragraphs_cte('SELECT fetch_id AS id, html FROM page_fetches')}
SELECT id AS fetch_id, pos, paragraph FROM paragraphs"""

PARAGRAPH_WORD_COUNTS = rf"""
WITH {build_paragraphs_cte('SELECT page_id AS id, html FROM pages')}
SELECT word, count(*) AS cnt, count(DISTINCT id) AS n_pages
FROM (SELECT id, unnest(regexp_extract_all(lower(paragraph), '[\pL\pN]+')) AS word FROM paragraphs) GROUP BY word"""

_PAGE_WORDS_CTE = f"WITH RECURSIVE {build_page_words_cte()}"

PAGE_WORDS = f"{_PAGE_WORDS_CTE} SELECT * FROM page_words"

HOST_TOP_WORDS = f"""{_PAGE_WORDS_CTE},
counts AS (
    SELECT {_HOST} AS host, word, CAST(sum(cnt) AS BIGINT) AS cnt, count(*) AS n_pages
    FROM page_words WHERE contains(url, '://') GROUP BY ALL)
{top('counts', 'host')}"""

PAGE_KEYWORDS = f"""{_PAGE_WORDS_CTE},
scored AS (
    SELECT *, cnt * ln((SELECT count(DISTINCT url) FROM page_words) / count(*) OVER (PARTITION BY word)) AS score
    FROM page_words)
{top('scored', 'url', 'round(score, 9) DESC, word')}"""

_VISITED_CTE = f"""{_PAGE_WORDS_CTE}, {_RESOLVED_CTE},
visited AS (SELECT epoch_us(ts) AS us, word, cnt FROM resolved JOIN page_words USING (url) WHERE outcome = 'ok')"""

DELIVERED_WEB_WORD_COUNTS = f"""{_VISITED_CTE}
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt, CAST(sum(cnt) AS BIGINT) AS log_rows, CAST(1 AS BIGINT) AS keyed_count
FROM visited GROUP BY word"""

HOURLY_WEB_WORD_COUNTS = f"""{_VISITED_CTE}
SELECT us // 3600000000 * 3600 AS hour_s, word, CAST(sum(cnt) AS BIGINT) AS cnt
FROM visited WHERE us IS NOT NULL GROUP BY ALL"""

WEB_WINDOW_TOP_WORDS = f"""{_VISITED_CTE},
counts AS (
    SELECT (us // 10000000 + k) * 10 AS window_end_s, word, CAST(sum(cnt) AS BIGINT) AS cnt
    FROM visited, range(1, 6) ages(k) WHERE us IS NOT NULL GROUP BY ALL)
{top('counts', 'window_end_s')}"""

REDIRECTED_WORD_COUNTS = f"""{_PAGE_WORDS_CTE}, {_RESOLVED_CTE}
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt
FROM resolved JOIN ({REDIRECT_RESOLUTION}) routes USING (url) JOIN page_words ON page_words.url = final_url
WHERE resolved.outcome <> 'malformed_url' AND regexp_matches(final_url, '{_WEB_URL_PATTERN}') GROUP BY word"""

NEWEST_GOOD_VERSION_WORD_COUNTS = f"""
WITH RECURSIVE {build_page_words_cte(f'WHERE {IS_SUCCESSFUL_FETCH} QUALIFY {IS_LATEST_FETCH}')}
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt, count(*) AS n_pages FROM page_words GROUP BY word"""

FETCHED_WORD_COUNTS = f"""{_PAGE_WORDS_CTE}, {_RESOLVED_CTE},
answers AS MATERIALIZED (
    SELECT url AS reached, redirect_to, CASE
        WHEN elapsed_ms > 10000 THEN 'timeout'
        WHEN http_status BETWEEN 300 AND 399 AND redirect_to IS NOT NULL THEN 'too_many'
        WHEN {IS_SUCCESSFUL_FETCH} THEN 'ok'
        ELSE 'fetch_failed' END AS answer
    FROM page_fetches WHERE regexp_matches(url, '{_WEB_URL_PATTERN}') QUALIFY {IS_LATEST_FETCH}),
hops AS (
    SELECT url, count(*) AS n_messages, url AS reached, 0 AS n
    FROM resolved WHERE outcome <> 'malformed_url' GROUP BY url
    UNION ALL
    SELECT url, n_messages, redirect_to, n + 1
    FROM hops JOIN answers USING (reached) WHERE answer = 'too_many' AND n < 20),
ends AS (
    SELECT *, coalesce(answer, if(regexp_matches(reached, '{_WEB_URL_PATTERN}'), 'not_found', 'bad_redirect')) AS outcome
    FROM (SELECT url, n_messages, arg_max(reached, n) AS reached FROM hops GROUP BY ALL)
    LEFT JOIN answers USING (reached))
SELECT e.url, outcome, word, coalesce(cnt * n_messages, 0) AS cnt
FROM ends e LEFT JOIN page_words w ON w.url = if(outcome = 'ok', reached, NULL)"""
