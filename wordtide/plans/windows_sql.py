"""DuckDB reference SQL for the window queries."""

from wordtide.plans.common_sql import TIMED_WORDS_CTE, top, window_counts

_COUNTS_CTE = f"WITH {TIMED_WORDS_CTE}, {window_counts()}"

WORD_FREQUENCY_RANKING = """
SELECT word, cnt, row_number() OVER by_rank AS rnk, sum(cnt) OVER by_rank / sum(cnt) OVER () AS cum_share
FROM (SELECT word, count(*) AS cnt FROM word_events WHERE word IS NOT NULL GROUP BY word)
WINDOW by_rank AS (ORDER BY cnt DESC, word)"""

SLIDING_COUNTS = f"{_COUNTS_CTE} SELECT * FROM counts"

WINDOW_TOP_WORDS = f"{_COUNTS_CTE} {top('counts', 'window_end_s')}"

_LATENESS = "max(us) OVER (ORDER BY seq) - us"
_ON_TIME_COUNTS_CTE = f"""
WITH {TIMED_WORDS_CTE}, punctual AS (SELECT * FROM timed QUALIFY {_LATENESS} <= 100000000), {window_counts('punctual')}"""

CLOSED_WINDOW_TOP_WORDS = f"""{_ON_TIME_COUNTS_CTE}
SELECT * FROM ({top('counts', 'window_end_s')}) WHERE window_end_s + 100 <= (SELECT max(us) // 1000000 FROM timed)"""

FEED_WINDOW_TOP_WORDS = f"WITH {TIMED_WORDS_CTE}, {window_counts(by='feed,')} {top('counts', 'feed, window_end_s')}"

CUMULATIVE_COUNTS = f"""{_COUNTS_CTE}
SELECT *, CAST(sum(cnt) OVER (PARTITION BY word ORDER BY window_end_s) AS BIGINT) AS total FROM counts"""

# Prune candidates: a word can only rank in the top three if it did so in some window that contained it.
CUMULATIVE_LEADERS = f"""
WITH totals AS ({CUMULATIVE_COUNTS}),
contenders AS (SELECT DISTINCT word FROM ({top('totals', 'window_end_s', 'total DESC, word')})),
grid AS (SELECT * FROM (SELECT DISTINCT window_end_s FROM totals), contenders),
carried AS (
    SELECT g.window_end_s, g.word, t.total
    FROM grid g ASOF JOIN totals t ON g.word = t.word AND g.window_end_s >= t.window_end_s)
{top('carried', 'window_end_s', 'total DESC, word')}"""

TRENDING_WORDS_REPORT = f"""
SELECT window_end_s,
    'Top3:' || string_agg(chr(10) || chr(9) || word || ':' || total, '' ORDER BY rnk)
        || chr(10) || '--------->' AS report
FROM ({CUMULATIVE_LEADERS}) GROUP BY window_end_s"""

FINAL_TRENDING_REPORTS = f"""
WITH {TIMED_WORDS_CTE},
firsts AS (SELECT us, min(min(seq)) OVER (ORDER BY us DESC) AS closed_by_seq FROM timed GROUP BY us)
SELECT window_end_s, row_number() OVER (ORDER BY window_end_s) AS report_no, closed_by_seq, report
FROM ({TRENDING_WORDS_REPORT.replace(_COUNTS_CTE, _ON_TIME_COUNTS_CTE)})
ASOF JOIN firsts ON (window_end_s + 100) * 1000000 <= us"""

WINDOW_MEMBERS = f"""
WITH {TIMED_WORDS_CTE}
SELECT (us // 10000000 + k) * 10 AS window_end_s, seq, word,
    CASE k WHEN 1 THEN 'new' WHEN 6 THEN 'expired' ELSE 'kept' END AS status
FROM timed, range(1, 7) ages(k)"""

LONGEST_UNREPEATED_STRETCHES = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY window_end_s ORDER BY seq) AS place
    FROM ({WINDOW_MEMBERS}) WHERE status <> 'expired'),
repeats AS (SELECT *, lag(place, 1, 0) OVER (PARTITION BY window_end_s, word ORDER BY place) AS before FROM placed),
stretches AS (SELECT *, place - max(before) OVER (PARTITION BY window_end_s ORDER BY place) AS n FROM repeats)
SELECT s.window_end_s, count(*) AS n_rows, max(n) AS stretch_rows,
    first(p.seq ORDER BY n DESC, s.seq) AS first_seq, first(s.seq ORDER BY n DESC, s.seq) AS last_seq
FROM stretches s JOIN placed p ON p.window_end_s = s.window_end_s AND p.place = s.place - n + 1 GROUP BY ALL"""

WINDOW_CHANGES = f"""
WITH {TIMED_WORDS_CTE}
SELECT (us // 10000000 + k) * 10 AS window_end_s, count(*) FILTER (k <= 5) AS n_current,
    count(*) FILTER (k = 1) AS n_new, count(*) FILTER (k = 6) AS n_expired
FROM timed, range(1, 7) ages(k) GROUP BY ALL"""

_SHIFTED_COUNTS = "(SELECT window_end_s + {seconds} AS window_end_s, word, cnt AS prev_cnt FROM counts)"

WINDOW_WORD_TURNOVER = f"""{_COUNTS_CTE}
SELECT window_end_s, word, if(cnt IS NULL, 'left', 'entered') AS movement, coalesce(cnt, prev_cnt) AS cnt
FROM counts FULL JOIN {_SHIFTED_COUNTS.format(seconds=10)} USING (window_end_s, word)
WHERE counts.cnt IS NULL OR prev_cnt IS NULL"""

RISING_WORDS = f"""{_COUNTS_CTE},
gains AS (
    SELECT window_end_s, word, cnt, coalesce(prev_cnt, 0) AS prev_cnt
    FROM counts LEFT JOIN {_SHIFTED_COUNTS.format(seconds=50)} USING (window_end_s, word)
    WHERE cnt > coalesce(prev_cnt, 0))
{top('gains', 'window_end_s', 'cnt - prev_cnt DESC, word')}"""

WINDOW_WORD_STATISTICS = f"""{_COUNTS_CTE}
SELECT window_end_s, CAST(sum(cnt) AS BIGINT) AS n_rows, count(*) AS n_words, count(*) FILTER (cnt = 1) AS n_once,
    max(p) AS top_share, exp(-sum(p * ln(p))) AS effective_words
FROM (SELECT *, cnt / sum(cnt) OVER (PARTITION BY window_end_s) AS p FROM counts) GROUP BY window_end_s"""

ARRIVAL_LATENESS_PROFILE = f"""
SELECT feed, count(*) AS n_rows, count(*) FILTER (late > 0) AS n_behind,
    count(*) FILTER (late > 10000000) AS n_over_10s, count(*) FILTER (late > 100000000) AS n_over_100s,
    max(late) AS max_late_us
FROM (SELECT feed, {_LATENESS} AS late FROM (SELECT *, epoch_us(ts) AS us FROM word_events WHERE ts IS NOT NULL))
GROUP BY feed"""

COUNTS_WITHOUT_LATE_ROWS = f"{_ON_TIME_COUNTS_CTE} SELECT * FROM counts"

_ROW_GROUPS_CTE = """
WITH tens AS (
    SELECT seq, word, (row_number() OVER (ORDER BY seq) - 1) // 10 AS ten FROM word_events WHERE word IS NOT NULL),
firings AS (SELECT ten AS window_no, max(seq) AS last_seq FROM tens GROUP BY ten HAVING count(*) = 10)"""

COUNT_WINDOWS = f"""{_ROW_GROUPS_CTE}
SELECT window_no, word, count(*) AS cnt FROM tens JOIN firings ON ten = window_no GROUP BY ALL"""

SLIDING_COUNT_TOP_WORDS = f"""{_ROW_GROUPS_CTE},
counts AS (
    SELECT window_no, last_seq, word, count(*) AS cnt
    FROM (SELECT word, ten + k AS window_no FROM tens, range(5) ages(k)) JOIN firings USING (window_no) GROUP BY ALL)
{top('counts', 'window_no')}"""

FEED_COUNT_WINDOW_LEADERS = """
WITH tens AS (
    SELECT *, (row_number() OVER (PARTITION BY feed ORDER BY seq) - 1) // 10 AS window_no
    FROM word_events WHERE feed IS NOT NULL AND word IS NOT NULL),
counts AS (SELECT feed, window_no, word, count(*) AS n, min(seq) AS low, max(seq) AS high FROM tens GROUP BY ALL)
SELECT feed, window_no, min(low) AS first_seq, max(high) AS last_seq,
    first(word ORDER BY n DESC, word) AS leader, max(n) AS cnt
FROM counts GROUP BY ALL HAVING sum(n) = 10"""

_TRAILING_WINDOW_SPEC = "ORDER BY us RANGE BETWEEN 9999999 PRECEDING AND CURRENT ROW"

TRAILING_WINDOW_COUNTS = f"""
WITH {TIMED_WORDS_CTE}
SELECT seq, count(*) OVER ({_TRAILING_WINDOW_SPEC}) AS n_rows, count(*) OVER (PARTITION BY word {_TRAILING_WINDOW_SPEC}) AS n_same FROM timed"""

_TRAILING_WINDOW_JOIN = """
{rows} a JOIN (SELECT *, us // 10000000 + k AS pane FROM {rows}, range(2) ages(k)) b
ON a.us // 10000000 = b.pane AND b.us <= a.us AND b.us > a.us - 10000000"""

TRAILING_WINDOW_LEADER = f"""
WITH {TIMED_WORDS_CTE}
SELECT seq, first(word ORDER BY n DESC, word) AS leader, max(n) AS cnt
FROM (SELECT a.seq, b.word, count(*) AS n FROM {_TRAILING_WINDOW_JOIN.format(rows='timed')} GROUP BY ALL) GROUP BY seq"""

TRAILING_COUNTS_ON_ARRIVAL = f"""
WITH {TIMED_WORDS_CTE},
kept AS (SELECT * FROM timed QUALIFY max(us) OVER (PARTITION BY word ORDER BY seq) - us <= 100000000)
SELECT a.seq, a.word, count(*) AS cnt
FROM {_TRAILING_WINDOW_JOIN.format(rows='kept')} AND a.word = b.word AND b.seq <= a.seq GROUP BY ALL"""
