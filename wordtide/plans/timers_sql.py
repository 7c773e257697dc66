"""DuckDB reference SQL for the timer queries."""

from wordtide.plans.common_sql import SENTENCE_WORDS_CTE

_TICKS_CTE = """
timed AS (SELECT *, (epoch_us(ts) // 5000000 + 1) * 5 AS tick_s FROM sentence_events WHERE ts IS NOT NULL),
ticks AS (
    SELECT tick_s, row_number() OVER (ORDER BY tick_s) AS num
    FROM (SELECT unnest(generate_series(min(tick_s), max(tick_s), 5)) AS tick_s FROM timed))"""

TICK_COUNTER = f"""
WITH {_TICKS_CTE} SELECT tick_s, num, count(seq) AS n_rows FROM ticks LEFT JOIN timed USING (tick_s) GROUP BY ALL"""

FEED_TICKS = """
WITH timed AS (
    SELECT seq, feed, if(s.period_s > 0, s.period_s, 5) AS period,
        (epoch_us(ts) // 1000000 // period + 1) * period AS tick_s
    FROM sentence_events LEFT JOIN tick_settings s USING (feed) WHERE ts IS NOT NULL AND feed IS NOT NULL),
ticks AS (
    SELECT feed, period AS period_s, unnest(generate_series(min(tick_s), max(tick_s), period)) AS tick_s
    FROM timed GROUP BY feed, period)
SELECT feed, tick_s, period_s, row_number() OVER (PARTITION BY feed ORDER BY tick_s) AS num, count(seq) AS n_rows
FROM ticks LEFT JOIN timed USING (feed, tick_s) GROUP BY feed, tick_s, period_s"""

FIRED_FEED_TICKS = f"SELECT * FROM ({FEED_TICKS}) QUALIFY tick_s < max(tick_s) OVER (PARTITION BY feed)"

FEED_SILENCES = f"""
SELECT feed, min(tick_s) - period_s AS start_s, max(tick_s) AS end_s, count(*) AS n_ticks, period_s
FROM (SELECT *, num - row_number() OVER (PARTITION BY feed ORDER BY num) AS run FROM ({FEED_TICKS}) WHERE n_rows = 0)
GROUP BY feed, period_s, run"""

SENTENCE_BUNDLES = f"""
WITH {_TICKS_CTE},
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY feed, tick_s ORDER BY ts, seq) - 1) // 20 AS part
    FROM timed WHERE feed IS NOT NULL)
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY tick_s, part) AS bundle_no,
    first(seq ORDER BY ts, seq) AS first_seq, if(count(*) = 20, 'size', 'tick') AS closed_by,
    list(coalesce(sentence, '') ORDER BY ts, seq) AS sentences
FROM placed GROUP BY feed, tick_s, part"""

VOCABULARY_GROWTH = f"""
WITH RECURSIVE {_TICKS_CTE}, {SENTENCE_WORDS_CTE},
seen AS (SELECT tick_s, word FROM words JOIN timed ON id = seq)
SELECT tick_s, coalesce(n_seen, 0) AS n_words, coalesce(n_first, 0) AS n_new,
    CAST(sum(coalesce(n_first, 0)) OVER (ORDER BY tick_s) AS BIGINT) AS vocabulary
FROM ticks
LEFT JOIN (SELECT tick_s, count(*) AS n_seen FROM seen GROUP BY ALL) USING (tick_s)
LEFT JOIN (
    SELECT tick_s, count(*) AS n_first FROM (SELECT min(tick_s) AS tick_s FROM seen GROUP BY word) GROUP BY ALL
) USING (tick_s)"""

TIMER_TRANSCRIPT = f"""
WITH {_TICKS_CTE},
lines AS (
    SELECT epoch_us(ts) AS at_us, 4 AS turn, seq, 'data' AS kind, sentence AS line FROM timed
    UNION ALL SELECT tick_s * 1000000, 1, 0, 'tick', '__system5' FROM ticks
    UNION ALL SELECT tick_s * 1000000, 2, 0, 'count', CAST(num AS VARCHAR) FROM ticks
    UNION ALL SELECT tick_s * 1000000, 3, 0, 'override', '===>__system10' FROM ticks WHERE tick_s % 10 = 0)
SELECT row_number() OVER (ORDER BY at_us, turn, seq) AS line_no, at_us, kind, line FROM lines"""
