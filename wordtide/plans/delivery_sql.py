"""DuckDB reference SQL for the delivery queries."""

WORD_COUNTS = (
    "SELECT word, count(*) AS cnt FROM word_events WHERE word IS NOT NULL GROUP BY word"
)

LOGGED_WORD_COUNTS = f"SELECT * FROM ({WORD_COUNTS}) WHERE length(word) <= 255"

_CELLS_CTE = f"""
WITH live AS (
    SELECT *, if(regexp_full_match(cell_value, '[0-9]{{1,18}}'), try_cast(cell_value AS BIGINT), NULL) AS number
    FROM word_cells
    QUALIFY row_number() OVER (PARTITION BY row_key, col_family, qualifier ORDER BY write_id DESC) = 1
        AND cell_value IS NOT NULL),
keyed AS (SELECT row_key AS word, number, write_id FROM live WHERE col_family = 'cf' AND qualifier = 'count'),
counts AS (SELECT * FROM ({WORD_COUNTS}) WHERE word <> '')"""

KEYED_TABLE_ROWS = f"""{_CELLS_CTE}
SELECT row_key, max(cell_value) FILTER (qualifier = 'word') AS word, max(number) FILTER (qualifier = 'count') AS cnt,
    max(write_id) AS last_write_id
FROM live WHERE col_family = 'cf' GROUP BY row_key"""

UPSERTED_CELLS = f"""{_CELLS_CTE}
SELECT row_key, col_family, qualifier, arg_max(cell_value, turn) AS cell_value
FROM (
    SELECT row_key, col_family, qualifier, cell_value, 0 AS turn FROM live
    UNION ALL SELECT word, 'cf', 'word', word, 1 FROM counts
    UNION ALL SELECT word, 'cf', 'count', '1', 1 FROM counts)
GROUP BY ALL"""

SINK_RECONCILIATION = f"""{_CELLS_CTE}
SELECT word, CASE
        WHEN write_id IS NULL THEN 'missing' WHEN cnt IS NULL THEN 'extra'
        WHEN number IS NULL THEN 'unreadable' ELSE 'differs' END AS problem,
    coalesce(cnt, 0) AS log_cnt, number AS keyed_cnt
FROM counts FULL JOIN keyed USING (word) WHERE (cnt = number) IS NOT TRUE"""

KEYED_TOTALS = f"""{_CELLS_CTE}
SELECT word, coalesce(number, 0) AS stored_cnt, coalesce(cnt, 0) AS added_cnt, stored_cnt + added_cnt AS total
FROM counts FULL JOIN (SELECT * FROM keyed WHERE number IS NOT NULL) USING (word)"""

ROWS_PER_SINK = f"""
SELECT sink, word, if(sink = 'keyed', 1, cnt) AS n_rows
FROM ({WORD_COUNTS}), (VALUES ('log'), ('keyed'), ('files')) sinks(sink) WHERE word <> ''"""
