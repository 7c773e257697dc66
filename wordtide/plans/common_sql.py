"""Shared DuckDB CTEs and SQL fragments used by multiple queries."""

from html.entities import html5

from wordtide.functions.html import BLOCK_TAGS

TIMED_WORDS_CTE = """
timed AS (SELECT seq, feed, word, epoch_us(ts) AS us FROM word_events WHERE ts IS NOT NULL AND word IS NOT NULL)"""


def window_counts(rows: str = "timed", by: str = "") -> str:
    """Build the `counts` CTE, which counts each word over 50-second windows with a 10-second slide."""
    return f"""
counts AS (
    SELECT {by} (us // 10000000 + k) * 10 AS window_end_s, word, count(*) AS cnt
    FROM {rows}, range(1, 6) ages(k) GROUP BY ALL)"""


def build_longest_match_cte(
    name: str, runs_table: str, lexicon: str = "lexicon", backward: bool = False
) -> str:
    """Build the CTE `name`(run, start, word), which segments each distinct Han `run` in `runs_table`.

    Uses forward longest match unless `backward` is set.
    """
    start = "place - n + 1" if backward else "place"
    initial_pos, step_sign = ("length(run)", "-") if backward else ("1", "+")
    return f"""
{name}_runs AS MATERIALIZED (
    SELECT run, row_number() OVER () AS run_id
    FROM (SELECT DISTINCT run FROM {runs_table} WHERE regexp_matches(run, '^\\p{{Han}}'))),
{name}_fits AS MATERIALIZED (
    SELECT run_id, place, max(n) AS n, arg_max(piece, n) AS word
    FROM (
        SELECT run_id, place, n, substr(run, {start}, n) AS piece
        FROM (SELECT run, run_id, unnest(range(1, length(run) + 1)) AS place FROM {name}_runs),
             (SELECT 1 AS n UNION SELECT length(word) FROM {lexicon} WHERE word <> '')
        WHERE {start} >= 1 AND {start} + n - 1 <= length(run))
    WHERE n = 1 OR piece IN (SELECT word FROM {lexicon})
    GROUP BY ALL),
{name}_walk AS (
    SELECT run_id, place, n, word FROM {name}_fits JOIN {name}_runs USING (run_id) WHERE place = {initial_pos}
    UNION ALL
    SELECT f.* FROM {name}_walk w JOIN {name}_fits f ON f.run_id = w.run_id AND f.place = w.place {step_sign} w.n),
{name} AS (SELECT run, {start} AS start, word FROM {name}_walk JOIN {name}_runs USING (run_id))"""


def build_segmentation_cte(
    name: str, texts_query: str, lexicon: str = "lexicon"
) -> str:
    """Build the CTE `name`(id, pos, word) by segmenting `texts_query`, which must return `id` and `text`."""
    return rf"""
{name}_parts AS (
    SELECT id, generate_subscripts(runs, 1) AS run_no, unnest(runs) AS run
    FROM (
        SELECT id, regexp_extract_all(lower(text), '\p{{Han}}+|(?:[^\PL\p{{Han}}]|[^\PN\p{{Han}}])+') AS runs
        FROM ({texts_query}))),
{build_longest_match_cte(f"{name}_cut", f"{name}_parts", lexicon)},
{name} AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY run_no, start) - 1 AS pos, coalesce(word, run) AS word
    FROM {name}_parts LEFT JOIN {name}_cut USING (run))"""


SENTENCES = "SELECT seq AS id, sentence AS text FROM sentence_events"
SENTENCE_WORDS_CTE = build_segmentation_cte("words", SENTENCES)
STOP_WORDS = "(SELECT lower(word) FROM stop_words WHERE word IS NOT NULL)"

_HTML_ENTITIES = ", ".join(
    f"'&{name}': {ord(text)}"
    for name, text in html5.items()
    if len(text) == 1 and ord(text) < 0x2100
)
_TAG_SUFFIX_PATTERN = r"""(?:[^>=]|=\s*"[^"]*"?|=\s*''[^'']*''?|=)*>?"""


def build_paragraphs_cte(pages_query: str) -> str:
    """Build the CTE `paragraphs`(id, pos, paragraph) from `pages_query`, which must return `id` and `html`.

    Only common markup is handled. HTML5 edge cases are covered by hand-written tests instead.
    """
    return rf"""
chunks AS (
    SELECT id, generate_subscripts(parts, 1) AS part_no, unnest(parts) AS part
    FROM (
        SELECT id, regexp_split_to_array(
            regexp_replace(html, '(?is)<script\b.*?(</script>|$)|<style\b.*?(</style>|$)|<!--.*?(-->|$)', '', 'g'),
            '(?i)<p\b{_TAG_SUFFIX_PATTERN}')[2:] AS parts
        FROM ({pages_query}))),
stripped AS (
    SELECT id, part_no, regexp_replace(regexp_replace(
        regexp_replace(part, '(?is)</?({"|".join(BLOCK_TAGS)})\b.*', ''),
        '(?i)</?br\b{_TAG_SUFFIX_PATTERN}', ' ', 'g'), '</?[A-Za-z]{_TAG_SUFFIX_PATTERN}', '', 'g') AS text
    FROM chunks),
decoded AS (
    SELECT id, part_no, trim(regexp_replace(array_to_string(list_transform(
        regexp_extract_all(text, '&#?[A-Za-z0-9]*;?|[^&]+'),
        lambda piece: CASE
            WHEN regexp_full_match(piece, '&#([0-9]+|x[0-9A-Fa-f]+);?')
            THEN chr(CAST('0' || trim(piece, '&#;') AS INT))
            ELSE coalesce(chr(MAP {{{_HTML_ENTITIES}}}[piece]), piece) END), ''),
        '[ \t\r\n\f\x{{A0}}]+', ' ', 'g'), ' ') AS paragraph
    FROM stripped),
paragraphs AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY part_no) - 1 AS pos, paragraph
    FROM decoded WHERE paragraph <> '')"""


IS_SUCCESSFUL_FETCH = "http_status BETWEEN 200 AND 299 AND html IS NOT NULL AND coalesce(elapsed_ms, 0) <= 10000"
IS_LATEST_FETCH = "row_number() OVER (PARTITION BY url ORDER BY fetch_id DESC) = 1"


def build_page_words_cte(
    filter_clause: str = f"QUALIFY {IS_LATEST_FETCH} AND {IS_SUCCESSFUL_FETCH}",
) -> str:
    """Build the CTE `page_words`(url, word, cnt) from the page_fetches rows selected by `filter_clause`."""
    return f"""{build_paragraphs_cte(f"SELECT url AS id, html FROM page_fetches {filter_clause}")},
{build_segmentation_cte("tokens", "SELECT id, string_agg(paragraph, ' ') AS text FROM paragraphs GROUP BY id")},
page_words AS (SELECT id AS url, word, count(*) AS cnt FROM tokens WHERE word NOT IN {STOP_WORDS} GROUP BY ALL)"""


def top(rows: str, by: str, order_by: str = "cnt DESC, word", n: int = 3) -> str:
    """Build a query that returns the top `n` rows per group from `rows`, with their rank in `rnk`."""
    partition_clause = f"PARTITION BY {by}" if by else ""
    return f"SELECT *, row_number() OVER ({partition_clause} ORDER BY {order_by}) AS rnk FROM {rows} QUALIFY rnk <= {n}"
