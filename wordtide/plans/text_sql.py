"""DuckDB reference SQL for the text queries."""

from wordtide.plans.common_sql import (
    SENTENCE_WORDS_CTE,
    SENTENCES,
    STOP_WORDS,
    build_longest_match_cte,
    build_segmentation_cte,
    top,
)

_WORDS_CTE = f"WITH RECURSIVE {SENTENCE_WORDS_CTE}"
_HAN_RUNS_CTE = r"han AS (SELECT unnest(regexp_extract_all(sentence, '\p{Han}+')) AS run FROM sentence_events)"

DICTIONARY_SEGMENTATION = f"{_WORDS_CTE} SELECT id AS seq, pos, word FROM words"

DOCUMENT_WORD_COUNTS = r"""
SELECT lang, word, count(*) AS cnt, count(DISTINCT doc_id) AS n_docs
FROM (SELECT doc_id, lang, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS word FROM documents)
GROUP BY ALL"""

TOP_CONTENT_WORDS = f"""{_WORDS_CTE},
counts AS (
    SELECT word, count(*) AS cnt, count(DISTINCT id) AS n_sentences
    FROM words WHERE word NOT IN {STOP_WORDS} GROUP BY word)
{top('counts', '', n=100)}"""

SEGMENTATION_AMBIGUITIES = f"""
WITH RECURSIVE {_HAN_RUNS_CTE}, {build_longest_match_cte('lefts', 'han')}, {build_longest_match_cte('rights', 'han', backward=True)}
SELECT run AS passage, forward_cut, backward_cut, cnt
FROM (SELECT run, count(*) AS cnt FROM han GROUP BY run)
JOIN (SELECT run, string_agg(word, ' ' ORDER BY start) AS forward_cut FROM lefts GROUP BY run) USING (run)
JOIN (SELECT run, string_agg(word, ' ' ORDER BY start) AS backward_cut FROM rights GROUP BY run) USING (run)
WHERE forward_cut <> backward_cut"""

_WORD_END_OFFSET = "sum(length(word)) OVER (PARTITION BY id ORDER BY pos) AS end_at"

SEGMENTATION_ACCURACY = f"""
WITH RECURSIVE {build_segmentation_cte('words', 'SELECT sentence_id AS id, sentence AS text FROM labeled_sentences')},
gold AS (
    SELECT id, word, {_WORD_END_OFFSET}
    FROM (SELECT sentence_id AS id, generate_subscripts(gold_words, 1) AS pos, unnest(gold_words) AS word
          FROM labeled_sentences)),
predicted AS (
    SELECT id, string_agg(word, '' ORDER BY pos) AS text, count(*) AS n_words, count(gold.id) AS n_hits
    FROM (SELECT *, {_WORD_END_OFFSET} FROM words) LEFT JOIN gold USING (id, word, end_at) GROUP BY id),
judged AS (
    SELECT held_out, len(gold_words) AS n_labels, n_words, n_hits, coalesce(
        list_count(gold_words) = len(gold_words) AND NOT list_contains(gold_words, '')
        AND coalesce(array_to_string(gold_words, ''), '') = coalesce(text, ''), false) AS usable
    FROM labeled_sentences LEFT JOIN predicted ON id = sentence_id)
SELECT held_out, count(*) FILTER (usable) AS n_usable, count(*) FILTER (NOT usable) AS n_skipped,
    CAST(coalesce(sum(n_labels) FILTER (usable), 0) AS BIGINT) AS n_gold,
    CAST(coalesce(sum(n_words) FILTER (usable), 0) AS BIGINT) AS n_predicted,
    CAST(coalesce(sum(n_hits) FILTER (usable), 0) AS BIGINT) AS n_correct,
    2 * n_correct / nullif(n_gold + n_predicted, 0) AS f1
FROM judged GROUP BY held_out"""

_BASE_LEXICON = "(SELECT word FROM lexicon WHERE edition = 'base')"

LEXICON_UPDATE_IMPACT = f"""{_WORDS_CTE}, {build_segmentation_cte('base_words', SENTENCES, _BASE_LEXICON)}
SELECT word, count(*) FILTER (is_base) AS cnt_before, count(*) FILTER (NOT is_base) AS cnt_after
FROM (SELECT word, true AS is_base FROM base_words UNION ALL SELECT word, false FROM words)
GROUP BY word HAVING cnt_before <> cnt_after"""

NEW_WORD_CANDIDATES = f"""
WITH {_HAN_RUNS_CTE},
grams AS (
    SELECT substr(run, place, n) AS gram, count(*) AS cnt,
        count(DISTINCT if(place > 1, substr(run, place - 1, 1), NULL)) AS n_left,
        count(DISTINCT nullif(substr(run, place + n, 1), '')) AS n_right
    FROM (SELECT run, unnest(range(1, length(run) + 1)) AS place FROM han), range(1, 5) sizes(n)
    WHERE place + n - 1 <= length(run) GROUP BY ALL),
cuts AS (
    SELECT *, unnest(range(1, length(gram))) AS cut FROM grams ANTI JOIN lexicon ON word = gram
    WHERE cnt >= 5 AND n_left >= 2 AND n_right >= 2)
SELECT c.gram AS candidate, c.cnt, c.n_left, c.n_right,
    min(c.cnt * (SELECT sum(length(run)) FROM han) / (a.cnt * b.cnt)) AS cohesion
FROM cuts c JOIN grams a ON a.gram = substr(c.gram, 1, cut) JOIN grams b ON b.gram = substr(c.gram, cut + 1)
GROUP BY ALL"""

WORD_PAIR_COLLOCATIONS = f"""{_WORDS_CTE},
pairs AS (
    SELECT a.word AS first_word, b.word AS second_word, count(*) AS cnt
    FROM words a JOIN words b ON a.id = b.id AND b.pos = a.pos + 1
    WHERE a.word NOT IN {STOP_WORDS} AND b.word NOT IN {STOP_WORDS} GROUP BY ALL)
SELECT *, cnt * sum(cnt) OVER ()
    / (sum(cnt) OVER (PARTITION BY first_word) * sum(cnt) OVER (PARTITION BY second_word)) AS lift
FROM pairs QUALIFY cnt >= 5"""
