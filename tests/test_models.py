"""Test iterative jobs against brute force, and trained models on held-out or synthetic data."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.samples import make_edge_case_tables, write_tables
from wordtide.models import related, word_graph
from wordtide.operators.phrases import evaluate_segmentation
from wordtide.plans import learning, text_sql, web_sql
from wordtide.sinks.versioned import VersionedTable
from wordtide.sources.tables import read_table


def compute_expected_graph_scores(sentences, iterations):
    weights = Counter(
        edge
        for words in sentences
        for a, b in pairwise(words)
        if a != b
        for edge in ((a, b), (b, a))
    )
    strengths = Counter()
    for (word, _), weight in weights.items():
        strengths[word] += weight
    scores = dict.fromkeys(strengths, 1.0)
    for _ in range(iterations):
        contributions = Counter()
        for (word, neighbour), weight in weights.items():
            contributions[word] += scores[neighbour] * weight / strengths[neighbour]
        scores = {word: 0.15 + 0.85 * total for word, total in contributions.items()}
    return {(word, strengths[word]): score for word, score in scores.items()}


def test_word_graph_rank_matches_brute_force(spark, odd_data):
    tables = make_edge_case_tables()
    dictionary = {word for word, *_ in tables["lexicon"]}
    sentences = [
        [
            word
            for word in brute_force.segment_longest_match(text, dictionary)
            if word not in ("的", "the")
        ]
        for *_, text in tables["sentence_events"]
    ]
    actual = {
        (word, strength): score
        for word, strength, score in collect_sorted_rows(
            learning.word_graph_rank(spark, odd_data)
        )
    }
    assert actual == pytest.approx(compute_expected_graph_scores(sentences, 20))
    assert sum(actual.values()) == pytest.approx(len(actual))


@pytest.mark.usefixtures("as_if_large")
def test_word_graph_rank_handles_hub_node_without_broadcast(spark):
    sentences = [["hub", f"leaf{i}", f"leaf{i % 7}"] for i in range(2000)]
    edges_df = word_graph.build_cooccurrence_edges(
        spark.createDataFrame(pa.table({"words": sentences}))
    )
    ranked = collect_sorted_rows(
        word_graph.rank_words(edges_df, iterations=3, max_broadcast_bytes=0)
    )
    assert {
        (word, strength): score for word, strength, score in ranked
    } == pytest.approx(compute_expected_graph_scores(sentences, 3))


def test_lexicon_refit_matches_brute_force(spark, tmp_path):
    texts = [
        "研究生命，研究生命",
        "数据流的处理 abc 数据",
        "研究生命",
        "𠛡数据流",
        None,
        "",
        "latin only",
    ]
    entries = [
        "数据",
        "数据",
        "数据流",
        "处理",
        "研究",
        "研究生",
        "生命",
        "未用",
        "的",
        "数a",
        " 数据",
        "",
        None,
    ]
    tables = {
        "sentence_events": [(seq, None, None, text) for seq, text in enumerate(texts)],
        "lexicon": [(word, 99, "base") for word in entries],
    }
    runs = [
        run
        for text in texts
        for run in brute_force.runs(text)
        if brute_force.is_han(run)
    ]
    vocabulary = set(filter(brute_force.is_han, entries)) | set("".join(runs))
    expected = dict.fromkeys(vocabulary, 1 / len(vocabulary))
    for _ in range(3):
        token_counts = sum(
            (brute_force.expected_word_counts(run, expected) for run in runs), Counter()
        )
        expected = {
            token: (token_counts[token] + 1) / (token_counts.total() + len(vocabulary))
            for token in vocabulary
        }
    refitted_df = learning.lexicon_frequency_refit(
        spark, write_tables(tmp_path, tables)
    )
    assert dict(collect_sorted_rows(refitted_df)) == pytest.approx(expected)


def test_learned_segmenter_outperforms_longest_match_on_held_out_sentences(
    spark, medium_data
):
    predictions_df = learning.learned_segmenter(spark, medium_data)
    metrics = evaluate_segmentation(
        predictions_df.join(
            read_table(spark, medium_data, "labeled_sentences"), "sentence_id"
        )
    ).first()
    sql = f"SELECT n_usable, f1 FROM ({text_sql.SEGMENTATION_ACCURACY}) WHERE held_out"
    [(n_usable, baseline_f1)] = fetch_sql_rows(medium_data, sql)
    assert metrics.n_usable == n_usable
    assert metrics.f1 > baseline_f1


def test_learned_segmenter_preserves_text_and_has_no_label_leakage(
    spark, odd_data, tmp_path
):
    tables = make_edge_case_tables()
    held_out = {
        sentence_id: text
        for sentence_id, text, _, is_held_out in tables["labeled_sentences"]
        if is_held_out
    }
    result = collect_sorted_rows(learning.learned_segmenter(spark, odd_data))
    assert {sentence_id: "".join(words) for sentence_id, words in result} == {
        sentence_id: text[:-1] for sentence_id, text in held_out.items()
    }
    assert all(all(words) for _, words in result)

    relabelled = [
        (sentence_id, text, list(text[:-1]) if is_held_out else gold, is_held_out)
        for sentence_id, text, gold, is_held_out in tables["labeled_sentences"]
    ]
    relabelled_dir = write_tables(
        tmp_path, {"labeled_sentences": relabelled, "lexicon": tables["lexicon"]}
    )
    assert (
        collect_sorted_rows(learning.learned_segmenter(spark, relabelled_dir)) == result
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_forecast_outperforms_per_word_mean_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    sql = "SELECT word, epoch_us(ts) // 60000000 * 60, count(*) FROM word_events WHERE ts IS NOT NULL GROUP BY ALL"
    counts = Counter(
        {
            (word, minute): n
            for word, minute, n in fetch_sql_rows(data_dir, sql)
            if word is not None
        }
    )
    minutes = range(
        min(minute for _, minute in counts), max(minute for _, minute in counts) + 1, 60
    )
    train_counts = Counter()
    for (word, minute), n in counts.items():
        train_counts[word] += n if minute < minutes[-60] else 0
    top_words = sorted(+train_counts, key=lambda word: (-train_counts[word], word))[
        :100
    ]

    result = collect_sorted_rows(learning.word_volume_forecast(spark, data_dir))
    actuals = [
        (word, minute, counts[word, minute])
        for word in sorted(top_words)
        for minute in minutes[-60:]
    ]
    assert [row[:3] for row in result] == actuals
    assert all(0 <= predicted < math.inf for *_, predicted in result)
    baseline_error = sum(
        abs(actual - train_counts[word] / (len(minutes) - 60))
        for word, _, actual, _ in result
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in result)
        < baseline_error
    )


def test_topics_are_more_cohesive_than_round_robin_assignment(
    spark, medium_data, folder
):
    pages = defaultdict(dict)
    for url, word, cnt in fetch_sql_rows(medium_data, web_sql.PAGE_WORDS):
        pages[url][word] = cnt
    doc_frequencies = Counter(word for counts in pages.values() for word in counts)

    def compute_cohesion(assignments):
        cluster_sums = defaultdict(Counter)
        for url, cluster in assignments.items():
            vector = {
                word: cnt * math.log((len(pages) + 1) / doc_frequencies[word])
                for word, cnt in pages[url].items()
            }
            norm = math.hypot(*vector.values())
            cluster_sums[cluster].update(
                {word: value / norm for word, value in vector.items()}
            )
        return sum(math.hypot(*total.values()) for total in cluster_sums.values())

    result = collect_sorted_rows(learning.page_topics(spark, medium_data, folder.path))
    topics = {url: topic for url, _, topic in result}
    assert [row[:2] for row in result] == sorted(
        (url, sum(counts.values())) for url, counts in pages.items()
    )
    assert set(topics.values()) <= set(range(8))
    contents = {url: frozenset(counts.items()) for url, counts in pages.items()}
    assert len({(contents[url], topics[url]) for url in pages}) == len(
        set(contents.values())
    )
    assert compute_cohesion(topics) >= 1.15 * compute_cohesion(
        {url: i % 8 for i, url in enumerate(sorted(pages))}
    )
    topic_words_df = VersionedTable(
        folder / "topic_words", "topic INT, word STRING"
    ).read()
    assert {topic for topic, _ in collect_sorted_rows(topic_words_df)} == set(
        topics.values()
    )


def test_related_words_finds_words_that_share_contexts(spark, tmp_path):
    rng = random.Random(3)
    sentences = []
    for seq in range(1500):
        topic = rng.choice("abcd")
        words = [f"{topic}{slot}{rng.randrange(6)}" for slot in ("x", "y", "z")]
        sentences.append((seq, None, None, " the ".join(words)))
    sentences += [(-1, None, None, None), (-2, None, None, "once only")]
    tables = {"sentence_events": sentences, "lexicon": [], "stop_words": [("the",)]}
    result = collect_sorted_rows(
        learning.related_words(spark, write_tables(tmp_path, tables))
    )
    assert len(result) == (4 * 3 * 6 + 2) * 5
    assert all(
        word != neighbour and word[:2] == neighbour[:2]
        for word, _, neighbour, _ in result
        if word[:2] != "on"
    )


@pytest.mark.parametrize("cell_words", [199, 20])
def test_approximate_nearest_neighbour_search_has_high_recall(spark, cell_words):
    rng = np.random.default_rng(5)
    points = np.repeat(
        rng.standard_normal((200, 16)), 10, axis=0
    ) + 0.3 * rng.standard_normal((2000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    nearest = np.argsort(-points @ points.T, axis=1)[:, 1:6]
    expected = {
        (str(word), str(neighbour))
        for word, neighbours in enumerate(nearest)
        for neighbour in neighbours
    }
    vectors_df = spark.createDataFrame(
        pa.table({"word": list(map(str, range(2000))), "vector": points.tolist()})
    )
    actual = {
        (word, neighbour)
        for word, _, neighbour, _ in collect_sorted_rows(
            related.find_nearest_words(vectors_df, cell_words=cell_words)
        )
    }
    assert len(actual & expected) >= 0.95 * len(expected)
