"""Test dictionary-based segmentation on Spark, with and without broadcasting the dictionary."""

import math

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.samples import create_df, make_edge_case_tables
from wordtide.operators.segmentation import Segmenter, remove_stop_words_from_arrays
from wordtide.plans.text import most_probable_segmentation
from wordtide.sources.tables import read_table

WORDS = ["数据", "数据流", "处理", "研究", "研究生", "生命"]


def create_lexicon_df(spark, words):
    return create_df(spark, "lexicon", [(word, None, "base") for word in words])


def split(spark, segmenter, texts):
    sentences_df = create_df(
        spark,
        "sentence_events",
        [(seq, None, None, text) for seq, text in enumerate(texts)],
    )
    return segmenter.split(sentences_df, F.col("sentence")).select("seq", "words")


@pytest.mark.parametrize("max_broadcast_words", [100, 2])
def test_longest_match(spark, max_broadcast_words):
    expected = {
        "数据流的处理": ["数据流", "的", "处理"],
        "研究生命": ["研究生", "命"],
        "The Spark处理数据, spark!": ["the", "spark", "处理", "数据", "spark"],
        "数，据": ["数", "据"],
        "ΟΔΟΣ Ｘ２": ["οδος", "ｘ２"],
        "研究生命" * 20_000: ["研究生", "命"] * 20_000,
        "...": [],
        None: [],
    }
    segmenter = Segmenter(
        create_lexicon_df(spark, [*WORDS, "数据", "", None]),
        max_broadcast_words=max_broadcast_words,
    )
    assert collect_sorted_rows(split(spark, segmenter, expected)) == list(
        enumerate(expected.values())
    )


def test_long_lexicon_entry_is_fully_matched_without_shuffle(spark):
    entry = "数据" * 100
    words_df = split(
        spark, Segmenter(create_lexicon_df(spark, [entry])), [f"{entry}流"]
    )
    assert collect_sorted_rows(words_df) == [(0, [entry, "流"])]
    assert "Exchange" not in words_df._jdf.queryExecution().executedPlan().toString()


def test_lowercasing_is_locale_independent(spark):
    locale_cls = spark._jvm.java.util.Locale
    words_df = split(spark, Segmenter(create_lexicon_df(spark, [])), ["TITLE café"])
    original_locale = locale_cls.getDefault()
    locale_cls.setDefault(locale_cls("tr"))
    try:
        assert collect_sorted_rows(words_df) == [(0, ["title", "café"])]
    finally:
        locale_cls.setDefault(original_locale)


def test_weighted_segmentation_is_identical_with_and_without_broadcast(spark, odd_data):
    def collect_segmentations(max_broadcast_words):
        segmenter = Segmenter.from_frequencies(
            read_table(spark, odd_data, "lexicon"), max_broadcast_words
        )
        segmented_df = segmenter.split_most_probable(
            read_table(spark, odd_data, "sentence_events"), F.col("sentence")
        )
        return collect_sorted_rows(segmented_df.select("seq", "words", "log_prob"))

    assert collect_segmentations(0) == collect_segmentations(1000)


@pytest.mark.parametrize("max_inlined", [100, 0])
def test_stop_word_removal_preserves_word_order(spark, max_inlined):
    words_df = split(
        spark,
        Segmenter(create_lexicon_df(spark, WORDS)),
        ["The 数据流的处理 theme", "the的", "", None],
    )
    stop_words_df = create_df(
        spark, "stop_words", [("的",), ("THE",), (None,), ("数据",)]
    )
    expected = [["数据流", "处理", "theme"], [], [], []]
    assert collect_sorted_rows(
        remove_stop_words_from_arrays(words_df, "seq", stop_words_df, max_inlined)
    ) == list(enumerate(expected))


def test_most_probable_segmentation_matches_brute_force(spark, odd_data):
    tables = make_edge_case_tables()
    weights = {}
    for word, frequency, _ in tables["lexicon"]:
        if word is not None:
            weights[word] = max(weights.get(word, 1), 1 + (frequency or 0))
    unknown_score = -math.log(sum(weights.values()))
    scores = {
        word: math.log(weight) + unknown_score for word, weight in weights.items()
    }
    runs = {
        seq: brute_force.runs(text)
        for seq, _, _, text in tables["sentence_events"]
        if brute_force.runs(text)
    }

    result = collect_sorted_rows(most_probable_segmentation(spark, odd_data))
    assert [seq for seq, *_ in result] == list(runs)
    for seq, words, log_prob in result:
        best_log_prob = sum(
            brute_force.best_score(run, scores, unknown_score)
            for run in runs[seq]
            if brute_force.is_han(run)
        )
        assert "".join(words) == "".join(runs[seq])
        assert log_prob == pytest.approx(best_log_prob)
        assert brute_force.score_segmentation(
            words, scores, unknown_score
        ) == pytest.approx(best_log_prob)
