"""Test that new word discovery shuffles one row per text position and splits hot character pairs across tasks."""

import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from wordtide.operators import phrases
from wordtide.session import repartition_for_work
from wordtide.storage import checkpointed


def generate_sentences(characters, n_sentences, length=30):
    """Generate synthetic sentences by sampling `characters` with a fixed seed."""
    choices = random.Random(0).choices
    return ["".join(choices(characters, k=length)) for _ in range(n_sentences)]


def collect_candidates(spark, sentences, words=(), **limits):
    sentences_df = spark.createDataFrame(
        [(text,) for text in sentences], "sentence STRING"
    )
    lexicon_df = spark.createDataFrame([(word,) for word in words], "word STRING")
    return collect_sorted_rows(
        phrases.find_new_word_candidates(sentences_df, lexicon_df, **limits)
    )


def brute_force_candidates(
    sentences, words=(), min_count=5, min_neighbours=2, max_length=4
):
    runs = [run for text in sentences for run in regex.findall(r"\p{Han}+", text or "")]
    sizes = range(1, max_length + 2)
    counts = Counter(
        run[start : start + size]
        for run in runs
        for size in sizes
        for start in range(len(run) - size + 1)
    )
    n_left = Counter(ngram[1:] for ngram in counts)
    n_right = Counter(ngram[:-1] for ngram in counts)
    candidates, total_chars = [], sum(map(len, runs))
    for ngram, cnt in sorted(counts.items()):
        has_enough_neighbours = min(n_left[ngram], n_right[ngram]) >= min_neighbours
        if (
            1 < len(ngram) <= max_length
            and ngram not in words
            and cnt >= min_count
            and has_enough_neighbours
        ):
            lift = min(
                cnt / counts[ngram[:split]] / counts[ngram[split:]]
                for split in range(1, len(ngram))
            )
            candidates.append(
                (ngram, cnt, n_left[ngram], n_right[ngram], lift * total_chars)
            )
    return candidates


def test_ngram_and_neighbour_counts_use_single_shuffle(spark, monkeypatch):
    shuffle_counts = []

    def checkpoint_spy(df):
        shuffle_counts.append(
            df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )
        return checkpointed(df)

    monkeypatch.setattr(phrases, "checkpointed", checkpoint_spy)
    sentences = generate_sentences("甲乙丙丁戊己庚辛", 100)
    assert collect_candidates(spark, sentences) == brute_force_candidates(sentences)
    assert max(shuffle_counts) == 1


@pytest.mark.parametrize(
    "limits", [{}, {"min_count": 1, "min_neighbours": 0, "max_length": 5}]
)
def test_handles_null_empty_and_duplicate_sentences_and_run_boundaries(spark, limits):
    sentences = generate_sentences("甲乙丙丁\U00020000\U00020001々 a\n，😀", 150)
    sentences += [None, "", " ", "甲", "乙" * 500, *sentences[:20]]
    words = ["甲乙", "甲乙", None, ""]
    assert (
        collect_candidates(spark, sentences, words, **limits)
        == brute_force_candidates(sentences, words, **limits)
        != []
    )


def test_text_without_han_characters_has_no_candidates(spark):
    assert collect_candidates(spark, [None, "", "plain"]) == []


def test_hot_pairs_are_not_shuffled_to_single_task(spark, monkeypatch):
    max_group_sizes = []

    def repartition_spy(contexts_df, partition_key, **kwargs):
        max_group_sizes.append(
            contexts_df.groupBy(partition_key).count().agg(F.max("count")).first()[0]
        )
        return repartition_for_work(contexts_df, partition_key, **kwargs)

    monkeypatch.setattr(phrases, "repartition_for_work", repartition_spy)
    monkeypatch.setattr(phrases, "_MAX_PAIR_ROWS", 100)
    sentences = generate_sentences([*"甲乙丙丁戊己庚辛，", "天地", "哈哈哈"], 200)
    assert collect_candidates(spark, sentences) == brute_force_candidates(sentences)
    assert 0 < max(max_group_sizes) <= 100
