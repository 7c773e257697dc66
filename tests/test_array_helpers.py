"""Property-based tests comparing the vectorised helpers with brute-force implementations on small inputs."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from wordtide.functions.clock import TimeRanges
from wordtide.functions.intervals import (
    count_in_sliding_window,
    flatten_intervals_by_priority,
)
from wordtide.functions.lattice import Lattice, build_trie

UNKNOWN_SCORE = -7.0
property_test_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
texts_strategy = st.lists(
    st.none()
    | st.text("数数据据𠛡𠛡a1 ，", max_size=12)
    | st.text("数据", max_size=10),
    min_size=1,
    max_size=4,
)
entries = st.text("数据", max_size=4) | st.text("数据𠛡a ", max_size=3)
dictionary_strategy = st.dictionaries(entries, st.floats(-9, -0.1), max_size=12)


def build_lattice(sentences, scores):
    trie = build_trie(
        pa.array(list(scores), pa.string()), np.array(list(scores.values()), float)
    )
    return Lattice(pa.array(sentences, pa.string()), trie, UNKNOWN_SCORE)


@property_test_settings
@given(texts_strategy, dictionary_strategy)
def test_forward_and_backward_longest_match_agree_with_brute_force(
    sentences, dictionary
):
    lattice = build_lattice(sentences, dictionary)
    forward = [
        brute_force.segment_longest_match(text, dictionary) for text in sentences
    ]
    assert lattice.words(lattice.longest_from_left()).to_pylist() == forward

    reversed_words = {word[::-1] for word in dictionary}
    reversed_segments = [
        brute_force.segment_longest_match((text or "")[::-1], reversed_words)
        for text in sentences
    ]
    backward = [[word[::-1] for word in reversed(words)] for words in reversed_segments]
    assert lattice.words(lattice.longest_from_right()).to_pylist() == backward


@property_test_settings
@given(texts_strategy, dictionary_strategy)
def test_best_path_has_maximum_score(sentences, scores):
    lattice = build_lattice(sentences, scores)
    path = lattice.best_path()
    for text, words, score in zip(
        sentences, lattice.words(path).to_pylist(), lattice.path_scores(path)
    ):
        han_runs = list(filter(brute_force.is_han, brute_force.runs(text)))
        assert "".join(words) == "".join(brute_force.runs(text))
        assert score == pytest.approx(
            sum(brute_force.best_score(run, scores, UNKNOWN_SCORE) for run in han_runs)
        )
        assert score == pytest.approx(
            brute_force.score_segmentation(words, scores, UNKNOWN_SCORE)
        )


@property_test_settings
@given(texts_strategy, dictionary_strategy)
def test_edge_posteriors_sum_to_expected_word_counts(sentences, scores):
    probabilities = {
        word: math.exp(score)
        for word, score in {**dict.fromkeys("数据𠛡", UNKNOWN_SCORE), **scores}.items()
    }
    expected, actual = Counter(), Counter()
    for run in filter(
        brute_force.is_han,
        [run for text in sentences for run in brute_force.runs(text)],
    ):
        expected.update(brute_force.expected_word_counts(run, probabilities))
    lattice = build_lattice(sentences, scores)
    for word, posterior in zip(
        lattice.substrings(lattice.starts, lattice.ends).to_pylist(),
        lattice.edge_shares(),
    ):
        actual[word] += posterior
    assert actual == pytest.approx(expected)


@property_test_settings
@given(
    st.lists(
        st.tuples(st.integers(-20, 20), st.integers(1, 25)), min_size=1, max_size=30
    )
)
def test_flatten_intervals_selects_highest_priority(intervals):
    starts, lengths = np.array(intervals).T
    expected = {
        start + offset: index
        for index, (start, length) in enumerate(intervals)
        for offset in range(length)
    }
    segments = zip(*flatten_intervals_by_priority(starts, starts + lengths))
    assert [
        (position, interval_index)
        for start, end, interval_index in segments
        for position in range(start, end)
    ] == sorted(expected.items())


@property_test_settings
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(-9, 9)), min_size=1, max_size=70),
    st.integers(1, 6),
)
def test_sliding_window_counts_match_brute_force(events, window_length):
    expected = [
        sum(
            other_group == group and time - window_length < other_time <= time
            for other_group, other_time in events[: index + 1]
        )
        for index, (group, time) in enumerate(events)
    ]
    assert (
        count_in_sliding_window(*np.array(events).T, window_length).tolist() == expected
    )


def test_adjacent_and_overlapping_time_ranges_are_merged():
    time_ranges = TimeRanges([(20, 30), (0, 5), (6, 8), (22, 25)])
    assert time_ranges.ranges == [(0, 8), (20, 30)]
    assert time_ranges.overlap(8, 9) and not time_ranges.overlap(9, 19)
    assert time_ranges.widen(before_s=11).ranges == [(-11, 30)]
