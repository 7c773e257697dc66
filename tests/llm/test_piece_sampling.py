"""Tests that sampled segmentations follow the expected distribution, are reproducible and decode losslessly."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.brute_force import enumerate_segmentations
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_df,
    make_edge_case_rows,
    get_conflicting_column_values,
)
from wordtide.llm import piece_lattice, queries
from wordtide.llm.arrays import split_on_whitespace
from wordtide.llm.piece_lattice import DEFAULT_MODEL, PieceLattice, get_tokenizer_path
from wordtide.llm.piece_sampling import (
    decode_pieces,
    decode_piece_ids,
    sample_pieces,
    sample_piece_ids,
)


def encode(vocabulary, texts, sharpness=0.3):
    return sample_piece_ids(
        vocabulary,
        pa.array(texts, pa.string()),
        np.arange(len(texts), dtype=np.uint64),
        sharpness,
    )


@pytest.fixture(params=[128, 2, 0])
def any_word_may_be_long(request, monkeypatch):
    """Vary the long-word threshold so short words exercise vectorized, mixed and edge-by-edge lattice traversal."""
    monkeypatch.setattr(piece_lattice, "_LONG_WORD_BYTES", request.param)


@pytest.mark.usefixtures("any_word_may_be_long")
def test_lattice_likelihoods_and_expected_counts_match_brute_force(vocabulary):
    words = [" unbelievable", "añejo", "a\n𠛡b", "   x"]
    log_probs = 0.2 * vocabulary.log_probs
    lattice = PieceLattice(vocabulary, pa.array(words))
    log_likelihoods = []
    counts = np.zeros(len(vocabulary))
    for word in words:
        segmentations = enumerate_segmentations(vocabulary, word)
        weights = np.array(
            [math.exp(log_probs[list(ids)].sum()) for ids in segmentations]
        )
        log_likelihoods.append(math.log(weights.sum()))
        for ids, posterior in zip(segmentations, weights / weights.sum()):
            np.add.at(counts, list(ids), 2 * posterior)
    assert lattice.forward(log_probs)[lattice.last] == pytest.approx(log_likelihoods)
    assert np.allclose(
        lattice.expected_counts(log_probs, np.full(len(words), 2)), counts
    )


def test_splitting_long_words_preserves_likelihood(vocabulary):
    def log_likelihood(words):
        lattice = PieceLattice(vocabulary, words.distinct)
        return lattice.forward(vocabulary.log_probs)[lattice.last][words.index].sum()

    original_words = split_on_whitespace(
        pa.array(["short " + "数据流𠛡internationalisation" * 30])
    )
    split_words = vocabulary.split_long(original_words)
    assert len(split_words.index) > 100
    assert log_likelihood(split_words) == pytest.approx(log_likelihood(original_words))


def test_long_character_runs_avoid_per_byte_array_operations(vocabulary, monkeypatch):
    texts = [character * 30_000 for character in "a -"]
    call_counts = Counter()
    edges_into = PieceLattice._edges_into

    def spy_edges_into(lattice, nodes):
        call_counts.update(["forward"])
        return edges_into(lattice, nodes)

    monkeypatch.setattr(PieceLattice, "_edges_into", spy_edges_into)
    ids = encode(vocabulary, texts)
    assert call_counts.total() < 200
    assert decode_piece_ids(vocabulary, ids).cast(pa.string()).to_pylist() == texts
    assert encode(vocabulary, texts[:1])[0] == ids[0]
    counts = PieceLattice(vocabulary, pa.array(texts)).expected_counts(
        vocabulary.log_probs, np.ones(3)
    )
    assert counts @ vocabulary.lengths == pytest.approx(90_000)


@pytest.mark.usefixtures("any_word_may_be_long")
@pytest.mark.parametrize("sharpness", [0, 0.2])
def test_sample_frequencies_match_segmentation_probabilities(vocabulary, sharpness):
    text, n_samples = "the the", 40_000
    segmentations = enumerate_segmentations(vocabulary, f" {text}")
    weights = np.array(
        [
            math.exp(sharpness * vocabulary.log_probs[list(ids)].sum())
            for ids in segmentations
        ]
    )
    expected = n_samples * weights / weights.sum()
    observed = Counter(
        map(tuple, encode(vocabulary, [text] * n_samples, sharpness).to_pylist())
    )
    assert set(observed) <= set(segmentations)
    assert np.all(
        np.abs([observed[ids] for ids in segmentations] - expected)
        < 5 * np.sqrt(expected) + 3
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.none() | st.text() | st.text(" ▁\na"), min_size=1, max_size=5))
def test_arbitrary_text_round_trips(vocabulary, texts):
    assert (
        decode_piece_ids(vocabulary, encode(vocabulary, texts))
        .cast(pa.string())
        .to_pylist()
        == texts
    )


def test_sentencepiece_decodes_samples_to_original_text(vocabulary):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(DEFAULT_MODEL)
    )
    assert [
        processor.decode(ids)
        for ids in encode(vocabulary, EDGE_CASE_TEXTS[2:]).to_pylist()
    ] == EDGE_CASE_TEXTS[2:]


def test_samples_depend_on_key_and_seed_but_not_on_partitioning(odd_docs, vocabulary):
    def collect_samples(docs, seed):
        return collect_sorted_rows(
            sample_pieces(docs, vocabulary, seed).select("text", "doc_id", "piece_ids")
        )

    baseline = collect_samples(odd_docs, 0)
    assert (
        baseline
        == collect_samples(odd_docs.coalesce(1), 0)
        != collect_samples(odd_docs, 1)
    )
    assert [ids for text, _, ids in baseline if not text] == [[], None]
    original_ids, duplicate_ids, other_key_ids = (
        ids for text, _, ids in baseline if text == EDGE_CASE_TEXTS[-2]
    )
    assert original_ids == duplicate_ids != other_key_ids


def test_edge_case_rows_round_trip_and_preserve_columns(odd_docs, no_docs, vocabulary):
    decoded_df = decode_pieces(
        sample_pieces(odd_docs, vocabulary).drop("text"), vocabulary
    )
    assert collect_sorted_rows(decoded_df.select("doc_id", "text")) == sort_rows(
        make_edge_case_rows()
    )
    actual, expected = get_conflicting_column_values(decoded_df)
    assert actual == expected
    assert collect_sorted_rows(sample_pieces(no_docs, vocabulary)) == []


def test_decode_tolerates_control_ids_invalid_ids_and_incomplete_utf8(
    spark, vocabulary
):
    letter_id, lead_byte_id = (int(vocabulary.byte_pieces[byte]) for byte in b"a\xc3")
    df = create_df(
        spark,
        [(0, [1, letter_id, None, -5, 10**6, 2]), (1, [lead_byte_id])],
        "id long, piece_ids array<int>",
    )
    assert collect_sorted_rows(decode_pieces(df, vocabulary).drop("piece_ids")) == [
        (0, "a"),
        (1, "�"),
    ]


def test_query_round_trips_all_documents_without_shuffle(spark, small_data):
    result_df = queries.sampled_pieces(spark, small_data)
    assert collect_sorted_rows(result_df.groupBy("round_trip").count()) == [(True, 200)]
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
