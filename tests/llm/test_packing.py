"""Tests for tokenizer parity, optimality of the dominance reduction, and non-overlapping sequence packing."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.brute_force import best_fit_bins, min_bin_count
from tests.llm.samples import EDGE_CASE_TEXTS, create_df, make_edge_case_rows
from wordtide.llm import queries
from wordtide.llm.bin_plan import BinPlan, find_dominant_set
from wordtide.llm.packing import assemble_sequences, pack_documents, pack_items
from wordtide.llm.piece_lattice import get_tokenizer_path
from wordtide.llm.token_ids import TokenEncoder
from wordtide.storage import checkpointed


def validate_and_group_bins(placements, capacity):
    """Assert that (bin, offset, length) placements are contiguous and within capacity; return the lengths per bin."""
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(placements):
        assert offset == sum(bins[bin_id]) <= capacity - length
        bins[bin_id].append(length)
    assert list(bins) == list(range(len(bins)))
    return list(bins.values())


def plan_bins(lengths, capacity):
    """Return the bins fixed by the dominance reduction and the remaining bins packed by best fit."""
    plan = BinPlan(Counter(lengths), capacity)
    placements = [
        (run, *divmod(item, run.per_bin))
        for run in plan.runs
        for item in range(run.n_items)
    ]
    bins = validate_and_group_bins(
        [
            (run.first_bin + bin_idx, run.offset + slot * run.length, run.length)
            for run, bin_idx, slot in placements
        ],
        capacity,
    )
    assert sorted(sum(bins, [])) == sorted(lengths)
    return bins[: plan.n_fixed], bins[plan.n_fixed :]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    alphabet = [
        *map(chr, range(256)),
        *"aAsStT'<|> " * 20,
        "́",
        "̸",
        "İ",
        "Σ",
        " ",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        *("".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(4000)),
    ]
    ids, offsets = TokenEncoder(get_tokenizer_path(name)).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize(
    ("others", "dominant"),
    [
        ([50], [60]),
        ([40, 5, 5, 5], [60, 40]),
        ([35, 20, 10], [60, 35]),
        ([30, 20, 15, 9], None),
        ([30, 25, 20, 9], [60, 30, 9]),
        ([30, 5, 5, 5], None),
    ],
)
def test_dominant_sets(others, dominant):
    assert find_dominant_set(60, np.bincount([60, *others], minlength=101)) == dominant


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(6, 15), max_size=9))
def test_fixed_bins_preserve_optimality(lengths):
    fixed_bins, remaining_bins = plan_bins(lengths, 30)
    assert len(fixed_bins) + min_bin_count(
        sum(remaining_bins, []), 30
    ) == min_bin_count(lengths, 30)


@settings(deadline=None)
@given(st.lists(st.integers(1, 40) | st.integers(1, 6), max_size=80))
def test_remaining_bins_match_best_fit_decreasing(lengths):
    _, remaining_bins = plan_bins(lengths, 40)
    assert sorted(map(sum, remaining_bins)) == best_fit_bins(
        sum(remaining_bins, []), 40
    )


def test_plan_stays_small_for_trillions_of_items():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**12) // length for length in range(1, 513)}
    plan = BinPlan(counts, 512)
    assert len(plan.runs) < 10 * 512
    assert plan.n_bins * 512 < 1.001 * sum(
        length * count for length, count in counts.items()
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_documents_round_trip_through_packing(odd_docs, no_docs):
    tokenizer_path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    capacity = 256
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_idx, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            expected.append(
                (
                    doc_id,
                    chunk_idx,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                    chunk,
                )
            )

    packed_df = checkpointed(
        pack_documents(odd_docs, tokenizer_path, capacity, 1, with_ids=True)
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    rows = collect_sorted_rows(packed_df.drop("ids"))
    assert sort_rows(
        (*row[:5], sequences[row[5]][row[6] : row[6] + row[3]]) for row in rows
    ) == sort_rows(expected)
    validate_and_group_bins([(row[5], row[6], row[3]) for row in rows], capacity)
    assert (
        collect_sorted_rows(pack_documents(no_docs, tokenizer_path, capacity, 1)) == []
    )


def test_rejects_invalid_item_lengths(spark):
    with pytest.raises(ValueError, match="3 items"):
        pack_items(
            create_df(spark, [(0,), (5,), (11,), (None,)], "length long"),
            10,
            ["length"],
        )


def test_query_uses_at_most_one_extra_sequence(spark, small_data):
    bins = validate_and_group_bins(
        collect_sorted_rows(
            queries.packed_documents(spark, small_data).select(
                "sequence_id", "offset", "length"
            )
        ),
        4096,
    )
    assert len(bins) <= sum(map(sum, bins)) // 4096 + 2
