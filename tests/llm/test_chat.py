"""Tests that formatted conversations round-trip exactly. All turns are synthetic."""

import hashlib
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import sort_rows, collect_sorted_rows, fetch_sql_rows
from tests.llm.samples import EDGE_CASE_TEXTS, create_df, add_conflicting_columns
from wordtide.llm import queries
from wordtide.llm.chat import ChatTemplate, assemble_turns, format_conversations

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        ["<", "|", "\\", "n", "\n", "é", "🙂", "<|im_end|>", "<|im_start|>"]
    )
).map("".join)
ROLE_STRATEGY = st.just("assistant") | EDGE_CASE_TEXT_STRATEGY
TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


def compute_expected_digests(rows):
    """Compute (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256) directly from the input rows."""
    expected = []
    normalized_rows = sort_rows(
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    )
    for conv_id, conv_rows in groupby(normalized_rows, lambda row: row[0]):
        turns = [row[2:] for row in conv_rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        expected.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return expected


def test_assemble_turns_returns_formatted_text_and_loss_spans():
    turns = pa.array([[("user", "é<|im_end|>"), ("assistant", "🙂!")]], TURNS_TYPE)
    [result] = assemble_turns(turns, ChatTemplate()).to_pylist()
    assert (
        result["formatted"]
        == "<|im_start|>user\né<\\|im_end|><|im_end|>\n<|im_start|>assistant\n🙂!<|im_end|>\n"
    )
    assert result["loss_spans"] == [{"start": 62, "end": 64}]
    [result] = assemble_turns(
        turns, ChatTemplate("[#go]", "[#stop]", train_on_end=True)
    ).to_pylist()
    assert [
        result["formatted"][span["start"] : span["end"]]
        for span in result["loss_spans"]
    ] == ["🙂![#stop]"]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(
            st.tuples(ROLE_STRATEGY, EDGE_CASE_TEXT_STRATEGY), min_size=1, max_size=4
        ),
        min_size=1,
        max_size=3,
    )
)
def test_escaping_prevents_turn_injection_and_preserves_loss_mask(conversations):
    template = ChatTemplate()
    for turns, result in zip(
        conversations,
        assemble_turns(pa.array(conversations, TURNS_TYPE), template).to_pylist(),
    ):
        text = result["formatted"]
        assert text.count("<|") == 2 * len(turns)
        assert template.read_turns(text) == turns
        loss_texts = [
            template.unescape(text[span["start"] : span["end"]])
            for span in result["loss_spans"]
        ]
        assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate("<|start|>", "[end]")


def test_digests_handle_edge_cases_and_long_conversations(spark):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, None, None),
        (2, 0, "user", "b"),
        *[(2, 0, "user", "a")] * 2,
        (2, -1, "tool\n", ""),
    ]
    rows += [(None, 0, "assistant", "nobody's"), (3, 0, "user", "unanswered")]
    rows += [
        (4, turn, ("user", "assistant")[turn % 2], f"<|{turn}")
        for turn in range(-1500, 2500)
    ]
    turns_df = add_conflicting_columns(
        create_df(spark, rows[::-1], queries.CONVERSATIONS_SCHEMA)
    )
    assert collect_sorted_rows(
        queries.compute_formatted_digests(turns_df).drop("formatted_chars")
    ) == compute_expected_digests(rows)
    assert (
        collect_sorted_rows(queries.compute_formatted_digests(turns_df.limit(0))) == []
    )


def test_splits_long_conversation_with_tied_turn_numbers(spark):
    turns_df = create_df(
        spark, [(1, 0, "user", "x" * 74)] * 100, queries.CONVERSATIONS_SCHEMA
    )
    parts_df = format_conversations(turns_df, max_part_bytes=1000).select(
        "part", "n_turns"
    )
    assert collect_sorted_rows(parts_df) == [(part, 10) for part in range(10)]


def test_digest_query_matches_reference(spark, small_data):
    expected = compute_expected_digests(
        fetch_sql_rows(
            small_data, "SELECT conv_id, turn, role, text FROM conversations"
        )
    )
    assert (
        collect_sorted_rows(
            queries.conversation_digests(spark, small_data).drop("formatted_chars")
        )
        == expected
    )
