"""Vectorised formatting of conversations as training text with a loss mask.

A turn has five segments: start marker, role, newline, content and end marker. Their byte lengths give
cumulative offsets, and each segment type is then scattered into one preallocated Arrow buffer for all
turns at once. This avoids building a string per turn.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.numbers import integer_divide
from wordtide.llm.arrays import (
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    ranges,
)
from wordtide.llm.frames import sliced_udf, struct_array, sanitize_text

TURNS_PER_SECTION = 1024
MAX_PART_BYTES = 4 << 20
_ESCAPE = "\\"
_MAX_TURN_NUMBER = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `start`, the role, a newline, the content, `end` and a newline.

    Both markers begin with the same two characters, `<|` by default. In roles and contents, a backslash
    is inserted after every `<` that precedes `|` or a backslash. This prevents injection of these or similar
    markers, and removing the backslash restores the text. A newline in a role is escaped as `<\\n`.
    The loss mask covers the contents of `trained_roles` and, with `train_on_end`, their end markers.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self):
        prefix = self.start[:2]
        markers = self.start + self.end
        if (
            len({*prefix, _ESCAPE, "n"}) < 4
            or not self.end.startswith(prefix)
            or markers.count(prefix[0]) > 2
        ):
            raise ValueError(
                "the markers must open with the same two distinct symbols, and use the first only there"
            )

    def escape(self, texts: pa.Array) -> pa.Array:
        for next_char in (_ESCAPE, self.start[1]):
            texts = pc.replace_substring(
                texts, self.start[0] + next_char, self.start[0] + _ESCAPE + next_char
            )
        return texts

    def escape_roles(self, roles: pa.Array) -> pa.Array:
        return pc.replace_substring(
            self.escape(roles), "\n", f"{self.start[0]}{_ESCAPE}n"
        )

    def unescape(self, text: str) -> str:
        return text.replace(self.start[0] + _ESCAPE, self.start[0])

    def read_turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text back into the original (role, content) pairs."""
        turns = re.findall(
            f"{re.escape(self.start)}(.*?)\n(.*?){re.escape(self.end)}\n",
            formatted,
            re.DOTALL,
        )
        escaped_newline = f"{self.start[0]}{_ESCAPE}n"
        return [
            (self.unescape(role.replace(escaped_newline, "\n")), self.unescape(content))
            for role, content in turns
        ]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Apply a chat template, returning `conv_id`, `section`, `part`, `n_turns`, `formatted` and `loss_spans`.

    A loss span has a `start` and an exclusive `end`, in code points of `formatted`. A typical conversation
    produces one row. To bound task memory and row size, long conversations are split into sections every
    `TURNS_PER_SECTION` turn numbers, and sections into parts every `max_part_bytes`. Turns are never split,
    and ordering the rows by section and part reconstructs the conversation.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null conversation ID form one
    conversation. Empty input produces no rows.
    """
    turn_window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "text"
    )
    n_bytes = (
        F.octet_length("role").cast("long")
        + F.octet_length("text")
        + len(template.start + template.end)
    )
    byte_offset = (
        F.sum(n_bytes).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - n_bytes
    )
    assemble_udf = sliced_udf(
        lambda _, conversations: assemble_turns(conversations, template),
        "formatted string, loss_spans array<struct<start: long, end: long>>",
        size_of=lambda sizes: sizes,
    )
    return (
        turns_df.select(
            F.col(conversation_col).alias("conv_id"),
            section_index(turn_col).alias("section"),
            _turn_number(turn_col).alias("turn"),
            sanitize_text(role_col).alias("role"),
            sanitize_text(text_col).alias("text"),
        )
        .withColumn("part", integer_divide(byte_offset, max_part_bytes))
        .groupBy("conv_id", "section", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
                "turns"
            ),
            F.sum(n_bytes).alias("size"),
        )
        .withColumn("assembled", assemble_udf("size", "turns"))
        .select(
            "conv_id",
            "section",
            "part",
            F.size("turns").alias("n_turns"),
            "assembled.*",
        )
    )


def section_index(turn_col: str) -> Column:
    """Return the index of the conversation section that contains the turn."""
    return integer_divide(_turn_number(turn_col), TURNS_PER_SECTION)


def assemble_turns(conversations: pa.Array, template: ChatTemplate) -> pa.Array:
    """Build the `formatted` text and `loss_spans` for each list of turns with `role` and `text` fields."""
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(pc.list_value_length(conversations).to_numpy())
    start, newline, end = (
        pa.repeat(literal, len(turns))
        for literal in (template.start, "\n", f"{template.end}\n")
    )
    roles = template.escape_roles(turns.field("role"))
    contents = template.escape(turns.field("text"))
    segments = [start, roles, newline, contents, end]
    stride = len(segments)

    n_bytes = np.column_stack(
        [pc.binary_length(segment).to_numpy() for segment in segments]
    )
    byte_offsets = lengths_to_offsets(n_bytes.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        output[ranges(byte_offsets[i:-1:stride], n_bytes[:, i])] = (
            get_bytes_and_offsets(segment)[0]
        )
    text_offsets = pa.py_buffer(byte_offsets[turn_offsets * stride].astype(np.int32))
    formatted = pa.Array.from_buffers(
        pa.string(), len(conversations), [None, text_offsets, buffer]
    )

    char_offsets = lengths_to_offsets(
        np.column_stack(
            [pc.utf8_length(segment).to_numpy() for segment in segments]
        ).ravel()
    )
    base_offsets = np.repeat(
        char_offsets[turn_offsets[:-1] * stride], np.diff(turn_offsets)
    )
    is_trained = pc.is_in(
        turns.field("role"), pa.array(template.trained_roles, pa.string())
    )
    loss_turns = np.flatnonzero(is_trained.to_numpy(zero_copy_only=False))
    *_, content_starts, content_ends = (
        char_offsets[:-1].reshape(-1, stride)[loss_turns].T - base_offsets[loss_turns]
    )
    spans = struct_array(
        start=content_starts,
        end=content_ends + (len(template.end) if template.train_on_end else 0),
    )
    return struct_array(
        formatted=formatted,
        loss_spans=list_array(spans, np.searchsorted(loss_turns, turn_offsets)),
    )


def _turn_number(turn_col: str) -> Column:
    return F.coalesce(F.col(turn_col).cast("long"), F.lit(_MAX_TURN_NUMBER))
