"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

The bin-packing plan is built from the length histogram of the whole corpus (see `bin_plan`), so its
quality does not depend on partitioning. Pieces are then numbered within each length and assigned to
sequences by a broadcast join. The sizes of the histogram and the plan are bounded by the capacity.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.numbers import integer_divide
from wordtide.llm.arrays import list_array, lengths_to_offsets, ranges
from wordtide.llm.bin_plan import BinPlan, Run
from wordtide.llm.frames import (
    wrap_rows,
    broadcast_object,
    sliced_udf,
    materialize,
    struct_array,
    unwrap_rows,
    sanitize_text,
)
from wordtide.llm.token_ids import TokenEncoder
from wordtide.operators.ordered import with_row_number


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise, split and pack documents into sequences. Texts are read once and never shuffled.

    `end_id` is appended to each document's token ids, so a null or empty text has length 1. Documents
    longer than `capacity` are split into full-length pieces and a remainder. Each piece has `doc_id`,
    `piece` (zero-based), `start` (token offset in the document), `length`, `ids_crc32` (over little-endian
    32-bit ids), `sequence_id`, `offset` and, if `with_ids` is set, `ids`. Rows with a duplicate or null
    `key` are packed normally. Empty input returns no rows.
    """
    broadcast_encoder = broadcast_object(
        docs.sparkSession, TokenEncoder(tokenizer_file)
    )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_encoder.value.encode(texts)
        ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )
        n_pieces = -(-np.diff(offsets) // capacity)
        piece_indices = ranges(0, n_pieces)
        bounds = np.append(
            np.repeat(offsets[:-1], n_pieces) + piece_indices * capacity, len(ids)
        )
        pieces = struct_array(
            piece=piece_indices.astype(np.int32),
            start=piece_indices * capacity,
            length=np.diff(bounds),
            ids_crc32=pa.array(
                [zlib.crc32(piece_ids) for piece_ids in np.split(ids, bounds[1:-1])],
                pa.int64(),
            ),
            **({"ids": list_array(ids.astype(np.int32), bounds)} if with_ids else {}),
        )
        return list_array(pieces, lengths_to_offsets(n_pieces))

    fields = "piece: int, start: long, length: long, ids_crc32: long" + (
        ", ids: array<int>" if with_ids else ""
    )
    # Every text has at least one piece. `inline_outer` avoids an inferred filter that would tokenise twice.
    exploded_pieces = F.inline_outer(
        sliced_udf(tokenize_and_split, f"array<struct<{fields}>>")(sanitize_text(text))
    )
    pieces = materialize(docs.select(F.col(key).alias("doc_id"), exploded_pieces))
    return pack_items(pieces, capacity, ["doc_id", "piece", "ids_crc32"])


def pack_items(
    items: DataFrame, capacity: int, key_columns: list[str], length: str = "length"
) -> DataFrame:
    """Pack arbitrary items, adding `sequence_id` and `offset` within the sequence, both zero-based and gapless.

    Raises `ValueError` if a `length` is null or outside 1 to `capacity`. Items of equal length are ordered
    by a hash of `key_columns`, which makes the result deterministic and spreads out adjacent documents.
    `items` is read several times, so it should be a scan or be checkpointed.
    """
    wrapped = wrap_rows(
        items, length=F.col(length).cast("long"), tie=F.xxhash64(*key_columns)
    )
    counts = dict(
        wrapped.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} items have no {length} between 1 and {capacity}"
        )
    columns = (
        np.array(BinPlan(counts, capacity).runs, np.int64)
        .reshape(-1, len(Run._fields))
        .T
    )
    runs = items.sparkSession.createDataFrame(pa.table(dict(zip(Run._fields, columns))))

    index_in_run = F.col("number") - 1 - F.col("first_item")
    packed = (
        with_row_number(wrapped, ["length"], ["tie"], "number")
        .join(F.broadcast(runs), "length")
        .filter((index_in_run >= 0) & (index_in_run < F.col("n_items")))
        .withColumns(
            {
                "sequence_id": F.col("first_bin")
                + integer_divide(index_in_run, F.col("per_bin")),
                "offset": F.col("offset")
                + index_in_run % F.col("per_bin") * F.col("length"),
            }
        )
    )
    return unwrap_rows(packed, "sequence_id", "offset")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate piece `ids` per `sequence_id` in offset order, and collect the pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
