"""Exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter of the bits that are set at least twice. The second pass probes it:
a text with an unset bit is guaranteed unique and skips the shuffle, and the rest are grouped by SHA-256.
The filter is only an optimisation; false positives are shuffled but do not affect the result.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null is treated as an
empty string, and texts are hashed in full regardless of length.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.arrays import GOLDEN_GAMMA, mix64, pack_by_bucket, unpack_column
from wordtide.llm.frames import wrap_rows, materialize, unwrap_rows, sanitize_text
from wordtide.operators.joins import skew_join

MAX_FILTER_BYTES = 128 << 20
_N_HASHES = 3
# Few bits are set twice, so the counting filter is folded into a much smaller bitmap before broadcasting.
_COUNTED_BITS_PER_ROW = 32
_BROADCAST_BITS_PER_ROW = 4
_MIN_SEGMENTS_LOG2 = 6
_MAX_SEGMENT_BITS_LOG2 = 24
# Matches whitespace runs except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D]\s*|\x20\s+"


def text_digest(text: str) -> Column:
    """Return the 32-byte SHA-256 digest of the normalised text."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(sanitize_text(text), _IRREGULAR_WHITESPACE_PATTERN, " "),
            256,
        )
    )


def find_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row, reading texts once.

    `keep_id` is the smallest `key` among equal texts, or null if all their keys are null. Repeated rows
    all count towards `group_size` and get the same `kept` value. Empty input returns no rows.
    """
    digests = materialize(
        docs.select(F.col(key).alias("doc_id"), text_digest(text).alias("digest"))
    )
    is_candidate = build_duplicate_filter(digests, max_filter_bytes)(F.col("digest"))
    candidates = materialize(digests.filter(is_candidate))
    groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    unique = digests.filter(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    return unique.unionByName(
        skew_join(candidates, materialize(groups), ["digest"], ["doc_id"])
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Keep exactly one row per text, choosing the smallest `key` (nulls last) and preserving all columns.

    Each task shuffles only its top-ranked row per text, so large duplicate groups do not cause skew.
    """
    hashed = wrap_rows(docs, key=F.col(key), digest=text_digest(text))
    is_candidate = build_duplicate_filter(hashed, max_filter_bytes)(F.col("digest"))
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.asc_nulls_last("key"))
    )
    deduplicated = (
        hashed.filter(is_candidate)
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
    )
    return unwrap_rows(hashed.filter(~is_candidate)).union(unwrap_rows(deduplicated))


def build_duplicate_filter(
    rows: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column], Column]:
    """Build a predicate that matches every duplicated value in the `digest` column, with few false positives.

    Tasks shuffle their bit positions to the corresponding filter segment, each at most twice per batch.
    Segments are merged independently, and their number scales with the input. The collected and
    broadcast bitmap uses under one byte per row and never exceeds `max_bytes`. False positives become
    common above roughly eight rows per bitmap byte.
    """
    n_rows = max(rows.count(), 1 << 10)
    counted_log2 = (_COUNTED_BITS_PER_ROW * n_rows - 1).bit_length()
    broadcast_log2 = min(
        (_BROADCAST_BITS_PER_ROW * n_rows - 1).bit_length(),
        (8 * max_bytes).bit_length() - 1,
    )
    fold_log2 = counted_log2 - broadcast_log2
    segment_log2 = max(
        min(counted_log2 - _MIN_SEGMENTS_LOG2, _MAX_SEGMENT_BITS_LOG2), fold_log2 + 3
    )

    def emit_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, counts = np.unique(
                _bloom_bit_positions(batch[0], counted_log2), return_counts=True
            )
            bits = np.concatenate([bits, bits[counts > 1]])
            yield pack_by_bucket(
                bits >> segment_log2,
                bits=(bits % (1 << segment_log2)).astype(np.uint32),
            )

    def merge_segment(
        segment_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = np.zeros((2, 1 << segment_log2), bool)
        for batch in batches:
            bits, counts = np.unique(
                unpack_column(batch["bits"], np.uint32), return_counts=True
            )
            seen_twice[bits[seen_once[bits] | (counts > 1)]] = True
            seen_once[bits] = True
        folded = np.packbits(
            seen_twice.reshape(-1, 1 << fold_log2).any(axis=1), bitorder="little"
        )
        yield pa.record_batch(
            {"bucket": pa.repeat(segment_key[0], 1), "bits": [folded.tobytes()]}
        )

    schema = "bucket int, bits binary"
    segments = (
        rows.select(F.xxhash64("digest"))
        .mapInArrow(emit_bit_positions, schema)
        .groupBy("bucket")
    )
    merged = segments.applyInArrow(merge_segment, schema).toArrow()
    bitmap = np.zeros(
        (1 << (counted_log2 - segment_log2), 1 << (segment_log2 - fold_log2 - 3)),
        np.uint8,
    )
    bitmap[merged["bucket"].to_numpy()] = unpack_column(
        merged["bits"], np.uint8
    ).reshape(-1, bitmap.shape[1])
    broadcast_bitmap = rows.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @F.arrow_udf("boolean")
    def all_bits_set(hashes: pa.Array) -> pa.Array:
        bits = _bloom_bit_positions(hashes, broadcast_log2)
        return pa.array(
            (broadcast_bitmap.value[bits >> 3] >> (bits & 7) & 1).all(axis=0)
        )

    return lambda digest: all_bits_set(F.xxhash64(digest))


def _bloom_bit_positions(hashes: pa.Array, size_log2: int) -> np.ndarray:
    """Return bit positions in a filter of `2 ** size_log2` bits, with one row per hash function.

    Halving the filter size merges adjacent positions.
    """
    salts = np.arange(_N_HASHES, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
    return (
        mix64(hashes.to_numpy().view(np.uint64) + salts) >> np.uint64(64 - size_log2)
    ).view(np.int64)
