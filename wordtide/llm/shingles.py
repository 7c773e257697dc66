"""Convert texts to sets of word shingles, and count the shingles unique to each set across the corpus.

Words are split on ASCII whitespace, with A-Z lowercased. A shingle is the 64-bit hash of `width`
consecutive words. A text with fewer words has one shingle, and a text without words has none.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from wordtide.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    get_bytes_and_offsets,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    run_starts,
    slices_by_size,
    unpack_column,
)
from wordtide.llm.frames import sliced_udf, struct_array
from wordtide.llm.routing import MAX_FAN_OUT, BucketRouter
from wordtide.session import shuffle_width

PARITY_WORDS = 16
_SHINGLES_PER_BUCKET = 2_000_000
_MULTIPLE_OWNERS = 0


class ShingleSets:
    """Sorted, distinct shingles for a batch of texts. Those of text `i` are `values[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, texts: pa.Array, width: int):
        word_hashes, offsets = _hash_words(texts)
        n_words = np.diff(offsets)
        padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
        word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
        offsets = offsets + lengths_to_offsets(padding)

        window_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
        for i in range(width):
            window_hashes = mix64(
                window_hashes + word_hashes[i : i + len(window_hashes)] + GOLDEN_GAMMA
            )
        n_windows = np.maximum(np.diff(offsets) - width + 1, 0)
        values = window_hashes[ranges(offsets[:-1], n_windows)].view(np.int64)
        offsets = lengths_to_offsets(n_windows)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()

        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[offsets] = True
        self.values = values[is_first_occurrence[:-1]]
        self.offsets = offsets - np.searchsorted(
            np.flatnonzero(~is_first_occurrence), offsets
        )
        self.sizes = np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set as two 64-bit integers. Equal sets have equal fingerprints."""
        digests = (
            xxhash.xxh3_128_digest(self.values[start:end])
            for start, end in pairwise(self.offsets.tolist())
        )
        return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)

    def parities(self) -> pa.Array:
        """Return a parity bitmap per set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        bitmaps = np.zeros(len(self.sizes) * PARITY_WORDS, np.int64)
        word_indices = (
            offsets_to_run_ids(self.offsets) * PARITY_WORDS
            + (self.values >> 6) % PARITY_WORDS
        )
        np.bitwise_xor.at(bitmaps, word_indices, 1 << (self.values & 63))
        return binary_array(
            bitmaps, np.arange(len(self.sizes) + 1) * 8 * PARITY_WORDS
        ).cast(pa.binary())


def shingle_set(text: Column, width: int, with_shingles: bool = False) -> Column:
    """Return a struct of the set's `size`, fingerprint halves (`owner`, `check`) and optional `shingles` and `parity`."""

    def build_set_structs(texts: pa.Array) -> pa.Array:
        sets = ShingleSets(texts, width)
        owner, check = sets.fingerprints().T
        optional_fields = {}
        if with_shingles:
            optional_fields = {
                "shingles": list_array(sets.values, sets.offsets),
                "parity": sets.parities(),
            }
        return struct_array(
            size=sets.sizes, owner=owner, check=check, **optional_fields
        )

    schema = "size long, owner long, check long" + (
        ", shingles array<long>, parity binary" if with_shingles else ""
    )
    # The UDF is deterministic. It is marked nondeterministic only to stop the optimizer duplicating the call in filters.
    return sliced_udf(build_set_structs, schema).asNondeterministic()(text)


def count_unshared_shingles(
    texts_df: DataFrame, width: int, n_shingles: int
) -> DataFrame:
    """Return `n_unshared` for each set's `owner` id: a lower bound on its shingles found in no other distinct set.

    `n_shingles` is the total for the `text` column, and determines the bucket count so that each bucket fits in
    a task. Shingles are shuffled as packed 32-bit hashes, whose rare collisions can only lower the count. They are
    deduplicated within each slice of texts, so even a shingle that occurs in every text causes little skew.
    """
    min_buckets = -(-n_shingles // _SHINGLES_PER_BUCKET)
    n_partitions = shuffle_width(texts_df.sparkSession)
    n_buckets = max(min_buckets, n_partitions)
    n_tasks = max(min(min_buckets, MAX_FAN_OUT), n_partitions)
    router = BucketRouter(n_buckets, MAX_FAN_OUT)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(pc.binary_length(batch[0]).to_numpy()):
                sets = ShingleSets(batch[0][row_slice], width)
                owner_ids, first_indices = np.unique(
                    sets.fingerprints()[:, 0], return_index=True
                )
                all_shingles = sets.values[
                    ranges(sets.offsets[first_indices], sets.sizes[first_indices])
                ]
                shingle_indices, shingles = pd.factorize(all_shingles)
                owners = np.empty(len(shingles), np.int64)
                owners[shingle_indices] = np.repeat(
                    owner_ids, sets.sizes[first_indices]
                )
                owners[np.bincount(shingle_indices) > 1] = _MULTIPLE_OWNERS
                buckets = (shingles.view(np.uint64) >> 32) * np.uint64(n_buckets) >> 32
                yield router.pack(buckets, shingles.astype(np.uint32), owners)

    def count_unshared_in_bucket(bucket: pa.Table) -> pa.Table:
        owner_indices, owner_ids = pd.factorize(
            unpack_column(bucket["owners"], np.int64)
        )
        postings = np.sort(
            unpack_column(bucket["values"], np.uint32).astype(np.int64) << 32
            | owner_indices
        )
        starts = run_starts(postings >> 32)
        first = postings[starts]
        last = postings[np.append(starts[1:], len(postings)) - 1]
        counts = np.bincount(
            first[first == last] & 0xFFFFFFFF, minlength=len(owner_ids)
        ).astype(np.uint32)
        has_unshared = (counts > 0) & (owner_ids != _MULTIPLE_OWNERS)
        return pa.table(
            router.pack(
                owner_ids[has_unshared] % n_buckets,
                counts[has_unshared],
                owner_ids[has_unshared],
            )
        )

    def sum_counts_by_owner(bucket: pa.Table) -> pa.Table:
        owner_indices, owner_ids = pd.factorize(
            unpack_column(bucket["owners"], np.int64)
        )
        totals = np.bincount(
            owner_indices, unpack_column(bucket["values"], np.uint32)
        ).astype(np.int64)
        return pa.table({"owner": owner_ids, "n_unshared": totals})

    bucketed_df = router.delivered(
        texts_df.select("text").mapInArrow(bucket_shingles, router.schema)
    ).repartitionById(n_tasks, "bucket")
    partial_counts_df = router.delivered(
        bucketed_df.groupBy("bucket").applyInArrow(
            count_unshared_in_bucket, router.schema
        )
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        sum_counts_by_owner, "owner long, n_unshared long"
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word in eight-byte chunks, and return the hashes with each text's offsets into them."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(pc.ascii_lower(texts), " " * 8, "")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        ).view(np.uint64)
        return mix64(mix64(chunks) + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, n_extra_chunks)
    chunk_offsets = 8 * ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return hashes, np.searchsorted(starts, offsets)
