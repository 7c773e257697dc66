"""Helpers for vectorised, executor-side processing of Arrow strings as flat NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices of this size.
SLICE_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. The words of text `i` are `distinct[index[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    def expand(self, values_per_word: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its list in `values_per_word`, returning the flattened values and per-text offsets."""
        lists = values_per_word.take(self.index)
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()[
            self.offsets
        ].astype(np.int64)

    def split_further(self, parts: pa.Array) -> "Words":
        """Replace each word with its list of strings in `parts`, dropping empty strings."""
        subwords = _words_from_lists(parts)
        return Words(
            subwords.distinct,
            *self.expand(list_array(subwords.index, subwords.offsets))
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    return _words_from_lists(pc.ascii_split_whitespace(texts))


def extract_letter_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of letters and combining marks."""
    words = split_on_whitespace(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM]+", " "
    )
    return words.split_further(pc.ascii_split_whitespace(normalized))


def _words_from_lists(lists: pa.Array) -> Words:
    tokens = lists.flatten()
    empty_indices = np.flatnonzero(pc.binary_length(tokens).to_numpy() == 0)
    encoded = (
        tokens.filter(pc.not_equal(tokens, "")) if len(empty_indices) else tokens
    ).dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, and the string offsets into it."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `get_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each column into one binary value per `bucket`, which is much cheaper to shuffle than separate rows."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = run_starts(buckets[order])
    offsets = np.append(starts, len(order))
    packed = {
        name: binary_array(values[order], offsets * values.itemsize).cast(pa.binary())
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), **packed}
    )


def unpack_column(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column produced by `pack_by_bucket` into a flat array."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return get_bytes_and_offsets(combined)[0].view(dtype)


def slices_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split items into consecutive slices, each no larger than `limit` plus the size of its last item."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def prefix_hashes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every non-empty byte prefix of each string, and the string offsets.

    Uses tabulation hashing, summing one pseudo-random number per (position, byte value) pair.
    """
    data, offsets = get_bytes_and_offsets(strings)
    lengths = np.diff(offsets)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        mix64((ranges(1, lengths) << 8 | data).view(np.uint64) * GOLDEN_GAMMA),
        out=prefix_sums[1:],
    )
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], lengths), offsets
