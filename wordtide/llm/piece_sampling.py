"""SentencePiece segmentation sampling for subword regularisation (Kudo, 2018), with lossless decoding.

A forward pass sums the probabilities of all segmentations of each distinct word. Each occurrence is then
sampled independently, backwards from the end of the word. No shuffle is needed; only the vocabulary is broadcast.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import (
    Words,
    binary_array,
    get_bytes_and_offsets,
    list_array,
    mix64,
    lengths_to_offsets,
    ranges,
)
from wordtide.llm.frames import (
    broadcast_object,
    sliced_udf,
    struct_array,
    with_struct_fields,
)
from wordtide.llm.piece_lattice import PieceLattice, PieceVocabulary

_SPACE = ord(" ")


def sample_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    seed: int = 0,
    sharpness: float = 0.3,
    key_col: str = "doc_id",
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add `piece_ids`, a segmentation of each text sampled in proportion to `probability ** sharpness`.

    A sharpness of 0 samples uniformly. The result depends only on the text, key and `seed`, so it is
    deterministic across retries, partitionings and duplicate rows. Use a different seed for each epoch.
    Null keys are treated like any other key. If `verify` is set, a `round_trip` column indicates whether
    the ids decode to the original text.

    Texts are neither truncated nor normalised. As in SentencePiece, a space is prepended, pieces never
    cross word boundaries, and unknown characters fall back to byte pieces. Empty text produces an empty
    array, and null text produces null.
    """
    if not 0 <= sharpness <= 1:
        raise ValueError("sharpness must lie between 0 and 1")
    vocab_bc = broadcast_object(docs.sparkSession, vocabulary)

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids = sample_piece_ids(
            vocab_bc.value, texts, seeds.to_numpy().view(np.uint64), sharpness
        )
        if not verify:
            return struct_array(piece_ids=ids)
        return struct_array(
            piece_ids=ids,
            round_trip=pc.equal(decode_piece_ids(vocab_bc.value, ids), texts).fill_null(
                True
            ),
        )

    schema = (
        "piece_ids array<int>, round_trip boolean" if verify else "piece_ids array<int>"
    )
    return with_struct_fields(
        docs,
        sliced_udf(encode, schema)(
            F.make_valid_utf8(text_col), F.xxhash64(F.lit(seed), key_col)
        ),
    )


def decode_pieces(
    df: DataFrame,
    vocabulary: PieceVocabulary,
    ids_col: str = "piece_ids",
    output_col: str = "text",
) -> DataFrame:
    """Decode the piece ids in `ids_col` and add the text as `output_col`.

    A null array decodes to null. Control pieces, null ids and out-of-vocabulary ids are skipped, and
    byte pieces that form invalid UTF-8 are replaced with U+FFFD.
    """
    vocab_bc = broadcast_object(df.sparkSession, vocabulary)
    decode_udf = sliced_udf(
        lambda id_lists: decode_piece_ids(vocab_bc.value, id_lists),
        "binary",
        pc.list_value_length,
    )
    return df.withColumn(
        output_col, F.make_valid_utf8(decode_udf(ids_col).cast("string"))
    )


def sample_piece_ids(
    vocabulary: PieceVocabulary, texts: pa.Array, seeds: np.ndarray, sharpness: float
) -> pa.Array:
    """Sample piece ids for each text, using one unsigned 64-bit seed per text."""
    data, offsets = get_bytes_and_offsets(texts.fill_null(""))
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], _SPACE)
    offsets = offsets + lengths_to_offsets(has_text)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = binary_array(data, boundaries).dictionary_encode()
    words = vocabulary.split_long(
        Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            boundaries.searchsorted(offsets),
        )
    )

    n_words = np.diff(words.offsets)
    word_seeds = mix64(
        np.repeat(mix64(seeds), n_words) + ranges(0, n_words).view(np.uint64)
    )
    lattice = PieceLattice(vocabulary, words.distinct)
    pieces, ends = lattice.sample(
        sharpness * vocabulary.log_probs, words.index, word_seeds
    )
    return _propagate_nulls(list_array(pieces, np.searchsorted(ends, offsets)), texts)


def decode_piece_ids(vocabulary: PieceVocabulary, ids: pa.Array) -> pa.Array:
    """Decode each list of piece ids to bytes, removing the leading space added during encoding."""
    pieces = ids.flatten().fill_null(-1).to_numpy()
    piece_bytes = vocabulary.spellings.take(
        pa.array(pieces, mask=(pieces < 0) | (pieces >= len(vocabulary)))
    )
    data, offsets = get_bytes_and_offsets(piece_bytes.fill_null(b""))
    texts = binary_array(
        data,
        offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )
    texts = pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
    return _propagate_nulls(texts.cast(pa.binary()), ids)


def _propagate_nulls(values: pa.Array, source: pa.Array) -> pa.Array:
    return pc.if_else(source.is_valid(), values, None) if source.null_count else values
