"""Dictionary-based segmentation of text in which Han words are written without spaces.

Text is lowercased. Han runs are segmented with a dictionary, any other alphanumeric run is one word,
and all remaining characters are delimiters.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.lattice import Lattice, Trie, build_trie
from wordtide.functions.text import han_ngrams, is_han, unicode_lower
from wordtide.operators.joins import skew_join

WORD_COUNTS_TYPE = "array<struct<word: string, cnt: bigint>>"
MAX_BROADCAST_WORDS = 4_000_000
MAX_INLINED_STOP_WORDS = 2_000
# A word list is collected to the driver only if its size in bytes is at most this value times its row limit.
_BYTES_PER_ALLOWED_WORD = 32
# Long pages produce large Arrow batches; processing them in slices keeps the arrays in the CPU cache.
_SLICE_BYTES = 1 << 20


class Segmenter:
    """Dictionary-based word segmenter for text columns.

    `entries` has `word` and, for the probabilistic methods, a `score` holding the word's log
    probability. An out-of-vocabulary Han character scores `unknown_score`.

    A dictionary of up to `max_broadcast_words` words and, by default, 128 MB is broadcast, so segmentation
    needs no shuffle. A larger one stays distributed, and each text is joined to just the entries that
    occur in it. Both strategies produce the same words.
    """

    def __init__(
        self,
        entries: DataFrame,
        unknown_score: float = 0.0,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ):
        score = F.col("score") if "score" in entries.columns else F.lit(0.0)
        self.entries = entries.filter(is_han(F.col("word"))).select(
            "word", score.alias("score")
        )
        self.unknown_score = unknown_score
        self._trie = None
        if (
            table := _collect_if_bounded(self.entries, max_broadcast_words)
        ) is not None:
            trie = build_trie(table["word"].combine_chunks(), table["score"].to_numpy())
            self._trie = entries.sparkSession.sparkContext.broadcast(tuple(trie))

    @classmethod
    def from_frequencies(
        cls, lexicon: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> "Segmenter":
        """Build a segmenter from each word's maximum `frequency`, using add-one smoothing.

        Out-of-vocabulary characters get a weight of 1.
        """
        weights = (
            lexicon.filter(F.col("word").isNotNull())
            .groupBy("word")
            .agg((F.greatest(F.max("frequency"), F.lit(0)) + 1.0).alias("weight"))
        )
        log_total = math.log(weights.agg(F.sum("weight")).first()[0] or 1.0)
        entries = weights.select("word", (F.log("weight") - log_total).alias("score"))
        return cls(entries, -log_total, max_broadcast_words)

    def split(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `words`, segmenting Han runs by forward maximum matching with a single-character fallback."""
        return self._apply(df, text, _segment_forward, {"words": "array<string>"})

    def count(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `counts`: the distinct words that `split` finds in each text, each with its `cnt`."""
        return self._apply(
            df, text, _count_segmented_words, {"counts": WORD_COUNTS_TYPE}
        )

    def split_both_ways(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `forward` and `backward`: the words found by maximum matching in each direction."""
        return self._apply(
            df,
            text,
            _segment_bidirectional,
            {"forward": "array<string>", "backward": "array<string>"},
        )

    def split_most_probable(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `words`, the segmentation with the highest total score, and that score as `log_prob`."""
        return self._apply(
            df,
            text,
            _segment_most_probable,
            {"words": "array<string>", "log_prob": "double"},
        )

    def weigh_all_cuts(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `uses`: every candidate word occurrence, with `share`, its marginal probability over all segmentations."""
        return self._apply(
            df,
            text,
            _compute_expected_counts,
            {"uses": "array<struct<word: string, share: double>>"},
        )

    def _apply(
        self,
        df: DataFrame,
        text: Column,
        segment_fn: Callable[[Lattice], list[pa.Array]],
        output_types: dict[str, str],
    ) -> DataFrame:
        broadcast_trie = self._trie
        unknown_score = self.unknown_score
        output_names = list(output_types)

        def segment(*columns: pa.Array) -> pa.Array:
            texts, results = columns[0], []
            slice_size = max(1, len(texts) * _SLICE_BYTES // max(texts.nbytes, 1))
            for start in range(0, len(texts), slice_size):
                if broadcast_trie is None:
                    words, scores = (
                        columns[1].slice(start, slice_size).flatten().flatten()
                    )
                    trie = build_trie(words, scores.to_numpy())
                else:
                    trie = Trie(*broadcast_trie.value)
                lattice = Lattice(texts.slice(start, slice_size), trie, unknown_score)
                results.append(
                    pa.StructArray.from_arrays(segment_fn(lattice), output_names)
                )
            return pa.concat_arrays(results)

        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in output_types.items()
        )
        # The UDF is deterministic. The flag only stops the optimizer from duplicating the call into filters.
        udf = F.arrow_udf(segment, schema).asNondeterministic()
        normalized = df.withColumn("_text", unicode_lower(F.make_valid_utf8(text)))
        if broadcast_trie is None:
            result = self._with_own_entries(normalized).withColumn(
                "_cut", udf("_text", "_entries")
            )
        else:
            result = normalized.withColumn("_cut", udf("_text"))
        return result.select(*df.columns, "_cut.*")

    def _with_own_entries(self, df: DataFrame) -> DataFrame:
        """Add `_entries`, the dictionary entries that occur in `_text`. Texts are deduplicated before matching."""
        keyed = df.withColumn("_digest", F.sha2("_text", 256))
        lengths = self.entries.select(F.length("word")).distinct().collect()
        ngrams = F.concat(
            *[
                F.array_distinct(han_ngrams(F.col("_text"), length))
                for (length,) in lengths
            ]
        )
        candidates = (
            keyed.select("_digest", "_text")
            .distinct()
            .select("_digest", F.explode(ngrams).alias("word"))
        )
        matched_entries = (
            skew_join(
                candidates, self.entries.distinct(), ["word"], ["_digest"], "inner"
            )
            .groupBy("_digest")
            .agg(F.collect_list(F.struct("word", "score")).alias("_entries"))
        )
        return skew_join(keyed, matched_entries, ["_digest"], df.columns)


def filter_stop_word_rows(
    df: DataFrame, stop_words: DataFrame, word_col: str = "word"
) -> DataFrame:
    """Drop the rows whose `word_col` equals a lowercased stop word.

    Spark broadcasts the stop words if their measured size allows it, and uses a shuffle join otherwise.
    """
    normalized_stop_words = stop_words.select(unicode_lower("word").alias("_stop_word"))
    return df.join(
        normalized_stop_words, F.col(word_col) == F.col("_stop_word"), "left_anti"
    )


def remove_stop_words_from_arrays(
    df: DataFrame,
    key: str,
    stop_words: DataFrame,
    max_inlined: int = MAX_INLINED_STOP_WORDS,
) -> DataFrame:
    """Remove stop words from each `words` array, preserving order, and return (`key`, words).

    A short stop word list is inlined in the plan. For a longer one, the arrays are exploded and anti-joined.
    """
    stop_table = _collect_if_bounded(
        stop_words.select(unicode_lower("word").alias("word")).dropna(), max_inlined
    )
    if stop_table is not None:
        stop_set = set(stop_table["word"].to_pylist())
        return df.select(
            key, F.filter("words", lambda word: ~word.isin(stop_set)).alias("words")
        )
    exploded = df.select(key, F.posexplode("words").alias("pos", "word"))
    ordered_words = F.sort_array(F.collect_list(F.struct("pos", "word")))
    filtered = (
        filter_stop_word_rows(exploded, stop_words)
        .groupBy(key)
        .agg(ordered_words["word"].alias("kept"))
    )
    empty_defaults = df.select(key, F.slice("words", 1, 0).alias("words"))
    return empty_defaults.join(filtered, key, "left").select(
        key, F.coalesce("kept", "words").alias("words")
    )


def _collect_if_bounded(entries: DataFrame, max_rows: int) -> pa.Table | None:
    """Measure `entries`, then collect them as an Arrow table, or return None if over the row or byte limit."""
    n_rows, n_bytes = entries.agg(F.count("*"), F.sum(F.octet_length("word"))).first()
    return (
        entries.toArrow()
        if n_rows <= max_rows and (n_bytes or 0) <= max_rows * _BYTES_PER_ALLOWED_WORD
        else None
    )


def _segment_forward(lattice: Lattice) -> list[pa.Array]:
    return [lattice.words(lattice.longest_from_left())]


def _count_segmented_words(lattice: Lattice) -> list[pa.Array]:
    words = lattice.words(lattice.longest_from_left())
    encoded = words.flatten().dictionary_encode()
    n_codes = len(encoded.dictionary) + 1
    text_word_keys = (
        words.value_parent_indices().to_numpy() * n_codes + encoded.indices.to_numpy()
    )
    unique_keys, counts = np.unique(text_word_keys, return_counts=True)
    text_indices, codes = np.divmod(unique_keys, n_codes)
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(codes), counts], ["word", "cnt"]
    )
    return [lattice.per_text(lattice.bounds[text_indices], entries)]


def _segment_bidirectional(lattice: Lattice) -> list[pa.Array]:
    return [
        lattice.words(lattice.longest_from_left()),
        lattice.words(lattice.longest_from_right()),
    ]


def _segment_most_probable(lattice: Lattice) -> list[pa.Array]:
    path = lattice.best_path()
    return [lattice.words(path), pa.array(lattice.path_scores(path))]


def _compute_expected_counts(lattice: Lattice) -> list[pa.Array]:
    order = np.argsort(lattice.starts, kind="stable")
    starts = lattice.starts[order]
    fields = [
        lattice.substrings(starts, lattice.ends[order]),
        pa.array(lattice.edge_shares()[order]),
    ]
    return [
        lattice.per_text(starts, pa.StructArray.from_arrays(fields, ["word", "share"]))
    ]
