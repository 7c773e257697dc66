"""Size-aware candidate generation for a set-similarity join (Deng, Tao and Li, 2018), using prefix filtering.

With tokens sorted by ascending frequency, the first few tokens shared by two similar sets fall in a short
prefix of each. Small sets enumerate all fixed-size subsets of their prefix and are compared only with sets
that have the same subset. That is too expensive for large sets, which scan the inverted lists of their
prefix tokens instead. The size boundary between small and large is chosen to minimise the estimated cost.

Subsets and inverted lists are both represented as buckets. A posting has `bucket`, `id`, `size`, `probes`
(false for a small set that is indexed only so large sets can find it) and `reach`, an upper bound on the
set's overlap with any set that it first matches in this bucket.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.numbers import hash_bucket
from wordtide.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    slices_by_size,
    unpack_column,
)
from wordtide.llm.frames import materialize
from wordtide.llm.shingles import PARITY_WORDS
from wordtide.operators.joins import skew_join

# Caps the size of the cost histogram. Well below this set size, subsets already outnumber the list entries they avoid.
MAX_SIZE_BOUNDARY = 1024
# Shuffling one posting costs about as much as this many comparisons within a bucket.
_POSTING_COST = 100
_COMPARISON_BATCH_SIZE = 1 << 17


def meets_jaccard_threshold(threshold: Fraction, size_a, size_b, overlap):
    """Check whether sets with the given sizes and `overlap` meet the Jaccard threshold. Accepts columns or arrays."""
    return (
        threshold.numerator + threshold.denominator
    ) * overlap >= threshold.numerator * (size_a + size_b)


def prefixes(sets_df: DataFrame, threshold: Fraction, subset_size: int) -> DataFrame:
    """Return `id`, `size`, the sorted prefix `tokens` and the first token's `reach` for each set that may have a match.

    `list_work` counts the other sets in those tokens' inverted lists. Tokens that occur in only one set are dropped.
    """
    tokens_df = sets_df.select("id", "size", F.explode("shingles").alias("token"))
    frequencies_df = materialize(
        tokens_df.groupBy("token").count().filter(F.col("count") > 1)
    )
    descending_window = Window.partitionBy("id", "size").orderBy(
        F.desc("count"), F.desc("token")
    )
    return (
        skew_join(tokens_df, frequencies_df, ["token"], ["id"], "inner")
        .withColumn("reach", F.row_number().over(descending_window).cast("long"))
        .filter(
            threshold.denominator * (F.col("reach") + subset_size - 1)
            >= threshold.numerator * F.col("size")
        )
        .groupBy("id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tokens"
            ),
            F.max("reach").alias("reach"),
            F.sum(F.col("count") - 1).alias("list_work"),
        )
        .filter(F.size("tokens") >= subset_size)
    )


def choose_size_boundary(prefixes_df: DataFrame, subset_size: int) -> int:
    """Return the largest set size to treat as small, minimising the total cost of postings and comparisons.

    The number of sets sharing a subset is estimated from subsets of adjacent tokens. Near-duplicates share almost
    all their subsets and gain nothing from enumeration; unrelated sets of frequent tokens share very few.
    """
    eligible_df = prefixes_df.filter(F.col("size") <= MAX_SIZE_BOUNDARY)
    n_tokens = F.size("tokens")
    n_subsets = math.prod((n_tokens - i) / (i + 1) for i in range(subset_size))
    posting_costs_df = eligible_df.select(
        "size",
        (_POSTING_COST * (n_subsets - n_tokens) - F.col("list_work")).alias("extra"),
    )
    starts = F.sequence(F.lit(1), n_tokens - subset_size + 1)
    subset_hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice("tokens", start, subset_size))
    )
    comparison_costs_df = (
        eligible_df.select(
            "size",
            (n_subsets / F.size(starts)).alias("weight"),
            F.explode(subset_hashes).alias("subset"),
        )
        .groupBy("subset")
        .agg(
            F.min("size").alias("size"),
            ((F.count("*") - 1) * F.sum("weight")).alias("extra"),
        )
    )
    extra_costs = sorted(
        posting_costs_df.union(comparison_costs_df.drop("subset"))
        .groupBy("size")
        .sum("extra")
        .collect()
    )
    return min(
        zip(
            accumulate((cost for _, cost in extra_costs), initial=0),
            [0, *(size for size, _ in extra_costs)],
        )
    )[1]


def build_postings(
    prefixes_df: DataFrame, threshold: Fraction, subset_size: int, size_boundary: int
) -> DataFrame:
    """Build subset postings for sets up to `size_boundary`, and the inverted-list postings that larger sets scan."""
    tokens = F.col("tokens")
    is_large = F.col("size") > size_boundary

    def make_posting(bucket: Column, n_skipped: Column, probes: Column) -> Column:
        return F.struct(
            bucket.alias("bucket"),
            (F.col("reach") - n_skipped).alias("reach"),
            probes.alias("probes"),
        )

    def extend_subsets(subsets: Column, _: int) -> Column:
        def append_later_token(subset: Column) -> Column:
            return F.transform(
                F.slice(tokens, subset.next + 1, F.size(tokens)),
                lambda token, i: _subset_struct(
                    F.xxhash64(subset.key, token), subset.next + i + 1
                ),
            )

        return F.flatten(F.transform(subsets, append_later_token))

    subsets = reduce(
        extend_subsets,
        range(subset_size),
        F.array(_subset_struct(F.lit(0).cast("long"), F.lit(0))),
    )
    subset_postings = F.transform(
        subsets,
        lambda subset: make_posting(subset.key, subset.next - subset_size, F.lit(True)),
    )
    indexed_tokens = F.slice(tokens, 1, F.size(tokens) - subset_size + 1)
    token_postings = F.transform(
        indexed_tokens, lambda token, i: make_posting(token, i, is_large)
    )
    may_match_large = (
        threshold.denominator * F.col("size") > threshold.numerator * size_boundary
    )
    posting_arrays = F.array_compact(
        F.array(
            F.when(~is_large, subset_postings), F.when(may_match_large, token_postings)
        )
    )
    return prefixes_df.select("id", "size", F.inline(F.flatten(posting_arrays)))


def find_multi_group_buckets(postings_df: DataFrame) -> DataFrame:
    """Return buckets spanning multiple groups, with `n_postings`, the largest group (`main`) and its count `n_main`."""
    return (
        postings_df.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n_postings"),
            F.max(F.struct("count", "group")).alias("largest"),
        )
        .select(
            "bucket",
            "n_postings",
            F.col("largest.group").alias("main"),
            F.col("largest.count").alias("n_main"),
        )
        .filter(F.col("n_postings") > F.col("n_main"))
    )


def scan_buckets(
    postings_df: DataFrame,
    multi_group_buckets_df: DataFrame,
    sets_df: DataFrame,
    threshold: Fraction,
    block_size: int,
) -> DataFrame:
    """Return each bucket's cross-group candidate pairs (`a`, `b`) that pass the size, position and parity filters.

    Each bucket is hashed into blocks of about `block_size` postings, and block pairs are compared independently
    to spread skewed buckets across the cluster. Blocks of the largest group are not compared with each other.
    """
    n_other_blocks = F.ceil((F.col("n_postings") - F.col("n_main")) / block_size)
    n_main_blocks = F.ceil(F.col("n_main") / block_size)
    is_main = F.col("group") == F.col("main")
    main_block = n_other_blocks + hash_bucket(n_main_blocks, "id")
    block = F.when(is_main, main_block).otherwise(hash_bucket(n_other_blocks, "id"))
    n_blocks_to_compare = F.when(is_main, n_other_blocks).otherwise(
        n_other_blocks + n_main_blocks
    )
    member = F.struct("block", "id", "group", "size", "reach", "probes", "parity")

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_candidate_pairs(
                batch["members"],
                batch["is_one_block"].to_numpy(zero_copy_only=False),
                threshold,
            )

    return (
        skew_join(postings_df, multi_group_buckets_df, ["bucket"], ["id"], "inner")
        .join(sets_df.select("id", "size", "parity"), ["id", "size"])
        .withColumn("block", block)
        .withColumn(
            "opposite", F.explode(F.sequence(F.lit(0), n_blocks_to_compare - 1))
        )
        .groupBy(
            "bucket",
            F.least("block", "opposite").alias("low"),
            F.greatest("block", "opposite").alias("high"),
        )
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .select("members", (F.col("low") == F.col("high")).alias("is_one_block"))
        .mapInArrow(compare_blocks, "a long, b long")
    )


def _subset_struct(key: Column, next_index: Column) -> Column:
    return F.struct(key.alias("key"), next_index.alias("next"))


def _generate_candidate_pairs(
    tiles: pa.Array, is_one_block: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs from each tile (block pair): within the block if it has one, across blocks if two."""
    members = tiles.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(tiles).to_numpy())
    block, ids, group, size, max_overlap, probes = (
        field.to_numpy(zero_copy_only=False) for field in members.flatten()[:-1]
    )
    parity = unpack_column(members.field("parity"), np.uint64).reshape(-1, PARITY_WORDS)
    tile_ids = offsets_to_run_ids(offsets)
    block_keys = tile_ids << 32 | block
    first_candidate = np.where(
        is_one_block[tile_ids],
        np.arange(1, len(tile_ids) + 1),
        np.searchsorted(block_keys, block_keys, "right"),
    )
    n_candidates = offsets[1:][tile_ids] - first_candidate
    for row_slice in slices_by_size(n_candidates, _COMPARISON_BATCH_SIZE):
        a = np.repeat(
            np.arange(row_slice.start, row_slice.stop), n_candidates[row_slice]
        )
        b = ranges(first_candidate[row_slice], n_candidates[row_slice])
        may_match = meets_jaccard_threshold(
            threshold, size[a], size[b], np.minimum(max_overlap[a], max_overlap[b])
        )
        passed = np.flatnonzero(
            may_match & (group[a] != group[b]) & (probes[a] | probes[b])
        )
        a, b = a[passed], b[passed]
        hamming_distance = np.bitwise_count(parity.take(a, 0) ^ parity.take(b, 0)).sum(
            axis=1, dtype=np.int64
        )
        passed = meets_jaccard_threshold(
            threshold, size[a], size[b], (size[a] + size[b] - hamming_distance) // 2
        )
        a, b = ids[a[passed]], ids[b[passed]]
        yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})
