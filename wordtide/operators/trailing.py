"""Fixed-length trailing windows that end at each event: (ts - length, ts], with microsecond precision.

Events are never self-joined to the rows in their window. Each row increments a count at its timestamp and
decrements it one window length later, so every result is a running sum over those deltas.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import MICROS_PER_SECOND, align_down
from wordtide.functions.intervals import (
    count_in_sliding_window,
    flatten_intervals_by_priority,
)
from wordtide.functions.numbers import hash_bucket
from wordtide.operators.joins import as_of_join, skew_join
from wordtide.operators.ordered import BLOCK, MAX_BLOCKS, SPLIT_GROUP
from wordtide.operators.sliding import filter_valid_events
from wordtide.session import is_broadcastable, parallelism, repartition_for_work
from wordtide.storage import checkpointed

AT_BOUNDARY = "_at_edge"

DEFAULT_LENGTH_S = 10
MAX_PANE_ROWS = 2_000_000
_MAX_OVERSIZED_PANES = 1000
_ARRIVALS_PER_TASK = 500_000
_WORD_SHARDS = 32
_SPAN_SCHEMA = "pane_us bigint, at_us bigint, until_us bigint, word string, cnt bigint"


def get_word_timestamps(events: DataFrame) -> DataFrame:
    """Return (seq, word, at_us) for events with a non-null timestamp and word."""
    return filter_valid_events(events).select(
        "seq", "word", F.unix_micros("ts").alias("at_us")
    )


def compute_trailing_counts(
    events: DataFrame,
    length_s: int = DEFAULT_LENGTH_S,
    max_pane_rows: int = MAX_PANE_ROWS,
) -> DataFrame:
    """Count all rows, and rows with the same word, in each event's trailing window.

    Events keep their seq through a per-pane running sum, which needs one shuffle and no join. Only panes
    with more than `max_pane_rows` events, and the pane after each, are pre-aggregated by timestamp.

    Output columns: seq, n_rows, n_same.
    """
    rows = get_word_timestamps(events)
    length_us = length_s * MICROS_PER_SECOND
    pane = align_down(F.col("at_us"), length_us)
    oversized_panes = rows.groupBy(pane).count().filter(F.col("count") > max_pane_rows)
    oversized_starts = [
        start_us
        for start_us, _ in oversized_panes.limit(_MAX_OVERSIZED_PANES + 1).collect()
    ]
    if len(oversized_starts) > _MAX_OVERSIZED_PANES:
        return _count_by_timestamp(rows, length_s)

    def is_near_oversized(start_us: Column, *pane_offsets: int) -> Column:
        return start_us.isin(
            [
                start + offset * length_us
                for start in oversized_starts
                for offset in pane_offsets
            ]
        )

    deltas = _build_window_deltas(
        rows.withColumn("n", F.lit(1)), ["seq", "word"], length_us
    )
    deltas = repartition_for_work(
        deltas.filter(~is_near_oversized(F.col("pane_us"), 0, 1)), "pane_us"
    )
    counts = _levels(deltas, []).withColumnRenamed("cnt", "n_rows")
    counts = (
        _levels(counts, ["word"])
        .filter("is_entry")
        .select("seq", "n_rows", F.col("cnt").alias("n_same"))
    )
    if not oversized_starts:
        return counts
    return counts.union(
        _count_by_timestamp(
            rows.filter(is_near_oversized(pane, -1, 0, 1)),
            length_s,
            is_near_oversized(pane, 0, 1),
        )
    )


def _count_by_timestamp(
    rows: DataFrame, length_s: int, output_filter: Column | str = "true"
) -> DataFrame:
    """Return `compute_trailing_counts` results for rows matching `output_filter`, tolerating timestamp skew."""
    per_word = rows.groupBy("word", "at_us").agg(F.count("*").alias("n"))
    overall = per_word.groupBy("at_us").agg(F.sum("n").alias("n"))
    word_counts = _compute_trailing_sums(
        per_word, ["word"], length_s * MICROS_PER_SECOND, "n_same"
    )
    total_counts = _compute_trailing_sums(
        overall, [], length_s * MICROS_PER_SECOND, "n_rows"
    )
    if not is_broadcastable(rows):
        # Force sort-merge joins: both are nearly input-sized, which Spark can underestimate from compressed files.
        word_counts = word_counts.hint("merge")
        total_counts = total_counts.hint("merge")
    joined = skew_join(
        skew_join(rows.filter(output_filter), word_counts, ["word", "at_us"], ["seq"]),
        total_counts,
        ["at_us"],
        ["seq"],
        like=rows,
    )
    return joined.select("seq", "n_rows", "n_same")


def get_trailing_top_words(
    events: DataFrame, length_s: int = DEFAULT_LENGTH_S
) -> DataFrame:
    """Return the most frequent word in each event's trailing window.

    Each word's count is constant over spans of time, and the highest-count span gives the top word at any time.
    Selecting the top spans is associative, so it runs per vocabulary shard and then again across shards.
    Events are then as-of joined to the resulting timeline.

    Output columns: seq, leader, cnt.
    """
    rows = get_word_timestamps(events)
    spans = _build_count_spans(
        rows.groupBy("word", "at_us").agg(F.count("*").alias("n")),
        length_s * MICROS_PER_SECOND,
    )
    top_spans = _find_top_spans(_find_top_spans(spans).repartition("pane_us"))
    versions = checkpointed(
        top_spans.select("at_us", F.col("word").alias("leader"), "cnt")
    )
    return as_of_join(rows.drop("word"), versions, [], "at_us", "seq").select(
        "seq", "version.leader", "version.cnt"
    )


def with_boundary_flag(
    block_rows: DataFrame, length_s: int, allowed_lateness_s: int
) -> DataFrame:
    """Add `AT_BOUNDARY`, set if a row's window may overlap an earlier block or a later block's may include the row.

    `block_rows` is `get_word_timestamps` output split into blocks per word in seq order, with the word's running
    maximum timestamp in `newest_us`. No row may lag that by more than `allowed_lateness_s`. The condition for
    later blocks also applies to later batches.
    """
    block_window = Window.partitionBy("word", BLOCK)
    at_us = F.col("at_us")
    may_need_earlier = F.col(SPLIT_GROUP) & (
        at_us - F.min("newest_us").over(block_window) < length_s * MICROS_PER_SECOND
    )
    may_affect_later = (
        F.max("newest_us").over(block_window) - at_us
        < (allowed_lateness_s + length_s) * MICROS_PER_SECOND
    )
    return block_rows.withColumn(AT_BOUNDARY, may_need_earlier | may_affect_later)


def compute_counts_on_arrival(
    block_rows: DataFrame,
    length_s: int = DEFAULT_LENGTH_S,
    boundary_rows: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Count rows with the same word in each event's trailing window, as of that event's arrival.

    `block_rows` is `get_word_timestamps` output split into blocks per word in seq order. Each block is counted
    within one task. Frequent words span multiple blocks, so counts from earlier blocks are added to their rows.

    Cross-block counts take several scans. To scan `block_rows` only once, apply `with_boundary_flag` to it and
    pass its materialized `AT_BOUNDARY` rows as `boundary_rows`. Pass `n_rows` to bound the rows per task.

    Output columns: seq, word, cnt.
    """
    length_us = length_s * MICROS_PER_SECOND

    def count_in_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("seq")
        word_ids = block["word"].combine_chunks().dictionary_encode().indices.to_numpy()
        return block.append_column(
            "cnt",
            pa.array(
                count_in_sliding_window(word_ids, block["at_us"].to_numpy(), length_us)
            ),
        )

    join_keys = ["word", BLOCK, "at_us"]
    may_cross_blocks = (
        F.col(SPLIT_GROUP)
        if boundary_rows is None
        else F.col(SPLIT_GROUP) & F.col(AT_BOUNDARY)
    )
    cross_block_rows = (
        (block_rows if boundary_rows is None else boundary_rows)
        .filter(may_cross_blocks)
        .select("seq", *join_keys)
    )
    rows = skew_join(
        cross_block_rows,
        _count_in_earlier_blocks(cross_block_rows, length_us),
        join_keys,
        ["seq"],
    ).unionByName(
        block_rows.filter(~may_cross_blocks).select("seq", *join_keys),
        allowMissingColumns=True,
    )
    if n_rows is not None:
        n_partitions = max(
            min(n_rows // _ARRIVALS_PER_TASK, MAX_BLOCKS),
            parallelism(rows.sparkSession),
        )
        rows = rows.repartitionById(n_partitions, BLOCK)
    counts = rows.groupBy(BLOCK).applyInArrow(
        count_in_block, f"{rows.schema.toNullable().toDDL()}, cnt bigint"
    )
    return counts.select(
        "seq", "word", (F.col("cnt") + F.coalesce("n_earlier", F.lit(0))).alias("cnt")
    )


def _count_in_earlier_blocks(rows: DataFrame, length_us: int) -> DataFrame:
    """Compute `n_earlier` per word, block and timestamp: the word's in-window row count from earlier blocks.

    A word's blocks are the leaves of a binary tree. At each node the left subtree contributes counts and the
    right subtree queries them, so a row is replicated once per level instead of once per later block.
    """
    # Safe to broadcast: each split word contains a split point, so there are fewer of them than the block limit.
    block_ranges = rows.groupBy("word").agg(
        F.min(BLOCK).alias("first"), F.max(BLOCK).alias("last")
    )
    leaf_index = F.col(BLOCK) - F.col("first")
    top_level = F.length(F.bin(F.col("last") - F.col("first"))) - 1
    node_rows = (
        rows.groupBy("word", BLOCK, "at_us")
        .count()
        .join(F.broadcast(block_ranges), "word")
        .withColumn("level", F.explode(F.sequence(F.lit(0), top_level)))
        .withColumn(
            "node", F.call_function("shiftright", leaf_index, F.col("level") + 1)
        )
        .withColumn("asks", F.bit_get(leaf_index, "level") == 1)
    )
    node_keys = ["word", "level", "node"]
    left_count = F.sum(F.when(F.col("asks"), 0).otherwise(F.col("count")))
    sums = _compute_trailing_sums(
        node_rows.groupBy(*node_keys, "at_us").agg(left_count.alias("n")),
        node_keys,
        length_us,
        "n_earlier",
    )
    return (
        node_rows.filter("asks")
        .join(sums, [*node_keys, "at_us"])
        .groupBy("word", BLOCK, "at_us")
        .agg(F.sum("n_earlier").alias("n_earlier"))
    )


def _compute_trailing_sums(
    counts: DataFrame, keys: Sequence[str], length_us: int, output_col: str
) -> DataFrame:
    """Sum `n` over each timestamp's trailing window. Timestamps must be unique per key.

    Output columns: `keys`, at_us, `output_col`.
    """
    running_counts = _levels(_build_window_deltas(counts, keys, length_us), keys)
    return running_counts.filter("is_entry").select(
        *keys, "at_us", F.col("cnt").alias(output_col)
    )


def _build_window_deltas(
    counts: DataFrame, keys: Sequence[str], length_us: int
) -> DataFrame:
    """Emit a positive delta when each row enters the window and a negative delta when it expires.

    Time is bucketed into panes of one window length. A pane contains at most two deltas per microsecond and
    key, regardless of event volume.

    Output columns: `keys`, is_entry, at_us, change, pane_us.
    """
    is_entry = F.col("is_entry")
    at_us = F.col("at_us")
    n = F.col("n")
    return (
        counts.withColumn("is_entry", F.explode(F.lit([True, False])))
        .select(
            *keys,
            is_entry,
            F.when(is_entry, at_us).otherwise(at_us + length_us).alias("at_us"),
            F.when(is_entry, n).otherwise(-n).alias("change"),
        )
        .withColumn("pane_us", align_down(at_us, length_us))
    )


def _levels(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `opening`, the key's count at the start of the pane, and `cnt`, its running count after each delta.

    Every row in the window at the start of a pane expires within that pane, so panes are summed independently.
    """
    running_window = Window.partitionBy("pane_us", *keys).orderBy("at_us")
    pane_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        "opening": -F.sum(F.least("change", F.lit(0))).over(pane_window),
        "cnt": F.sum("change").over(running_window),
    }
    return deltas.withColumns(sums).withColumn("cnt", F.col("opening") + F.col("cnt"))


def _build_count_spans(counts: DataFrame, length_us: int) -> DataFrame:
    """Build time spans where a word's count is constant and positive, partitioned by pane and vocabulary shard."""
    keys = ["shard", "word"]
    deltas = _build_window_deltas(
        counts.withColumn("shard", hash_bucket(_WORD_SHARDS, "word")), keys, length_us
    )
    window_spec = Window.partitionBy("pane_us", *keys).orderBy("at_us")
    running_counts = _levels(
        repartition_for_work(deltas, "pane_us", "shard"), keys
    ).withColumns(
        {
            "next_us": F.lead("at_us").over(window_spec),
            "is_first": F.row_number().over(window_spec) == 1,
        }
    )
    # Every delta starts a span, and a pane's first delta also ends the pane's opening span.
    pane = F.col("pane_us")
    at_us = F.col("at_us")
    is_opening = F.col("opens")
    opening_flags = F.when(F.col("is_first"), F.lit([True, False])).otherwise(
        F.lit([False])
    )
    return (
        running_counts.withColumn("opens", F.explode(opening_flags))
        .select(
            pane,
            F.when(is_opening, pane).otherwise(at_us).alias("at_us"),
            F.when(is_opening, at_us)
            .otherwise(F.coalesce("next_us", pane + length_us))
            .alias("until_us"),
            "word",
            F.when(is_opening, F.col("opening")).otherwise(F.col("cnt")).alias("cnt"),
        )
        .filter((F.col("cnt") > 0) & (at_us < F.col("until_us")))
    )


def _find_top_spans(spans: DataFrame) -> DataFrame:
    """Trim spans to the intervals where they rank highest within their partition."""
    return spans.sortWithinPartitions("at_us").mapInArrow(
        _merge_top_spans, _SPAN_SCHEMA
    )


def _merge_top_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge time-ordered batches into top spans, buffering only those that a later span could still outrank."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        spans = pa.Table.from_batches([*pending, batch]).sort_by(
            [("cnt", "ascending"), ("word", "descending")]
        )
        starts, ends, top_indices = flatten_intervals_by_priority(
            spans["at_us"].to_numpy(), spans["until_us"].to_numpy()
        )
        top_rows = spans.take(top_indices)
        top_spans = pa.table(
            [top_rows["pane_us"], starts, ends, top_rows["word"], top_rows["cnt"]],
            schema=batch.schema,
        )
        n_finalized = np.searchsorted(ends, batch["at_us"][-1].as_py(), side="right")
        yield from top_spans[:n_finalized].to_batches()
        pending = top_spans[n_finalized:].to_batches()
    yield from pending
