"""Distributed running aggregates that avoid processing a large group in a single task.

A plain window function sorts each partition key in a single task, which does not scale to a global
ordering or a skewed key. Here rows are range-partitioned into blocks of roughly equal size at sampled
split points. Each block is scanned independently, then offset by the aggregate of the preceding blocks.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wordtide.session import parallelism, shuffle_width

BLOCK = "_block"
SPLIT_GROUP = "_split_group"
_GROUP = "_group"

MAX_BLOCKS = 1 << 16
_BLOCKS_PER_TASK = 4
_ROWS_PER_TASK = 1_000_000
_SAMPLES_PER_BLOCK = 16


def with_blocks(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Add `BLOCK`, non-decreasing in each group's sort order, and `SPLIT_GROUP`, true if the group may span blocks.

    The `order_by` columns must be non-null integers or strings. `rows` is counted and sampled eagerly,
    so it should be a scan or be checkpointed. The split points become literals in the plan, so block
    assignment is deterministic across task retries. Pass `n_rows` to skip the count.
    """
    keys = [_GROUP, *order_by] if partition_by else list(order_by)
    keyed = rows.withColumn(_GROUP, F.xxhash64(*partition_by)) if partition_by else rows
    split_points = _sample_split_points(
        keyed.select(keys), rows.count() if n_rows is None else n_rows
    )
    if not split_points:
        return rows.withColumns({BLOCK: F.lit(0), SPLIT_GROUP: F.lit(False)})

    bounds = [
        F.from_json(F.lit(json.dumps(values)), ArrayType(keyed.schema[key].dataType))
        for key, values in zip(keys, zip(*split_points))
    ]

    def advance_search(block: Column, step: Column) -> Column:
        candidate = block + step
        meets_bound = _is_key_at_least(
            [F.col(key) for key in keys],
            [F.get(values, candidate - 1) for values in bounds],
        )
        return F.when(meets_bound, candidate).otherwise(block)

    # Run the binary search as a single fold. Chained projections would grow exponentially when the optimizer inlines them.
    steps = [1 << power for power in reversed(range(len(split_points).bit_length()))]
    is_split = (
        f"{_GROUP} IN ({', '.join({f'{point[0]}L' for point in split_points})})"
        if partition_by
        else "true"
    )
    block_cols = {
        BLOCK: F.aggregate(F.lit(steps), F.lit(0), advance_search),
        SPLIT_GROUP: F.expr(is_split),
    }
    return keyed.withColumns(block_cols).drop(_GROUP)


def with_running_aggregates(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running `sums` and `maxima`, each up to and including the current row of its group.

    Summed values must not be null. See `with_blocks` for the requirements on `rows` and `order_by`.
    """
    n_rows = rows.count()
    blocked_df = with_blocks(rows, partition_by, order_by, n_rows)
    return with_running_aggregates_in_blocks(
        blocked_df, partition_by, order_by, sums, maxima, n_rows
    ).drop(BLOCK, SPLIT_GROUP)


def with_running_aggregates_in_blocks(
    blocked_df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Like `with_running_aggregates`, but for the output of `with_blocks`. The block columns are kept.

    If `n_rows` is given, the task count scales with large inputs to keep the rows per task constant.
    """
    measures = [
        (name, value, F.sum, _add_offset) for name, value in (sums or {}).items()
    ]
    measures += [
        (name, value, F.max, F.greatest) for name, value in (maxima or {}).items()
    ]
    keys = [*partition_by, BLOCK]

    preceding_blocks = (
        Window.partitionBy(*partition_by)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocked_df.filter(SPLIT_GROUP)
        .groupBy(*keys)
        .agg(*[aggregate(value).alias(name) for name, value, aggregate, _ in measures])
        .select(
            *[F.col(key).alias(f"_carried_{key}") for key in keys],
            *[
                aggregate(name).over(preceding_blocks).alias(f"_carried_{name}")
                for name, _, aggregate, _ in measures
            ],
        )
    )

    # With only the shuffle partition count and AQE, blocks would coalesce into tasks that grow with the input.
    n_tasks = min((n_rows or 0) // _ROWS_PER_TASK, MAX_BLOCKS)
    partitioned = (
        blocked_df.repartitionById(n_tasks, BLOCK)
        if n_tasks > parallelism(blocked_df.sparkSession)
        else blocked_df
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partials = partitioned.withColumns(
        {
            name: aggregate(value).over(running_window)
            for name, value, aggregate, _ in measures
        }
    )
    # Only a block's first and last group can be split, so `offsets` has at most 2 * MAX_BLOCKS rows.
    same_block = [F.col(key).eqNullSafe(F.col(f"_carried_{key}")) for key in keys]
    return (
        partials.join(F.broadcast(offsets), same_block, "left")
        .withColumns(
            {
                name: merge(F.col(name), F.col(f"_carried_{name}"))
                for name, _, _, merge in measures
            }
        )
        .drop(*offsets.columns)
    )


def with_row_number(
    rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add the 1-based row number within each group as column `name`."""
    return with_running_aggregates(rows, partition_by, order_by, sums={name: F.lit(1)})


def _is_key_at_least(key: Sequence[Column], bound: Sequence[Column]) -> Column:
    """Check `key >= bound` lexicographically, column by column to avoid building a struct per row."""
    is_at_least = key[0] >= bound[0]
    return (
        is_at_least
        if len(key) == 1
        else is_at_least & ((key[0] > bound[0]) | _is_key_at_least(key[1:], bound[1:]))
    )


def _add_offset(local: Column, carried: Column) -> Column:
    return local + F.coalesce(carried, F.lit(0))


def _sample_split_points(keys: DataFrame, n_rows: int) -> list[Row]:
    """Return evenly spaced keys from a sample sized by the block count rather than the row count."""
    target_blocks = _BLOCKS_PER_TASK * max(
        shuffle_width(keys.sparkSession), n_rows // _ROWS_PER_TASK
    )
    n_blocks = min(target_blocks, MAX_BLOCKS, n_rows)
    if n_blocks < 2:
        return []
    sample = sorted(
        keys.sample(min(1.0, n_blocks * _SAMPLES_PER_BLOCK / n_rows), seed=0).collect()
    )
    split_points = (
        {sample[len(sample) * block // n_blocks] for block in range(1, n_blocks)}
        if sample
        else set()
    )
    return sorted(split_points)
