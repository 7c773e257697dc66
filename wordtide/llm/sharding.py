"""Shard rows along a Hilbert curve over several metadata columns, so filters on any of them can skip files.

Each column is quantised into order-preserving cells with roughly equal row counts. Rows are sorted by the
Hilbert index of their cells and then split into shards of equal weight. The sort runs in blocks (see
`operators.ordered`), so no single task has to process an entire skewed cell or shard.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from wordtide.llm.frames import wrap_rows, materialize, unwrap_rows
from wordtide.operators.ordered import with_running_aggregates

_INDEX_BITS = 63
_MAX_BITS_PER_DIMENSION = 16


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: Column | None = None,
    bits: int = 8,
    key: str = "doc_id",
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard` and `slot`, the row's consecutive zero-based position in its shard.

    With an integer `weight`, such as a byte count, every shard is within one row's weight of the mean; nulls
    and weights below 1 count as 1. Without a weight, row counts differ by at most one. `dimensions` may be
    numeric, temporal or string columns, and each is binned into `2 ** bits` cells. Null, NaN and the empty
    string sort first. Rows within a cell are ordered by a hash of `key`, and duplicate rows get separate slots.
    Empty input gives empty output. `df` is read several times, so it should be a scan or be checkpointed.
    """
    if (
        n_shards < 1
        or not dimensions
        or not 1 <= bits <= min(_MAX_BITS_PER_DIMENSION, _INDEX_BITS // len(dimensions))
    ):
        raise ValueError(
            f"need shards, and dimensions of 1 to {_MAX_BITS_PER_DIMENSION} bits, {_INDEX_BITS} in all"
        )
    coordinates = [_to_sortable_coordinate(df, name) for name in dimensions]
    boundaries = _compute_cell_boundaries(df, coordinates, 1 << bits)

    @F.arrow_udf("long")
    def compute_curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                np.stack([_assign_cells(*pair) for pair in zip(columns, boundaries)]),
                bits,
            )
        )

    weight = F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
    indexed_df = wrap_rows(
        df,
        curve_index=compute_curve_index(*coordinates),
        tie=F.xxhash64(key),
        weight=weight.cast("long"),
    )
    total_weight = indexed_df.agg(F.sum("weight")).first()[0] or 1
    # Assign each row by the midpoint of its cumulative weight range. Decimals keep the product exact.
    shard = F.expr(
        f"cast(cast(2 * reached - weight as decimal(20)) * {n_shards} div {2 * total_weight} as int)"
    )
    ordered_df = with_running_aggregates(
        indexed_df,
        [],
        ["curve_index", "tie", "weight"],
        {"reached": F.col("weight"), "place": F.lit(1)},
    )
    ordered_df = ordered_df.withColumn("shard", shard)
    shard_starts_df = ordered_df.groupBy("shard").agg(F.min("place").alias("start"))
    sharded_df = ordered_df.join(F.broadcast(shard_starts_df), "shard").withColumn(
        "slot", F.col("place") - F.col("start")
    )
    return unwrap_rows(sharded_df, "curve_index", "shard", "slot")


def write_shards(
    sharded_df: DataFrame, path: str, dimensions: Sequence[str], n_files: int
) -> DataFrame:
    """Write the output of `assign_hilbert_shards` to a new directory `path`, as about `n_files` contiguous ranges.

    The output is partitioned by shard. Returns a manifest with one row per file: its `shard`, `file`, `n_rows`
    and, for each dimension, the `min_` and `max_` statistics that readers can use for file skipping.
    """
    sorted_df = (
        materialize(sharded_df)
        .repartitionByRange(n_files, "shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_df.write.partitionBy("shard").parquet(path)
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    file_path = written_df.metadataColumn("_metadata")["file_path"].alias("file")
    return written_df.groupBy("shard", file_path).agg(
        F.count("*").alias("n_rows"), *bounds
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of `cells`, using the method of Skilling (2004)."""
    axes = cells.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            is_bit_set = (axis & level) > 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_bit_set, level - 1, swap_mask)
            axis ^= swap_mask
    gray_code = np.bitwise_xor.accumulate(axes)
    axes = gray_code.copy()
    for level in levels:
        axes ^= np.where(gray_code[-1] & level, level - 1, 0)
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (axis >> bit) & 1
    return index


def _to_sortable_coordinate(df: DataFrame, column_name: str) -> Column:
    """Convert a column of any type to an order-preserving, non-null struct of `number` and `label`."""
    column = F.col(column_name)
    data_type = df.select(column_name).schema[0].dataType
    neg_infinity = F.lit(float("-inf"))
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        column = column.cast("timestamp")
    elif not isinstance(data_type, (NumericType, BooleanType)):
        label = F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))
        return F.struct(neg_infinity.alias("number"), label.alias("label"))
    number = F.nanvl(F.coalesce(column.cast("double"), neg_infinity), neg_infinity)
    return F.struct(number.alias("number"), F.lit("").alias("label"))


def _compute_cell_boundaries(
    df: DataFrame, coordinates: Sequence[Column], n_cells: int
) -> list[pa.Table]:
    """Return the minimum value of every non-empty cell in each dimension, using exact counts over all rows."""
    values_df = df.select(
        F.posexplode(F.array(*coordinates)).alias("dimension", "value")
    )
    counts_df = materialize(
        values_df.groupBy("dimension", "value.number", "value.label").count()
    )
    n_rows = (
        counts_df.filter(F.col("dimension") == 0).agg(F.sum("count")).first()[0] or 1
    )
    boundaries = (
        with_running_aggregates(
            counts_df, ["dimension"], ["number", "label"], {"reached": F.col("count")}
        )
        .groupBy(
            "dimension",
            F.floor((F.col("reached") - F.col("count") / 2) / n_rows * n_cells).alias(
                "cell"
            ),
        )
        .agg(F.min(F.struct("number", "label")).alias("start"))
        .select("dimension", "cell", "start.*")
        .toArrow()
        .sort_by("cell")
    )
    return [
        boundaries.filter(boundaries["dimension"].to_numpy() == dimension)
        for dimension in range(len(coordinates))
    ]


def _assign_cells(values: pa.Array, boundaries: pa.Table) -> np.ndarray:
    labels = values.field("label").dictionary_encode()
    label_positions = np.searchsorted(
        boundaries["label"].to_numpy(),
        labels.dictionary.to_numpy(zero_copy_only=False),
        "right",
    )
    number_positions = np.searchsorted(
        boundaries["number"].to_numpy(), values.field("number").to_numpy(), "right"
    )
    # One of the two fields is constant and its search ends past the last cell, so the minimum selects the other.
    return boundaries["cell"].to_numpy()[
        np.minimum(label_positions[labels.indices.to_numpy()], number_positions) - 1
    ]
