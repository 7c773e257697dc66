"""Tests that Hilbert shards are balanced, have contiguous slots and are clustered on every dimension."""

import datetime
import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.llm.samples import (
    create_df,
    make_edge_case_rows,
    get_conflicting_column_values,
)
from wordtide.llm import queries
from wordtide.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from wordtide.storage import checkpointed


def validate_and_group_shards(rows):
    """Group the remaining fields of (shard, slot, ...) rows by shard, asserting that slots are contiguous from 0."""
    shards = defaultdict(list)
    for shard, slot, *values in rows:
        assert slot == len(shards[shard])
        shards[shard].append(values)
    return shards


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=n_dimensions))).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert np.all(np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1)


def test_query_balances_shard_bytes_in_hilbert_order(spark, small_data):
    rows = collect_sorted_rows(
        queries.document_shards(spark, small_data).select(
            "shard", "slot", "curve_index", "doc_id", "size"
        )
    )
    expected_sizes = fetch_sql_rows(
        small_data, "SELECT doc_id, strlen(text) + 1 FROM documents"
    )
    assert sorted(row[3:] for row in rows) == sorted(expected_sizes)
    assert [row[2] for row in rows] == sorted(row[2] for row in rows)
    shard_sizes = [
        sum(size for *_, size in shard_rows)
        for shard_rows in validate_and_group_shards(rows).values()
    ]
    assert len(shard_sizes) == 8
    assert max(
        abs(shard_size - sum(shard_sizes) / 8) for shard_size in shard_sizes
    ) <= max(row[4] for row in rows)


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid_df = spark.range(4096).select(
        F.col("id").alias("doc_id"),
        (F.col("id") % 64).alias("x"),
        F.format_string("site%02d", F.expr("id div 64")).alias("y"),
    )
    manifest = write_shards(
        assign_hilbert_shards(grid_df, ["x", "y"], 16),
        str(tmp_path / "shards"),
        ["x", "y"],
        4,
    ).collect()
    assert sum(file.n_rows for file in manifest) == 4096
    for column, value in (("x", 21), ("y", "site40")):
        assert (
            sum(
                file.n_rows
                for file in manifest
                if file[f"min_{column}"] <= value <= file[f"max_{column}"]
            )
            <= 1024
        )


@pytest.mark.usefixtures("as_if_large")
def test_row_counts_are_balanced_with_ties_nulls_and_skew(spark):
    day = datetime.date(2024, 1, 1)
    edge_case_rows = [
        (1, float("nan"), None),
        (2, None, day),
        (None, float("inf"), day),
        (3, float("-inf"), datetime.date.min),
    ]
    df = create_df(
        spark,
        [*edge_case_rows, *[(7, 0.5, day)] * 50],
        "doc_id long, weight double, day date",
    )
    shards = validate_and_group_shards(
        collect_sorted_rows(
            assign_hilbert_shards(df, ["weight", "day"], 5).select("shard", "slot")
        )
    )
    assert sorted(map(len, shards.values())) == [10, 11, 11, 11, 11]


def test_preserves_edge_case_rows_and_columns_and_handles_empty_input(
    odd_docs, no_docs
):
    sharded_df = checkpointed(
        assign_hilbert_shards(odd_docs, ["text", "doc_id"], 100, F.octet_length("text"))
    )
    assert sum(
        map(
            len,
            validate_and_group_shards(
                collect_sorted_rows(sharded_df.select("shard", "slot"))
            ).values(),
        )
    ) == len(make_edge_case_rows())
    actual, expected = get_conflicting_column_values(sharded_df, but=["shard"])
    assert actual == expected
    assert collect_sorted_rows(assign_hilbert_shards(no_docs, ["text"], 8)) == []
