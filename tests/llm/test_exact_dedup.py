"""Tests that deduplication is exact despite Bloom filter false positives and shuffles few unique rows."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.samples import make_edge_case_rows, get_conflicting_column_values
from wordtide.llm import queries, queries_sql
from wordtide.llm.exact_dedup import (
    MAX_FILTER_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_duplicate_filter,
)
from wordtide.storage import checkpointed


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in sort_rows(rows):
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append((doc_id, text))
    return groups


def test_query_matches_sql(spark, medium_data):
    assert_matches_sql(
        queries.exact_copies(spark, medium_data),
        medium_data,
        queries_sql.EXACT_DUPLICATES,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_filter_bytes", [MAX_FILTER_BYTES, 1])
def test_groups_edge_case_rows_exactly_even_with_saturated_filter(
    odd_docs, max_filter_bytes
):
    expected = [
        (doc_id, group[0][0], len(group), doc_id == group[0][0], digest)
        for digest, group in group_duplicates(make_edge_case_rows()).items()
        for doc_id, _ in group
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(odd_docs, max_filter_bytes=max_filter_bytes)
    ) == sort_rows(expected)


def test_keeps_one_row_per_text_and_preserves_columns(odd_docs):
    deduped_df = checkpointed(drop_exact_duplicates(odd_docs))
    assert deduped_df.columns == odd_docs.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        group[0] for group in group_duplicates(make_edge_case_rows()).values()
    )
    actual, expected = get_conflicting_column_values(deduped_df)
    assert actual == expected


def test_filter_flags_duplicates_within_and_across_partitions_with_few_false_positives(
    spark,
):
    is_hot_key = F.col("id") < 10_000
    is_cross_partition = F.col("id") >= 29_900
    digest = (
        F.when(is_hot_key, 0)
        .when(is_cross_partition, F.col("id") - 19_900)
        .otherwise(F.col("id"))
    )
    df = spark.range(30_000, numPartitions=3).withColumn("digest", digest)
    is_duplicate = (F.col("digest") < 10_100).alias("repeats")
    candidate_counts = dict(
        df.filter(build_duplicate_filter(df)(F.col("digest")))
        .groupBy(is_duplicate)
        .count()
        .collect()
    )
    assert candidate_counts[True] == 10_200
    assert candidate_counts.get(False, 0) < 200


def test_empty_input_returns_no_rows(no_docs):
    assert (
        collect_sorted_rows(find_exact_duplicates(no_docs))
        == collect_sorted_rows(drop_exact_duplicates(no_docs))
        == []
    )
