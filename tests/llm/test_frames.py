"""Tests for the shared DataFrame helpers."""

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from wordtide.llm import frames


def test_bloom_filter_has_few_false_positives(spark):
    candidates_df, unmatched_df = frames.split_by_bloom_filter(
        spark.range(20_000), F.col("id"), spark.range(1000)
    )
    assert unmatched_df.agg(F.min("id")).first()[0] >= 1000
    assert 1000 <= candidates_df.count() == 20_000 - unmatched_df.count() < 1800


@pytest.mark.usefixtures("as_if_large")
def test_anti_join_is_exact_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_KEY_FILTER_WORDS", 1)
    remaining_df = frames.anti_join_keys(spark.range(60), F.col("id"), spark.range(50))
    assert collect_sorted_rows(remaining_df) == [(i,) for i in range(50, 60)]


def test_samples_are_bounded_per_group_and_independent_of_partitioning(spark):
    keys_df = spark.range(5000).select(
        (F.col("id") < 7).alias("group"), F.col("id").alias("key")
    )
    sampled_rows = collect_sorted_rows(frames.sample_keys(keys_df, 100))
    assert [group for group, _ in sampled_rows] == [False] * 100 + [True] * 7
    assert (
        collect_sorted_rows(frames.sample_keys(keys_df.repartition(3), 100))
        == sampled_rows
    )
