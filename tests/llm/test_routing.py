"""Tests that pairs are densely packed into rows and routed to their buckets, directly or via regions."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    generate_prose,
)
from wordtide.llm import shingles
from wordtide.llm.routing import BucketRouter


@pytest.mark.parametrize(("max_fan_out", "max_rows"), [(10_007, 10_007), (1000, 101)])
def test_routes_every_pair_to_its_bucket(spark, max_fan_out, max_rows):
    router = BucketRouter(10_007, max_fan_out)
    values = np.arange(30_000, dtype=np.uint32)
    packed = router.pack(values % 10_007, values, -values.astype(np.int64))
    assert len(packed) == max_rows
    actual = [
        (value, owner, bucket)
        for bucket, value_bytes, owner_bytes in router.delivered(
            spark.createDataFrame(pa.table(packed))
        ).collect()
        for value, owner in zip(
            np.frombuffer(value_bytes, np.uint32).tolist(),
            np.frombuffer(owner_bytes, np.int64).tolist(),
        )
    ]
    assert sorted(actual) == [
        (value, -value, value % 10_007) for value in range(30_000)
    ]


def test_unshared_shingle_counts_are_unchanged_by_large_corpus_bucketing(
    spark, monkeypatch
):
    rows = [
        (text,)
        for text in [
            *EDGE_CASE_TEXTS[1:-1],
            apply_random_edits(generate_prose(0), 0, 2),
            generate_prose(1),
        ]
    ]
    texts_df = create_df(spark, rows, "text string")
    direct_counts = collect_sorted_rows(
        shingles.count_unshared_shingles(texts_df, 4, 1000)
    )
    assert len(direct_counts) > 5
    monkeypatch.setattr(shingles, "MAX_FAN_OUT", 4)
    assert (
        collect_sorted_rows(shingles.count_unshared_shingles(texts_df, 4, 10**13))
        == direct_counts
    )
    assert (
        collect_sorted_rows(
            shingles.count_unshared_shingles(texts_df.filter("text = ''"), 4, 10**13)
        )
        == []
    )
