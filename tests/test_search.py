"""Test that top-k search with early termination matches an exhaustive search."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from wordtide.operators.answers import search_top_pages
from wordtide.storage import checkpointed


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_leading", [3, 12])
def test_top_pages_match_brute_force_with_ties_and_missing_terms(spark, n_leading):
    rng = random.Random(0)
    term_probs = {"a": 1, "b": 0.9, "c": 0.6, "d": 0.3, "e": 0.05, "f": 0}
    pages = {
        f"page{i}": {
            word: int(rng.paretovariate(2))
            for word, prob in term_probs.items()
            if rng.random() < prob
        }
        for i in range(80)
    }
    searches = [
        list(terms) for size in (1, 2, 3) for terms in combinations(term_probs, size)
    ]
    expected = []
    for terms in searches:
        matches = sorted(
            (-sum(map(page.get, terms)), url)
            for url, page in pages.items()
            if page.keys() >= set(terms)
        )
        expected += [
            ("".join(terms), rnk, url, -neg_hits)
            for rnk, (neg_hits, url) in enumerate(matches[:3], start=1)
        ]

    rows = [
        {"url": url, "word": word, "cnt": cnt}
        for url, page in pages.items()
        for word, cnt in page.items()
    ]
    page_words_df = checkpointed(spark.createDataFrame(pa.Table.from_pylist(rows)))
    result_df = search_top_pages(
        spark.createDataFrame(pa.table({"terms": searches})),
        page_words_df,
        3,
        n_leading,
    )
    assert collect_sorted_rows(
        result_df.selectExpr("array_join(terms, '')", "rnk", "url", "hits")
    ) == sorted(expected)
