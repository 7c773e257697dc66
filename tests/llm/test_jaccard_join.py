"""Tests that the Jaccard join matches a brute-force all-pairs comparison, however the work is partitioned."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)
from wordtide.llm import queries, queries_sql
from wordtide.llm.components import connected_components
from wordtide.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from wordtide.llm.set_signatures import choose_size_boundary
from wordtide.llm.shingles import ShingleSets
from wordtide.storage import checkpointed

WIDTH, THRESHOLD = 2, 0.8


def make_edge_case_texts():
    """Return texts that stress the similarity join, keyed by document id.

    They cover a large cluster of near-duplicates and near misses, a long chain of overlapping texts,
    tiny sets of frequent words, and pairs at or near the threshold.
    """
    rng = random.Random(0)
    original = generate_prose(10, 80)
    chain_words = generate_prose(11, 200).split()
    texts = [apply_random_edits(original, seed, seed % 7) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 50]) for start in range(0, 150, 4)]
    texts += [" ".join(rng.choices("abcd", k=rng.randrange(1, 25))) for _ in range(200)]
    texts += [
        " ".join(f"w{scale}-{i}" for i in range(n * scale + 1))
        for scale in (1, 10)
        for n in (5, 4, 3)
    ]
    texts += [*EDGE_CASE_TEXTS[:-1], original + " " + generate_prose(12, 300)]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-20))


@pytest.fixture(scope="module")
def awkward(spark):
    texts = make_edge_case_texts()
    sets = {doc_id: brute_force.shingles(text, WIDTH) for doc_id, text in texts.items()}
    return checkpointed(create_df(spark, texts.items()).repartition(3)), sets


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAÉé\0 \n", max_size=30) | st.text("ab ", max_size=40),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 4),
)
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    actual = ShingleSets(pa.array(texts), width)
    expected = [brute_force.shingles(text, width) for text in texts]
    sets = [
        set(actual.values[start:end])
        for start, end in zip(actual.offsets, actual.offsets[1:])
    ]
    assert [len(a & b) for a in sets for b in sets] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize(
    "division",
    [
        {"boundary": 0},
        {"boundary": 1000, "subset_size": 3},
        {"boundary": 11, "block_size": 16},
    ],
    ids=["lists", "subsets", "both"],
)
def test_links_match_brute_force(awkward, division):
    docs, sets = awkward
    classes = {
        min(doc_id for doc_id in sets if sets[doc_id] == shingles): shingles
        for shingles in set(sets.values())
    }
    join = JaccardJoin(docs, WIDTH, THRESHOLD, **division)
    assert collect_sorted_rows(join.links().drop("similarity")) == brute_force.links(
        classes, THRESHOLD
    )


@pytest.mark.usefixtures("as_if_large")
def test_components_classes_and_link_counts_match_brute_force(awkward):
    docs, sets = awkward
    links = brute_force.links(sets, THRESHOLD)
    roots = brute_force.components(sets, links)
    n_links = Counter(node for link in links for node in link[:2])
    join = JaccardJoin(docs, WIDTH, THRESHOLD, boundary=11, block_size=2)
    assert collect_sorted_rows(join.components()) == [
        (doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in sets.items()
    ]
    classes = brute_force.components(sets, brute_force.links(sets, 1))
    link_counts_df = join.link_counts().select("doc_id", "class_id", "n_links")
    assert collect_sorted_rows(link_counts_df) == [
        (doc_id, classes[doc_id], n_links[doc_id]) for doc_id in sets
    ]


def test_drops_only_near_duplicates_from_edge_case_rows_and_preserves_columns(
    spark, odd_docs, no_docs
):
    similar_rows = [
        (100, apply_random_edits(EDGE_CASE_TEXTS[-1], 0, 200)),
        (101, EDGE_CASE_TEXTS[-1][:100_000] + generate_prose(5, 15_000)),
    ]
    deduped_df = drop_near_duplicates(
        odd_docs.union(add_conflicting_columns(create_df(spark, similar_rows)))
    )
    assert deduped_df.columns == odd_docs.columns
    expected = [
        row for row in make_edge_case_rows() if row[1] not in (" a b c", "A b c")
    ] + similar_rows[1:]
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        expected
    )
    assert collect_sorted_rows(drop_near_duplicates(no_docs)) == []


def test_size_boundary_selects_subsets_for_long_posting_lists_but_not_near_duplicates(
    spark,
):
    rng = random.Random(0)
    unrelated = [
        (i, 20, sorted(rng.sample(range(1000), 5)), 20, 10_000) for i in range(50)
    ]
    near_duplicates = [(i, 40, list(range(9)), 40, 9 * 2000) for i in range(2001)]
    schema = "id long, size long, tokens array<long>, reach long, list_work long"
    prefixes_df = create_df(spark, unrelated + near_duplicates, schema)
    assert choose_size_boundary(prefixes_df, 2) == 20


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_contracts_chains_and_stars_across_tasks(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(900, 1000))]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    rng.shuffle(edges)
    components_df = connected_components(
        checkpointed(create_df(spark, edges, "a long, b long")), links_per_task=120
    )
    assert dict(collect_sorted_rows(components_df)) == brute_force.components(
        {node for edge in edges for node in edge}, edges
    )


def test_query_matches_sql(spark, small_data):
    assert_matches_sql(
        queries.near_copy_components(spark, small_data),
        small_data,
        queries_sql.NEAR_DUPLICATE_COMPONENTS,
    )
