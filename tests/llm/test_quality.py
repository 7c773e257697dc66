"""Tests for exact text statistics, unsupervised accuracy estimation and weighted-vote quality filtering."""

import random
from collections import Counter

import pytest

from tests.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    create_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)
from wordtide.llm import queries, queries_sql
from wordtide.llm.quality import (
    BAD,
    LabelModel,
    assess_quality,
    drop_low_quality,
    text_statistics,
)

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def generate_low_quality_text(seed):
    """Generate deliberately corrupted prose, using the seed to pick one of three corruption types."""
    words = generate_prose(seed).split()
    long_words = [word for word in words if len(word) > 5]
    return ["### ".join(words), "!! ".join(words).upper(), " | ".join(long_words)][
        seed % 3
    ]


def test_statistics_match_brute_force_without_python_udfs(spark, odd_docs):
    rng = random.Random(0)
    random_rows = [
        (i, "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\r"], k=i)))
        for i in range(80)
    ]
    stats_df = text_statistics(
        odd_docs.union(add_conflicting_columns(create_df(spark, random_rows)))
    )
    expected = [
        (doc_id, *brute_force.text_statistics(text))
        for doc_id, text in make_edge_case_rows() + random_rows
    ]
    assert collect_sorted_rows(
        stats_df.select("doc_id", *BASE_STAT_COLUMNS)
    ) == sort_rows(expected)
    assert "Python" not in stats_df._jdf.queryExecution().executedPlan().toString()


def test_label_model_estimates_accuracies_from_vote_agreement():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    true_labels = [1 if rng.random() < 0.7 else -1 for _ in range(30_000)]
    votes = [
        [
            rng.choices([label, -label, 0], [accuracy, 1 - accuracy, 0.4])[0]
            for accuracy in accuracies
        ]
        for label in true_labels
    ]
    model = LabelModel.fit(Counter(map(tuple, votes)), len(accuracies))
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.03
    )


def test_tolerates_one_negative_vote_but_rejects_junk_and_base_rule_failures(spark):
    text_with_dollar_signs = " ".join(
        f"${word}" if i % 8 == 0 else word
        for i, word in enumerate(generate_prose(0).split())
    )
    rows = [
        ("priced", text_with_dollar_signs),
        ("short", generate_prose(1, 49)),
        ("just enough", generate_prose(1, 50)),
        ("doubled", generate_prose(2) * 2),
    ]
    rows += [("prose", generate_prose(seed)) for seed in range(60)] + [
        ("junk", generate_low_quality_text(seed)) for seed in range(12)
    ]
    assessed_df, _ = assess_quality(
        create_df(spark, rows, "doc_id string, text string")
    )
    verdicts = collect_sorted_rows(assessed_df.select("doc_id", "kept", "votes"))
    assert {category for category, is_kept, _ in verdicts if is_kept} == {
        "priced",
        "just enough",
        "prose",
    }
    assert {category for category, is_kept, _ in verdicts if not is_kept} == {
        "short",
        "doubled",
        "junk",
    }
    assert [
        votes.count(BAD) for category, _, votes in verdicts if category == "priced"
    ] == [1]


@pytest.mark.usefixtures("as_if_large")
def test_rows_with_null_or_duplicate_ids_are_filtered_independently(
    spark, odd_docs, no_docs
):
    filtered_df = drop_low_quality(
        odd_docs.union(
            add_conflicting_columns(
                create_df(
                    spark,
                    [
                        (None, generate_low_quality_text(0)),
                        (4, generate_low_quality_text(1)),
                    ],
                )
            )
        )
    )
    assert filtered_df.columns == odd_docs.columns
    expected = [
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if (text or "").count(" ") > 50
    ]
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == sort_rows(
        expected
    )
    assert collect_sorted_rows(drop_low_quality(no_docs)) == []


def test_query_matches_sql_and_agrees_with_unseen_labels(spark, medium_data):
    verdicts_df = queries.quality_verdicts(spark, medium_data)
    assert_matches_sql(
        verdicts_df.drop("kept", "quality"),
        medium_data,
        queries_sql.BASE_TEXT_STATISTICS,
    )
    labelled_df = (
        verdicts_df.filter("NOT base_failed")
        .drop("quality")
        .join(queries.read_labels(spark, medium_data), "doc_id")
    )
    rows = collect_sorted_rows(labelled_df.select("kept", "quality"))
    assert sum(is_kept == label for is_kept, label in rows) > 0.98 * len(rows)
