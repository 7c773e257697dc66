"""Tests that the positive-unlabelled (PU) classifier separates toxic from clean text without negative labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.samples import (
    create_df,
    make_edge_case_rows,
    get_conflicting_column_values,
    generate_prose,
    add_conflicting_columns,
)
from wordtide.llm import queries
from wordtide.llm.toxicity import (
    DesignMatrix,
    fit_non_negative_pu,
    estimate_toxic_prior,
    train_toxicity_model,
)


def generate_toxic_text(seed, n_words=120):
    """Generate prose containing made-up insults, with random suffixes to simulate inflection."""
    rng = random.Random(seed)
    words = generate_prose(seed, n_words).split()
    for _ in range(n_words // 40):
        insult = rng.choice(["grobnik", "Zwerx"]) + "".join(rng.choices("xyzw", k=3))
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus where a fifth of the documents are toxic and only half of those are confirmed."""
    rows = [
        (i, generate_toxic_text(i) if i % 5 == 0 else generate_prose(i))
        for i in range(100, 500)
    ] + make_edge_case_rows()
    confirmed_df = create_df(
        spark,
        [(None,), (9999,), (100,), *[(i,) for i in range(100, 500, 10)]],
        "doc_id long",
    )
    return train_toxicity_model(
        add_conflicting_columns(create_df(spark, rows)),
        confirmed_df,
        0.2,
        max_unlabelled=350,
    )


def test_prior_corrects_for_unlabelled_positives():
    # The feature is present in all 100 confirmed texts and in 400 of 1,000 unlabelled ones, of which 300 are toxic.
    is_confirmed = np.arange(1100) < 100
    design_matrix = DesignMatrix(1100, np.arange(500), np.zeros(500, int), np.ones(500))
    [weight], bias = fit_non_negative_pu(design_matrix, is_confirmed, 0.3, np.zeros(1))
    assert 1 / (1 + np.exp(-np.array([bias, bias + weight]))) == pytest.approx(
        [0, 0.75], abs=0.03
    )


def test_clean_class_loss_stays_non_negative():
    # A feature present only in confirmed texts would make the uncorrected risk unbounded below.
    design_matrix = DesignMatrix(200, np.arange(100), np.zeros(100, int), np.ones(100))
    [weight], bias = fit_non_negative_pu(
        design_matrix, np.arange(200) < 100, 0.3, np.zeros(1)
    )
    assert np.logaddexp(0, bias) - 0.3 * np.logaddexp(0, bias + weight) > -0.02


def test_detects_unseen_toxic_texts_and_inflections_at_any_position(spark, model):
    text_with_toxic_tail = (
        generate_prose(1000, 5000) + " " + generate_toxic_text(1001, 5000)
    )
    rows = [
        (1, text_with_toxic_tail),
        *[(1, generate_toxic_text(seed)) for seed in range(600, 620)],
        *[(0, generate_prose(seed)) for seed in range(600, 620)],
    ]
    scored_rows = collect_sorted_rows(
        model.score(create_df(spark, rows, "toxic long, text string")).select(
            "toxic", "score"
        )
    )
    assert all(
        0 <= score <= 1 and (score >= 0.5) == toxic for toxic, score in scored_rows
    )


def create_docs_and_labels(spark, rows):
    """Create document and label DataFrames from (toxic, text) rows, labelling a random 40% sample."""
    rng = random.Random(0)
    docs = create_df(spark, [(doc_id, text) for doc_id, (_, text) in enumerate(rows)])
    labels = [
        (doc_id, toxic) for doc_id, (toxic, _) in enumerate(rows) if rng.random() < 0.4
    ]
    return docs, create_df(spark, labels, "doc_id long, toxic int")


def make_imbalanced_rows(seeds):
    return [
        (1, generate_toxic_text(seed)) if seed % 9 == 0 else (0, generate_prose(seed))
        for seed in seeds
    ]


@pytest.mark.parametrize(
    "copies",
    [
        [(0, generate_prose(5000))] * 450,
        [(1, generate_toxic_text(5000))] * 450,
        [(0, generate_prose(seed)) for seed in range(5000, 5225)] * 2,
    ],
    ids=["clean group", "toxic group", "clean pairs"],
)
def test_error_rates_stay_low_when_a_third_of_rows_are_duplicates(spark, copies):
    model = queries.train_toxicity_from_labels(
        *create_docs_and_labels(spark, make_imbalanced_rows(range(900)) + copies)
    )
    test_df = create_df(
        spark,
        [copies[0], *make_imbalanced_rows(range(900, 1800))],
        "toxic long, text string",
    )
    toxic, scores = np.array(model.score(test_df).select("toxic", "score").collect()).T
    assert (scores[0] >= 0.5) == toxic[0]
    assert np.mean(scores[toxic == 1] >= 0.5) >= 0.98
    assert np.mean(scores[toxic == 0] >= 0.5) <= 0.01
    assert np.median(scores[toxic == 1]) > 0.8


def test_duplicates_do_not_dominate_training_sample(spark):
    whitespace_variants = [
        (1, generate_toxic_text(5000) + " " * (1 + i % 500)) for i in range(5000)
    ]
    docs, labels = create_docs_and_labels(
        spark, make_imbalanced_rows(range(900)) + whitespace_variants
    )
    model = train_toxicity_model(
        docs, labels.filter("toxic = 1"), 1 / 9, max_confirmed=50, max_unlabelled=500
    )
    scored_df = model.score(
        create_df(
            spark, make_imbalanced_rows(range(900, 1080)), "toxic long, text string"
        )
    )
    assert all(
        (score >= 0.5) == toxic
        for toxic, score in collect_sorted_rows(scored_df.select("toxic", "score"))
    )


def test_prior_estimate_is_not_biased_toward_duplicated_texts(spark):
    # Half of the rows are labelled: one of the two toxic texts, and five of the ten duplicates of each clean text.
    docs = create_df(
        spark, [*enumerate(["a", "b", *["c"] * 10, *["d"] * 10]), (None, "e")]
    )
    labels = [
        (0, 1),
        (0, 1),
        (None, 1),
        (99, 1),
        *[(doc_id, 0) for doc_id in range(2, 22, 2)],
    ]
    audit_df = create_df(spark, labels, "doc_id long, toxic int")
    assert estimate_toxic_prior(docs, audit_df) == 0.5
    assert (
        estimate_toxic_prior(docs, audit_df.limit(0))
        == estimate_toxic_prior(docs.limit(0), audit_df)
        == 0
    )


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model, odd_docs):
    filtered_df = model.drop_toxic(
        odd_docs.union(
            add_conflicting_columns(create_df(spark, [(99, generate_toxic_text(99))]))
        )
    )
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == sort_rows(
        make_edge_case_rows()
    )
    actual, expected = get_conflicting_column_values(filtered_df)
    assert actual == expected


def test_model_without_confirmed_positives_predicts_no_toxicity(odd_docs, no_docs):
    untrained_model = train_toxicity_model(no_docs, odd_docs, 0.2)
    assert untrained_model.score(odd_docs).agg(F.max("score")).first()[0] < 1e-6
    assert collect_sorted_rows(untrained_model.score(no_docs)) == []


def test_predicts_held_out_labels_without_leakage(spark, medium_data):
    labels = queries.read_labels(spark, medium_data)
    scored_df = (
        queries.toxicity_scores(spark, medium_data)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    rows = collect_sorted_rows(
        scored_df.select("doc_id", "score", "predicted", "toxic")
    )
    assert sum(predicted == toxic for *_, predicted, toxic in rows) > 0.9 * len(rows)

    is_held_out = F.col("doc_id").isin([row[0] for row in rows])
    flipped_labels = labels.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    docs = queries.read_table(spark, medium_data, "documents")
    rescored_df = queries.train_toxicity_from_labels(
        docs.repartition(3), flipped_labels
    ).score(docs.filter(is_held_out))
    assert collect_sorted_rows(rescored_df.select("doc_id", "score")) == [
        row[:2] for row in rows
    ]
