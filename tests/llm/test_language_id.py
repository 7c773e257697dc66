"""Tests that language scores marginalize over all segmentations and generalize to held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.brute_force import enumerate_segmentations
from tests.llm.samples import (
    create_df,
    make_edge_case_rows,
    get_conflicting_column_values,
    generate_prose,
    add_conflicting_columns,
)
from wordtide.llm import piece_lattice, queries
from wordtide.llm.language_id import UNDETERMINED, LanguageModel, train_language_model
from wordtide.sources.tables import read_table

# Syllables for two synthetic test languages.
SYLLABLES = {"harsh": "krz tsch zk wr".split(), "soft": "la oo mi ué".split()}


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        (i, generate_prose(i, 60, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for i in range(8)
    ]
    rows += [(None, None, "soft"), (20, "unlabelled", None), rows[0]]
    docs = add_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, lang string")
    )
    return train_language_model(docs, vocabulary, max_docs_per_language=5, iterations=2)


@pytest.mark.parametrize("long_word_bytes", [128, 2])
def test_likelihood_sums_over_all_word_segmentations(
    vocabulary, monkeypatch, long_word_bytes
):
    monkeypatch.setattr(piece_lattice, "_LONG_WORD_BYTES", long_word_bytes)
    log_probs = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(vocabulary)), 10).T
    )
    model = LanguageModel(vocabulary, list("abcdefghij"), np.zeros(10), log_probs)
    expected = sum(
        np.logaddexp.reduce(
            [
                log_probs[list(ids)].sum(axis=0)
                for ids in enumerate_segmentations(vocabulary, word)
            ]
        )
        for word in ("then", "été", "then")
    )
    actual = model.log_likelihoods(pa.array(["Then, 12 ÉTÉ-then!", ""]))
    assert actual == pytest.approx(np.stack([expected, np.zeros(10)]))


def test_classify_uses_full_text_and_breaks_ties_by_language_order(model, vocabulary):
    mixed_text = (
        generate_prose(30, 500, SYLLABLES["harsh"])
        + " "
        + generate_prose(31, 5000, SYLLABLES["soft"])
    )
    predicted = (
        model.classify(pa.array([mixed_text, mixed_text[:2000]]))
        .field("lang_pred")
        .to_pylist()
    )
    assert predicted == ["soft", "harsh"]
    uniform_model = LanguageModel(
        vocabulary, ["aa", "bb"], np.zeros(2), np.full((len(vocabulary), 2), -10.0)
    )
    assert uniform_model.classify(pa.array(["word"])).to_pylist() == [
        {"lang_pred": "aa", "score": 0.5}
    ]


def test_edge_case_rows_are_undetermined_only_without_letters(model, odd_docs):
    predictions_df = model.predict(odd_docs)
    rows = collect_sorted_rows(predictions_df.select("text", "lang_pred", "score"))
    assert len(rows) == len(make_edge_case_rows())
    for text, language, score in rows:
        if any(character.isalpha() for character in text or ""):
            assert language in SYLLABLES and 0.5 <= score <= 1
        else:
            assert (language, score) == (UNDETERMINED, 0)
    actual, expected = get_conflicting_column_values(predictions_df, but=["score"])
    assert actual == expected


def test_model_trained_on_empty_input_predicts_undetermined(
    odd_docs, no_docs, vocabulary
):
    empty_model = train_language_model(
        no_docs.withColumn("lang", F.lit("aa")), vocabulary
    )
    assert collect_sorted_rows(
        empty_model.predict(odd_docs).select("lang_pred", "score").distinct()
    ) == [(UNDETERMINED, 0)]
    assert collect_sorted_rows(empty_model.predict(no_docs)) == []


def test_held_out_accuracy_exceeds_threshold(spark, small_data):
    predictions_df = queries.document_languages(spark, small_data).join(
        read_table(spark, small_data, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.97
    )
