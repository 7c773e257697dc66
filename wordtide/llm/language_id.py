"""Language identification using unigram models over a fixed vocabulary, marginalised over segmentations.

Each language has its own probability for every subword piece. The forward algorithm sums a word's
likelihood over all segmentations, so no language depends on a segmentation suited to another. A text's
likelihood is the product over its lowercased words; digits, punctuation and whitespace are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import extract_letter_words, offsets_to_run_ids, slices_by_size
from wordtide.llm.frames import (
    broadcast_object,
    sample_keys,
    sliced_udf,
    materialize,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from wordtide.llm.piece_lattice import PieceLattice, PieceVocabulary

UNDETERMINED = "und"
# Limits the size of the model, which stores one value per piece and language.
MAX_LANGUAGES = 512
_LANGUAGES_PER_PASS = 8
# Interpolation weight of the mean distribution across languages, so one foreign word cannot dominate a prediction.
_BACKGROUND_WEIGHT = 0.01
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language classifier with one `log_probs` column and one `log_priors` entry per language."""

    vocabulary: PieceVocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `lang_pred`, the most likely language of each full text, and `score`, its posterior probability.

        Null texts and texts without letters get `UNDETERMINED` and 0, as do all texts if the model has
        no languages. Ties are broken alphabetically. Predictions are deterministic and require no
        shuffle.
        """
        broadcast_model = broadcast_object(docs.sparkSession, self)
        classify_udf = sliced_udf(
            lambda texts: broadcast_model.value.classify(texts),
            "lang_pred string, score double",
        )
        return with_struct_fields(docs, classify_udf(sanitize_text(text)))

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return `lang_pred` and `score` for an Arrow array of texts, as described in `predict`."""
        if not self.languages:
            return struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        log_joint = self.log_likelihoods(texts) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_joint.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        words = self.vocabulary.split_long(extract_letter_words(texts))
        lattice = PieceLattice(self.vocabulary, words.distinct)
        text_indices = offsets_to_run_ids(words.offsets)
        columns = []
        for start in range(0, len(self.languages), _LANGUAGES_PER_PASS):
            log_probs = np.ascontiguousarray(
                self.log_probs[:, start : start + _LANGUAGES_PER_PASS]
            )
            for word_scores in lattice.forward(log_probs)[lattice.last].T:
                columns.append(
                    np.bincount(text_indices, word_scores[words.index], len(texts))
                )
        return np.stack(columns, axis=1)


def train_language_model(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    max_docs_per_language: int = 2000,
    iterations: int = 4,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities by expectation-maximisation, keeping the vocabulary fixed.

    Training uses the full texts of up to `max_docs_per_language` documents per language, sampled by a
    hash of `key` and deduplicated by key and language. Priors are computed from all labelled rows.
    Rows with a null language are ignored; if none remain, the model has no languages.
    """
    labelled = docs.select(
        F.col(lang).alias("group"),
        F.xxhash64(key).alias("key"),
        sanitize_text(text).alias("text"),
    )
    labelled = labelled.filter(F.col("group").isNotNull())
    doc_counts = dict(
        labelled.groupBy("group")
        .count()
        .orderBy("group")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} distinct values")
    log_probs = np.full((len(vocabulary), len(doc_counts)), -np.log(len(vocabulary)))
    if not doc_counts:
        return LanguageModel(vocabulary, [], np.zeros(0), log_probs)

    sampled_keys = sample_keys(labelled.select("group", "key"), max_docs_per_language)
    word_counts = materialize(
        labelled.join(F.broadcast(sampled_keys), ["group", "key"])
        .groupBy("group", "key")
        .agg(F.max("text").alias("text"))
        .select(
            (F.array_position(F.lit(list(doc_counts)), F.col("group")) - 1).alias(
                "language"
            ),
            "text",
        )
        .mapInArrow(_count_words, "language long, word string, count long")
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count"))
    )
    broadcast_vocabulary = broadcast_object(docs.sparkSession, vocabulary)
    for _ in range(iterations):
        log_probs = _smoothed_log_probs(
            _expected_piece_counts(word_counts, broadcast_vocabulary, log_probs)
        )
    n_docs = np.array(list(doc_counts.values()))
    return LanguageModel(
        vocabulary, list(doc_counts), np.log(n_docs / n_docs.sum()), log_probs
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_size(pc.binary_length(batch["text"]).to_numpy()):
            words = extract_letter_words(batch["text"][row_slice])
            language = np.repeat(
                batch["language"][row_slice].to_numpy(), np.diff(words.offsets)
            )
            pairs, counts = np.unique(
                words.index.astype(np.int64) * MAX_LANGUAGES + language,
                return_counts=True,
            )
            word = words.distinct.take(pairs // MAX_LANGUAGES)
            yield pa.record_batch(
                {"language": pairs % MAX_LANGUAGES, "word": word, "count": counts}
            )


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts (the E-step). The result has the model's shape regardless of the word count."""
    broadcast_log_probs = word_counts.sparkSession.sparkContext.broadcast(log_probs)

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(broadcast_log_probs.value)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["language"], language))
                lattice = PieceLattice(vocabulary.value, lang_batch["word"])
                totals[:, language] += lattice.expected_counts(
                    broadcast_log_probs.value[:, language],
                    lang_batch["count"].to_numpy(),
                )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "count": totals.flat[flat_indices]}
        )

    aggregated = (
        word_counts.mapInArrow(compute_partition_counts, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    broadcast_log_probs.unpersist()
    counts = np.zeros_like(log_probs)
    counts.flat[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    probs = (counts + _PSEUDO_COUNT) / (counts + _PSEUDO_COUNT).sum(axis=0)
    return np.log(
        (1 - _BACKGROUND_WEIGHT) * probs
        + _BACKGROUND_WEIGHT * probs.mean(axis=1, keepdims=True)
    )
