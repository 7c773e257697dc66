"""Toxicity classifier trained on confirmed toxic (positive) texts and unlabelled texts.

Reports identify toxic texts, but the rest are not verified as clean. Non-negative positive-unlabelled (nnPU)
learning (Kiryo et al., 2017) needs no negative labels: it estimates the negative-class risk as the risk on
unlabelled texts minus the prior-weighted contribution of the positives, and clamps that estimate at zero.

Features are lower-cased words and their prefixes, so that inflected forms share features. Spark counts
and selects the features; numpy then fits their weights on a bounded sample.

The risk estimate is valid only if the prior, the positives and the unlabelled texts describe the same population.
Here that is the deduplicated corpus, so that no group of duplicates dominates. Each duplicate gives a text another
chance to be labelled, so its labels are weighted by the inverse of its number of copies.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import (
    extract_letter_words,
    list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    prefix_hashes,
    ranges,
    slices_by_size,
)
from wordtide.llm.exact_dedup import text_digest
from wordtide.llm.frames import (
    wrap_rows,
    sample_keys,
    sliced_udf,
    materialize,
    struct_array,
    unwrap_rows,
    sanitize_text,
)

THRESHOLD = 0.5
_STEM_BYTES = range(3, 15)
# Length normalisation pivot: much shorter texts use a feature's raw count, much longer ones its density.
_PIVOT_WORDS = 300
_MIN_FEATURE_PRECISION = 0.5
_MIN_FEATURE_EVIDENCE = 5.0
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1
_L1_PENALTY = 1.2
_NEAR_ZERO_PROB_LOGIT = -20.0


class DesignMatrix(NamedTuple):
    """A sparse text-by-feature matrix in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with 64-bit feature hashes (`cues`), non-negative `weights` and a `bias`."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a toxicity `score` from 0 to 1, computed on the full text without a shuffle.

        Null and empty texts score like any text with no matching features. Identical texts get identical scores.
        """
        return docs.withColumn("score", self._score_of(text_col))

    def drop_toxic(
        self, docs: DataFrame, text_col: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all input columns."""
        return unwrap_rows(
            wrap_rows(docs, score=self._score_of(text_col)).where(
                F.col("score") < threshold
            )
        )

    def _score_of(self, text_col: str) -> Column:
        def score_batch(texts: pa.Array) -> pa.Array:
            design, _ = build_feature_matrix(texts, self.cues)
            return pa.array(_sigmoid(design.times(self.weights) + self.bias))

        return sliced_udf(score_batch, "double")(sanitize_text(text_col))


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 20_000,
    max_features: int = 2_048,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model using the `docs` whose key is in `confirmed` as positives and all `docs` as unlabelled data.

    `prior` is the toxic fraction of the corpus's distinct texts; see `estimate_toxic_prior`. Training samples at
    most `max_confirmed` and `max_unlabelled` full, distinct texts by a hash of their minimum key, and collects
    only their counts of at most `max_features` features to the driver. Rows are deduplicated by key and by
    whitespace-normalised text, and rows with a null key are ignored. If there are no confirmed texts or the
    prior is 0, the model classifies nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must lie between 0 and 1")
    deduped = materialize(
        _aggregate_labels_by_text(
            docs, confirmed.select(key_col, F.lit(1).alias("toxic")), key_col, text_col
        )
    )
    positives = deduped.where(F.col("toxic") > 0).select(
        "key", F.lit(True).alias("group"), "toxic"
    )
    candidates = positives.union(
        deduped.select("key", F.lit(False), F.lit(1.0))
    ).withColumnRenamed("toxic", "share")
    sampled_keys = sample_keys(
        candidates, F.when(F.col("group"), max_confirmed).otherwise(max_unlabelled)
    )
    weighted_keys = candidates.join(F.broadcast(sampled_keys), ["group", "key"])
    sample = materialize(
        docs.select(F.col(key_col).alias("key"), sanitize_text(text_col).alias("text"))
        .join(F.broadcast(materialize(weighted_keys)), "key")
        .groupBy(F.col("group").alias("is_confirmed"), "key", "share")
        .agg(F.max_by("text", text_digest("text")).alias("text"))
        .drop("key")
    )
    weight_stats = (
        sample.groupBy("is_confirmed")
        .agg(F.sum("share"), F.sum(F.col("share") ** 2))
        .collect()
    )
    if len(weight_stats) < 2 or not prior:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), _NEAR_ZERO_PROB_LOGIT)

    # The G statistic depends on the number of positives, so rescale their weights to sum to the effective sample size.
    (_, n_unlabelled, _), (_, weight_sum, weight_sq_sum) = sorted(weight_stats)
    n_confirmed = weight_sum**2 / weight_sq_sum
    scaled = sample.withColumn(
        "share",
        F.when(
            F.col("is_confirmed"), F.col("share") * weight_sum / weight_sq_sum
        ).otherwise(1.0),
    )
    features, g_statistics = _select_features(
        scaled, n_confirmed, n_unlabelled, prior, max_features
    )
    design, is_confirmed, sample_weights = _collect_design_matrix(sample, features)
    # Features with a low G statistic may be sampling noise, so they get a larger L1 penalty.
    penalties = _L1_PENALTY * prior / n_confirmed / g_statistics
    weights, bias = fit_non_negative_pu(
        design, is_confirmed, prior, penalties, sample_weights
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def estimate_toxic_prior(
    docs: DataFrame, audit: DataFrame, key_col: str = "doc_id", text_col: str = "text"
) -> float:
    """Estimate the toxic fraction of distinct texts from `audit`, a random sample of keys with a 0/1 `toxic` label.

    Labels for keys that are not in `docs` are ignored. Returns 0 if no labels remain.
    """
    # Sum as decimals so that the result does not depend on row order.
    sum_exprs = [
        F.sum(F.col(name).cast("decimal(28, 18)")) for name in ("toxic", "labelled")
    ]
    toxic, labelled = (
        _aggregate_labels_by_text(docs, audit, key_col, text_col)
        .agg(*sum_exprs)
        .first()
    )
    return float(toxic / labelled) if labelled else 0.0


def fit_non_negative_pu(
    design: DesignMatrix,
    is_confirmed: np.ndarray,
    prior: float,
    penalties: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam, minimising the nnPU logistic risk plus L1 `penalties`.

    Confirmed rows are weighted by `sample_weights`.
    """
    confirmed_weights = is_confirmed * sample_weights
    pos_risk_weights = prior * confirmed_weights / confirmed_weights.sum()
    neg_risk_weights = np.where(
        is_confirmed, -pos_risk_weights, 1 / (~is_confirmed).sum()
    )
    parameters, first_moment, second_moment = np.zeros((3, len(penalties) + 1))
    parameters[-1] = math.log(prior)
    for step in range(1, _TRAINING_STEPS + 1):
        logits = design.times(parameters) + parameters[-1]
        scores = _sigmoid(logits)
        if neg_risk_weights @ np.logaddexp(0, logits) >= 0:
            logit_grads = pos_risk_weights * (scores - 1) + neg_risk_weights * scores
        else:
            # A negative-class risk below zero indicates overfitting, so take a gradient ascent step on that term.
            logit_grads = -neg_risk_weights * scores
        weight_grads = np.bincount(
            design.columns, design.values * logit_grads[design.rows], len(penalties)
        )
        gradient = np.append(weight_grads + penalties, logit_grads.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= (
            _LEARNING_RATE * min(1, 2 - 2 * step / _TRAINING_STEPS) * direction
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def build_feature_matrix(
    texts: pa.Array, features: np.ndarray | None = None
) -> tuple[DesignMatrix, np.ndarray]:
    """Return the length-normalised log count matrix and its feature hashes. `features` defaults to all that occur."""
    words = extract_letter_words(texts)
    hashes, offsets = prefix_hashes(
        pc.binary_join_element_wise(words.distinct, " ", "")
    )
    n_bytes = ranges(1, np.diff(offsets))
    is_feature = (n_bytes >= _STEM_BYTES.start) & (n_bytes < _STEM_BYTES.stop)
    is_feature[offsets[1:] - 1] = True
    indices = np.flatnonzero(is_feature)
    if features is None:
        columns, features = pd.factorize(hashes[indices].view(np.int64))
    else:
        columns = pd.Index(features).get_indexer(hashes[indices].view(np.int64))
    columns, offsets = words.expand(
        list_array(
            columns[columns >= 0], np.searchsorted(indices[columns >= 0], offsets)
        )
    )

    packed_coords, counts = np.unique(
        offsets_to_run_ids(offsets) << 32 | columns, return_counts=True
    )
    rows = packed_coords >> 32
    values = np.log1p(
        counts * _PIVOT_WORDS / (np.diff(words.offsets)[rows] + _PIVOT_WORDS)
    )
    return DesignMatrix(len(texts), rows, packed_coords & 0xFFFFFFFF, values), features


def _aggregate_labels_by_text(
    docs: DataFrame, labels: DataFrame, key_col: str, text_col: str
) -> DataFrame:
    """Return each distinct text's minimum `key` and the fractions of its copies that are `labelled` and labelled `toxic`.

    Only keys and digests are shuffled, and partial aggregation emits one row per duplicate group per task.
    """
    digests = docs.select(
        F.col(key_col).alias("key"), text_digest(text_col).alias("digest")
    )
    return (
        digests.unionByName(
            labels.select(F.col(key_col).alias("key"), "toxic"),
            allowMissingColumns=True,
        )
        .groupBy("key")
        .agg(F.max("digest").alias("digest"), F.max("toxic").alias("label"))
        .dropna(subset=["key", "digest"])
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            (F.count("label") / F.count("*")).alias("labelled"),
            (F.count_if(F.col("label") == 1) / F.count("*")).alias("toxic"),
        )
        .drop("digest")
    )


def _select_features(
    sample: DataFrame,
    n_confirmed: float,
    n_unlabelled: float,
    prior: float,
    max_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that occur mostly in toxic texts and their G statistics, highest first.

    Counts are length-normalised as in the model, so an isolated occurrence in a long text contributes little.
    """
    confirmed = F.col("confirmed")
    unlabelled = F.col("unlabelled")
    pooled_rate = (confirmed + unlabelled) / (n_confirmed + n_unlabelled)
    g_statistic = 2 * sum(
        F.when(count > 0, count * F.log(count / size / pooled_rate)).otherwise(0.0)
        for count, size in ((confirmed, n_confirmed), (unlabelled, n_unlabelled))
    )
    top_features = (
        sample.mapInArrow(
            _count_features, "feature long, confirmed double, unlabelled double"
        )
        .groupBy("feature")
        .agg(
            F.sum("confirmed").alias("confirmed"),
            F.sum("unlabelled").alias("unlabelled"),
        )
        .where(
            prior * confirmed / n_confirmed
            >= _MIN_FEATURE_PRECISION * unlabelled / n_unlabelled
        )
        .select("feature", g_statistic.alias("evidence"))
        .where(F.col("evidence") >= _MIN_FEATURE_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_size(pc.binary_length(batch["text"]).to_numpy()):
            design, features = build_feature_matrix(batch["text"][row_slice])
            is_confirmed = batch["is_confirmed"][row_slice].to_numpy(
                zero_copy_only=False
            )[design.rows]
            values = design.values * batch["share"][row_slice].to_numpy()[design.rows]
            confirmed, unlabelled = (
                np.bincount(design.columns, values * mask, len(features)).astype(float)
                for mask in (is_confirmed, ~is_confirmed)
            )
            yield pa.record_batch(
                {"feature": features, "confirmed": confirmed, "unlabelled": unlabelled}
            )


def _collect_design_matrix(
    sample: DataFrame, features: np.ndarray
) -> tuple[DesignMatrix, np.ndarray, np.ndarray]:
    """Collect the sample's design matrix, `is_confirmed` and `share`, in an order independent of partitioning."""

    def extract_entries(texts: pa.Array) -> pa.Array:
        design, _ = build_feature_matrix(texts, features)
        entries = struct_array(
            column=design.columns.astype(np.int32),
            value=design.values.astype(np.float32),
        )
        return list_array(
            entries, lengths_to_offsets(np.bincount(design.rows, minlength=len(texts)))
        )

    entries_udf = sliced_udf(
        extract_entries, "array<struct<column: int, value: float>>"
    )
    table = sample.withColumns(
        {"order": F.xxhash64("text"), "entries": entries_udf("text")}
    ).drop("text")
    table = table.toArrow().sort_by(
        [("is_confirmed", "ascending"), ("order", "ascending")]
    )
    row_entries = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in row_entries.flatten().flatten())
    design = DesignMatrix(
        len(row_entries),
        pc.list_parent_indices(row_entries).to_numpy(),
        columns.astype(np.int64),
        values,
    )
    return design, table["is_confirmed"].to_numpy(), table["share"].to_numpy()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
