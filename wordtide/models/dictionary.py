"""Word probabilities for the segmenter, learned from raw text or from hand-segmented sentences."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import han_ngrams, is_han
from wordtide.operators.phrases import has_valid_label, count_passages
from wordtide.operators.ranking import word_counts
from wordtide.operators.segmentation import Segmenter
from wordtide.session import cached
from wordtide.sinks.versioned import VersionedTable
from wordtide.sources.schemas import SCHEMAS
from wordtide.sources.tables import repartition_small_scan
from wordtide.storage import Location, checkpointed

REFIT_ITERATIONS = 3
# Pseudocounts for a lexicon word, and for a character that is neither in the lexicon nor observed as a word.
_LEXICON_PRIOR = 0.05
_UNKNOWN_PRIOR = 0.01


def refit_probabilities(
    sentences: DataFrame, lexicon: DataFrame, iterations: int = REFIT_ITERATIONS
) -> DataFrame:
    """Return (word, probability) for every Han lexicon word and every Han character in the text.

    Runs expectation maximisation from a uniform distribution. Each iteration computes expected word counts
    over all segmentations of each distinct Han run and applies add-one smoothing.
    """
    passages = repartition_small_scan(
        checkpointed(count_passages(sentences)), "passage"
    )
    characters = passages.select(
        F.explode(han_ngrams(F.col("passage"), 1)).alias("word")
    )
    vocabulary = (
        lexicon.select("word")
        .filter(is_han(F.col("word")))
        .union(characters)
        .distinct()
    )
    counts = pseudocounts = checkpointed(vocabulary.withColumn("cnt", F.lit(1.0)))
    for _ in range(iterations):
        segmenter = Segmenter(
            _normalize_counts(counts).select(
                "word", F.log("probability").alias("score")
            )
        )
        posteriors = segmenter.weigh_all_cuts(passages, F.col("passage")).select(
            "cnt", F.inline("uses")
        )
        expected_counts = posteriors.select(
            "word", (F.col("cnt") * F.col("share")).alias("cnt")
        )
        counts = checkpointed(
            expected_counts.union(pseudocounts)
            .groupBy("word")
            .agg(F.sum("cnt").alias("cnt"))
        )
    return _normalize_counts(counts)


class LearnedSegmenter:
    """A unigram word model that is trained on labelled sentences and saved under `model_dir`.

    The labels supply observed frequencies and words missing from the lexicon. The lexicon's frequencies are
    scaled to the size of the labelled corpus and added in, which covers words missing from the labels.
    """

    def __init__(self, model_dir: Location):
        self.model = VersionedTable(model_dir / "model", "word STRING, score DOUBLE")
        self.unusable = VersionedTable(
            model_dir / "unusable_labels", SCHEMAS["labeled_sentences"]
        )

    def train(self, labelled: DataFrame, lexicon: DataFrame) -> None:
        """Fit and save the model. Rows whose label does not reconstruct their sentence are quarantined."""
        validated = (
            Segmenter(lexicon)
            .split(labelled, F.col("sentence"))
            .withColumn("usable", has_valid_label())
        )
        with cached(validated.drop("words")) as df:
            self.unusable.replace(df.filter(~F.col("usable")).hint("rebalance"))
            gold_counts = word_counts(
                df.filter("usable").select(F.explode("gold_words").alias("word"))
            )
            lexicon_freqs = lexicon.groupBy("word").agg(
                F.greatest(F.max("frequency"), F.lit(0.0)).alias("frequency")
            )
            words = checkpointed(
                gold_counts.join(lexicon_freqs, "word", "full")
                .filter(is_han(F.col("word")))
                .fillna(0)
            )

        gold_total, lexicon_total, n_words = words.agg(
            F.sum("cnt"), F.sum("frequency"), F.count("*")
        ).first()
        lexicon_weight = max(gold_total or 0, 1)
        smoothed_count = (
            F.col("cnt")
            + F.col("frequency") * (lexicon_weight / (lexicon_total or 1))
            + _LEXICON_PRIOR
        )
        log_total = math.log(
            (gold_total or 0) + lexicon_weight + _LEXICON_PRIOR * n_words
        )
        self.model.replace(
            words.select("word", (F.log(smoothed_count) - log_total).alias("score")),
            notes={"unknown_score": math.log(_UNKNOWN_PRIOR) - log_total},
        )

    def split(self, sentences: DataFrame) -> DataFrame:
        """Add `words`, the most probable segmentation of each `sentence` under the saved model."""
        if not self.model.exists():
            raise FileNotFoundError(
                f"no model has been trained at {self.model.folder.path}"
            )
        segmenter = Segmenter(self.model.read(), self.model.notes["unknown_score"])
        return segmenter.split_most_probable(sentences, F.col("sentence")).drop(
            "log_prob"
        )


def _normalize_counts(counts: DataFrame) -> DataFrame:
    total = counts.agg(F.sum("cnt")).first()[0]
    return counts.select(
        "word", (F.col("cnt") / F.lit(total).cast("double")).alias("probability")
    )
