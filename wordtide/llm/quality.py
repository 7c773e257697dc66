"""Quality filtering by weak supervision, using only built-in Spark expressions.

Each rule labels a text as good or bad, or abstains. No ground truth is needed: expectation-maximisation
estimates each rule's accuracy from the agreement between rules across the corpus (Dawid and Skene, 1979;
Ratner et al., 2016). A text is kept if its posterior probability of being good meets a threshold, so a
false positive from a single rule does not automatically reject it.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.frames import materialize, sanitize_text, anti_join_keys

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The model is fitted to the counts of distinct vote patterns, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for as with was on be by
    der die und den von zu das mit sich des auf für ist im dem nicht
    de la le et les en un du une que est pour qui dans par pas
    el y los del se las por con no una su para es al lo
""".split()

_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10
_PRIOR_SHARE = 0.05
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


class Rule(NamedTuple):
    """A labelling function that votes on `signal`, a SQL expression over the `text_statistics` columns.

    It abstains if the signal is null or meets neither condition.
    """

    name: str
    signal: str
    is_bad: Callable[[Column], Column]
    is_good: Callable[[Column], Column] | None = None

    def vote(self) -> Column:
        signal = F.expr(self.signal)
        bad_vote = F.when(self.is_bad(signal), BAD)
        return (
            bad_vote.when(self.is_good(signal), GOOD) if self.is_good else bad_vote
        ).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols / n_words", lambda x: x > 0.1),
    Rule(
        "letters",
        "1 - n_non_letters / word_chars",
        lambda x: x < 0.8,
        lambda x: x > 0.92,
    ),
    Rule("letterless_words", "n_letterless_words / n_words", lambda x: x > 0.2),
    Rule("capitals", "n_capitals / word_chars", lambda x: x > 0.3),
    Rule("exclamations", "n_exclamations / n_words", lambda x: x > 0.2),
    Rule(
        "function_words",
        "n_function_words / least(n_words, 150)",
        lambda x: x < 0.04,
        lambda x: x > 0.06,
    ),
    Rule(
        "sentence_length",
        "n_words / greatest(n_sentence_marks, 1)",
        lambda x: ~x.between(2, 60),
    ),
    Rule("word_length", "word_chars / n_words", lambda x: ~x.between(3, 10)),
    Rule("vocabulary", "n_distinct_words / sqrt(n_words)", lambda x: x < 3.5),
    Rule("repeated_lines", "n_dup_lines / n_lines", lambda x: x > 0.3),
    Rule(
        "repeated_words",
        "n_repeat_words / n_words",
        lambda x: x > 0.4,
        lambda x: x < 0.2,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A label model defined by the class prior `good_share` and the accuracy of each rule's votes."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation, given the number of texts per vote pattern.

        Rule errors are assumed to be independent. Accuracies are smoothed towards a prior so that rules
        that rarely vote do not get extreme weights, and are clipped to be no worse than chance.
        """
        model = cls(0.5, (_PRIOR_ACCURACY,) * n_rules)
        for _ in range(_MAX_ITERATIONS):
            previous = model
            model = model._refitted(pattern_counts)
            if math.dist(model.accuracies, previous.accuracies) < _TOLERANCE:
                break
        return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        return 1 / (1 + F.exp(-self._log_odds(votes)))

    def _log_odds(self, votes):
        weighted_votes = (
            votes[rule_index] * _logit(accuracy)
            for rule_index, accuracy in enumerate(self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))

    def _refitted(self, pattern_counts: Mapping[tuple[int, ...], int]) -> "LabelModel":
        n_good = 0.0
        correct_counts = [0.0] * len(self.accuracies)
        vote_counts = [0] * len(self.accuracies)
        for votes, count in pattern_counts.items():
            expected_good = count / (1 + math.exp(-self._log_odds(votes)))
            n_good += expected_good
            for rule_index, vote in enumerate(votes):
                if vote != ABSTAIN:
                    vote_counts[rule_index] += count
                    correct_counts[rule_index] += (
                        expected_good if vote == GOOD else count - expected_good
                    )
        accuracies = []
        for n_correct, n_votes in zip(correct_counts, vote_counts):
            pseudo_count = _PRIOR_VOTES + _PRIOR_SHARE * n_votes
            accuracies.append(
                max(
                    (n_correct + pseudo_count * _PRIOR_ACCURACY)
                    / (n_votes + pseudo_count),
                    0.5,
                )
            )
        return LabelModel(
            (n_good + 1) / (sum(pattern_counts.values()) + 2), tuple(accuracies)
        )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, LabelModel]:
    """Return per-row `text_statistics` with `base_failed`, `votes`, `quality` and `kept`, plus the fitted model.

    A text fails the base check if it has fewer than `MIN_WORDS` words (including null and empty texts) or
    more than `MAX_REPEAT_PERCENT` percent repeated words. It is kept if it passes and its `quality` is at
    least `min_probability`. All rules abstain on texts that are too short. Duplicate rows are counted
    separately and get the same result. Empty input returns no rows. Texts are scanned once, and only vote
    pattern counts are shuffled.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"need 1 to {MAX_RULES} rules")
    is_long_enough = F.col("n_words") >= MIN_WORDS
    votes_df = materialize(text_statistics(docs, key_col, text_col)).withColumns(
        {
            "base_failed": ~is_long_enough
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
            "votes": F.array(
                *[
                    F.when(is_long_enough, rule.vote()).otherwise(ABSTAIN)
                    for rule in rules
                ]
            ),
        }
    )
    pattern_counts = votes_df.filter(is_long_enough).groupBy("votes").count().collect()
    model = LabelModel.fit(
        {tuple(votes): count for votes, count in sorted(pattern_counts)}, len(rules)
    )
    scored_df = votes_df.withColumn("quality", model.probability(F.col("votes")))
    return (
        scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        ),
        model,
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all input columns. Null and duplicate keys are allowed."""
    scored_df, _ = assess_quality(docs, rules, min_probability, key_col, text_col)
    join_key = F.struct(
        F.col(key_col).alias("doc_id"),
        F.xxhash64(sanitize_text(text_col)).alias("text_hash"),
    )
    return anti_join_keys(
        docs,
        join_key,
        scored_df.filter(~F.col("kept")).select(F.struct("doc_id", "text_hash")),
    )


def text_statistics(
    docs: DataFrame, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Compute counts over each full text, along with its `doc_id` and `text_hash`.

    Words are split on ASCII whitespace. `word_chars` counts code points in words, and `n_symbols` counts
    those in `#*$%&|<>`. `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an
    earlier line. `n_repeat_words` counts words covered by a trigram that occurs more than once.
    `n_function_words` counts distinct function words. Runs in O(n log n) for a text of length n.
    """
    words = F.col("words")
    lines = F.col("lines")
    marks = F.col("marks")
    repeat_starts = F.col("repeats")
    # Trigrams that start fewer than three words apart overlap, so avoid counting their words twice.
    covered_counts = F.transform(
        repeat_starts,
        lambda start, i: F.least(start - F.get(repeat_starts, i - 1), F.lit(3)),
    )
    n_capitals = F.length(F.regexp_replace(marks, r"[^\p{Lu}]+", ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.length(F.regexp_replace(marks, "[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.aggregate(covered_counts, F.lit(0), lambda acc, x: acc + x),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size("vocabulary"),
        "n_function_words": F.size(
            F.array_intersect("vocabulary", F.lit(FUNCTION_WORDS))
        ),
        "n_letterless_words": F.regexp_count(
            F.concat(F.lit(" "), "text"), F.lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_capitals": n_capitals,
        "n_non_letters": F.length(marks) - n_capitals,
        "n_exclamations": F.length(F.regexp_replace(marks, "[^!]+", "")),
        "n_sentence_marks": F.length(F.regexp_replace(marks, "[^.!?。！？]+", "")),
    }
    return (
        docs.select(
            F.col(key_col).alias("doc_id"), sanitize_text(text_col).alias("text")
        )
        .withColumns(
            {
                "words": F.array_remove(F.split("text", r"\s+"), ""),
                "lines": F.filter(
                    F.split("text", "\n"), lambda line: line.rlike(r"\S")
                ),
                # Strip lowercase letters and whitespace so the character counts scan a much shorter string.
                "marks": F.regexp_replace(
                    "text", r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""
                ),
            }
        )
        .withColumns(
            {"hashed": _hash_trigrams(words), "vocabulary": F.array_distinct(words)}
        )
        .withColumn("windows", _find_colliding_trigrams(words, F.col("hashed")))
        .withColumn("repeats", _find_repeated_trigram_starts(F.col("windows")))
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            *[count.cast("long").alias(name) for name, count in counts.items()],
        )
    )


def _hash_trigrams(words: Column) -> Column:
    """Return a sorted array with one long per trigram: its hash in the high 32 bits, its start in the low 32."""

    def pack_trigram(word: Column, start: Column) -> Column:
        trigram_hash = F.hash(word, F.get(words, start + 1), F.get(words, start + 2))
        return F.shiftleft(trigram_hash.cast("long"), 32).bitwiseOR(start)

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), pack_trigram
        )
    )


def _find_colliding_trigrams(words: Column, packed_hashes: Column) -> Column:
    """Return the words and `start` of trigrams that share a hash, sorted so that duplicates are adjacent."""

    def has_hash_collision(packed: Column, i: Column) -> Column:
        same_as_prev, same_as_next = (
            F.shiftright(packed.bitwiseXOR(F.get(packed_hashes, i + step)), 32) == 0
            for step in (-1, 1)
        )
        return same_as_prev | same_as_next

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            *[F.get(words, start + i).alias(f"word{i + 1}") for i in range(3)],
            start.alias("start"),
        )

    return F.sort_array(
        F.transform(F.filter(packed_hashes, has_hash_collision), unpack_trigram)
    )


def _find_repeated_trigram_starts(trigrams: Column) -> Column:
    def has_duplicate(trigram: Column, i: Column) -> Column:
        same_as_prev, same_as_next = (
            (trigram.word3 == other.word3)
            & (trigram.word2 == other.word2)
            & (trigram.word1 == other.word1)
            for other in (F.get(trigrams, i - 1), F.get(trigrams, i + 1))
        )
        return same_as_prev | same_as_next

    return F.sort_array(F.filter(trigrams, has_duplicate)["start"])


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
