"""Dictionary maintenance reports: ambiguous segmentations, accuracy, new words and collocations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import RUN_BOUNDARY, han_contexts, han_ngrams, han_runs
from wordtide.operators.joins import MAX_HOT_KEYS, skew_join
from wordtide.operators.segmentation import Segmenter, filter_stop_word_rows
from wordtide.session import repartition_for_work
from wordtide.storage import checkpointed

MIN_OCCURRENCES = 5
MIN_NEIGHBOURS = 2
MAX_CANDIDATE_LENGTH = 4
# A character bigram above this count is a hot key: its contexts would overload a single task.
_MAX_PAIR_ROWS = 200_000


def count_passages(sentences: DataFrame) -> DataFrame:
    """Count each distinct Han run in `sentence`, returning (passage, cnt). Words never cross run boundaries."""
    runs = sentences.select(F.explode(han_runs(F.col("sentence"))).alias("passage"))
    return runs.groupBy("passage").agg(F.count("*").alias("cnt"))


def find_ambiguities(sentences: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return (passage, forward_cut, backward_cut, cnt) for runs whose forward and backward segmentations differ."""
    segmented = segmenter.split_both_ways(count_passages(sentences), F.col("passage"))
    return segmented.filter(F.col("forward") != F.col("backward")).select(
        "passage",
        F.array_join("forward", " ").alias("forward_cut"),
        F.array_join("backward", " ").alias("backward_cut"),
        "cnt",
    )


def compare_lexicon_counts(
    sentences: DataFrame, before: Segmenter, after: Segmenter
) -> DataFrame:
    """Return (word, cnt_before, cnt_after) for words whose count differs between two dictionaries."""
    text = F.col("sentence")
    segmented = after.split(
        before.split(sentences.select(text), text).withColumnRenamed(
            "words", "old_words"
        ),
        text,
    )
    is_old = F.col("pos") < F.col("n_old")
    return (
        segmented.select(
            F.size("old_words").alias("n_old"),
            F.concat("old_words", "words").alias("words"),
        )
        .select("n_old", F.posexplode("words").alias("pos", "word"))
        .groupBy("word")
        .agg(
            F.count_if(is_old).alias("cnt_before"),
            F.count_if(~is_old).alias("cnt_after"),
        )
        .filter(F.col("cnt_before") != F.col("cnt_after"))
    )


def has_valid_label() -> Column:
    """Check that `gold_words` has no null or empty words and concatenates to the same text as the predicted `words`."""
    gold = F.col("gold_words")
    is_valid = F.forall(gold, lambda word: word != "") & (
        F.array_join(gold, "") == F.array_join("words", "")
    )
    return F.coalesce(is_valid, F.lit(False))


def evaluate_segmentation(predictions: DataFrame) -> DataFrame:
    """Compute word-level F1 of `words` against `gold_words`, grouped by `held_out`. Invalid labels are skipped."""
    is_usable = F.col("usable")

    def count_words(words: Column) -> Column:
        return F.sum(F.when(is_usable, F.size(words)).otherwise(0))

    totals = (
        predictions.withColumn("usable", has_valid_label())
        .groupBy("held_out")
        .agg(
            F.count_if(is_usable).alias("n_usable"),
            F.count_if(~is_usable).alias("n_skipped"),
            count_words(F.col("gold_words")).alias("n_gold"),
            count_words(F.col("words")).alias("n_predicted"),
            F.sum(
                F.when(
                    is_usable,
                    _count_matching_spans(F.col("gold_words"), F.col("words")),
                ).otherwise(0)
            ).alias("n_correct"),
        )
    )
    return totals.withColumn(
        "f1",
        F.try_divide(2 * F.col("n_correct"), F.col("n_gold") + F.col("n_predicted")),
    )


def extract_neighbour_pairs(rows: DataFrame, reach: int = 1) -> DataFrame:
    """Pair each word in the `words` array with each of the next `reach` words, as (first_word, second_word)."""

    def build_pairs(distance: int) -> Column:
        n_pairs = F.greatest(F.size("words") - distance, F.lit(0))
        return F.arrays_zip(
            F.slice("words", 1, n_pairs), F.slice("words", 1 + distance, n_pairs)
        )

    pairs = F.concat(*map(build_pairs, range(1, reach + 1)))
    return rows.select(F.inline(pairs).alias("first_word", "second_word"))


def find_collocations(
    rows: DataFrame, stop_words: DataFrame, min_count: int = MIN_OCCURRENCES
) -> DataFrame:
    """Score frequent adjacent pairs in `words` by lift, returning (first_word, second_word, cnt, lift)."""
    pairs = (
        extract_neighbour_pairs(rows)
        .groupBy("first_word", "second_word")
        .agg(F.count("*").alias("cnt"))
    )
    for word_col in ("first_word", "second_word"):
        pairs = filter_stop_word_rows(pairs, stop_words, word_col)
    pairs = checkpointed(pairs)

    frequent_pairs = scored = pairs.filter(F.col("cnt") >= min_count)
    for word_col, other_col in (
        ("first_word", "second_word"),
        ("second_word", "first_word"),
    ):
        totals = pairs.groupBy(word_col).agg(F.sum("cnt").alias(f"n_{word_col}"))
        scored = skew_join(
            scored, totals, [word_col], [other_col], "inner", like=frequent_pairs
        )
    lift = (
        F.col("cnt")
        / F.col("n_first_word")
        * pairs.agg(F.sum("cnt")).scalar()
        / F.col("n_second_word")
    )
    return scored.select("first_word", "second_word", "cnt", lift.alias("lift"))


def find_new_word_candidates(
    sentences: DataFrame,
    lexicon: DataFrame,
    min_count: int = MIN_OCCURRENCES,
    min_neighbours: int = MIN_NEIGHBOURS,
    max_length: int = MAX_CANDIDATE_LENGTH,
) -> DataFrame:
    """Find frequent out-of-vocabulary Han n-grams that occur in varied contexts.

    Output columns: candidate, cnt, n_left, n_right, cohesion (the minimum lift over all split points).

    An n-gram's count and neighbours can be derived from the contexts of its leading bigram. Each text
    position is therefore shuffled once, keyed by that bigram, and rare n-grams are filtered out within
    the partition. Hot bigrams are aggregated across tasks instead.
    """
    text = F.col("sentence")
    gram = F.col("gram")
    length = F.length("gram")
    short_ngrams = sentences.select(
        F.explode(F.concat(han_ngrams(text, 1), han_ngrams(text, 2))).alias("gram")
    )
    short_ngrams = checkpointed(
        short_ngrams.groupBy(gram)
        .agg(F.count("*").alias("cnt"))
        .filter((length == 1) | (F.col("cnt") > _MAX_PAIR_ROWS))
    )
    unigrams = short_ngrams.filter(length == 1)
    n_characters = unigrams.agg(F.sum("cnt")).first()[0] or 0
    hot_bigrams = [
        row.gram
        for row in short_ngrams.filter(length == 2)
        .orderBy(F.desc("cnt"), gram)
        .take(MAX_HOT_KEYS)
    ]

    contexts = sentences.select(
        F.explode(han_contexts(text, max_length + 1)).alias("context")
    )
    bigram = F.substring("context", 2, 2)
    partitioned = repartition_for_work(
        contexts.filter(~bigram.isin(hot_bigrams)),
        bigram,
        fan_out=2 * (max_length - 1),
        n_rows=n_characters,
    )
    ngrams = _compute_ngram_statistics(partitioned, bigram, max_length)
    if hot_bigrams:
        ngrams = ngrams.union(
            _compute_ngram_statistics(
                contexts.filter(bigram.isin(hot_bigrams)), bigram, max_length
            )
        )
    # Filtering here is safe because a candidate's substrings are at least as frequent as the candidate.
    frequent_ngrams = checkpointed(
        ngrams.unionByName(unigrams, allowMissingColumns=True).filter(
            F.col("cnt") >= min_count
        )
    )

    has_varied_context = (length > 1) & (F.least("n_left", "n_right") >= min_neighbours)
    splits = scored = (
        frequent_ngrams.filter(has_varied_context)
        .join(lexicon.select("word"), gram == F.col("word"), "left_anti")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
        .withColumns(
            {
                "head": F.left(gram, F.col("cut")),
                "tail": F.substr(gram, F.col("cut") + 1),
            }
        )
    )
    for part_col in ("head", "tail"):
        part_counts = frequent_ngrams.select(
            gram.alias(part_col), F.col("cnt").alias(f"n_{part_col}")
        )
        scored = skew_join(
            scored, part_counts, [part_col], ["gram"], "inner", like=splits
        )
    return (
        scored.groupBy(gram.alias("candidate"), "cnt", "n_left", "n_right")
        .agg(F.min(F.col("cnt") / F.col("n_head") / F.col("n_tail")).alias("cohesion"))
        .withColumn("cohesion", F.col("cohesion") * n_characters)
    )


def _compute_ngram_statistics(
    contexts: DataFrame, bigram: Column, max_length: int
) -> DataFrame:
    """Return (gram, cnt, n_left, n_right) for n-grams of length 2 to `max_length` starting at a context's `bigram`.

    Both aggregations group by the bigram, so contexts already partitioned by it need no further shuffle.
    """
    context, size = F.col("context"), F.col("size")
    neighbours = F.posexplode(
        F.array(F.substring(context, 1, 1), F.substring(context, size + 2, 1))
    )
    is_left = F.col("side") == 0
    is_character = ~F.col("neighbour").isin(RUN_BOUNDARY, "")
    return (
        contexts.withColumn("pair", bigram)
        .withColumn(
            "size",
            F.explode(
                F.sequence(F.lit(1), F.least(F.length(context) - 1, F.lit(max_length)))
            ),
        )
        .filter(size > 1)
        .select(
            "pair",
            F.substring(context, 2, size).alias("gram"),
            neighbours.alias("side", "neighbour"),
        )
        .groupBy("pair", "gram", "side", "neighbour")
        .count()
        .groupBy("pair", "gram")
        .agg(
            F.sum(F.when(is_left, F.col("count"))).alias("cnt"),
            F.count_if(is_left & is_character).alias("n_left"),
            F.count_if(~is_left & is_character).alias("n_right"),
        )
        .drop("pair")
    )


def _count_matching_spans(first: Column, second: Column) -> Column:
    """Count the words with the same start and end offsets in two segmentations of the same text."""

    def encode_span(word: Column) -> Column:
        """Encode a word as one integer per character: its length, followed by zeros."""
        return F.array_prepend(
            F.array_repeat(F.lit(0), F.length(word) - 1), F.length(word)
        )

    encoded = [F.flatten(F.transform(words, encode_span)) for words in (first, second)]
    return F.size(
        F.array_remove(F.zip_with(*encoded, lambda x, y: (x > 0) & (x == y)), False)
    )
