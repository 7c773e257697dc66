"""Word counting and ranking. Ties are broken by word in ascending code point order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.ordered import with_running_aggregates
from wordtide.storage import checkpointed

DEFAULT_TOP_N = 3


def word_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows for each non-null word, returning (`by`, word, cnt)."""
    return (
        df.filter(F.col("word").isNotNull())
        .groupBy(*by, "word")
        .agg(F.count("*").alias("cnt"))
    )


def count_corpus_words(
    documents: DataFrame, doc_count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each word's total count and document frequency from the `words` arrays.

    Output columns: `by`, word, cnt, `doc_count_col`.

    Each row emits its words followed by its distinct words, so both metrics are plain sums that combine
    map-side. A distinct count would shuffle every (word, row) pair instead.
    """
    exploded = documents.select(
        *by,
        F.size("words").alias("n_words"),
        F.concat("words", F.array_distinct("words")).alias("listed"),
    ).select(*by, "n_words", F.posexplode_outer("listed").alias("pos", "word"))
    is_occurrence = F.col("pos") < F.col("n_words")
    return (
        exploded.filter(F.col("word").isNotNull())
        .groupBy(*by, "word")
        .agg(
            F.count_if(is_occurrence).alias("cnt"),
            F.count_if(~is_occurrence).alias(doc_count_col),
        )
    )


def get_top_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rnk`.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return (
        df.withColumn("rnk", row_number)
        .filter(F.col("rnk") <= n)
        .withColumn("rnk", F.col("rnk").cast("bigint"))
    )


def get_top_words(
    counts: DataFrame, by: Sequence[str], n: int = DEFAULT_TOP_N, measure: str = "cnt"
) -> DataFrame:
    """Return each group's top `n` words by `measure`, with `by` and rnk followed by the remaining columns."""
    other_cols = [name for name in counts.columns if name not in by]
    return get_top_rows(counts, by, [F.desc(measure), "word"], n).select(
        *by, "rnk", *other_cols
    )


def rank_all_words(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `rnk`, each word's rank within its group, and `covered`, the cumulative cnt through that rank.

    `counts` is read several times and should be materialized.
    """
    with_sort_key = counts.withColumn("_falling", -F.col("cnt"))
    sums = {"rnk": F.lit(1), "covered": F.col("cnt")}
    return with_running_aggregates(with_sort_key, by, ["_falling", "word"], sums).drop(
        "_falling"
    )


def build_frequency_ranking(events: DataFrame) -> DataFrame:
    """Rank all words by frequency with their cumulative share of occurrences, as (word, cnt, rnk, cum_share)."""
    counts = checkpointed(word_counts(events))
    total = counts.agg(F.sum("cnt")).scalar()
    return rank_all_words(counts).select(
        "word", "cnt", "rnk", (F.col("covered") / total).alias("cum_share")
    )
