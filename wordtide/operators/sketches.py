"""Probabilistic sketches of word events, with sizes independent of vocabulary cardinality."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import HOUR_S, interval_start
from wordtide.functions.numbers import hash_bucket

# 2^14 HyperLogLog registers have a standard error of 0.8%.
_HLL_BITS = 14
VOCABULARY_SUMMARY_SCHEMA = "feed STRING, hour_s BIGINT, n_rows BIGINT, sketch BINARY"


def build_vocabulary_sketch(word: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of a group's words, hashing first so empty strings are not skipped."""
    return F.hll_sketch_agg(F.xxhash64(word), _HLL_BITS)


def merge_vocabulary_sketches() -> list[Column]:
    """Return aggregate expressions that sum `n_rows` and merge `sketch` into an approx_words estimate."""
    return [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_words"),
    ]


def summarize_vocabulary(events: DataFrame) -> DataFrame:
    """Aggregate events into a row count and vocabulary sketch per feed and hour."""
    return (
        events.dropna(subset=["ts", "feed", "word"])
        .groupBy("feed", interval_start("ts", HOUR_S).alias("hour_s"))
        .agg(
            F.count("*").alias("n_rows"),
            build_vocabulary_sketch("word").alias("sketch"),
        )
    )


def roll_up_vocabulary(summaries: DataFrame) -> DataFrame:
    """Roll up summaries by feed and hour, by feed, by hour and overall.

    Output columns: grain, feed, hour_s, n_rows, approx_words.
    """

    def aggregate_at_grain(grain: str, *keys: str) -> DataFrame:
        return (
            summaries.groupBy(*keys)
            .agg(*merge_vocabulary_sketches())
            .select(F.lit(grain).alias("grain"), "*")
        )

    report = aggregate_at_grain("feed_hour", "feed", "hour_s")
    for rollup in (
        aggregate_at_grain("feed", "feed"),
        aggregate_at_grain("hour", "hour_s"),
        aggregate_at_grain("all"),
    ):
        report = report.unionByName(rollup, allowMissingColumns=True)
    return report


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a table of at most depth * width counters.

    Counts are never underestimated. With the default dimensions, the probability of overestimating by more
    than 0.01% of the total row count is below 0.1%.
    """

    depth: int = 4
    width: int = 1 << 16

    SCHEMA = "counter BIGINT, cnt BIGINT"
    MAX_COUNTERS = 1 << 24

    def __post_init__(self):
        if not 0 < self.depth * self.width <= self.MAX_COUNTERS:
            raise ValueError(
                f"a sketch is broadcast, so it may have 1 to {self.MAX_COUNTERS} counters"
            )

    def summarise(self, events: DataFrame) -> DataFrame:
        """Return the non-zero counters as (counter, cnt). Summaries can be merged by summing cnt per counter."""
        increments = events.filter(F.col("word").isNotNull()).select(self._counters())
        return increments.groupBy("counter").agg(F.count("*").alias("cnt"))

    def estimate(self, words: DataFrame, summary: DataFrame) -> DataFrame:
        """Return the estimated frequency of each distinct non-null word as (word, approx_cnt)."""
        return (
            words.select("word")
            .dropna()
            .distinct()
            .select("word", self._counters())
            .join(F.broadcast(summary), "counter", "left")
            .groupBy("word")
            .agg(F.min(F.coalesce("cnt", F.lit(0))).alias("approx_cnt"))
        )

    def _counters(self) -> Column:
        counter_ids = [
            hash_bucket(self.width, F.lit(row), "word") + row * self.width
            for row in range(self.depth)
        ]
        return F.explode(F.array(*counter_ids)).alias("counter")
