"""Jobs that store one compact sketch per interval instead of the raw words.

Each batch is sketched independently and merged into the intervals it affects. Late rows are always
included, and no streaming state is held between batches.
"""

import math
from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import HOUR_S, interval_end, interval_start
from wordtide.operators.sketches import (
    merge_vocabulary_sketches,
    build_vocabulary_sketch,
)
from wordtide.operators.sliding import SlidingWindow, filter_valid_events
from wordtide.sinks.keyed import TimeKeyedTable
from wordtide.streaming.job import StreamJob


class SummaryJob(StreamJob):
    """Maintains the `summaries` table with `n_rows` and the `sketch` aggregate for each value of `interval`."""

    input_table = "word_events"
    summaries: TimeKeyedTable
    interval: Column
    sketch: Column

    @abstractmethod
    def merged(self, sketches: Column) -> Column:
        """Return the aggregate expression that merges several sketches into one."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        [time_col] = self.summaries.keys

        def merge(stored: DataFrame, updates: DataFrame) -> DataFrame:
            combined = stored.unionByName(updates).groupBy(time_col)
            return combined.agg(
                F.sum("n_rows").alias("n_rows"),
                self.merged(F.col("sketch")).alias("sketch"),
            )

        intervals = filter_valid_events(batch).groupBy(self.interval.alias(time_col))
        self.summaries.merge(
            intervals.agg(F.count("*").alias("n_rows"), self.sketch.alias("sketch")),
            merge,
            batch_id,
        )


class WindowVocabularyJob(SummaryJob):
    """Estimates each sliding window's distinct word count by merging the HyperLogLog sketches of its panes."""

    def __init__(
        self, spark: SparkSession, output: str, window: SlidingWindow = SlidingWindow()
    ):
        super().__init__(spark, output)
        self.window = window
        schema = "pane_end_s BIGINT, n_rows BIGINT, sketch BINARY"
        self.summaries = TimeKeyedTable(
            self.output / "summaries", schema, ["pane_end_s"]
        )
        self.interval = interval_end("ts", window.slide_s)
        self.sketch = build_vocabulary_sketch("word")

    def merged(self, sketches: Column) -> Column:
        return F.hll_union_agg(sketches)

    def result(self) -> DataFrame:
        window_end = F.explode(self.window.ends_covering(F.col("pane_end_s")))
        panes = self.summaries.read().withColumn("window_end_s", window_end)
        return panes.groupBy("window_end_s").agg(*merge_vocabulary_sketches())


class HeavyWordsJob(SummaryJob):
    """Reports heavy hitters: every word with at least `share` of an hour's rows, and none below half of that.

    A frequent-items sketch that tracks k words has an error below 4 / k of the row count. The sketch is sized
    for an error of a tenth of `share`, and the reporting threshold is three quarters of `share`.
    """

    def __init__(self, spark: SparkSession, output: str, share: float = 0.01):
        super().__init__(spark, output)
        self.share = share
        self._n_tracked = F.lit(math.ceil(40 / share))
        self.interval = interval_start("ts", HOUR_S)
        self.sketch = F.call_function(
            "approx_top_k_accumulate", F.col("word"), self._n_tracked
        )
        [(_, sketch_type)] = spark.sql("SELECT '' AS word").agg(self.sketch).dtypes
        schema = f"hour_s BIGINT, n_rows BIGINT, sketch {sketch_type}"
        self.summaries = TimeKeyedTable(
            self.output / "summaries", schema, ["hour_s"], block_s=24 * HOUR_S
        )

    def merged(self, sketches: Column) -> Column:
        return F.call_function("approx_top_k_combine", sketches, self._n_tracked)

    def result(self) -> DataFrame:
        top_words = F.call_function(
            "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / self.share))
        )
        candidates = self.summaries.read().select(
            "hour_s",
            F.col("n_rows").alias("hour_rows"),
            F.inline(top_words).alias("word", "approx_cnt"),
        )
        heavy_hitters = candidates.filter(
            F.col("approx_cnt") >= F.col("hour_rows") * (0.75 * self.share)
        )
        return heavy_hitters.select("hour_s", "word", "hour_rows", "approx_cnt")
