"""Jobs that publish a stream's top words for each sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import ALL_TIME, MAX_EPOCH_S, TimeRanges
from wordtide.operators.cumulative import leaders
from wordtide.operators.ranking import DEFAULT_TOP_N, get_top_words
from wordtide.operators.sliding import (
    SlidingWindow,
    count_words_per_pane,
    window_counts,
)
from wordtide.session import cached
from wordtide.sinks.keyed import DEFAULT_BLOCK_S, TimeKeyedTable
from wordtide.sinks.layered import LayeredTable, summed
from wordtide.streaming.job import StreamJob

_PANE_SCHEMA = "pane_end_s BIGINT, word STRING, cnt BIGINT"
_RANKING_SCHEMA = "window_end_s BIGINT, rnk BIGINT, word STRING, {measure} BIGINT"


class WindowTopWordsJob(StreamJob):
    """Maintains the `rankings` table with the most frequent words in each window.

    Counts are stored per pane. Each batch re-ranks only the windows that contain its rows, so late data
    always corrects the published rankings, however late it arrives.
    """

    input_table = "word_events"
    measure = "cnt"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: SlidingWindow = SlidingWindow(),
        top: int = DEFAULT_TOP_N,
        block_s: int = DEFAULT_BLOCK_S,
    ):
        super().__init__(spark, output)
        self.window = window
        self.top = top
        self.panes = TimeKeyedTable(
            self.output / "pane_counts", _PANE_SCHEMA, ["pane_end_s", "word"], block_s
        )
        self.rankings = TimeKeyedTable(
            self.output / "rankings",
            _RANKING_SCHEMA.format(measure=self.measure),
            ["window_end_s"],
            block_s,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.add_panes(count_words_per_pane(batch, self.window), batch_id)

    def add_panes(self, panes: DataFrame, batch_id: int) -> None:
        """Process a batch that is already aggregated by pane and word."""
        if self.rankings.has(batch_id):
            return
        if self.panes.versions.is_empty():
            self.panes.add(panes, batch_id)
            affected_ranges, rankings = self._rank(
                self.panes.read(), ALL_TIME, batch_id
            )
        else:
            with cached(panes):
                self.panes.add(panes, batch_id)
                affected_ranges, rankings = self._rank(
                    panes, self.panes.extent(panes), batch_id
                )
        self.rankings.replace_within(affected_ranges, rankings, batch_id)

    def result(self) -> DataFrame:
        return self.rankings.read()

    def _rank(
        self, new_panes: DataFrame, pane_ranges: TimeRanges, batch_id: int
    ) -> tuple[TimeRanges, DataFrame]:
        """Return the ranges of window ends affected by the new panes, and rankings valid within those ranges."""
        overlap_s = self.window.length_s - self.window.slide_s
        affected_ranges = pane_ranges.widen(after_s=overlap_s)
        panes = self.panes.within(affected_ranges.widen(before_s=overlap_s))
        counts = window_counts(panes, self.window, n_rows=panes.count())
        return affected_ranges, get_top_words(counts, ["window_end_s"], self.top)


class TrendingWordsJob(WindowTopWordsJob):
    """Maintains the `rankings` table with the top words by running total of their window counts.

    Each batch recomputes the windows from its earliest row onward. The only candidates are the words in those
    windows and the top words just before them. Each is seeded with a single count from the all-time counts.
    """

    measure = "total"

    def __init__(self, spark: SparkSession, output: str, **ranking):
        super().__init__(spark, output, **ranking)
        self.all_time = LayeredTable(
            self.output / "word_counts", "word STRING, cnt BIGINT", ["word"], summed
        )

    def _rank(
        self, new_panes: DataFrame, pane_ranges: TimeRanges, batch_id: int
    ) -> tuple[TimeRanges, DataFrame]:
        self.all_time.append(
            new_panes.groupBy("word").agg(F.sum("cnt").alias("cnt")), batch_id
        )
        if not pane_ranges.ranges:
            return pane_ranges, self.rankings.read()
        first_s, _ = pane_ranges.ranges[0]
        affected_ranges = TimeRanges([(first_s, MAX_EPOCH_S)])
        panes = self.panes.within(
            affected_ranges.widen(before_s=self.window.length_s - self.window.slide_s)
        )
        n_stored = panes.count()
        if pane_ranges is not ALL_TIME:
            panes = panes.unionByName(self._settled(panes, first_s))
        return affected_ranges, leaders(
            window_counts(panes, self.window, n_rows=n_stored), self.top
        )

    def _settled(self, recent_panes: DataFrame, first_s: int) -> DataFrame:
        """Return the candidates' counts before `recent_panes` as one pane that has left the window by `first_s`."""
        last_blocks = sorted(
            block for block in self.rankings.versions.partitions() if block < first_s
        )[-2:]
        prior_rankings = self.rankings.versions.read(last_blocks).filter(
            F.col("window_end_s") < first_s
        )
        prior_top_words = prior_rankings.orderBy(F.desc("window_end_s"), "rnk").limit(
            self.top
        )
        return (
            self.all_time.read(
                recent_panes.select("word").union(prior_top_words.select("word"))
            )
            .unionByName(recent_panes.select("word", (-F.col("cnt")).alias("cnt")))
            .groupBy("word")
            .agg(F.sum("cnt").alias("cnt"))
            .filter(F.col("cnt") > 0)
            .withColumn("pane_end_s", F.lit(first_s - self.window.length_s))
        )


class ArrivalTopWordsJob(WindowTopWordsJob):
    """Ranks words over processing-time windows, for streams whose event times are missing or unreliable.

    Each row gets its micro-batch's timestamp. That is checkpointed, so a replay assigns the same windows.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("word", F.current_timestamp().alias("ts"))
