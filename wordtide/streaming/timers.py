"""Jobs that emit event-time ticks, including for intervals with no rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import interval_end, interval_start
from wordtide.operators import ticks
from wordtide.session import cached
from wordtide.sinks.keyed import DEFAULT_BLOCK_S, KeyedTable, TimeKeyedTable
from wordtide.sinks.versioned import VersionedTable
from wordtide.streaming.job import StreamJob


class TimerJob(StreamJob):
    """Maintains the `transcript` of a tick-counting stage and a downstream stage with its own period.

    A late sentence is inserted in event-time order and shifts the line numbers after it, so each batch rewrites
    the transcript from the partition of its earliest row onward and leaves earlier partitions unchanged.
    """

    input_table = "sentence_events"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        period_s: int = ticks.DEFAULT_PERIOD_S,
        override_s: int = ticks.DEFAULT_OVERRIDE_S,
        block_s: int = DEFAULT_BLOCK_S,
    ):
        super().__init__(spark, output)
        self.period_s = period_s
        self.override_s = override_s
        schema = "line_no BIGINT, at_us BIGINT, kind STRING, line STRING, seq BIGINT, block_s BIGINT"
        self.transcript = VersionedTable(self.output / "transcript", schema, "block_s")
        self.block_s = self.transcript.notes.get("block_s", block_s)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("ts").isNotNull()).select("seq", "ts", "sentence")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.transcript.has(batch_id):
            return
        tick = interval_end("ts", self.period_s)
        earliest_s, latest_s = batch.agg(F.min(tick), F.max(tick)).first()
        if earliest_s is None:
            return
        prior_metadata = self.transcript.notes
        first_s = min(earliest_s, prior_metadata.get("first_tick_s", earliest_s))
        last_s = max(latest_s, prior_metadata.get("last_tick_s", latest_s))
        changed_from_s = min(
            earliest_s - self.period_s, prior_metadata.get("last_tick_s", earliest_s)
        )
        rewrite_from_s = changed_from_s - changed_from_s % self.block_s

        affected_blocks = [
            block for block in self.transcript.partitions() if block >= rewrite_from_s
        ]
        stored = self.transcript.read(affected_blocks).filter(F.col("kind") == "data")
        sentences = batch.select(
            "seq", F.unix_micros("ts").alias("at_us"), "sentence"
        ).unionByName(stored.select("seq", "at_us", F.col("line").alias("sentence")))
        from_s = max(first_s, rewrite_from_s)
        counting_ticks = self._ticks(from_s, last_s, self.period_s).withColumn(
            "num", ticks.tick_number(first_s)
        )
        counting_lines, numbers = ticks.run_counting_stage(
            counting_ticks, sentences, self.period_s
        )
        override_lines = ticks.run_override_stage(
            self._ticks(from_s, last_s, self.override_s), numbers, self.override_s
        )

        lines = ticks.with_line_numbers(
            counting_lines.unionByName(override_lines),
            self._lines_before(rewrite_from_s),
        )
        self.transcript.replace(
            lines.withColumn(
                "block_s", interval_start(F.timestamp_micros("at_us"), self.block_s)
            ),
            affected_blocks,
            batch_id,
            {"first_tick_s": first_s, "last_tick_s": last_s, "block_s": self.block_s},
        )

    def result(self) -> DataFrame:
        return self.transcript.read().select("line_no", "at_us", "kind", "line")

    def _ticks(self, from_s: int, to_s: int, period_s: int) -> DataFrame:
        times = self.spark.range(from_s + -from_s % period_s, to_s + 1, period_s)
        return times.select(
            F.col("id").alias("tick_s"), F.lit(period_s).alias("period_s")
        )

    def _lines_before(self, block_s: int) -> int:
        prior_blocks = [
            block for block in self.transcript.partitions() if block < block_s
        ]
        return (
            self.transcript.read([max(prior_blocks)]).agg(F.max("line_no")).first()[0]
            if prior_blocks
            else 0
        )


class FeedTicksJob(StreamJob):
    """Maintains the `ticks` table with one row per feed and tick, using each feed's own period.

    A tick fires once the feed has a row at or after it. The open interval's row count is stored in
    `pending`. A feed's period must not change for the lifetime of the output.
    """

    input_table = "sentence_events"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: DataFrame,
        period_s: int = ticks.DEFAULT_PERIOD_S,
        block_s: int = DEFAULT_BLOCK_S,
    ):
        super().__init__(spark, output)
        self.settings = settings
        self.period_s = period_s
        schema = "feed STRING, tick_s BIGINT, period_s INT, num BIGINT, n_rows BIGINT"
        self.fired = TimeKeyedTable(
            self.output / "ticks", schema, ["tick_s", "feed"], block_s
        )
        self.pending = KeyedTable(self.output / "pending", schema, ["feed"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("feed", "ts").dropna()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.pending.has(batch_id):
            return
        tick = F.col("tick_s")
        pending_counts = self.pending.near(batch).join(
            batch.select("feed").distinct(), "feed", "left_semi"
        )
        new_counts = ticks.count_rows_per_feed_interval(
            batch, self.settings, self.period_s
        ).withColumn("num", F.lit(1))
        counts = (
            new_counts.unionByName(pending_counts)
            .groupBy("feed", "period_s", tick)
            .agg(F.sum("n_rows").alias("n_rows"), F.max("num").alias("num"))
        )
        tick_ranges = counts.groupBy("feed", "period_s").agg(
            F.min(tick - (F.col("num") - 1) * F.col("period_s")).alias("first_tick_s"),
            F.min(tick).alias("from_s"),
            F.max(tick).alias("to_s"),
            F.max(tick).alias("open_tick_s"),
        )
        updates = (
            ticks.generate_ticks(tick_ranges)
            .join(counts.select("feed", tick, "n_rows"), ["feed", "tick_s"], "left")
            .fillna({"n_rows": 0})
            .withColumn("num", ticks.tick_number(F.col("first_tick_s")))
        )
        with cached(updates):
            self.fired.merge(
                updates.filter(tick < F.col("open_tick_s")),
                self._add_late_rows,
                batch_id,
            )
            self.pending.upsert(updates.filter(tick == F.col("open_tick_s")), batch_id)

    def result(self) -> DataFrame:
        return self.fired.read()

    @staticmethod
    def _add_late_rows(stored: DataFrame, updates: DataFrame) -> DataFrame:
        """Sum each tick's counts and take its max `num`, since a row before the feed's first tick only raises it."""
        return (
            stored.unionByName(updates)
            .groupBy("feed", "tick_s", "period_s")
            .agg(F.max("num").alias("num"), F.sum("n_rows").alias("n_rows"))
        )
