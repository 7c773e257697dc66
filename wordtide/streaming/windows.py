"""Window jobs whose results depend on arrival order. Batches must arrive in seq order.

Spark's watermark only advances between batches, and its per-key state sends a hot key to a single task.
These jobs instead scan each batch in balanced blocks, seeded with a small amount of stored state, so
they are unaffected by batch boundaries or by skew in feeds or words.
"""

from abc import abstractmethod
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import MICROS_PER_SECOND, align_down
from wordtide.operators.count_windows import (
    DEFAULT_GROUP_ROWS,
    group_rows_by_position,
    get_top_words_per_window,
)
from wordtide.operators.joins import skew_join
from wordtide.operators.lateness import DEFAULT_ALLOWED_LATENESS_S, with_lateness
from wordtide.operators.ordered import (
    with_running_aggregates,
    with_running_aggregates_in_blocks,
    with_blocks,
)
from wordtide.operators.ranking import get_top_rows
from wordtide.operators.sliding import (
    SlidingWindow,
    count_words_per_pane,
    filter_valid_events,
    window_counts,
)
from wordtide.operators.trailing import (
    AT_BOUNDARY,
    DEFAULT_LENGTH_S,
    compute_counts_on_arrival,
    with_boundary_flag,
    get_word_timestamps,
)
from wordtide.session import cached
from wordtide.sinks.batch_log import BatchLog
from wordtide.sinks.keyed import DEFAULT_BLOCK_S, KeyedTable, TimeKeyedTable
from wordtide.sinks.layered import LayeredTable
from wordtide.sinks.versioned import VersionedTable
from wordtide.sources.schemas import SCHEMAS
from wordtide.storage import checkpointed_for_now
from wordtide.streaming.job import StreamJob


def _validate_seq_range(
    rows: DataFrame,
    state: VersionedTable,
    first_col: str = "seq",
    last_col: str = "seq",
    **extra_aggs: Column,
) -> dict[str, int]:
    """Return the batch's first and last seq, or {} if it is empty. Raise ValueError if it is out of seq order.

    The bounds are the min of `first_col` and the max of `last_col`. Any `extra_aggs` are computed in the same pass.
    """
    first_seq, last_seq, *extra_values = rows.agg(
        F.min(first_col), F.max(last_col), *extra_aggs.values()
    ).first()
    if first_seq is None:
        return {}
    committed_seq = state.notes.get("last_seq")
    if committed_seq is not None and first_seq <= committed_seq:
        raise ValueError(
            f"rows must arrive in seq order, but {first_seq} came after {committed_seq}"
        )
    return {
        "first_seq": first_seq,
        "last_seq": last_seq,
        **dict(zip(extra_aggs, extra_values)),
    }


class LateRowFilterJob(StreamJob):
    """A sliding-window job that routes rows more than `wait_s` behind the max event time so far to `too_late`."""

    input_table = "word_events"
    state: VersionedTable

    def __init__(
        self, spark: SparkSession, output: str, window: SlidingWindow, wait_s: int
    ):
        super().__init__(spark, output)
        self.window = window
        self.wait_s = wait_s
        self.too_late = BatchLog(
            self.output / "too_late", f"{SCHEMAS['word_events']}, late_us BIGINT"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.has(batch_id):
            return
        with checkpointed_for_now(self._slides(batch)) as slides:
            prior_max_us = self.state.notes.get("newest_us")
            extra_aggs = {
                "newest_us": F.greatest(F.max("newest_us"), F.lit(prior_max_us))
            }
            if not (
                notes := _validate_seq_range(
                    slides, self.state, "first_seq", "last_seq", **extra_aggs
                )
            ):
                return
            lateness = with_lateness(batch, prior_max_us)
            self.too_late.append(
                lateness.filter(F.col("late_us") > self.wait_s * MICROS_PER_SECOND),
                batch_id,
            )
            self.take(
                batch.join(self.too_late.read(batch_id), "seq", "left_anti"),
                slides,
                batch_id,
                notes,
            )

    @abstractmethod
    def take(
        self, rows: DataFrame, slides: DataFrame, batch_id: int, notes: dict[str, int]
    ) -> None:
        """Process the on-time rows. The last step must update `state`, with `notes` as the commit metadata.

        `slides` summarizes the whole batch, including late rows.
        """

    def _slides(self, rows: DataFrame) -> DataFrame:
        """Return one row (closes_s, first_seq, last_seq, newest_us) per slide interval, regardless of volume."""
        return rows.groupBy(self._closes_s(F.col("ts")).alias("closes_s")).agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.max(F.unix_micros("ts")).alias("newest_us"),
        )

    def _closes_s(self, ts: Column) -> Column:
        """Return the end of the latest window whose allowed lateness has expired at `ts`."""
        return align_down(F.unix_seconds(ts) - self.wait_s, self.window.slide_s)


class LatenessCountsJob(LateRowFilterJob):
    """Maintains `window_counts` and routes rows more than `wait_s` behind the max event time so far to `too_late`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: SlidingWindow = SlidingWindow(),
        wait_s: int = DEFAULT_ALLOWED_LATENESS_S,
        block_s: int = DEFAULT_BLOCK_S,
    ):
        super().__init__(spark, output, window, wait_s)
        schema = "window_end_s BIGINT, word STRING, cnt BIGINT"
        self.counts = TimeKeyedTable(
            self.output / "window_counts", schema, ["window_end_s", "word"], block_s
        )
        self.state = self.counts.versions

    def take(
        self, rows: DataFrame, slides: DataFrame, batch_id: int, notes: dict[str, int]
    ) -> None:
        self.counts.add(
            window_counts(count_words_per_pane(rows, self.window), self.window),
            batch_id,
            notes,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class CountWindowsJob(StreamJob):
    """Appends to `leaders` the most frequent word in each count window of `size` rows per feed.

    Each feed's last rows are stored with their positions so that a later batch can complete the window.
    """

    input_table = "word_events"

    def __init__(
        self, spark: SparkSession, output: str, size: int = DEFAULT_GROUP_ROWS
    ):
        super().__init__(spark, output)
        self.size = size
        self.leaders = BatchLog(
            self.output / "leaders",
            "feed STRING, window_no BIGINT, first_seq BIGINT, last_seq BIGINT, leader STRING, cnt BIGINT",
        )
        schema = "feed STRING, seq BIGINT, word STRING, position BIGINT"
        self.tails = KeyedTable(self.output / "last_rows", schema, ["feed"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("feed", "seq", "word").dropna()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.tails.has(batch_id) or not (
            seq_range := _validate_seq_range(batch, self.tails.versions)
        ):
            return
        # Weight each feed's first stored row by its position, so the running sum continues the numbering.
        stored = get_top_rows(
            self.tails.near(batch), ["feed"], ["seq"], self.size
        ).select(
            "feed",
            "seq",
            "word",
            F.when(F.col("rnk") == 1, F.col("position")).otherwise(1).alias("n_rows"),
        )
        rows = batch.withColumn("n_rows", F.lit(1)).unionByName(stored)
        with cached(
            with_running_aggregates(
                rows, ["feed"], ["seq"], {"position": F.col("n_rows")}
            ).drop("n_rows")
        ) as positioned:
            groups = group_rows_by_position(positioned, self.size, ["feed"]).filter(
                F.col("last_seq") >= seq_range["first_seq"]
            )
            self.leaders.append(
                get_top_words_per_window(groups, 1).withColumnRenamed("word", "leader"),
                batch_id,
            )
            tails = get_top_rows(positioned, ["feed"], [F.desc("seq")], self.size).drop(
                "rnk"
            )
            self.tails.upsert(tails, batch_id, seq_range)

    def result(self) -> DataFrame:
        return self.leaders.read()


class TrailingCountsJob(StreamJob):
    """Appends to `answers` each arriving word's count over the trailing `length_s` seconds.

    Rows more than `wait_s` behind their word's max event time are dropped. No future row can therefore look
    back more than `wait_s` plus `length_s` from that time, so older rows are evicted from the state.
    """

    input_table = "word_events"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length_s: int = DEFAULT_LENGTH_S,
        wait_s: int = DEFAULT_ALLOWED_LATENESS_S,
    ):
        super().__init__(spark, output)
        self.length_s = length_s
        self.wait_s = wait_s
        self.answers = BatchLog(
            self.output / "answers", "seq BIGINT, word STRING, cnt BIGINT"
        )
        schema = "word STRING, seq BIGINT, at_us BIGINT"
        self.recent = LayeredTable(
            self.output / "recent_rows", schema, ["word"], self._in_reach
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_word_timestamps(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.recent.has(batch_id):
            return
        if not (
            seq_range := _validate_seq_range(
                batch, self.recent.versions, n_rows=F.count("*")
            )
        ):
            return
        rows, n_rows = batch, seq_range.pop("n_rows")
        with ExitStack() as stack:
            if not self.recent.versions.is_empty():
                recent = stack.enter_context(
                    checkpointed_for_now(self.recent.read(batch))
                )
                rows, n_rows = batch.unionByName(recent), n_rows + recent.count()
            on_time = stack.enter_context(
                checkpointed_for_now(self._kept(rows, n_rows))
            )
            boundary_rows = stack.enter_context(
                checkpointed_for_now(on_time.filter(AT_BOUNDARY))
            )
            is_new = F.col("seq") >= seq_range["first_seq"]
            self.answers.append(
                compute_counts_on_arrival(
                    on_time, self.length_s, boundary_rows, n_rows
                ).filter(is_new),
                batch_id,
            )
            self.recent.append(
                self._in_reach(boundary_rows.filter(is_new), ["word"]),
                batch_id,
                seq_range,
            )

    def result(self) -> DataFrame:
        return self.answers.read()

    def _kept(self, rows: DataFrame, n_rows: int) -> DataFrame:
        """Return the on-time rows, split into blocks with their boundary rows flagged."""
        blocked = with_blocks(rows, ["word"], ["seq"], n_rows)
        scanned = with_running_aggregates_in_blocks(
            blocked,
            ["word"],
            ["seq"],
            maxima={"newest_us": F.col("at_us")},
            n_rows=n_rows,
        )
        on_time = scanned.filter(
            F.col("newest_us") - F.col("at_us") <= self.wait_s * MICROS_PER_SECOND
        )
        return with_boundary_flag(on_time, self.length_s, self.wait_s).drop("newest_us")

    def _in_reach(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        max_times = rows.groupBy(keys).agg(F.max("at_us").alias("newest_us"))
        lag_us = F.col("newest_us") - F.col("at_us")
        return skew_join(rows, max_times, keys, ["seq"]).filter(
            lag_us < (self.wait_s + self.length_s) * MICROS_PER_SECOND
        )
