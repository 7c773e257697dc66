"""Streaming jobs that emit each sliding window once, when it closes, for consumers that cannot handle updates."""

from abc import abstractmethod
from dataclasses import dataclass
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import MAX_EPOCH_S, MICROS_PER_SECOND, align_down
from wordtide.functions.numbers import integer_divide
from wordtide.operators.cumulative import leaders, format_ranking_reports
from wordtide.operators.lateness import DEFAULT_ALLOWED_LATENESS_S
from wordtide.operators.ordered import with_running_aggregates
from wordtide.operators.ranking import DEFAULT_TOP_N, get_top_words
from wordtide.operators.sliding import (
    SlidingWindow,
    count_words_per_pane,
    window_counts,
)
from wordtide.sinks.batch_log import BatchLog
from wordtide.sinks.console import print_lines
from wordtide.sinks.layered import LayeredTable, summed
from wordtide.sinks.versioned import VersionedTable
from wordtide.storage import checkpointed_for_now
from wordtide.streaming.windows import LateRowFilterJob


@dataclass(frozen=True)
class ClosedWindows:
    """The word `counts` of the windows closed by a batch, with the batch's on-time `rows` and its `slides`.

    `gains` (word, cnt) holds the increments to the running totals. It has the same sum per word as `counts`,
    but can be read without computing the windows.
    """

    counts: DataFrame
    gains: DataFrame
    rows: DataFrame
    slides: DataFrame


class ClosingWindowsJob(LateRowFilterJob):
    """Closes each window at the first row that is `wait_s` past its end. Later rows for it go to `too_late`.

    Windows close in `seq` order, so results do not depend on micro-batch boundaries. Only the panes of
    open windows are kept in state.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: SlidingWindow = SlidingWindow(),
        top: int = DEFAULT_TOP_N,
        wait_s: int = DEFAULT_ALLOWED_LATENESS_S,
    ):
        super().__init__(spark, output, window, wait_s)
        self.top = top
        self.state = VersionedTable(
            self.output / "open_panes", "pane_end_s BIGINT, word STRING, cnt BIGINT"
        )

    def take(
        self, rows: DataFrame, slides: DataFrame, batch_id: int, notes: dict[str, int]
    ) -> None:
        prev_watermark = self.state.notes.get("closed_s", -MAX_EPOCH_S)
        watermark = notes["newest_us"] // MICROS_PER_SECOND - self.wait_s
        with checkpointed_for_now(
            self.state.read().unionByName(count_words_per_pane(rows, self.window))
        ) as panes:
            counts = window_counts(panes, self.window, n_rows=panes.count())
            counts = counts.filter(
                F.col("window_end_s").between(prev_watermark + 1, watermark)
            )
            self.publish(
                ClosedWindows(
                    counts, self._gains(panes, prev_watermark, watermark), rows, slides
                ),
                batch_id,
            )
            open_panes = panes.filter(
                F.col("pane_end_s") + (self.window.length_s - self.window.slide_s)
                > watermark
            )
            notes = {**notes, "closed_s": watermark}
            self.state.replace(
                summed(open_panes, ["pane_end_s", "word"]),
                batch_id=batch_id,
                notes=notes,
            )

    @abstractmethod
    def publish(self, closed: ClosedWindows, batch_id: int) -> None:
        """Emit the windows closed by a batch."""

    def _gains(self, panes: DataFrame, after_s: int, until_s: int) -> DataFrame:
        """Return (word, cnt): each pane's count times the number of its windows ending in (`after_s`, `until_s`]."""
        pane_end_s = F.col("pane_end_s")
        slide_s = self.window.slide_s
        first_end_s = F.greatest(
            pane_end_s, align_down(F.lit(after_s + slide_s), slide_s)
        )
        last_end_s = F.least(
            pane_end_s + (self.window.length_s - slide_s), F.lit(until_s)
        )
        n_windows = integer_divide(last_end_s - first_end_s, slide_s) + 1
        return panes.filter(first_end_s <= last_end_s).select(
            "word", (F.col("cnt") * n_windows).alias("cnt")
        )


class ClosedWindowTopWordsJob(ClosingWindowsJob):
    """Appends each window's most frequent words to `rankings` as the window closes."""

    def __init__(self, spark: SparkSession, output: str, *window, **settings):
        super().__init__(spark, output, *window, **settings)
        self.rankings = BatchLog(
            self.output / "rankings",
            "window_end_s BIGINT, rnk BIGINT, word STRING, cnt BIGINT",
        )

    def publish(self, closed: ClosedWindows, batch_id: int) -> None:
        self.rankings.append(
            get_top_words(closed.counts, ["window_end_s"], self.top), batch_id
        )

    def result(self) -> DataFrame:
        return self.rankings.read()


class TrendingConsoleJob(ClosingWindowsJob):
    """Prints a report of the top words by running total as each window closes, and appends it to `reports`.

    Reports are printed to `out`, which defaults to stdout. Printing is at-least-once: after a failure the
    latest reports may be printed again, unchanged. The table contains each report exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *window,
        out: TextIO | None = None,
        **settings
    ):
        super().__init__(spark, output, *window, **settings)
        self.out = out
        schema = "window_end_s BIGINT, report_no BIGINT, closed_by_seq BIGINT, report STRING, words ARRAY<STRING>"
        self.reports = BatchLog(self.output / "reports", schema)
        self.totals = LayeredTable(
            self.output / "totals", "word STRING, cnt BIGINT", ["word"], summed
        )

    def publish(self, closed: ClosedWindows, batch_id: int) -> None:
        if self.totals.has(batch_id):
            return
        if not self.reports.has(batch_id):
            self._store_reports(closed, batch_id)
        reports = self.reports.read(batch_id)
        print_lines(reports.orderBy("report_no").select("report"), self.out)
        last_report = (
            reports.orderBy(F.desc("report_no")).select("report_no", "words").first()
        )
        self.totals.append(
            summed(closed.gains, ["word"]),
            batch_id,
            last_report and last_report.asDict(),
        )

    def result(self) -> DataFrame:
        return self.reports.read().drop("words")

    def _store_reports(self, closed: ClosedWindows, batch_id: int) -> None:
        notes = self.totals.versions.notes
        prev_top_words = self.spark.range(1).select(
            F.explode(F.lit(notes.get("words", [])).cast("array<string>"))
        )
        candidate_words = closed.gains.select("word").union(prev_top_words)
        prev_totals = self.totals.read(candidate_words).withColumn(
            "window_end_s", F.lit(-MAX_EPOCH_S)
        )
        ranked = leaders(closed.counts.unionByName(prev_totals), self.top).filter(
            F.col("window_end_s") > -MAX_EPOCH_S
        )
        reports = format_ranking_reports(ranked, self.top, words=F.collect_list("word"))

        # A row closes every window that ends by its event time minus the allowed lateness.
        # Scan in reverse time order to find the first row that closed each window.
        triggers = self._closers(closed, batch_id).selectExpr(
            "closes_s AS window_end_s", "-first_seq AS minus_seq"
        )
        timeline = reports.unionByName(triggers, allowMissingColumns=True).withColumns(
            {
                "ago_s": -F.col("window_end_s"),
                "is_report": F.col("report").isNotNull().cast("int"),
            }
        )
        with checkpointed_for_now(timeline) as checkpointed_df:
            last_report_no = (
                notes.get("report_no", 0)
                + checkpointed_df.filter("is_report = 1").count()
            )
            sums = {"n": F.col("is_report")}
            maxima = {"first": F.col("minus_seq")}
            cumulative_df = with_running_aggregates(
                checkpointed_df, [], ["ago_s", "is_report"], sums, maxima
            )
            report_cols = {
                "report_no": last_report_no + 1 - F.col("n"),
                "closed_by_seq": -F.col("first"),
            }
            self.reports.append(
                cumulative_df.filter("is_report = 1").withColumns(report_cols), batch_id
            )

    def _closers(self, closed: ClosedWindows, batch_id: int) -> DataFrame:
        """Return the per-slide aggregates whose `first_seq` identifies the row that closed each window.

        Late rows do not affect the result, because an earlier row has already advanced the watermark further.
        However, dropping a late row also drops any rows with the same `seq`. If one of those advanced the
        watermark, the aggregates are recomputed from the remaining rows.
        """
        watermark_s = self._closes_s(
            F.timestamp_micros(F.unix_micros("ts") + F.col("late_us"))
        )
        join_condition = (F.col("seq") == F.col("first_seq")) & (
            watermark_s == F.col("closes_s")
        )
        can_reuse_slides = (
            self.too_late.read(batch_id)
            .join(closed.slides, join_condition, "left_semi")
            .isEmpty()
        )
        return closed.slides if can_reuse_slides else self._slides(closed.rows)
