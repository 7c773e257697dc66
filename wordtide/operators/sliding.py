"""Sliding event-time windows over word events.

Rows are pre-aggregated into panes (slide-sized intervals), and pane counts are then summed into windows
(Li et al., "No Pane, No Gain", 2005). Raw rows are never replicated per window, and after the
first map-side combine even the most frequent word has just one row per pane.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import interval_end
from wordtide.operators.ranking import DEFAULT_TOP_N, get_top_rows, word_counts
from wordtide.session import repartition_for_work


@dataclass(frozen=True)
class SlidingWindow:
    """Windows [end - length_s, end) ending at each multiple of `slide_s`. Equal values give tumbling windows."""

    length_s: int = 50
    slide_s: int = 10

    def __post_init__(self):
        if not 0 < self.slide_s <= self.length_s or self.length_s % self.slide_s:
            raise ValueError(
                "the window length must be a positive multiple of the slide"
            )

    @property
    def n_panes(self) -> int:
        return self.length_s // self.slide_s

    def ends_covering(self, pane_end_s: Column) -> Column:
        """Return an array of the end times of all windows that contain the pane."""
        return F.sequence(
            pane_end_s, pane_end_s + (self.length_s - self.slide_s), F.lit(self.slide_s)
        )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Drop events with a null timestamp or word."""
    return events.where(F.col("ts").isNotNull() & F.col("word").isNotNull())


def count_words_per_pane(
    events: DataFrame, window: SlidingWindow, by: Sequence[str] = ()
) -> DataFrame:
    """Count words per pane, producing the `panes` input for the other operators in this module.

    Output columns: `by`, pane_end_s, word, cnt.
    """
    events_with_pane = filter_valid_events(events).withColumn(
        "pane_end_s", interval_end("ts", window.slide_s)
    )
    return word_counts(events_with_pane, [*by, "pane_end_s"])


def window_counts(
    panes: DataFrame,
    window: SlidingWindow,
    by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Sum each word's pane counts for every window that contains the word.

    Pass `n_rows` when reading panes from storage: at a few bytes per row, file size underestimates the workload.

    Output columns: `by`, window_end_s, word, cnt.
    """
    sums = _sum_by_pane_age(
        panes, window, [*by, "word"], {"cnt": range(window.n_panes)}, n_rows
    )
    return sums.select(*by, "window_end_s", "word", "cnt")


def count_window_changes(events: DataFrame, window: SlidingWindow) -> DataFrame:
    """Count the current, newly added and newly expired rows for each window.

    Output columns: window_end_s, n_current, n_new, n_expired.
    """
    panes = (
        filter_valid_events(events)
        .groupBy(interval_end("ts", window.slide_s).alias("pane_end_s"))
        .agg(F.count("*").alias("cnt"))
    )
    n_panes = window.n_panes
    age_ranges = {
        "n_current": range(n_panes),
        "n_new": range(1),
        "n_expired": range(n_panes, n_panes + 1),
    }
    return _sum_by_pane_age(panes, window, [], age_ranges)


def assign_rows_to_windows(events: DataFrame, window: SlidingWindow) -> DataFrame:
    """Explode raw rows per window, adding window_end_s and a `status` of 'new', 'kept' or 'expired'.

    Group the result by window to run any aggregate, built-in or pandas, over whole windows.
    """
    age = F.col("_age")
    return (
        events.where(F.col("ts").isNotNull())
        .withColumn("_age", F.explode(F.sequence(F.lit(0), F.lit(window.n_panes))))
        .withColumn(
            "window_end_s", interval_end("ts", window.slide_s) + age * window.slide_s
        )
        .withColumn(
            "status",
            F.when(age == 0, "new")
            .when(age < window.n_panes, "kept")
            .otherwise("expired"),
        )
        .drop("_age")
    )


def compute_word_turnover(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Find the words that 'entered' or 'left' the window at each slide.

    Both require a gap of more than one window length between a word's panes, so no windows are materialized.

    Output columns: window_end_s, word, movement, cnt.
    """
    window_spec = Window.partitionBy("word").orderBy("pane_end_s")
    pane_end = F.col("pane_end_s")

    def build_movement(name: str, gap: Column, window_end: Column) -> Column:
        exceeds_window = F.coalesce(gap > window.length_s, F.lit(True))
        return F.when(
            exceeds_window,
            F.struct(window_end.alias("window_end_s"), F.lit(name).alias("movement")),
        )

    movements = F.array(
        build_movement(
            "entered", pane_end - F.lag(pane_end).over(window_spec), pane_end
        ),
        build_movement(
            "left",
            F.lead(pane_end).over(window_spec) - pane_end,
            pane_end + window.length_s,
        ),
    )
    return (
        panes.withColumn("movements", movements)
        .select("word", "cnt", F.inline_outer("movements"))
        .where(F.col("movement").isNotNull())
        .select("window_end_s", "word", "movement", "cnt")
    )


def compute_window_statistics(counts: DataFrame) -> DataFrame:
    """Compute each window's row count, vocabulary size and word concentration from `window_counts` output."""
    cnt = F.col("cnt")
    n_rows = F.sum(cnt)
    return counts.groupBy("window_end_s").agg(
        n_rows.alias("n_rows"),
        F.count("*").alias("n_words"),
        F.count_if(cnt == 1).alias("n_once"),
        (F.max(cnt) / n_rows).alias("top_share"),
        # Compute entropy as ln(n) - sum(c ln c) / n to avoid a second pass for relative frequencies.
        F.exp(F.log(n_rows) - F.sum(cnt * F.log(cnt)) / n_rows).alias(
            "effective_words"
        ),
    )


def find_rising_words(
    panes: DataFrame, window: SlidingWindow, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` words per window by count increase over the window one window length earlier.

    Output columns: window_end_s, rnk, word, cnt, prev_cnt.
    """
    n_panes = window.n_panes
    counts = _sum_by_pane_age(
        panes,
        window,
        ["word"],
        {"cnt": range(n_panes), "prev_cnt": range(n_panes, 2 * n_panes)},
    )
    increase = F.col("cnt") - F.col("prev_cnt")
    rising_words = get_top_rows(
        counts.where(increase > 0), ["window_end_s"], [increase.desc(), "word"], n
    )
    return rising_words.select("window_end_s", "rnk", "word", "cnt", "prev_cnt")


def _sum_by_pane_age(
    panes: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    age_ranges: Mapping[str, range],
    n_rows: int | None = None,
) -> DataFrame:
    """Sum pane counts per window and key. `age_ranges` maps each output column to its pane ages, in slides."""
    max_age = max(age_range[-1] for age_range in age_ranges.values())
    if keys:
        # Repartition by key before exploding so the groupBy below needs no further shuffle.
        panes = repartition_for_work(panes, *keys, fan_out=max_age + 1, n_rows=n_rows)
    age = F.col("age")
    sums = [
        F.sum(
            F.when(age.between(age_range[0], age_range[-1]), F.col("cnt")).otherwise(0)
        ).alias(name)
        for name, age_range in age_ranges.items()
    ]
    return (
        panes.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max_age))))
        .groupBy(
            (F.col("pane_end_s") + age * window.slide_s).alias("window_end_s"), *keys
        )
        .agg(*sums)
    )
