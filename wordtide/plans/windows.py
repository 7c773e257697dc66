"""Batch and streaming queries over word events using sliding, count-based and trailing windows.

Sliding windows default to a 50-second duration and a 10-second slide; pass `window` to override.
"""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import count_windows as row_windows
from wordtide.operators import cumulative, sliding, trailing
from wordtide.operators.lateness import build_lateness_profile
from wordtide.operators.ranking import build_frequency_ranking, get_top_words
from wordtide.operators.sliding import SlidingWindow
from wordtide.operators.window_functions import (
    STRETCH_COLUMNS,
    WindowFunction,
    apply_window_function,
    longest_unrepeated_stretch,
)
from wordtide.plans.common import run_job_on_table, resolve_output_folder, word_events
from wordtide.streaming import rankings
from wordtide.streaming.closing import ClosedWindowTopWordsJob, TrendingConsoleJob
from wordtide.streaming.windows import (
    CountWindowsJob,
    LatenessCountsJob,
    TrailingCountsJob,
)

_WINDOW = SlidingWindow()


def _read_pane_counts(
    spark: SparkSession, data_dir: str, window: SlidingWindow
) -> DataFrame:
    return sliding.count_words_per_pane(word_events(spark, data_dir), window)


def word_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of occurrences at each rank."""
    return build_frequency_ranking(word_events(spark, data_dir))


def sliding_counts(
    spark: SparkSession, data_dir: str, window: SlidingWindow = _WINDOW
) -> DataFrame:
    """Return word counts for each sliding window."""
    return sliding.window_counts(_read_pane_counts(spark, data_dir, window), window)


def feed_window_top_words(
    spark: SparkSession, data_dir: str, window: SlidingWindow = _WINDOW
) -> DataFrame:
    """Return the three most frequent words per feed and window."""
    pane_counts = sliding.count_words_per_pane(
        word_events(spark, data_dir), window, ["feed"]
    )
    return get_top_words(
        sliding.window_counts(pane_counts, window, ["feed"]), ["feed", "window_end_s"]
    )


def cumulative_counts(
    spark: SparkSession, data_dir: str, window: SlidingWindow = _WINDOW
) -> DataFrame:
    """Return each word's count per window and its running total across windows."""
    return cumulative.with_running_totals(sliding_counts(spark, data_dir, window))


def trending_words_report(
    spark: SparkSession, data_dir: str, window: SlidingWindow = _WINDOW
) -> DataFrame:
    """Return a formatted report of the top three words by running total at each window end."""
    return cumulative.format_ranking_reports(
        cumulative.leaders(sliding_counts(spark, data_dir, window))
    )


def window_changes(
    spark: SparkSession, data_dir: str, window: SlidingWindow = _WINDOW
) -> DataFrame:
    """Count the current, new and newly expired rows for each window."""
    return sliding.count_window_changes(word_events(spark, data_dir), window)


def window_members(
    spark: SparkSession, data_dir: str, window: SlidingWindow = _WINDOW
) -> DataFrame:
    """Return each window's current and newly expired rows, labeled `new`, `kept` or `expired`."""
    members = sliding.assign_rows_to_windows(
        sliding.filter_valid_events(word_events(spark, data_dir)), window
    )
    return members.select("window_end_s", "seq", "word", "status")


def custom_window_function(
    spark: SparkSession,
    data_dir: str,
    function: WindowFunction = longest_unrepeated_stretch,
    columns: str = STRETCH_COLUMNS,
    window: SlidingWindow = _WINDOW,
) -> DataFrame:
    """Apply `function` to each window's rows in arrival order. The default finds the longest run of distinct words."""
    return apply_window_function(
        sliding.filter_valid_events(word_events(spark, data_dir)),
        window,
        function,
        columns,
    )


def window_word_turnover(
    spark: SparkSession, data_dir: str, window: SlidingWindow = _WINDOW
) -> DataFrame:
    """Return the words that enter or leave the window at each slide."""
    return sliding.compute_word_turnover(
        _read_pane_counts(spark, data_dir, window), window
    )


def window_word_statistics(
    spark: SparkSession, data_dir: str, window: SlidingWindow = _WINDOW
) -> DataFrame:
    """Return the row count, distinct word count and concentration metrics for each window."""
    return sliding.compute_window_statistics(sliding_counts(spark, data_dir, window))


def rising_words(
    spark: SparkSession, data_dir: str, window: SlidingWindow = _WINDOW
) -> DataFrame:
    """Return each window's top three words by count increase over the previous non-overlapping window."""
    return sliding.find_rising_words(_read_pane_counts(spark, data_dir, window), window)


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event lateness per feed to help choose a watermark delay."""
    return build_lateness_profile(word_events(spark, data_dir))


def count_windows(
    spark: SparkSession, data_dir: str, size: int = row_windows.DEFAULT_GROUP_ROWS
) -> DataFrame:
    """Return word counts for tumbling windows of `size` rows (ten by default)."""
    windows = row_windows.build_count_windows(word_events(spark, data_dir), size)
    return row_windows.count_words_per_window(windows.drop("last_seq"))


def sliding_count_top_words(
    spark: SparkSession, data_dir: str, size: int = 50, slide: int = 10
) -> DataFrame:
    """Return the three most frequent words in the last `size` rows, evaluated every `slide` rows."""
    windows = row_windows.build_count_windows(word_events(spark, data_dir), size, slide)
    return row_windows.get_top_words_per_window(windows).select(
        "window_no", "rnk", "last_seq", "word", "cnt"
    )


def trailing_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all events and same-word events in each event's trailing ten-second window."""
    return trailing.compute_trailing_counts(word_events(spark, data_dir))


def trailing_window_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent word in each event's trailing ten-second window."""
    return trailing.get_trailing_top_words(word_events(spark, data_dir))


def window_top_words_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream word events and publish the three most frequent words per window."""
    return run_job_on_table(
        rankings.WindowTopWordsJob(spark, resolve_output_folder(spark, output).path),
        data_dir,
    )


def trending_words_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream word events and publish the top three words by running total at each window end."""
    return run_job_on_table(
        rankings.TrendingWordsJob(spark, resolve_output_folder(spark, output).path),
        data_dir,
    )


def trending_console_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream word events and print the top three words by running total as each window closes."""
    return run_job_on_table(
        TrendingConsoleJob(spark, resolve_output_folder(spark, output).path), data_dir
    )


def stream_closed_window_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream word events and publish each window's final top three words once, when it closes."""
    return run_job_on_table(
        ClosedWindowTopWordsJob(spark, resolve_output_folder(spark, output).path),
        data_dir,
    )


def wall_clock_trending_words(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: SlidingWindow = _WINDOW,
    every_s: int = 1,
    max_files: int = 1,
) -> DataFrame:
    """Stream word events and publish the top three words per arrival-time window.

    Input files are replayed `max_files` at a time, `every_s` seconds apart. Rows in a file share an arrival time.
    """
    job = rankings.ArrivalTopWordsJob(
        spark, resolve_output_folder(spark, output).path, window
    )
    return run_job_on_table(job, data_dir, max_files=max_files, every_s=every_s)


def stream_counts_with_lateness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream word events into window counts, routing rows more than 100 seconds late to a side output."""
    return run_job_on_table(
        LatenessCountsJob(spark, resolve_output_folder(spark, output).path), data_dir
    )


def stream_count_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream word events and emit each feed's most frequent word per ten-row tumbling window."""
    return run_job_on_table(
        CountWindowsJob(spark, resolve_output_folder(spark, output).path), data_dir
    )


def stream_trailing_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream word events and emit the same-word count for each event's trailing ten-second window."""
    return run_job_on_table(
        TrailingCountsJob(spark, resolve_output_folder(spark, output).path), data_dir
    )
