"""Timer queries over sentence events. Ticks fire every 5 seconds unless a stage or feed overrides the period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import ticks
from wordtide.plans.common import (
    run_job_on_table,
    resolve_output_folder,
    read_segmented_sentences,
)
from wordtide.sources.tables import read_table, stream_records, get_table_path
from wordtide.streaming import heartbeat
from wordtide.streaming.timers import FeedTicksJob, TimerJob


def _read_sentence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentence_events")


def _read_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.count_rows_per_feed_interval(
        _read_sentence_events(spark, data_dir),
        read_table(spark, data_dir, "tick_settings"),
    )


def tick_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered ticks over historical events with the row count per interval, including empty intervals."""
    return ticks.fill_idle_ticks(
        ticks.count_rows_per_interval(_read_sentence_events(spark, data_dir))
    ).drop("period_s")


def tick_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks per feed, using the feed's configured period or else the job-wide default."""
    return ticks.fill_idle_ticks(_read_feed_counts(spark, data_dir), ["feed"])


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each feed: consecutive tick intervals with no data."""
    return ticks.find_feed_gaps(_read_feed_counts(spark, data_dir))


def tick_sentence_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's sentences into batches that close at 20 rows or at the next tick."""
    return ticks.bundle_sentences(_read_sentence_events(spark, data_dir))


def tick_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count, new word count and cumulative vocabulary size at each tick."""
    return ticks.compute_vocabulary_growth(read_segmented_sentences(spark, data_dir))


def timer_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream sentences through a tick counter and a stage with a longer period, and persist their output log."""
    return run_job_on_table(
        TimerJob(spark, resolve_output_folder(spark, output).path), data_dir
    )


def stream_tick_overrides(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream sentences and emit each feed's ticks, leaving its last interval pending."""
    job = FeedTicksJob(
        spark,
        resolve_output_folder(spark, output).path,
        read_table(spark, data_dir, "tick_settings"),
    )
    return run_job_on_table(job, data_dir)


def wall_clock_heartbeat(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    duration_s: float = ticks.DEFAULT_OVERRIDE_S,
) -> DataFrame:
    """Monitor the sentence stream for `duration_s` seconds of wall-clock time and return each feed's ticks.

    Each feed's last row is its pending tick (`fired` is false), so every feed appears regardless of its period.
    """
    folder = resolve_output_folder(spark, output)
    sentences, settings = (
        stream_records(spark, get_table_path(data_dir, name), name)
        for name in ("sentence_events", "tick_settings")
    )
    table_path = (folder / "heartbeats").path
    checkpoint_path = (folder / "_checkpoint").path
    query = heartbeat.start_heartbeats(
        heartbeat.build_heartbeat_stream(sentences, settings),
        table_path,
        checkpoint_path,
    )
    heartbeat.stop_after(query, duration_s)
    fired_ticks = heartbeat.read_heartbeats(spark, table_path)
    pending_ticks = heartbeat.read_pending_ticks(spark, checkpoint_path).join(
        fired_ticks, ["feed", "num"], "left_anti"
    )
    return fired_ticks.withColumn("fired", F.lit(True)).unionByName(
        pending_ticks.withColumn("fired", F.lit(False))
    )
