"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import calls, sketches
from wordtide.plans.common import run_job_on_table, resolve_output_folder, word_events
from wordtide.sinks.versioned import VersionedTable
from wordtide.sources.tables import read_table
from wordtide.streaming.sketches import HeavyWordsJob, WindowVocabularyJob


def approx_window_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream word events and estimate the distinct word count per sliding window."""
    return run_job_on_table(
        WindowVocabularyJob(spark, resolve_output_folder(spark, output).path), data_dir
    )


def approx_heavy_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream word events and return the heavy hitters: words with at least 1% of an hour's occurrences."""
    return run_job_on_table(
        HeavyWordsJob(spark, resolve_output_folder(spark, output).path), data_dir
    )


def approx_vocabulary_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a vocabulary sketch per feed and hour, then roll them up to estimate distinct words at every grain."""
    sketch_table = VersionedTable(
        resolve_output_folder(spark, output) / "summaries",
        sketches.VOCABULARY_SUMMARY_SCHEMA,
    )
    sketch_table.replace(sketches.summarize_vocabulary(word_events(spark, data_dir)))
    return sketches.roll_up_vocabulary(sketch_table.read())


def approx_word_count_lookups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a count-min sketch of the words and answer 'word_count' requests using only the sketch."""
    sketch = sketches.CountMinSketch()
    sketch_table = VersionedTable(
        resolve_output_folder(spark, output) / "summary", sketch.SCHEMA
    )
    sketch_table.replace(sketch.summarise(word_events(spark, data_dir)))
    requests = read_table(spark, data_dir, "call_requests").filter(
        F.col("function_name") == "word_count"
    )
    return sketch.estimate(
        requests.select(F.col("arg").alias("word")), sketch_table.read()
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 99th percentile latency per function and hour."""
    requests, results = (
        read_table(spark, data_dir, name) for name in ("call_requests", "call_results")
    )
    return calls.estimate_hourly_latency(calls.correlate_requests(requests, results))
