"""Queries for request handling and request-response correlation."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import answers, calls
from wordtide.operators.sliding import SlidingWindow
from wordtide.plans.common import (
    run_job_on_table,
    resolve_output_folder,
    build_page_tokenizer,
    read_current_pages,
    word_events,
)
from wordtide.sinks.versioned import VersionedTable
from wordtide.sources.schemas import SCHEMAS
from wordtide.sources.tables import read_table, get_table_path
from wordtide.streaming.calls import (
    DEFAULT_FUNCTION,
    RequestResponseJob,
    ResponseCorrelationJob,
)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_requests")


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_results")


def request_response_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    function_name: str = DEFAULT_FUNCTION,
) -> DataFrame:
    """Process streamed requests for `function_name` and attach the caller's reply address to each result."""
    return run_job_on_table(
        RequestResponseJob(
            spark, resolve_output_folder(spark, output).path, function_name
        ),
        data_dir,
    )


def response_correlation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each request to its earliest result and write unmatched results to `quarantine`."""
    requests = _read_requests(spark, data_dir)
    results = _read_results(spark, data_dir)
    schema = f"{SCHEMAS['call_results']}, reason STRING"
    quarantine = VersionedTable(
        resolve_output_folder(spark, output) / "quarantine", schema
    )
    quarantine.replace(calls.find_unmatched_results(requests, results))
    return calls.correlate_requests(requests, results).drop("ts", "function_name")


def stream_response_correlation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the request and result streams within 30 seconds, also reporting timeouts and unmatched results."""
    job = ResponseCorrelationJob(
        spark,
        resolve_output_folder(spark, output).path,
        get_table_path(data_dir, "call_results"),
    )
    return run_job_on_table(job, data_dir)


def function_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request outcome counts and response latency per function."""
    return calls.build_latency_report(
        calls.correlate_requests(
            _read_requests(spark, data_dir), _read_results(spark, data_dir)
        )
    )


def word_count_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer 'word_count' requests with the word's cumulative count as of the request timestamp."""
    requests = calls.get_function_requests(
        _read_requests(spark, data_dir), "word_count", "ts", "arg"
    )
    return answers.get_counts_as_of(requests, word_events(spark, data_dir))


def window_count_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer 'window_count' requests with the word's count and rank in the latest closed sliding window."""
    requests = calls.get_function_requests(
        _read_requests(spark, data_dir), "window_count", "ts", "arg"
    )
    return answers.get_window_ranks_as_of(
        requests, word_events(spark, data_dir), SlidingWindow()
    )


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer 'search' requests with the top three pages containing all query terms, by total term frequency."""
    tokenizer = build_page_tokenizer(spark, data_dir)
    requests = calls.get_function_requests(
        _read_requests(spark, data_dir), "search", "arg"
    )
    return answers.search(
        requests, tokenizer.word_counts(read_current_pages(spark, data_dir)), tokenizer
    )
