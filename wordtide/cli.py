"""Command-line interface to list queries, run a query on a data folder, or start a streaming job."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordtide.plans import (
    calls,
    delivery,
    estimates,
    learning,
    people,
    text,
    timers,
    web,
    windows,
)
from wordtide.plans.common import build_page_tokenizer
from wordtide.session import build_session
from wordtide.sinks.console import DEFAULT_MAX_LINES, print_records
from wordtide.sinks.word_log import SETTINGS_PREFIX, get_configured_database
from wordtide.sources.http import LiveWebClient
from wordtide.sources.kafka import stream_topic
from wordtide.sources.tables import read_table, get_table_path
from wordtide.streaming.calls import RequestResponseJob, ResponseCorrelationJob
from wordtide.streaming.closing import ClosedWindowTopWordsJob, TrendingConsoleJob
from wordtide.streaming.delivery import FanOutJob, KeyedTotalsJob
from wordtide.streaming.job import StreamJob
from wordtide.streaming.people import (
    LatestPersonJob,
    PersonFilesLoadJob,
    PersonIngestJob,
)
from wordtide.streaming.rankings import (
    ArrivalTopWordsJob,
    TrendingWordsJob,
    WindowTopWordsJob,
)
from wordtide.streaming.sketches import HeavyWordsJob, WindowVocabularyJob
from wordtide.streaming.timers import FeedTicksJob, TimerJob
from wordtide.streaming.web import (
    RecrawlWordCountJob,
    WebFetchCountJob,
    WebTrendingWordsJob,
    WebWordCountJob,
)
from wordtide.streaming.windows import (
    CountWindowsJob,
    LatenessCountsJob,
    TrailingCountsJob,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        web,
        text,
        windows,
        timers,
        delivery,
        people,
        calls,
        estimates,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

JOBS: dict[str, type[StreamJob]] = {
    "web-word-count": WebWordCountJob,
    "web-fetch-count": WebFetchCountJob,
    "web-trending-words": WebTrendingWordsJob,
    "recrawl-word-count": RecrawlWordCountJob,
    "window-top-words": WindowTopWordsJob,
    "trending-words": TrendingWordsJob,
    "trending-console": TrendingConsoleJob,
    "closed-window-top-words": ClosedWindowTopWordsJob,
    "arrival-top-words": ArrivalTopWordsJob,
    "counts-with-lateness": LatenessCountsJob,
    "count-windows": CountWindowsJob,
    "trailing-counts": TrailingCountsJob,
    "window-vocabulary": WindowVocabularyJob,
    "heavy-words": HeavyWordsJob,
    "timer": TimerJob,
    "feed-ticks": FeedTicksJob,
    "keyed-totals": KeyedTotalsJob,
    "fan-out": FanOutJob,
    "person-ingest": PersonIngestJob,
    "person-files-load": PersonFilesLoadJob,
    "latest-person": LatestPersonJob,
    "request-response": RequestResponseJob,
    "response-correlation": ResponseCorrelationJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _list(_: argparse.Namespace) -> None:
    for heading, entries in (("Queries", QUERIES), ("Streaming jobs", JOBS)):
        print(f"{heading}:")
        for name, entry in entries.items():
            print(f"  {name:<32}{inspect.getdoc(entry).splitlines()[0]}")


def _query(arguments: argparse.Namespace) -> None:
    result_df = QUERIES[arguments.name](
        build_session(), arguments.data, **dict(arguments.set)
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        print_records(result_df, max_lines=arguments.lines)


def _stream(arguments: argparse.Namespace) -> None:
    spark = build_session()
    job_class = JOBS[arguments.name]
    if arguments.kafka and getattr(job_class, "input_table", None) != "url_messages":
        raise SystemExit(
            f"--kafka gives URL messages, which {arguments.name} does not read"
        )
    job = job_class(
        spark,
        arguments.output,
        **_load_side_inputs(spark, job_class, arguments),
        **dict(arguments.set),
    )
    source = (
        stream_topic(spark, arguments.kafka, arguments.input)
        if arguments.kafka
        else arguments.input
    )
    if arguments.every is None:
        print_records(
            job.drain(source, arguments.checkpoint, arguments.max_files),
            max_lines=arguments.lines,
        )
    else:
        _monitor_progress(
            job.start(
                source, arguments.checkpoint, arguments.every, arguments.max_files
            )
        )


def _monitor_progress(query: StreamingQuery) -> None:
    """Print the duration of each non-empty micro-batch to stderr until the query terminates."""
    last_batch_id = -1
    while not query.awaitTermination(1):
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and progress.numInputRows:
                last_batch_id = progress.batchId
                print(
                    f"batch {last_batch_id} took {progress.batchDuration} ms",
                    file=sys.stderr,
                    flush=True,
                )


def _load_side_inputs(
    spark: SparkSession, job_class: type[StreamJob], arguments: argparse.Namespace
) -> dict:
    """Load the side inputs (tables and clients) declared in the job's constructor signature."""
    job_params = inspect.signature(job_class).parameters
    loaders = {
        "fetches": lambda: get_table_path(arguments.data, "page_fetches"),
        "results": lambda: get_table_path(arguments.data, "call_results"),
        "settings": lambda: read_table(spark, arguments.data, "tick_settings"),
        "reader": lambda: build_page_tokenizer(spark, arguments.data),
    }
    if not arguments.data and loaders.keys() & job_params:
        raise SystemExit(
            f"{arguments.name} needs --data, the folder with its other tables"
        )
    side_inputs = {name: load() for name, load in loaders.items() if name in job_params}
    if "web" in job_params:
        side_inputs["web"] = LiveWebClient()
    if "log" in job_params and get_configured_database(spark) is None:
        raise SystemExit(
            f"{arguments.name} needs the Spark setting {SETTINGS_PREFIX}url"
        )
    return side_inputs


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a parameter",
    )
    common.add_argument(
        "--lines",
        type=int,
        default=DEFAULT_MAX_LINES,
        help="how many result rows to print",
    )

    parser = argparse.ArgumentParser(prog="wordtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="show all queries and streaming jobs"
    ).set_defaults(run=_list)

    query = subparsers.add_parser(
        "query", parents=[common], help="run a query over a data folder"
    )
    query.set_defaults(run=_query)
    query.add_argument("name", choices=QUERIES, metavar="QUERY")
    query.add_argument("--data", required=True, help="the folder with the input tables")
    query.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of printing it",
    )

    stream = subparsers.add_parser(
        "stream", parents=[common], help="start or resume a streaming job"
    )
    stream.set_defaults(run=_stream)
    stream.add_argument("name", choices=JOBS, metavar="JOB")
    stream.add_argument(
        "--input",
        required=True,
        help="the folder where files arrive, or a topic with --kafka",
    )
    stream.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="the folder for the job's progress"
    )
    stream.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running, with a batch at this interval",
    )
    stream.add_argument("--max-files", type=int, help="the most input files per batch")
    stream.add_argument(
        "--kafka", metavar="SERVERS", help="read URL messages from these Kafka servers"
    )
    stream.add_argument(
        "--data",
        help="the folder with the lexicon, page store and other tables that a job needs",
    )
    return parser
