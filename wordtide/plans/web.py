"""Queries that resolve URL messages to web pages and extract their words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import MAX_EPOCH_S, HOUR_S, in_hour_range, interval_start
from wordtide.functions.html import paragraph_text
from wordtide.functions.text import tokenize_words
from wordtide.functions.urls import is_web_url
from wordtide.operators import messages, pages
from wordtide.operators.ranking import count_corpus_words
from wordtide.operators.redirects import resolve_redirects
from wordtide.plans.common import (
    run_job_on_table,
    resolve_output_folder,
    build_page_tokenizer,
    read_current_pages,
)
from wordtide.sinks.exported import ExportFolder
from wordtide.sinks.versioned import VersionedTable
from wordtide.sinks.word_log import WordLog
from wordtide.sources.crawl import URLS_PER_COMMIT, PageStore, RecordedWebClient
from wordtide.sources.http import LiveWebClient
from wordtide.sources.tables import read_table, repartition_small_scan, get_table_path
from wordtide.storage import checkpointed
from wordtide.streaming.web import (
    RecrawlWordCountJob,
    WebFetchCountJob,
    WebTrendingWordsJob,
    WebWordCountJob,
)


def _read_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.distinct_messages(read_table(spark, data_dir, "url_messages"))


def _fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_fetches")


def web_word_count_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    log: WordLog | None = None,
) -> DataFrame:
    """Stream URL messages into a SQL word log, a keyed table and rotated files, and read all three back.

    Rerunning with the same `output` resumes the job.
    """
    fetches_path = get_table_path(data_dir, "page_fetches")
    tokenizer = build_page_tokenizer(spark, data_dir)
    return run_job_on_table(
        WebWordCountJob(
            spark,
            resolve_output_folder(spark, output).path,
            fetches_path,
            tokenizer,
            log,
        ),
        data_dir,
    )


def web_fetch_count_job(
    spark: SparkSession, data_dir: str, output: str | None = None, live: bool = False
) -> DataFrame:
    """Stream URL messages, fetch their pages and count words per URL.

    Unless `live` is set, stored responses are replayed instead of making HTTP requests.
    """
    client = LiveWebClient() if live else RecordedWebClient(_fetches(spark, data_dir))
    job = WebFetchCountJob(
        spark,
        resolve_output_folder(spark, output).path,
        client,
        build_page_tokenizer(spark, data_dir),
    )
    return run_job_on_table(job, data_dir)


def web_word_count_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_hour_s: int = -MAX_EPOCH_S,
    last_hour_s: int = MAX_EPOCH_S,
) -> DataFrame:
    """Backfill hourly word counts from stored messages, overwriting only the partitions in the given range."""
    folder = resolve_output_folder(spark, output)
    counts_sink = ExportFolder(
        folder / "hourly_word_counts",
        "hour_s BIGINT, word STRING, cnt BIGINT",
        "hour_s",
    )
    rejects_sink = ExportFolder(
        folder / "rejects", f"{messages.REJECT_SCHEMA}, hour_s BIGINT", "hour_s"
    )

    def should_overwrite(hour_s: int | None) -> bool:
        """Return whether to overwrite a partition. The null partition (no timestamp) is rewritten on every run."""
        return hour_s is None or first_hour_s <= hour_s <= last_hour_s

    hour_start = interval_start("ts", HOUR_S)
    backfill_messages = _read_distinct_messages(spark, data_dir).filter(
        F.col("ts").isNull() | in_hour_range(F.col("ts"), first_hour_s, last_hour_s)
    )
    resolved_messages = checkpointed(
        messages.resolve(backfill_messages, _fetches(spark, data_dir))
    )
    rejects_sink.replace(
        messages.rejects(resolved_messages, need_time=True).withColumn(
            "hour_s", hour_start
        ),
        should_overwrite,
    )

    fetches = repartition_small_scan(_fetches(spark, data_dir), "fetch_id")
    word_counts = build_page_tokenizer(spark, data_dir).message_word_counts(
        resolved_messages, fetches, [hour_start.alias("hour_s")]
    )
    counts_sink.replace(word_counts, should_overwrite)
    return counts_sink.read()


def redirected_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words on the messages' target pages after following HTTP redirects."""
    fetches = _fetches(spark, data_dir)
    resolved_messages = messages.resolve(
        _read_distinct_messages(spark, data_dir), fetches, follow_redirects=True
    )
    return build_page_tokenizer(spark, data_dir).message_word_counts(
        resolved_messages, repartition_small_scan(fetches, "fetch_id")
    )


def stream_web_trending_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream URL messages and return the three most frequent words on the referenced pages per sliding window."""
    fetches_path = get_table_path(data_dir, "page_fetches")
    tokenizer = build_page_tokenizer(spark, data_dir)
    return run_job_on_table(
        WebTrendingWordsJob(
            spark, resolve_output_folder(spark, output).path, fetches_path, tokenizer
        ),
        data_dir,
    )


def stream_recrawl_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream page fetches and maintain word counts over the latest successful fetch of each page."""
    job = RecrawlWordCountJob(
        spark,
        resolve_output_folder(spark, output).path,
        build_page_tokenizer(spark, data_dir),
    )
    return run_job_on_table(job, data_dir)


def url_resolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each message's URL, fetch ID and outcome. Failed messages are also written to `rejects`."""
    resolved_messages = checkpointed(
        messages.resolve(
            _read_distinct_messages(spark, data_dir), _fetches(spark, data_dir)
        )
    )
    rejects_table = VersionedTable(
        resolve_output_folder(spark, output) / "rejects", messages.REJECT_SCHEMA
    )
    rejects_table.replace(messages.rejects(resolved_messages))
    return resolved_messages.select(*messages.MESSAGE_KEY, "url", "fetch_id", "outcome")


def live_page_fetch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    urls_per_commit: int = URLS_PER_COMMIT,
    **download,
) -> DataFrame:
    """Fetch every URL in the messages and append the responses and failures to `page_fetches`.

    Downstream stages can use that table as their page store. Rerunning with the same `output` resumes an
    interrupted crawl or repeats a completed one. `download` options are passed to `LiveWebClient`.
    Messages without a valid web URL are written to `rejects`.
    """
    folder = resolve_output_folder(spark, output)
    url_messages = messages.with_url(_read_distinct_messages(spark, data_dir))
    is_valid = is_web_url(F.col("url"))
    rejects_table = VersionedTable(folder / "rejects", messages.REJECT_SCHEMA)
    finished_commits = rejects_table.notes.get("finished_commits", 0)
    page_store = PageStore(
        folder / "page_fetches.parquet",
        LiveWebClient(**download),
        finished_commits,
        urls_per_commit,
    )
    with page_store.crawl(url_messages.filter(is_valid)):
        malformed_messages = url_messages.filter(~is_valid).withColumn(
            "reason", F.lit("malformed_url")
        )
        rejects_table.replace(
            malformed_messages,
            notes={"finished_commits": page_store.responses.n_batches()},
        )
    return page_store.responses.read()


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consumer resume offset and missing, redelivered or undecodable messages per topic partition."""
    return messages.offset_audit(read_table(spark, data_dir, "url_messages"))


def fetch_outcomes_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the messages' fetch outcomes by host, including failure reasons."""
    return messages.outcomes_by_host(
        _read_distinct_messages(spark, data_dir), _fetches(spark, data_dir)
    )


def page_as_of_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's page version as of the message timestamp, for point-in-time replay."""
    return messages.pages_as_of(
        _read_distinct_messages(spark, data_dir), _fetches(spark, data_dir)
    )


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the stored redirect chain for each URL."""
    return resolve_redirects(_fetches(spark, data_dir))


def page_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each paragraph from every stored response."""
    return pages.explode_paragraphs(
        repartition_small_scan(_fetches(spark, data_dir), "fetch_id"), "fetch_id"
    )


def page_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return content word counts for each URL's current page."""
    return build_page_tokenizer(spark, data_dir).word_counts(
        read_current_pages(spark, data_dir)
    )


def host_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent content words per host."""
    return pages.get_top_words_per_host(
        read_current_pages(spark, data_dir), build_page_tokenizer(spark, data_dir)
    )


def page_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's three most distinctive keywords relative to the other pages."""
    return pages.extract_page_keywords(checkpointed(page_words(spark, data_dir)))


def paragraph_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the paragraphs of a page corpus written in space-delimited languages."""
    corpus = repartition_small_scan(read_table(spark, data_dir, "pages"), "page_id")
    return count_corpus_words(
        corpus.select(tokenize_words(paragraph_text(F.col("html"))).alias("words")),
        "n_pages",
    )
