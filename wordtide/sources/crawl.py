"""Crawl URLs and their redirects into a page store, skipping URLs that are already stored."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.numbers import hash_bucket
from wordtide.functions.urls import MAX_REDIRECTS, is_web_url
from wordtide.operators.joins import skew_join
from wordtide.operators.pages import classify_fetch, get_latest_fetch_ids
from wordtide.operators.redirects import resolve_redirects
from wordtide.sinks.batch_log import BatchLog
from wordtide.storage import Location, checkpointed, checkpointed_for_now

RESPONSE_SCHEMA = "url STRING, fetched_at TIMESTAMP, http_status INT, elapsed_ms INT, redirect_to STRING, html STRING, error STRING"
NOT_FOUND = "not_found"
URLS_PER_COMMIT = 1_000_000
# Bit layout of a fetch_id, from high to low: commit ID, task partition ID, row index within the task.
_TASK_BITS, _ROW_BITS = 16, 22


class WebClient(ABC):
    """Interface for fetching a DataFrame of URLs."""

    @abstractmethod
    def request(self, urls: DataFrame) -> DataFrame:
        """Return one `RESPONSE_SCHEMA` row for each distinct `url`. Redirects are not followed."""


class RecordedWebClient(WebClient):
    """Replays recorded fetches, returning the latest fetch of each URL or a `NOT_FOUND` error."""

    def __init__(self, fetches: DataFrame):
        self._fetches = fetches
        self._newest = checkpointed(get_latest_fetch_ids(fetches))

    def request(self, urls: DataFrame) -> DataFrame:
        matched_df = self._newest.join(urls, "url", "left_semi")
        missing_df = urls.join(matched_df, "url", "left_anti").withColumn(
            "error", F.lit(NOT_FOUND)
        )
        responses_df = self._fetches.join(matched_df, "fetch_id", "left_semi").drop(
            "fetch_id"
        )
        return responses_df.unionByName(missing_df, allowMissingColumns=True)


class PageStore:
    """An append-only table of responses with the columns of the `page_fetches` table, plus `error` and `outcome`.

    Downloads are committed in batches of about `urls_per_commit`, so a failure loses at most one batch.
    URLs that were stored before commit `min_commit_id` are downloaded again.
    """

    def __init__(
        self,
        folder: Location,
        client: WebClient,
        min_commit_id: int = 0,
        urls_per_commit: int = URLS_PER_COMMIT,
    ):
        self.responses = BatchLog(
            folder, f"fetch_id BIGINT, {RESPONSE_SCHEMA}, outcome STRING"
        )
        self.web = client
        self._first_id = min_commit_id << (_TASK_BITS + _ROW_BITS)
        self._urls_per_commit = min(urls_per_commit, 1 << (_ROW_BITS - 1))

    @contextmanager
    def crawl(self, urls: DataFrame) -> Iterator[DataFrame]:
        """Fetch each `url` and redirect target not yet stored, and yield the response metadata of every hop.

        Redirects are followed breadth-first, so a target shared by many URLs is requested once.
        The yielded DataFrame excludes response bodies and is only valid inside the `with` block.
        """
        with ExitStack() as stack:

            def checkpoint(df: DataFrame) -> DataFrame:
                return stack.enter_context(checkpointed_for_now(df))

            frontier, visited = urls.select("url").distinct(), None
            for _ in range(MAX_REDIRECTS + 1):
                frontier = checkpoint(
                    frontier.join(
                        self._outlines().select("url", "fetch_id"), "url", "left"
                    )
                )
                n_urls, n_stored = frontier.agg(
                    F.count("*"), F.count("fetch_id")
                ).first()
                visited = frontier if visited is None else visited.union(frontier)
                if not n_urls:
                    break
                self._download(
                    frontier.filter(F.col("fetch_id").isNull()).select("url"),
                    n_urls - n_stored,
                )
                targets = (
                    self._outlines()
                    .join(frontier, "url", "left_semi")
                    .select(F.col("redirect_to").alias("url"))
                )
                frontier = (
                    targets.filter(is_web_url(F.col("url")))
                    .distinct()
                    .join(visited, "url", "left_anti")
                )
            yield checkpoint(self._outlines().join(visited, "url", "left_semi"))

    def pages_for(self, routed_df: DataFrame) -> DataFrame:
        """Read the responses from only those commits that contain a `fetch_id` in `routed_df`."""
        commits = (
            routed_df.select(F.shiftright("fetch_id", _TASK_BITS + _ROW_BITS))
            .dropna()
            .distinct()
            .collect()
        )
        return self.responses.read_batches([commit_id for (commit_id,) in commits])

    def _download(self, urls: DataFrame, n_urls: int) -> None:
        n_batches = math.ceil(n_urls / self._urls_per_commit)
        for batch in range(n_batches):
            commit_id = self.responses.n_batches()
            task_id = F.spark_partition_id().cast("bigint")
            row_idx = F.monotonically_increasing_id() % (1 << _ROW_BITS)
            responses = self.web.request(
                urls.filter(hash_bucket(n_batches, "url") == batch)
            ).coalesce(1 << _TASK_BITS)
            fetch_id = (
                F.shiftleft((commit_id << _TASK_BITS) + task_id, _ROW_BITS) + row_idx
            )
            outcome = F.when(F.col("error") == NOT_FOUND, NOT_FOUND).otherwise(
                classify_fetch()
            )
            self.responses.append(
                responses.withColumns({"fetch_id": fetch_id, "outcome": outcome}),
                commit_id,
            )

    def _outlines(self) -> DataFrame:
        is_redirect = F.col("http_status").between(300, 399) & (
            F.col("outcome") != "timeout"
        )
        current_df = self.responses.read().filter(F.col("fetch_id") >= self._first_id)
        target = F.when(is_redirect, F.col("redirect_to"))
        return current_df.select(
            "url", "fetch_id", "http_status", target.alias("redirect_to"), "outcome"
        )


def resolve_crawl_redirects(responses_df: DataFrame) -> DataFrame:
    """Resolve each crawled URL to its final response, returning (url, fetch_id, outcome).

    The outcome is that of the final response, or 'bad_redirect' or 'too_many' if the redirect chain has none.
    """
    targets_df = responses_df.select(
        F.col("url").alias("final_url"), "fetch_id", F.col("outcome").alias("answer")
    )
    redirect_error = F.when(F.col("outcome") == "dead_end", "bad_redirect").otherwise(
        "too_many"
    )
    resolved_df = skew_join(
        resolve_redirects(responses_df), targets_df, ["final_url"], ["url"]
    )
    return resolved_df.select(
        "url", "fetch_id", F.coalesce("answer", redirect_error).alias("outcome")
    )
