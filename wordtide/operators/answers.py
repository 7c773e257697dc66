"""Request handlers that query other tables: word counts, window ranks and page search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import interval_start
from wordtide.operators.joins import skew_join
from wordtide.operators.ordered import with_running_aggregates
from wordtide.operators.pages import PageTokenizer
from wordtide.operators.ranking import DEFAULT_TOP_N, rank_all_words, get_top_rows
from wordtide.operators.segmentation import filter_stop_word_rows
from wordtide.operators.sliding import (
    SlidingWindow,
    count_words_per_pane,
    filter_valid_events,
    window_counts,
)
from wordtide.storage import checkpointed

TOP_PAGES_LIMIT = 64


def get_counts_as_of(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return (request_id, cnt) with the count of the word `arg` as of each request's `ts`, or null if either is null.

    Uses a running count per word over the union of requests and events, which avoids a range join.
    """
    requests = checkpointed(requests)
    is_valid = F.col("arg").isNotNull() & F.col("ts").isNotNull()
    at_us = F.unix_micros("ts").alias("at_us")
    event_rows = filter_valid_events(events).select(
        "word", at_us, F.lit(0).alias("is_request"), F.col("seq").alias("id")
    )
    request_rows = requests.filter(is_valid).select(
        F.col("arg").alias("word"),
        at_us,
        F.lit(1).alias("is_request"),
        F.col("request_id").alias("id"),
    )
    running_counts = with_running_aggregates(
        event_rows.unionByName(request_rows),
        ["word"],
        ["at_us", "is_request", "id"],
        {"cnt": 1 - F.col("is_request")},
    )
    request_counts = running_counts.filter(F.col("is_request") == 1).select(
        F.col("id").alias("request_id"), "cnt"
    )
    return request_counts.unionByName(
        requests.filter(~is_valid).select("request_id"), allowMissingColumns=True
    )


def get_window_ranks_as_of(
    requests: DataFrame, events: DataFrame, window: SlidingWindow
) -> DataFrame:
    """Return (request_id, window_end_s, cnt, rnk) for the word `arg` in the latest window closed as of each request."""
    join_keys = ["window_end_s", "word"]
    lookups = requests.select(
        "request_id",
        interval_start("ts", window.slide_s).alias("window_end_s"),
        F.col("arg").alias("word"),
    )
    windows = lookups.select("window_end_s").distinct()
    counts = checkpointed(
        window_counts(count_words_per_pane(events, window), window).join(
            windows, "window_end_s", "left_semi"
        )
    )
    ranks = rank_all_words(counts, ["window_end_s"]).join(
        lookups.select(join_keys).distinct(), join_keys, "left_semi"
    )
    return skew_join(lookups, ranks, join_keys, ["request_id"]).select(
        "request_id",
        "window_end_s",
        F.when(F.col("window_end_s").isNotNull(), F.coalesce("cnt", F.lit(0))).alias(
            "cnt"
        ),
        "rnk",
    )


def search(
    requests: DataFrame,
    page_words: DataFrame,
    tokenizer: PageTokenizer,
    n: int = DEFAULT_TOP_N,
    n_top_postings: int = TOP_PAGES_LIMIT,
) -> DataFrame:
    """Return (request_id, rnk, url, hits) for the top pages containing all non-stop words of `arg`, by term frequency.

    Requests with the same terms are deduplicated into one query; see `search_top_pages`.
    """
    tokenized = tokenizer.segmenter.split(requests, F.col("arg"))
    request_terms = checkpointed(
        filter_stop_word_rows(
            tokenized.select("request_id", F.explode("words").alias("word")),
            tokenizer.stop_words,
        )
        .groupBy("request_id")
        .agg(F.sort_array(F.collect_set("word")).alias("terms"))
    )
    top_pages = checkpointed(
        search_top_pages(
            request_terms.select("terms").distinct(), page_words, n, n_top_postings
        )
    )
    return skew_join(
        request_terms, top_pages, ["terms"], ["request_id"], "inner"
    ).select("request_id", "rnk", "url", "hits")


def search_top_pages(
    queries: DataFrame,
    page_words: DataFrame,
    n: int,
    n_top_postings: int = TOP_PAGES_LIMIT,
) -> DataFrame:
    """Return (terms, url, hits, rnk) for the top `n` pages containing all `terms` of each distinct query, by term frequency.

    Every match is in the rarest term's posting list. If even that list is longer than `n_top_postings`, the top
    postings of each term are scored first. The sum of each term's lowest count in those postings is an upper bound
    for any other page, so `n` matches above it are final (threshold algorithm; Fagin, Lotem and Naor, 2001). Only
    the remaining queries scan their rarest term's full posting list. The result does not depend on `n_top_postings`.
    """
    terms = queries.select("terms", F.explode("terms").alias("word"))
    postings = checkpointed(
        page_words.join(terms.select("word").distinct(), "word", "left_semi")
    )
    counts = F.map_from_entries(F.collect_list(F.struct("word", "cnt")))
    pages = checkpointed(postings.groupBy("url").agg(counts.alias("counts")))

    def get_top_matches(candidates: DataFrame) -> DataFrame:
        # A missing term makes the sum null.
        hits = F.aggregate(
            "terms",
            F.lit(0).cast("long"),
            lambda acc, term: acc + F.try_element_at("counts", term),
        )
        matches = skew_join(candidates, pages, ["url"], ["terms"], "inner").select(
            "terms", "url", hits.alias("hits")
        )
        return get_top_rows(
            matches.filter(F.col("hits").isNotNull()),
            ["terms"],
            [F.desc("hits"), "url"],
            n,
        )

    top_postings = checkpointed(
        get_top_rows(postings, ["word"], [F.desc("cnt"), "url"], n_top_postings)
    )
    term_stats = (
        postings.groupBy("word")
        .count()
        .join(top_postings.groupBy("word").agg(F.min("cnt").alias("bound")), "word")
    )
    query_stats = checkpointed(
        skew_join(terms, term_stats, ["word"], ["terms"])
        .groupBy("terms")
        .agg(
            F.min(F.struct("count", "word")).alias("rarest"),
            F.sum("bound").alias("bound"),
        )
    )
    broad_queries = query_stats.filter(F.col("rarest.count") > n_top_postings).select(
        "terms", F.explode("terms").alias("word")
    )
    top_candidates = (
        skew_join(
            broad_queries,
            top_postings.select("word", "url"),
            ["word"],
            ["terms"],
            "inner",
        )
        .drop("word")
        .distinct()
    )
    first_pass_matches = checkpointed(get_top_matches(top_candidates))
    resolved_queries = (
        first_pass_matches.filter(F.col("rnk") == n)
        .join(query_stats, "terms")
        .filter("hits > bound")
        .select("terms")
    )

    rarest_terms = query_stats.join(resolved_queries, "terms", "left_anti").select(
        "terms", "rarest.word"
    )
    full_scan_matches = get_top_matches(
        skew_join(
            postings.select("word", "url"), rarest_terms, ["word"], ["url"], "inner"
        )
    )
    return full_scan_matches.unionByName(
        first_pass_matches.join(resolved_queries, "terms", "left_semi")
    )
