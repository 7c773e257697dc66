"""Version selection, paragraph extraction and tokenization for stored web pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.html import paragraph_text, paragraphs
from wordtide.functions.urls import FETCH_TIMEOUT_MS, extract_host
from wordtide.operators.joins import skew_join
from wordtide.operators.ranking import DEFAULT_TOP_N, get_top_rows, get_top_words
from wordtide.operators.segmentation import Segmenter, filter_stop_word_rows
from wordtide.session import is_broadcastable


def classify_fetch() -> Column:
    """Classify a stored fetch as 'timeout', 'fetch_failed' or 'ok'."""
    has_page = F.col("http_status").between(200, 299) & F.col("html").isNotNull()
    return (
        F.when(F.col("elapsed_ms") > FETCH_TIMEOUT_MS, "timeout")
        .when(has_page, "ok")
        .otherwise("fetch_failed")
    )


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Keep the fetches that returned a 2xx status and HTML within the timeout."""
    return fetches.filter(
        F.col("http_status").between(200, 299) & (classify_fetch() == "ok")
    )


def get_latest_fetch_ids(fetches: DataFrame) -> DataFrame:
    """Return each url with its maximum fetch_id."""
    return fetches.groupBy("url").agg(F.max("fetch_id").alias("fetch_id"))


def with_paragraph_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with a `text` column holding its paragraph text."""
    return pages.withColumn("text", paragraph_text(F.col("html"))).drop("html")


def extract_page_texts(fetches: DataFrame, selected_fetches: DataFrame) -> DataFrame:
    """Join `fetches` to `selected_fetches`, which must be unique by fetch_id, and replace `html` with `text`.

    HTML is never shuffled: if `selected_fetches` is too large to broadcast, text is extracted before the join.
    """
    if is_broadcastable(selected_fetches):
        return with_paragraph_text(
            fetches.join(F.broadcast(selected_fetches), "fetch_id")
        )
    return with_paragraph_text(fetches).join(selected_fetches, "fetch_id")


def get_current_pages(fetches: DataFrame) -> DataFrame:
    """Return fetch_id, url and text for each URL's latest fetch, if that fetch succeeded."""
    return extract_page_texts(
        filter_successful_fetches(fetches).select("fetch_id", "url", "html"),
        get_latest_fetch_ids(fetches).drop("url"),
    )


def explode_paragraphs(pages: DataFrame, key: str) -> DataFrame:
    """Explode `html` into one (`key`, pos, paragraph) row per non-empty paragraph, numbered from 0."""
    exploded = pages.select(
        key, F.posexplode(paragraphs(F.col("html"))).alias("pos", "paragraph")
    )
    return exploded.withColumn("pos", F.col("pos").cast("bigint"))


class PageTokenizer:
    """Tokenizes pages by segmenting their paragraph `text` and removing stop words."""

    def __init__(self, lexicon: DataFrame, stop_words: DataFrame):
        self.segmenter = Segmenter(lexicon)
        self.stop_words = stop_words

    def count(self, pages: DataFrame) -> DataFrame:
        """Replace `text` with `counts`, the page's distinct words and their `cnt`, including stop words."""
        return self.segmenter.count(pages, F.col("text")).drop("text")

    def word_counts(self, pages: DataFrame, key: str = "url") -> DataFrame:
        """Return one (`key`, word, cnt) row per page and word, excluding stop words. Requires no shuffle."""
        page_counts = self.count(pages.select(key, "text"))
        return filter_stop_word_rows(
            page_counts.select(key, F.inline("counts")), self.stop_words
        )

    def message_word_counts(
        self,
        resolved_messages: DataFrame,
        fetches: DataFrame,
        by: Sequence[Column] = (),
    ) -> DataFrame:
        """Return (`by`, word, cnt), counting a page's words once for each resolved message that references it.

        Messages are pre-aggregated to one count per page and value of `by`, such as a time interval, so a
        popular page causes no skew and is segmented only once.
        """
        visits = (
            resolved_messages.filter(F.col("outcome") == "ok")
            .groupBy("fetch_id", *by)
            .count()
        )
        group_cols = visits.columns[1:-1]
        visit_list = F.collect_list(F.struct(*group_cols, "count"))
        visits_per_page = (
            visits.dropna().groupBy("fetch_id").agg(visit_list.alias("visits"))
        )
        totals = (
            self.count(
                extract_page_texts(fetches.select("fetch_id", "html"), visits_per_page)
            )
            .select("counts", F.inline("visits"))
            .select(*group_cols, "count", F.inline("counts"))
            .groupBy(*group_cols, "word")
            .agg(F.sum(F.col("cnt") * F.col("count")).alias("cnt"))
        )
        return filter_stop_word_rows(totals, self.stop_words)


def get_top_words_per_host(
    pages: DataFrame, tokenizer: PageTokenizer, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each host's `n` most frequent words as (host, rnk, word, cnt, n_pages)."""
    pages_with_host = pages.filter(F.col("url").contains("://")).withColumn(
        "host", extract_host(F.col("url"))
    )
    totals = (
        tokenizer.word_counts(pages_with_host, "host")
        .groupBy("host", "word")
        .agg(F.sum("cnt").alias("cnt"), F.count("*").alias("n_pages"))
    )
    return get_top_words(totals, ["host"], n)


def with_document_frequencies(page_words: DataFrame) -> DataFrame:
    """Add the document frequency `df` and total page count `n_pages`. `page_words` should be materialized."""
    frequencies = page_words.groupBy("word").agg(F.count("*").alias("df"))
    n_pages = page_words.agg(F.count_distinct("url")).scalar()
    return skew_join(page_words, frequencies, ["word"], ["url"], "inner").withColumn(
        "n_pages", n_pages
    )


def extract_page_keywords(page_words: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each page's top `n` words by TF-IDF as (url, rnk, word, cnt, score).

    Scores are compared to nine decimal places so that floating-point error does not break ties.
    """
    scored = with_document_frequencies(page_words).withColumn(
        "score", F.col("cnt") * F.log(F.col("n_pages") / F.col("df"))
    )
    keywords = get_top_rows(
        scored, ["url"], [F.floor(F.col("score") * 1e9 + 0.5).desc(), "word"], n
    )
    return keywords.select("url", "rnk", "word", "cnt", "score")
