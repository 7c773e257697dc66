"""Queries that run iterative algorithms or train models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.models import related, topics, word_graph
from wordtide.models.dictionary import LearnedSegmenter, refit_probabilities
from wordtide.models.forecast import forecast_volumes
from wordtide.operators.segmentation import remove_stop_words_from_arrays
from wordtide.plans import web
from wordtide.plans.common import (
    resolve_output_folder,
    read_segmented_sentences,
    read_sentences,
    word_events,
)
from wordtide.sinks.versioned import VersionedTable
from wordtide.sources.tables import read_table, repartition_small_scan
from wordtide.storage import checkpointed


def _read_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_stop_words_from_arrays(
        read_segmented_sentences(spark, data_dir),
        "seq",
        read_table(spark, data_dir, "stop_words"),
    )


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each content word in the co-occurrence graph."""
    return word_graph.rank_words(
        word_graph.build_cooccurrence_edges(_read_content_words(spark, data_dir))
    )


def related_words(spark: SparkSession, data_dir: str, **search) -> DataFrame:
    """Return the five nearest words by context similarity for each content word with a co-occurrence edge."""
    edges = word_graph.build_cooccurrence_edges(
        _read_content_words(spark, data_dir), reach=2
    )
    return related.find_nearest_words(related.train_word_vectors(edges), **search)


def lexicon_frequency_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Re-estimate the lexicon's word probabilities from the raw sentences and write them to a table."""
    table = VersionedTable(
        resolve_output_folder(spark, output) / "lexicon",
        "word STRING, probability DOUBLE",
    )
    table.replace(
        refit_probabilities(
            read_sentences(spark, data_dir), read_table(spark, data_dir, "lexicon")
        )
    )
    return table.read()


def learned_segmenter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a segmenter on the labeled training sentences, then segment the held-out set."""
    labeled_sentences = repartition_small_scan(
        read_table(spark, data_dir, "labeled_sentences"), "sentence_id"
    )
    model = LearnedSegmenter(resolve_output_folder(spark, output))
    model.train(
        labeled_sentences.filter(~F.col("held_out")),
        read_table(spark, data_dir, "lexicon"),
    )
    return model.split(
        labeled_sentences.filter("held_out").select("sentence_id", "sentence")
    ).drop("sentence")


def word_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute-ahead volume forecasts for the 100 most frequent words over the last hour."""
    return forecast_volumes(word_events(spark, data_dir))


def page_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_features: int = topics.MAX_FEATURES,
) -> DataFrame:
    """Assign each current page to one of eight topics and write each topic's top words to `topic_words`."""
    page_words = checkpointed(web.page_words(spark, data_dir))
    topic_assignments = topics.assign_topics(page_words, max_features=max_features)
    topic_words_table = VersionedTable(
        resolve_output_folder(spark, output) / "topic_words", topics.TOP_WORDS_SCHEMA
    )
    topic_words_table.replace(topics.get_top_topic_words(page_words, topic_assignments))
    return topic_assignments
