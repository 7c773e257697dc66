"""Queries for word segmentation, word counts and lexicon maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import tokenize_words
from wordtide.operators import phrases
from wordtide.operators.ranking import count_corpus_words, get_top_words
from wordtide.operators.segmentation import Segmenter, filter_stop_word_rows
from wordtide.plans.common import read_segmented_sentences, segmenter, read_sentences
from wordtide.sources.tables import read_table, repartition_small_scan


def dictionary_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sentences by longest match against the lexicon and return one row per word with its position."""
    words = read_segmented_sentences(spark, data_dir).select(
        "seq", F.posexplode("words").alias("pos", "word")
    )
    return words.withColumn("pos", F.col("pos").cast("bigint"))


def most_probable_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most probable segmentation of each sentence based on lexicon frequencies."""
    frequency_segmenter = Segmenter.from_frequencies(
        read_table(spark, data_dir, "lexicon")
    )
    segmented_sentences = frequency_segmenter.split_most_probable(
        read_sentences(spark, data_dir), F.col("sentence")
    )
    return segmented_sentences.filter(F.size("words") > 0).select(
        "seq", "words", "log_prob"
    )


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per language across plain-text documents."""
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    return count_corpus_words(
        documents.select("lang", tokenize_words(F.col("text")).alias("words")),
        "n_docs",
        ["lang"],
    )


def top_content_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the `n` most frequent words in the sentences, excluding stop words."""
    counts = count_corpus_words(
        read_segmented_sentences(spark, data_dir), "n_sentences"
    )
    return get_top_words(
        filter_stop_word_rows(counts, read_table(spark, data_dir, "stop_words")), [], n
    )


def segmentation_ambiguities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages where forward and backward longest-match segmentation disagree."""
    return phrases.find_ambiguities(
        read_sentences(spark, data_dir), segmenter(spark, data_dir)
    )


def segmentation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate longest-match segmentation against manually labeled sentences."""
    labeled_sentences = repartition_small_scan(
        read_table(spark, data_dir, "labeled_sentences"), "sentence_id"
    )
    return phrases.evaluate_segmentation(
        segmenter(spark, data_dir).split(labeled_sentences, F.col("sentence"))
    )


def lexicon_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word counts that change when user entries are added to the base lexicon."""
    lexicon = read_table(spark, data_dir, "lexicon")
    base_segmenter = Segmenter(lexicon.filter(F.col("edition") == "base"))
    return phrases.compare_lexicon_counts(
        read_sentences(spark, data_dir), base_segmenter, Segmenter(lexicon)
    )


def new_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find character n-grams that are likely to be words but are missing from the lexicon."""
    return phrases.find_new_word_candidates(
        read_sentences(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )


def word_pair_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigram collocations with their lift (the ratio of observed to expected frequency)."""
    return phrases.find_collocations(
        read_segmented_sentences(spark, data_dir),
        read_table(spark, data_dir, "stop_words"),
    )
