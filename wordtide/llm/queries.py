"""Predefined corpus queries over a data directory. Each query takes `(spark, data_dir)`."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wordtide.llm.chat import ChatTemplate, format_conversations, section_index
from wordtide.llm.exact_dedup import find_exact_duplicates
from wordtide.llm.frames import split_by_bloom_filter, materialize
from wordtide.llm.jaccard_join import JaccardJoin
from wordtide.llm.language_id import train_language_model
from wordtide.llm.packing import pack_documents
from wordtide.llm.piece_lattice import PieceVocabulary, get_tokenizer_path
from wordtide.llm.piece_sampling import sample_pieces
from wordtide.llm.quality import assess_quality
from wordtide.llm.sharding import assign_hilbert_shards
from wordtide.llm.style_tree import extract_main_text
from wordtide.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    estimate_toxic_prior,
    train_toxicity_model,
)
from wordtide.sources.tables import read_table, get_table_path

N_SHARDS = 8
SEQUENCE_TOKENS = 4096
END_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
CONVERSATIONS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"

_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def sampled_pieces(
    spark: SparkSession, data_dir: str, seed: int = 0, model_file: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and report whether it decodes to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded_df = sample_pieces(docs, PieceVocabulary(model_file), seed, verify=True)
    return encoded_df.select(
        "doc_id",
        F.array_size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "round_trip",
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and clustering by language, source and size."""
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = F.octet_length(text_bytes).cast("long") + 1
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        size.alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_hilbert_shards(
        materialize(metadata_df), ["lang", "source", "size"], n_shards, F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical document and size of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation, then hash the turns and loss-span text parsed from the output."""
    return compute_formatted_digests(read_conversations(spark, data_dir))


def document_languages(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = train_language_model(
        docs.where(~F.col("held_out")), PieceVocabulary(model_file)
    )
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or chunk of a long document, in 4,096-token training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents"))


def near_copy_components(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster by the Jaccard similarity of word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width, threshold
    ).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = train_toxicity_from_labels(docs, read_labels(spark, data_dir)).score(
        docs
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability and whether it passes the filter."""
    scored_df, _ = assess_quality(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        get_table_path(data_dir, "conversations")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(get_table_path(data_dir, "labels"))


def pack_for_training(docs: DataFrame) -> DataFrame:
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )


def train_toxicity_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the positive labels, excluding the held-out fifth.

    The labelled documents are assumed to be a random sample and are used to estimate the class prior: the
    fraction of distinct texts that are toxic. Negative labels are used only for this estimate.
    """
    train_labels = labels.where(~_in_fold(0, 5) & F.col("toxic").isin(0, 1))
    return train_toxicity_model(
        docs,
        train_labels.where(F.col("toxic") == 1),
        estimate_toxic_prior(docs, train_labels),
    )


def compute_formatted_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then count and hash their turns and loss-span text using only the formatted output.

    Hashing is order-dependent, so the rare multi-section conversations are repartitioned by `conv_id` and
    their parts are streamed through the hash in order. All others are hashed without an extra shuffle.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            _digest_conversation(conv_id, group, template)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        for row_batch in batched(rows, 10_000):
            yield pa.record_batch(list(zip(*row_batch)), schema=_DIGESTS_SCHEMA)

    flags_df = turns.groupBy("conv_id").agg(
        (F.min(section_index("turn")) != F.max(section_index("turn"))).alias("is_long")
    )
    long_df, short_df = split_by_bloom_filter(
        turns,
        F.col("conv_id"),
        materialize(flags_df.where("is_long").select("conv_id")),
    )
    repartitioned_df = format_conversations(long_df, template).repartition("conv_id")
    short_digests_df, long_digests_df = (
        parts_df.sortWithinPartitions("conv_id", "section", "part").mapInArrow(
            digest_partition, from_arrow_schema(_DIGESTS_SCHEMA)
        )
        for parts_df in (format_conversations(short_df, template), repartitioned_df)
    )
    return short_digests_df.union(long_digests_df)


def _digest_conversation(
    conv_id: int | None, parts: Iterator[dict], template: ChatTemplate
) -> tuple:
    n_turns = loss_chars = formatted_chars = 0
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, content in template.read_turns(part["formatted"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(
                part["formatted"][span["start"] : span["end"]]
            )
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC-32 of its id string modulo `n_folds`."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
