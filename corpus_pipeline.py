"""From raw documents to packed training sequences: filter for quality and toxicity, deduplicate, and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output
of the previous stage. All stages except the last filter rows and preserve the input columns.
Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordtide.llm.exact_dedup import drop_exact_duplicates
from wordtide.llm.frames import materialize
from wordtide.llm.jaccard_join import drop_near_duplicates
from wordtide.llm.quality import drop_low_quality
from wordtide.llm.queries import (
    train_toxicity_from_labels,
    pack_for_training,
    read_labels,
)
from wordtide.session import build_session
from wordtide.sources.tables import read_table, get_table_path
from wordtide.storage import Location


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null, empty and very short texts."""
    return drop_low_quality(docs)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on these documents and the `labels` table, then drop documents classified as toxic.

    If no input document is labelled toxic, all rows are kept.
    """
    return train_toxicity_from_labels(docs, read_labels(spark, sf_dir)).drop_toxic(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the lowest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Texts with no words are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, splitting long ones. A null text becomes a single EOS token."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("exact_dedup", keep_first_copies),
    ("ngram_jaccard_join", keep_first_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_and_save_stages(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Run all stages, save each result to `output/<stage name>`, and return the DataFrames by stage name.

    Each table is committed atomically, and a rerun resumes after the last completed stage. An output
    directory initialized from inputs with a different URI or size is rejected.
    """
    output_dir = Location(spark, output)
    _claim_output_folder(
        output_dir,
        [
            Location(spark, get_table_path(sf_dir, name))
            for name in ("documents", "labels")
        ],
    )
    docs = read_table(spark, sf_dir, "documents")
    tables = {}
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            staging_dir = output_dir.new_child("_draft-")
            stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.move_to(output_dir / name)
        docs = tables[name] = spark.read.parquet((output_dir / name).path)
    return tables


def _claim_output_folder(output_dir: Location, inputs: Sequence[Location]) -> None:
    manifest = output_dir / "_inputs"
    fingerprint = "".join(f"{table.uri()} {table.size()}\n" for table in inputs)
    if not manifest.exists() and not output_dir.names():
        manifest.publish_text(fingerprint)
    if not manifest.exists() or manifest.read_text() != fingerprint:
        raise ValueError(f"{output_dir.path} holds the results of other inputs")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Run or resume the corpus pipeline, and count each stage's rows."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the folder that gets a table per stage"
    )
    args = parser.parse_args(argv)
    for name, df in run_and_save_stages(
        build_session(), args.data, args.output
    ).items():
        print(name, df.count())


if __name__ == "__main__":
    main()
