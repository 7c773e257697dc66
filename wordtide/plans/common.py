"""Input readers and output location helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.pages import PageTokenizer, get_current_pages
from wordtide.operators.segmentation import Segmenter
from wordtide.sources.tables import read_table, repartition_small_scan, get_table_path
from wordtide.storage import Location, create_scratch_folder
from wordtide.streaming.job import StreamJob


def resolve_output_folder(spark: SparkSession, output: str | None) -> Location:
    return Location(spark, output) if output else create_scratch_folder(spark)


def run_job_on_table(job: StreamJob, data_dir: str, **drain_options) -> DataFrame:
    """Run the streaming job over its input table, storing the checkpoint in its output folder."""
    return job.drain(
        get_table_path(data_dir, job.input_table),
        (job.output / "_checkpoint").path,
        **drain_options
    )


def build_page_tokenizer(spark: SparkSession, data_dir: str) -> PageTokenizer:
    return PageTokenizer(
        read_table(spark, data_dir, "lexicon"),
        read_table(spark, data_dir, "stop_words"),
    )


def read_current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current page for each URL."""
    return get_current_pages(
        repartition_small_scan(read_table(spark, data_dir, "page_fetches"), "fetch_id")
    )


def segmenter(spark: SparkSession, data_dir: str) -> Segmenter:
    return Segmenter(read_table(spark, data_dir, "lexicon"))


def read_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "sentence_events"), "seq")


def read_segmented_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sentence events and segment each sentence into a `words` array."""
    return segmenter(spark, data_dir).split(
        read_sentences(spark, data_dir), F.col("sentence")
    )


def word_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_events")
