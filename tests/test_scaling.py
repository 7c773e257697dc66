"""Test data skew handling and the physical plan properties needed for large inputs."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from wordtide import storage
from wordtide.operators import ordered
from wordtide.operators.joins import skew_join
from wordtide.operators.ordered import BLOCK, with_running_aggregates, with_blocks
from wordtide.operators.pages import with_paragraph_text
from wordtide.plans import text, web, windows
from wordtide.plans.common import build_page_tokenizer
from wordtide.session import overridden
from wordtide.sinks import word_log
from wordtide.sources import tables
from wordtide.sources.tables import read_table

N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 500).cast("string")
    )
    return spark.range(N_ROWS).select(
        row_id, key.alias("key"), F.hash(row_id).cast("bigint").alias("value")
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_group_size(df, group_col):
    return df.groupBy(group_col).count().agg(F.max("count")).first()[0]


def test_blocks_are_balanced_with_skewed_keys(skewed):
    assert get_max_group_size(with_blocks(skewed, ["key"], ["id"]), BLOCK) < N_ROWS / 12


def test_running_aggregates_match_native_window_functions(skewed):
    value = F.col("value")
    window_spec = Window.partitionBy("key").orderBy("id")
    result_df = with_running_aggregates(
        skewed, ["key"], ["id"], sums={"total": value}, maxima={"peak": value}
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.select(
            "*", F.sum(value).over(window_spec), F.max(value).over(window_spec)
        )
    )


@pytest.mark.usefixtures("as_if_large")
def test_row_number_supports_cluster_scale_block_count(skewed, monkeypatch):
    monkeypatch.setattr(ordered, "shuffle_width", lambda spark: 5000)
    numbered_df = ordered.with_row_number(
        skewed, ["key"], ["value", "id"], "place"
    ).join(skewed.select("id"), "id")
    expected_row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("value", "id")
    )
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        skewed.select("*", expected_row_number)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.where("id < 300").groupBy("key").agg(F.count("*").alias("n"))
    assert collect_sorted_rows(
        skew_join(skewed, lookup_df, ["key"], ["id"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    with overridden(spark, "spark.sql.adaptive.enabled", False):
        joined_df = skew_join(
            skewed, skewed.groupBy("key").agg(F.sum("id").alias("n")), ["key"], ["id"]
        )
        partition_ids_df = joined_df.select(F.spark_partition_id().alias("task"), "n")
        partition_stats = (
            partition_ids_df.groupBy("task")
            .agg(F.count("*").alias("n_rows"), F.max("n"))
            .collect()
        )
        assert max(stats.n_rows for stats in partition_stats) < N_ROWS / 3


@pytest.mark.parametrize(
    "query",
    [
        web.paragraph_word_counts,
        web.page_paragraphs,
        text.document_word_counts,
        windows.trending_words_report,
    ],
)
def test_no_python_udfs_where_built_in_functions_suffice(spark, odd_data, query):
    assert not re.search(
        "EvalPython|InArrow|InPandas", get_executed_plan(query(spark, odd_data))
    )


def test_window_rankings_aggregate_and_limit_before_shuffle(spark, odd_data):
    plan = get_executed_plan(windows.rising_words(spark, odd_data))
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(word)]" in plan
    assert "ReadSchema: struct<ts:timestamp,word:string>" in plan
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert plan.count("Exchange") == 3


def test_pages_are_segmented_once_and_counted_without_a_shuffle(spark, odd_data):
    pages_df = with_paragraph_text(read_table(spark, odd_data, "page_fetches"))
    plan = get_executed_plan(
        build_page_tokenizer(spark, odd_data).word_counts(pages_df)
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "hashpartitioning" not in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", [web.host_top_words, web.redirected_word_counts])
def test_html_column_is_not_shuffled_or_sorted(spark, odd_data, monkeypatch, query):
    def get_shuffle_and_sort_schemas(plan):
        node_schema = (
            plan.schema().simpleString()
            if plan.nodeName() in ("Exchange", "Sort")
            else ""
        )
        return node_schema + "".join(
            get_shuffle_and_sort_schemas(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    monkeypatch.setattr(tables, "_BYTES_PER_SPLIT", 0)
    with overridden(spark, "spark.sql.adaptive.enabled", False):
        schemas = get_shuffle_and_sort_schemas(
            query(spark, odd_data)._jdf.queryExecution().executedPlan()
        )
    assert "text:" in schemas and "html:" not in schemas


def test_trailing_counts_use_one_scan_one_shuffle_and_no_join(spark, odd_data):
    plan = get_executed_plan(windows.trailing_window_counts(spark, odd_data))
    assert [
        plan.count(node_name) for node_name in ("FileScan", "Exchange", "Join")
    ] == [1, 1, 0]


def test_temporary_checkpoint_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with storage.checkpointed_for_now(spark.range(3, numPartitions=1)) as df:
        [file] = [storage.Location(spark, path) for path in df.inputFiles()]
        assert file.uri().startswith(storage.get_shared_folder(spark).uri())
    assert not file.exists()


def test_embedded_database_is_rejected_on_cluster(spark, folder, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor"):
        word_log.WordLog.open(folder)
