"""Tests for the corpus query CLI."""

from tests.compare import assert_matches_sql
from wordtide.llm import queries_sql
from wordtide.llm.__main__ import main


def test_save_option_writes_query_result(spark, small_data, tmp_path):
    main(["exact_copies", "--data", small_data, "--save", str(tmp_path / "result")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        small_data,
        queries_sql.EXACT_DUPLICATES,
    )
