"""Tests that each corpus pipeline stage correctly processes the output of the previous stage."""

import pytest

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    generate_prose,
)
from wordtide.sources.schemas import SCHEMAS
from wordtide.sources.tables import read_table
from wordtide.storage import checkpointed


def collect_ids_by_stage(spark, docs, data_dir):
    ids, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = checkpointed(stage(spark, docs, data_dir))
        ids[name] = [doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))]
    return ids


def test_each_injected_document_is_dropped_at_expected_stage(spark, medium_data):
    # Synthetic documents: a clean one, and one for each filtering stage to drop.
    clean = generate_prose(0, 300)
    toxic = (
        generate_prose(1)
        + " stupid "
        + generate_prose(2, 9)
        + " idiot, worthless trash."
    )
    texts = [
        clean,
        "### ".join(clean.split()),
        toxic,
        clean.replace(" ", "  "),
        apply_random_edits(clean, 0, 3),
    ]
    rows = [(10**9 + i, text, "en", "test", len(text)) for i, text in enumerate(texts)]
    injected_df = create_df(spark, rows, SCHEMAS["documents"])
    ids = collect_ids_by_stage(
        spark,
        read_table(spark, medium_data, "documents").union(injected_df),
        medium_data,
    )
    remaining_ids = [
        [doc_id - 10**9 for doc_id in stage_ids if doc_id >= 10**9]
        for stage_ids in ids.values()
    ]
    assert remaining_ids == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0], [0]]
    assert sorted(set(ids["best_fit_packing"])) == ids["ngram_jaccard_join"]
    assert len(ids["ngram_jaccard_join"]) > 500


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, odd_docs, tmp_path):
    create_df(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    ids = collect_ids_by_stage(spark, odd_docs, str(tmp_path))
    last_id = len(EDGE_CASE_TEXTS) - 1
    assert (
        ids["quality_rules"]
        == ids["toxicity"]
        == [4, last_id - 1, last_id - 1, last_id, None, None]
    )
    assert (
        ids["exact_dedup"]
        == ids["ngram_jaccard_join"]
        == [4, last_id - 1, last_id, None]
    )
    assert set(ids["best_fit_packing"]) == {4, last_id - 1, last_id, None}


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for name, schema in (
        ("documents", SCHEMAS["documents"]),
        ("labels", "doc_id long, quality int, toxic int"),
    ):
        create_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_failed_run_resumes_after_last_completed_stage_only_with_same_inputs(
    spark, tmp_path, monkeypatch, capsys
):
    def make_filter_stage(condition):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    failing_stage = make_filter_stage("assert_true(doc_id < 0) IS NULL")
    docs = create_df(
        spark, [(i, "text", "en", "test", 4) for i in range(6)], SCHEMAS["documents"]
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id > 1")), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_and_save_stages(spark, data_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage("doc_id < 5"))],
    )
    corpus_pipeline.main(["--data", data_dir, "--output", output_dir])
    assert capsys.readouterr().out == "first 4\nsecond 3\n"

    docs.write.mode("append").parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run_and_save_stages(spark, data_dir, output_dir)
