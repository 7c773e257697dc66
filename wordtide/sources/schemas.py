"""Explicit schemas of the input tables, so that jobs need not read Parquet footers for schema inference."""

SCHEMAS = {
    "url_messages": "msg_offset BIGINT, topic_partition BIGINT, ts TIMESTAMP, payload BINARY",
    "page_fetches": (
        "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, elapsed_ms INT, "
        "redirect_to STRING, html STRING"
    ),
    "pages": "page_id BIGINT, url STRING, html STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "lexicon": "word STRING, frequency BIGINT, edition STRING",
    "stop_words": "word STRING",
    "labeled_sentences": "sentence_id BIGINT, sentence STRING, gold_words ARRAY<STRING>, held_out BOOLEAN",
    "word_events": "seq BIGINT, ts TIMESTAMP, feed STRING, word STRING",
    "word_cells": "write_id BIGINT, row_key STRING, col_family STRING, qualifier STRING, cell_value STRING",
    "sentence_events": "seq BIGINT, ts TIMESTAMP, feed STRING, sentence STRING",
    "tick_settings": "feed STRING, period_s INT",
    "person_records": "seq BIGINT, ts TIMESTAMP, id BIGINT, name STRING, sex STRING, age STRING",
    "call_requests": (
        "request_id BIGINT, ts TIMESTAMP, function_name STRING, arg STRING, "
        "reply_to STRUCT<host: STRING, port: INT>"
    ),
    "call_results": "result_id BIGINT, request_id BIGINT, ts TIMESTAMP, reply_ref STRING",
}
