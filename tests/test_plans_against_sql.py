"""Test that every query with an exact result matches its DuckDB reference SQL."""

import pytest

from tests.compare import assert_matches_sql
from wordtide.plans import (
    calls,
    calls_sql,
    people,
    people_sql,
    text,
    text_sql,
    timers,
    timers_sql,
    web,
    web_sql,
    windows,
    windows_sql,
)

BATCH_QUERIES = {
    web.web_word_count_backfill: web_sql.HOURLY_WEB_WORD_COUNTS,
    web.redirected_word_counts: web_sql.REDIRECTED_WORD_COUNTS,
    web.url_resolution: web_sql.URL_RESOLUTION,
    web.topic_offset_audit: web_sql.TOPIC_OFFSET_AUDIT,
    web.fetch_outcomes_by_host: web_sql.FETCH_OUTCOMES_BY_HOST,
    web.page_as_of_message: web_sql.PAGE_AS_OF_MESSAGE,
    web.redirect_resolution: web_sql.REDIRECT_RESOLUTION,
    web.page_paragraphs: web_sql.PAGE_PARAGRAPHS,
    web.page_words: web_sql.PAGE_WORDS,
    web.host_top_words: web_sql.HOST_TOP_WORDS,
    web.page_keywords: web_sql.PAGE_KEYWORDS,
    web.paragraph_word_counts: web_sql.PARAGRAPH_WORD_COUNTS,
    text.dictionary_segmentation: text_sql.DICTIONARY_SEGMENTATION,
    text.document_word_counts: text_sql.DOCUMENT_WORD_COUNTS,
    text.top_content_words: text_sql.TOP_CONTENT_WORDS,
    text.segmentation_ambiguities: text_sql.SEGMENTATION_AMBIGUITIES,
    text.segmentation_accuracy: text_sql.SEGMENTATION_ACCURACY,
    text.lexicon_update_impact: text_sql.LEXICON_UPDATE_IMPACT,
    text.new_word_candidates: text_sql.NEW_WORD_CANDIDATES,
    text.word_pair_collocations: text_sql.WORD_PAIR_COLLOCATIONS,
    windows.word_frequency_ranking: windows_sql.WORD_FREQUENCY_RANKING,
    windows.sliding_counts: windows_sql.SLIDING_COUNTS,
    windows.feed_window_top_words: windows_sql.FEED_WINDOW_TOP_WORDS,
    windows.cumulative_counts: windows_sql.CUMULATIVE_COUNTS,
    windows.trending_words_report: windows_sql.TRENDING_WORDS_REPORT,
    windows.window_changes: windows_sql.WINDOW_CHANGES,
    windows.window_members: windows_sql.WINDOW_MEMBERS,
    windows.custom_window_function: windows_sql.LONGEST_UNREPEATED_STRETCHES,
    windows.window_word_turnover: windows_sql.WINDOW_WORD_TURNOVER,
    windows.window_word_statistics: windows_sql.WINDOW_WORD_STATISTICS,
    windows.rising_words: windows_sql.RISING_WORDS,
    windows.arrival_lateness_profile: windows_sql.ARRIVAL_LATENESS_PROFILE,
    windows.count_windows: windows_sql.COUNT_WINDOWS,
    windows.sliding_count_top_words: windows_sql.SLIDING_COUNT_TOP_WORDS,
    windows.trailing_window_counts: windows_sql.TRAILING_WINDOW_COUNTS,
    windows.trailing_window_leader: windows_sql.TRAILING_WINDOW_LEADER,
    timers.tick_counter: timers_sql.TICK_COUNTER,
    timers.tick_overrides: timers_sql.FEED_TICKS,
    timers.feed_silences: timers_sql.FEED_SILENCES,
    timers.tick_sentence_bundles: timers_sql.SENTENCE_BUNDLES,
    timers.tick_vocabulary_growth: timers_sql.VOCABULARY_GROWTH,
    people.person_partition_scan: people_sql.PEOPLE_AGED_18,
    people.person_age_sex_report: people_sql.AGE_SEX_REPORT,
    people.conform_to_target_table: people_sql.CONFORMED_RECORDS,
    calls.response_correlation: calls_sql.FIRST_RESULTS,
    calls.function_latency_report: calls_sql.FUNCTION_LATENCY_REPORT,
    calls.word_count_requests: calls_sql.WORD_COUNT_ANSWERS,
    calls.window_count_requests: calls_sql.WINDOW_COUNT_ANSWERS,
    calls.search_requests: calls_sql.SEARCH_ANSWERS,
}
STREAMING_QUERIES = {
    web.web_word_count_job: web_sql.DELIVERED_WEB_WORD_COUNTS,
    web.web_fetch_count_job: web_sql.FETCHED_WORD_COUNTS,
    web.stream_web_trending_words: web_sql.WEB_WINDOW_TOP_WORDS,
    web.stream_recrawl_word_counts: web_sql.NEWEST_GOOD_VERSION_WORD_COUNTS,
    windows.window_top_words_job: windows_sql.WINDOW_TOP_WORDS,
    windows.trending_words_job: windows_sql.CUMULATIVE_LEADERS,
    windows.trending_console_job: windows_sql.FINAL_TRENDING_REPORTS,
    windows.stream_closed_window_top_words: windows_sql.CLOSED_WINDOW_TOP_WORDS,
    windows.stream_counts_with_lateness: windows_sql.COUNTS_WITHOUT_LATE_ROWS,
    windows.stream_count_windows: windows_sql.FEED_COUNT_WINDOW_LEADERS,
    windows.stream_trailing_counts: windows_sql.TRAILING_COUNTS_ON_ARRIVAL,
    timers.timer_job: timers_sql.TIMER_TRANSCRIPT,
    timers.stream_tick_overrides: timers_sql.FIRED_FEED_TICKS,
    people.person_ingest_job: people_sql.INGESTED_PEOPLE,
    people.person_files_load_job: people_sql.LOAD_OUTCOMES,
    people.person_latest_merge: people_sql.LATEST_PEOPLE,
    calls.request_response_job: calls_sql.RESPONSES,
    calls.stream_response_correlation: calls_sql.MATCHES_WITHIN_LIMIT,
}
ALL_QUERIES = {**BATCH_QUERIES, **STREAMING_QUERIES}


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_matches_sql_on_small_dataset(spark, small_data, query):
    assert_matches_sql(query(spark, small_data), small_data, ALL_QUERIES[query])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_matches_sql_on_edge_cases_and_hot_keys(spark, odd_data, query):
    assert_matches_sql(query(spark, odd_data), odd_data, BATCH_QUERIES[query])


@pytest.mark.parametrize(
    "query",
    [
        web.web_word_count_job,
        windows.trending_words_job,
        windows.trailing_window_leader,
        timers.timer_job,
        timers.tick_vocabulary_growth,
        people.person_ingest_job,
        people.person_age_sex_report,
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_data, query):
    assert_matches_sql(query(spark, empty_data), empty_data, ALL_QUERIES[query])
