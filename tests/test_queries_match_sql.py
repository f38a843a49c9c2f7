"""Every query with expected-result SQL returns exactly the rows DuckDB computes from the same tables.

Rows are compared as multisets (order is not part of these results) and
floating-point values to nine significant digits. Each query is checked on the
smallest scale and on the odd copy of the tables.
"""

from __future__ import annotations

import pytest

from support import assert_same_rows, duck
from support import table_folders
from tessera.plans import celltable as c
from tessera.plans import corpus as t
from tessera.plans import pagecounts as p

CASES = {
    # cell tables
    "delete_rows": (c.delete_rows, c.ROWS_DELETED_SQL),
    "delete_families": (c.delete_families, c.FAMILIES_DELETED_SQL),
    "delete_columns": (c.delete_columns, c.COLUMNS_DELETED_SQL),
    "delete_latest": (c.delete_latest, c.LATEST_DELETED_SQL),
    "apply_deletes": (c.apply_deletes, c.DELETES_APPLIED_SQL),
    "put_if_absent": (c.put_if_absent, c.PUT_IF_ABSENT_SQL),
    "put_if_equals": (c.put_if_equals, c.PUT_IF_EQUALS_SQL),
    "cell_put_job": (c.cell_put_job, c.PROFILE_PUTS_APPLIED_SQL),
    "cell_batch_job": (c.cell_batch_job, c.PUT_BATCH_READS_SQL),
    "cell_get_job": (c.cell_get_job, c.SYSTEM_CELL_SQL),
    "cell_put_list_job": (c.cell_put_list_job, c.PUTS_APPLIED_SQL),
    "cell_buffered_put_job": (c.cell_buffered_put_job, c.READS_AROUND_PUT_BATCH_SQL),
    "cell_table_roundtrip": (c.cell_table_roundtrip, c.STORED_CELLS_SQL),
    "put_rows": (c.put_rows, c.PROFILE_PUTS_APPLIED_SQL),
    "put_cells": (c.put_cells, c.PUTS_APPLIED_SQL),
    "get_cell": (c.get_cell, c.SYSTEM_CELL_SQL),
    "get_rows": (c.get_rows, c.REQUESTED_ROWS_SQL),
    "get_versions": (c.get_versions, c.NEWEST_THREE_VERSIONS_PER_REQUEST_SQL),
    "scan_row_range": (c.scan_row_range, c.ROW_RANGE_SCAN_SQL),
    "multi_get": (c.multi_get, c.MULTI_GET_SQL),
    "multi_get_as_of": (c.multi_get_as_of, c.READS_AS_OF_SQL),
    "cell_latest_snapshot": (c.cell_latest_snapshot, c.LATEST_CELLS_SQL),
    "cell_version_counts": (c.cell_version_counts, c.VERSION_COUNTS_SQL),
    "cell_row_sizes": (c.cell_row_sizes, c.ROW_SIZES_SQL),
    "cell_version_retention": (c.cell_version_retention, c.NEWEST_THREE_VERSIONS_SQL),
    "account_table_job": (c.account_table_job, c.ACCOUNTS_SQL),
    "cell_value_history": (c.cell_value_history, c.VALUE_HISTORY_SQL),
    # page-view logs
    "hourly_visit_trend": (p.hourly_visit_trend, p.HOURLY_VISIT_TREND_SQL),
    "missing_log_files_job": (p.missing_log_files_job, p.MISSING_LOG_FILES_SQL),
    "late_visit_correction_job": (p.late_visit_correction_job, p.LATE_VISIT_CORRECTIONS_SQL),
    "trending_pages_job": (p.trending_pages_job, p.TRENDING_PAGES_SQL),
    "visit_forecast_job": (p.visit_forecast_job, p.VISIT_FORECAST_SQL),
    "page_visits_cell_load_job": (p.page_visits_cell_load_job, p.CELLS_WITH_PAGE_VISITS_SQL),
    "page_totals_job": (p.page_totals_job, p.PAGE_TOTALS_SQL),
    "language_popularity_job": (p.language_popularity_job, p.LANGUAGE_POPULARITY_SQL),
    "language_average_job": (p.language_average_job, p.LANGUAGE_AVERAGE_RANKING_SQL),
    "page_totals_text_roundtrip": (p.page_totals_text_roundtrip, p.PAGE_TOTALS_SQL),
    "named_output_roundtrip": (p.named_output_roundtrip, p.AVG_VISITS_PER_LANGUAGE_SQL),
    "parse_pageviews": (p.parse_pageviews, p.PARSE_PAGEVIEWS_SQL),
    "filter_projects": (p.filter_projects, p.FILTER_PROJECTS_SQL),
    "filter_projects_main_only": (p.filter_projects_main_only, p.FILTER_PROJECTS_MAIN_ONLY_SQL),
    "page_totals": (p.page_totals, p.PAGE_TOTALS_SQL),
    "pageview_line_validation": (p.pageview_line_validation, p.PAGEVIEW_LINE_STATUS_SQL),
    "pageview_redelivery_dedup": (p.pageview_redelivery_dedup, p.FIRST_ARRIVALS_SQL),
    "hourly_page_totals": (p.hourly_page_totals, p.HOURLY_PAGE_TOTALS_SQL),
    "hourly_language_visits": (p.hourly_language_visits, p.HOURLY_LANGUAGE_VISITS_SQL),
    "hourly_language_ranking": (p.hourly_language_ranking, p.HOURLY_LANGUAGE_RANKING_SQL),
    "hourly_top_pages": (p.hourly_top_pages, p.HOURLY_TOP_PAGES_SQL),
    "titles_per_language": (p.titles_per_language, p.TITLES_PER_LANGUAGE_SQL),
    "avg_visits_per_language": (p.avg_visits_per_language, p.AVG_VISITS_PER_LANGUAGE_SQL),
    "language_popularity": (p.language_popularity, p.LANGUAGE_POPULARITY_SQL),
    "language_average_ranking": (p.language_average_ranking, p.LANGUAGE_AVERAGE_RANKING_SQL),
    "language_popularity_main_only": (p.language_popularity_main_only, p.LANGUAGE_POPULARITY_MAIN_ONLY_SQL),
    "language_average_ranking_main_only": (p.language_average_ranking_main_only,
                                           p.LANGUAGE_AVERAGE_RANKING_MAIN_ONLY_SQL),
    "language_summary": (p.language_summary, p.LANGUAGE_SUMMARY_SQL),
    "project_popularity": (p.project_popularity, p.PROJECT_POPULARITY_SQL),
    "project_visit_share": (p.project_visit_share, p.PROJECT_VISIT_SHARE_SQL),
    "language_visit_share": (p.language_visit_share, p.LANGUAGE_VISIT_SHARE_SQL),
    "top_pages_per_language": (p.top_pages_per_language, p.TOP_PAGES_PER_LANGUAGE_SQL),
    # text corpus
    "next_word_frequencies": (t.next_word_frequencies, t.NEXT_WORDS_SQL),
    "word_index_job": (t.word_index_job, t.WORD_INDEX_SQL),
    "misspelled_words_job": (t.misspelled_words_job, t.MISSPELLED_WORDS_SQL),
    "word_length_report": (t.word_length_report, t.AVG_LENGTH_BY_INITIAL_SQL),
    "word_length_grouped_report": (t.word_length_grouped_report, t.MACRO_AVG_LENGTH_SQL),
    "word_count_case_option_report": (t.word_count_case_option_report, t.WORD_COUNT_FOLDED_SQL),
    "case_counter_job": (t.case_counter_job, t.CASE_COUNTERS_SQL),
    "sharded_word_count_job": (t.sharded_word_count_job, t.WORD_COUNT_SHARDED_SQL),
    "case_class_word_count_job": (t.case_class_word_count_job, t.WORD_COUNT_BY_CASE_SQL),
    "line_routing_job": (t.line_routing_job, t.LINE_ROUTING_SQL),
    "corpus_stats": (t.corpus_stats, t.CORPUS_STATS_SQL),
    "word_count_per_file": (t.word_count_per_file, t.WORD_COUNT_PER_FILE_SQL),
    "vocabulary_per_file": (t.vocabulary_per_file, t.VOCABULARY_PER_FILE_SQL),
    "word_count_per_collection": (t.word_count_per_collection, t.WORD_COUNT_PER_COLLECTION_SQL),
    "top_words_per_collection": (t.top_words_per_collection, t.TOP_WORDS_PER_COLLECTION_SQL),
    "case_counters_by_file": (t.case_counters_by_file, t.CASE_COUNTERS_BY_FILE_SQL),
    "approx_top_words": (t.approx_top_words, t.TOP_WORDS_SQL),
    "write_kv_text": (t.write_kv_text, t.WORD_COUNT_TEXT_LINES_SQL),
    "tokenize": (t.tokenize, t.TOKENIZE_SQL),
    "word_count": (t.word_count, t.WORD_COUNT_SQL),
    "word_count_folded": (t.word_count_folded, t.WORD_COUNT_FOLDED_SQL),
    "avg_length_by_initial": (t.avg_length_by_initial, t.AVG_LENGTH_BY_INITIAL_SQL),
    "macro_avg_length": (t.macro_avg_length, t.MACRO_AVG_LENGTH_SQL),
    "case_counters": (t.case_counters, t.CASE_COUNTERS_SQL),
    "word_count_sharded": (t.word_count_sharded, t.WORD_COUNT_SHARDED_SQL),
    "word_count_by_case": (t.word_count_by_case, t.WORD_COUNT_BY_CASE_SQL),
    "route_lines_compact": (t.route_lines_compact, t.ROUTE_LINES_COMPACT_SQL),
}


@pytest.mark.parametrize("folder", table_folders(), ids=lambda f: f.rstrip("/").rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    query, sql = CASES[name]
    got = [tuple(r) for r in query(spark, folder).collect()]
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, want)
