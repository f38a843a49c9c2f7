"""Physical plans: no Python evaluation outside the ordered-put replay, one shuffle for the word
count, pruned scans with pushed filters, and a partial group limit before top-k shuffles."""

from __future__ import annotations

import pytest

from tessera.operators import text as text_ops
from tessera.plans import celltable as c
from tessera.plans import corpus as t
from tessera.plans import inputs
from tessera.plans import pagecounts as p

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

PURE_QUERIES = {
    "tokenize": t.tokenize, "word_count": t.word_count, "word_count_folded": t.word_count_folded,
    "avg_length_by_initial": t.avg_length_by_initial, "macro_avg_length": t.macro_avg_length,
    "case_counters": t.case_counters, "word_count_sharded": t.word_count_sharded,
    "word_count_by_case": t.word_count_by_case, "route_lines_compact": t.route_lines_compact,
    "corpus_stats": t.corpus_stats, "word_count_per_file": t.word_count_per_file,
    "word_count_per_collection": t.word_count_per_collection,
    "top_words_per_collection": t.top_words_per_collection, "cell_row_sizes": c.cell_row_sizes, "approx_top_words": t.approx_top_words,
    "parse_pageviews": p.parse_pageviews, "page_totals": p.page_totals,
    "language_popularity": p.language_popularity, "language_average_ranking": p.language_average_ranking,
    "language_summary": p.language_summary, "project_popularity": p.project_popularity,
    "project_visit_share": p.project_visit_share,
    "language_visit_share": p.language_visit_share,
    "top_pages_per_language": p.top_pages_per_language, "hourly_page_totals": p.hourly_page_totals,
    "hourly_language_ranking": p.hourly_language_ranking,
    "hourly_top_pages": p.hourly_top_pages, "approx_visit_quantiles": p.approx_visit_quantiles,
    "pageview_redelivery_dedup": p.pageview_redelivery_dedup,
    "delete_rows": c.delete_rows, "apply_deletes": c.apply_deletes, "put_cells": c.put_cells,
    "put_rows": c.put_rows, "get_cell": c.get_cell, "get_rows": c.get_rows, "multi_get": c.multi_get,
    "get_versions": c.get_versions, "multi_get_as_of": c.multi_get_as_of, "cell_latest_snapshot": c.cell_latest_snapshot,
    "cell_rows_as_maps": c.cell_rows_as_maps, "cell_version_counts": c.cell_version_counts,
    "put_if_absent": c.put_if_absent, "put_if_equals": c.put_if_equals,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PURE_QUERIES))
def test_no_python_evaluation(spark, small_dir, name):
    plan = plan_text(PURE_QUERIES[name](spark, small_dir))
    assert not [node for node in PYTHON_NODES if node in plan], plan


def test_word_count_shuffles_once_after_a_partial_count(spark, small_dir):
    plan = plan_text(text_ops.word_count(inputs.corpus_lines(spark, small_dir, "line")))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_single_column_read_pushes_its_filters_to_the_scan(spark, small_dir):
    plan = plan_text(c.get_cell(spark, small_dir))
    assert "PushedFilters: [IsNotNull(row_key), IsNotNull(family), IsNotNull(qualifier), EqualTo(row_key," in plan


def test_row_range_scan_pushes_its_bounds_to_the_scan(spark, small_dir):
    plan = plan_text(c.scan_row_range(spark, small_dir))
    assert "GreaterThanOrEqual(row_key,4000)" in plan and "LessThan(row_key,8000)" in plan, plan


def test_as_of_read_pushes_its_version_bound_to_the_scan(spark, small_dir):
    plan = plan_text(c.multi_get_as_of(spark, small_dir))
    assert f"LessThan(version,{c.AS_OF_VERSION})" in plan, plan


def test_page_totals_read_only_the_line_column(spark, small_dir):
    plan = plan_text(p.page_totals(spark, small_dir))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_sum" in plan


def test_top_k_and_latest_limit_each_group_before_the_shuffle(spark, small_dir):
    for df in (p.top_pages_per_language(spark, small_dir), c.cell_latest_snapshot(spark, small_dir)):
        plan = plan_text(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan, plan
