"""Guarded writes, what jobs report beside their result, and the order of the language reports."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime, timedelta

from support import CELLS, CHECKS
from tessera.operators import cells as ops
from tessera.operators import text as text_ops
from tessera.plans import cell_jobs, inputs, pageview_jobs
from tessera.sources import tables
from tessera.sources.cells import read_cells

PUTS = f"seq bigint, {CELLS}"


def _scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def _values(table) -> list[tuple]:
    return sorted((r["qualifier"], r["version"], r["value"]) for r in table.collect())


def test_guarded_writes_change_the_table(spark):
    cells = spark.createDataFrame([("r", "f", "a", 1, "x"), ("r", "f", "empty", 1, "")], CELLS)
    checks = spark.createDataFrame([
        (1, "r", "f", "new", None, "r", "f", "new", 2, "made"),
        (2, "r", "f", "a", None, "r", "f", "a", 2, "not written"),
        (3, "r", "f", "a", "x", "r", "f", "a", 1, "replaced"),
        (4, "r", "f", "a", "y", "r", "f", "a", 3, "not written"),
        (5, "r", "f", "empty", None, "other", "f", "b", 3, "not written"),
    ], CHECKS)
    table, outcomes = ops.write_if_absent(cells, checks)
    assert _values(table) == [("a", 1, "x"), ("empty", 1, ""), ("new", 2, "made")]
    assert sorted(map(tuple, outcomes.collect())) == [(1, ops.APPLIED), (2, ops.SKIPPED), (5, ops.REJECTED)]
    table, outcomes = ops.write_if_equals(cells, checks)
    assert _values(table) == [("a", 1, "replaced"), ("empty", 1, "")]
    assert sorted(map(tuple, outcomes.collect())) == [(3, ops.APPLIED), (4, ops.SKIPPED)]


def test_changes_of_the_cell_table_stay_in_built_in_operators_with_few_joins(spark, small_dir):
    cells = inputs.read_table(spark, small_dir, "cells")
    changed = {1: ops.put_cells(cells, inputs.cell_puts(spark, small_dir)),
               3: ops.apply_deletes(cells, inputs.cell_deletes(spark, small_dir))}
    for most, df in changed.items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Pandas" not in plan, plan
        assert len(re.findall(r"(?:BroadcastHash|SortMerge|ShuffledHash|NestedLoop)Join", plan)) <= most, plan


def test_buffered_puts_are_unseen_until_their_commit(spark):
    start, root = _scratch("start"), _scratch("cells")
    spark.createDataFrame([("r", "f", "a", 1, "old")], CELLS).write.parquet(start)
    puts = spark.createDataFrame([(1, "r", "f", "a", 2, "new"), (2, "r", "f", None, 2, "lost")], PUTS)
    gets = spark.createDataFrame([(7, "r", "f", "a")], "request_id bigint, row_key string, family string, qualifier string")
    for _ in range(2):  # the second run finds the first one's commits
        got = cell_jobs.cell_buffered_put_job(spark, start, puts, gets, root, "monday")
        assert [tuple(r) for r in got.collect()] == [(7, "old", "new")]
    assert tables.committed_versions(spark, root) == [1, 2]
    rejected = cell_jobs.read_report(spark, root, "invalid_puts").collect()
    assert [(r["seq"], r["reason"]) for r in rejected] == [(2, "missing qualifier")]


def test_ignored_deletes_are_reported(spark):
    start, root = _scratch("start"), _scratch("cells")
    spark.createDataFrame([("r", "f", "a", 1, "x"), ("r", "g", "a", 1, "y")], CELLS).write.parquet(start)
    request = "request_id bigint, {}row_key string, family string, qualifier string"
    deletes = spark.createDataFrame([(1, "purge", "r", None, None), (2, "column", "r", "f", None), (3, "family", "r", "g", None)],
                                    request.format("kind string, "))
    cell_jobs.cell_batch_job(spark, start, spark.createDataFrame([], PUTS), spark.createDataFrame([], request.format("")),
                             deletes, root, "monday")
    report = cell_jobs.read_report(spark, root, "ignored_deletes").collect()
    assert sorted((r["request_id"], r["reason"]) for r in report) == [(1, "unknown kind"), (2, "missing qualifier")]
    assert _values(read_cells(spark, root)) == [("a", 1, "x")]


def test_short_and_excluded_lines_are_quarantined(spark):
    path, when = _scratch("quarantine"), datetime(2026, 11, 2)
    texts = ["en Tea 3 1", "en Tea", "en Tea many 1"]
    lines = spark.createDataFrame([("log", n, when, t) for n, t in enumerate(texts)],
                                  "file_name string, line_no long, received_at timestamp_ntz, line string")
    statuses = pageview_jobs.validation_job(lines, path)
    assert [r["status"] for r in statuses.orderBy("line_no").collect()] == ["ok", "short", "bad_visits"]
    assert [(r["line"], r["status"]) for r in spark.read.parquet(path).collect()] == [("en Tea", "short")]


def test_language_reports_come_back_in_report_order(spark):
    lines = spark.createDataFrame([("en A 2 1",), ("de A 10 1",), ("fr A 2 1",), ("fr B 2 1",)], "line string")
    average = pageview_jobs.language_average_job(lines, _scratch("average"), "monday")
    assert [tuple(r) for r in average.collect()] == [(10.0, "de"), (2.0, "en"), (2.0, "fr")]
    titles = pageview_jobs.language_popularity_job(lines, _scratch("titles"), "monday")
    assert [tuple(r) for r in titles.collect()] == [(2, "fr"), (1, "de"), (1, "en")]


def test_words_are_counted_by_case_on_request(spark):
    lines = spark.createDataFrame([("Tea tea",)], "line string")
    assert {tuple(r) for r in text_ops.word_count_folded(lines).collect()} == {("TEA", 2)}
    assert {tuple(r) for r in text_ops.word_count_folded(lines, sensitive=True).collect()} == {("Tea", 1), ("tea", 1)}


def _hourly_lines(spark, visits: dict[int, int]):
    """One log line for each hour number and its visits."""
    start = datetime(2026, 11, 2)
    return spark.createDataFrame(
        [(f"log-{h}", 1, start + timedelta(hours=h), start + timedelta(hours=h + 1), f"en Tea {n} 1") for h, n in visits.items()],
        "file_name string, line_no long, file_hour timestamp_ntz, received_at timestamp_ntz, line string")


def test_forecasts_learn_from_earlier_hours_only(spark):
    usual = {h: 100 + 10 * (h % 24) for h in range(120)}
    usual[80] = 1_000_000  # a single odd hour on the day before the last
    forecasts = {}
    for name, last_day in (("as usual", 1), ("doubled", 2)):
        out = _scratch(name.replace(" ", "_"))
        lines = _hourly_lines(spark, {h: n * (last_day if h >= 96 else 1) for h, n in usual.items()})
        rows = pageview_jobs.visit_forecast_job(lines, out, "monday").orderBy("file_hour").collect()
        assert len(rows) == 48 and [r["visits"] is None for r in rows] == [False] * 24 + [True] * 24
        forecasts[name] = [r["forecast"] for r in rows[:24]]
        errors = spark.read.parquet(f"{out}/errors").collect()
        assert len(errors) == 1
        if name == "as usual":
            assert errors[0]["forecast_error"] < 0.9 * errors[0]["day_before_error"]
    assert forecasts["as usual"] == forecasts["doubled"]
    assert max(forecasts["as usual"]) < 400


def test_forecast_beats_the_day_before_on_the_log_tables(spark, small_dir):
    out = _scratch("forecast")
    pageview_jobs.visit_forecast_job(inputs.pageview_lines(spark, small_dir), out, "monday")
    errors = spark.read.parquet(f"{out}/errors").first()
    assert 0 < errors["forecast_error"] <= 0.9 * errors["day_before_error"]


def test_short_logs_and_empty_ones_still_give_forecasts(spark):
    few = pageview_jobs.visit_forecast_job(_hourly_lines(spark, {0: 5, 30: 7}), _scratch("few"), "monday")
    assert few.count() == 48 and few.where("forecast is null").isEmpty()
    none = pageview_jobs.visit_forecast_job(_hourly_lines(spark, {0: 5}).limit(0), _scratch("none"), "monday")
    assert none.isEmpty()


def test_misspelled_words_are_one_change_away_from_a_frequent_word(spark):
    texts = ["house " * 40, "mouse " * 40, "there " * 60, "huose hous houses hause", "rouse", "theer", "hoouuse", "hous3 hou"]
    found = text_ops.misspelled_words(spark.createDataFrame([(t,) for t in [*texts, None]], "line string"))
    assert {(r["word"], r["suggestion"], r["suggestion_n"]) for r in found.collect()} == {
        ("HUOSE", "HOUSE", 40), ("HOUS", "HOUSE", 40), ("HOUSES", "HOUSE", 40), ("HAUSE", "HOUSE", 40),
        ("ROUSE", "HOUSE", 40), ("THEER", "THERE", 60)}
