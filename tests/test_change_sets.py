"""Stored tables that grow by change sets: what a batch writes, what readers see, and what compaction leaves alone."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime

from support import CELLS, assert_same_rows
from tessera.operators import cells as ops
from tessera.operators import pageviews as pv
from tessera.operators import text as text_ops
from tessera.plans import cell_jobs, pageview_jobs, text_jobs
from tessera.sources import sums, tables
from tessera.sources.cells import read_cells

PUTS = f"seq bigint, {CELLS}"
DELETES = "request_id bigint, kind string, row_key string, family string, qualifier string"


def _scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def _bytes_under(path: str) -> int:
    return sum(os.path.getsize(f) for f in glob.glob(f"{path}/**/*", recursive=True) if os.path.isfile(f))


def _rows(table) -> list[tuple]:
    return sorted(tuple(r) for r in table.collect())


def test_a_small_batch_writes_little_beside_a_large_table(spark):
    stored, root = _scratch("stored"), _scratch("cells")
    large = spark.range(200_000).selectExpr("concat('r', id) row_key", "'f' family", "'q' qualifier", "1L version",
                                            "sha2(string(id), 256) value")
    large.write.parquet(stored)
    put = spark.createDataFrame([(1, "r7", "f", "q", 2, "new")], PUTS)
    table = cell_jobs.cell_put_list_job(spark, stored, put, root, "monday")
    assert table.count() == 200_001
    assert _bytes_under(root) < _bytes_under(stored) / 100
    before = _rows(table)
    assert _rows(cell_jobs.compaction_job(spark, root, "compacted")) == before
    assert tables.lineage(spark, root) == (tables.version_path(spark, root), [])


def test_deletes_remove_only_cells_of_earlier_batches(spark):
    stored, root = _scratch("stored"), _scratch("cells")
    spark.createDataFrame([("r", "f", "a", 1, "x"), ("r", "f", "a", 2, "y"), ("r", "g", "b", 1, "z"), ("s", "f", "a", 5, "s")],
                          CELLS).write.parquet(stored)
    delete = lambda *rows: spark.createDataFrame(list(rows), DELETES)
    put = lambda *rows: spark.createDataFrame(list(rows), PUTS)
    cell_jobs.delete_changes_job(spark, stored, delete((1, "latest", "r", "f", "a"), (2, "family", "r", "g", None)), root, "1")
    assert _rows(read_cells(spark, root)) == [("r", "f", "a", 1, "x"), ("s", "f", "a", 5, "s")]
    # A put brings back the deleted version, and an older one than any; then a row delete takes all of it.
    cell_jobs.put_changes_job(spark, root, put((1, "r", "f", "a", 2, "back"), (2, "r", "g", "b", 0, "old")), root, "2")
    back = [("r", "f", "a", 1, "x"), ("r", "f", "a", 2, "back"), ("r", "g", "b", 0, "old"), ("s", "f", "a", 5, "s")]
    assert _rows(read_cells(spark, root)) == back
    cell_jobs.delete_changes_job(spark, root, delete((3, "row", "r", None, None)), root, "3")
    assert _rows(read_cells(spark, root)) == [("s", "f", "a", 5, "s")]
    assert _rows(read_cells(spark, root, 2)) == back  # earlier versions stay readable
    # The same batch again changes nothing, also after compaction.
    cell_jobs.compaction_job(spark, root, "compacted")
    cell_jobs.put_changes_job(spark, root, put((1, "r", "f", "a", 2, "back")), root, "2")
    assert _rows(read_cells(spark, root)) == [("s", "f", "a", 5, "s")]


def test_asked_columns_read_as_in_the_whole_table(spark):
    stored, root = _scratch("stored"), _scratch("cells")
    rows = [(r, f, q, v, f"{r}{q}{v}") for r in "rst" for f in "fg" for q in "ab" for v in (1, 2)]
    spark.createDataFrame(rows, CELLS).write.parquet(stored)
    deletes = [(1, "row", "s", None, None), (2, "family", "r", "g", None), (3, "latest", "t", "f", "a"), (4, "column", "t", "g", "b")]
    cell_jobs.delete_changes_job(spark, stored, spark.createDataFrame(deletes, DELETES), root, "1")
    puts = [(1, "s", "f", "a", 1, "back"), (2, "r", "f", "a", 2, "new"), (3, "u", "f", "a", 1, "first"), (4, "t", "f", "b", 3, "other")]
    cell_jobs.put_changes_job(spark, root, spark.createDataFrame(puts, PUTS), root, "2")
    asked = [(r, f, q) for r in "rstu" for f, q in (("f", "a"), ("g", "b"))]
    columns = spark.createDataFrame(asked, "row_key string, family string, qualifier string")
    for path in (stored, root):
        want = [r for r in _rows(read_cells(spark, path)) if r[:3] in asked]
        assert want and _rows(read_cells(spark, path, columns=columns)) == want


def test_changes_on_a_table_elsewhere_keep_to_the_version_they_saw(spark):
    first, second = _scratch("first"), _scratch("second")
    put = lambda q: spark.createDataFrame([(1, "r", "f", q, 1, q)], PUTS)
    cell_jobs.put_changes_job(spark, first, put("a"), first, "a")
    cell_jobs.put_changes_job(spark, first, put("b"), second, "b")
    cell_jobs.put_changes_job(spark, first, put("c"), first, "c")
    assert [r[2] for r in _rows(read_cells(spark, second))] == ["a", "b"]
    assert [r[2] for r in _rows(read_cells(spark, first))] == ["a", "c"]


def test_compacted_sums_go_on_growing(spark):
    root, schema = _scratch("sums"), "word string, n bigint"
    add = lambda *rows: tables.commit_changes(
        spark, root, lambda path, _: spark.createDataFrame(list(rows), schema).write.parquet(path))
    add(("a", 1), ("b", 2))
    add(("a", 3))
    sums.compact_sums(spark, root, schema, ("word",))
    add(("b", 5))
    assert _rows(sums.read_sums(spark, root, schema, ("word",))) == [("a", 4), ("b", 7)]
    assert _rows(sums.read_sums(spark, _scratch("none"), "n bigint", ())) == [(0,)]


def test_only_key_ranges_that_differ_are_compared(spark):
    main = spark.createDataFrame([(f"{n % 16:x}0", "f", "q", n, "v") for n in range(64)] + [("a0", "f", "q", 99, None)], CELLS)
    copy = main.where("not (row_key = '30' and version = 3)").replace("v", "V", "value").where("row_key = '50'").unionByName(
        main.where("row_key <> '50' and not (row_key = '30' and version = 3)"))
    found = _rows(ops.differing_cells(main, copy))
    assert found == [("30", "f", "q", 3, "missing", "v", None)] + [("50", "f", "q", n, "changed", "v", "V") for n in (5, 21, 37, 53)]
    swapped = [(*r[:4], {"missing": "extra"}.get(r[4], r[4]), r[6], r[5]) for r in found]
    assert _rows(ops.differing_cells(copy, main)) == swapped
    assert _rows(ops.range_digests(main)) == _rows(ops.range_digests(main.repartition(7)))
    assert ops.differing_cells(main, main.repartition(3)).count() == 0


def test_one_word_is_read_from_one_folder_of_the_index(spark):
    lines = spark.createDataFrame([("a", "Tea tea milk"), ("b", "TEA"), ("b", ""), ("c", "--")], "file_name string, line string")
    path = _scratch("index")
    assert text_jobs.word_index_job(lines, path).count() == 3
    entries = text_jobs.index_entries(spark, path, "tea")
    assert [(r["file_name"], r["n"]) for r in entries.orderBy("file_name").collect()] == [("a", 2), ("b", 1)]
    plan = entries._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan and "EqualTo(word,TEA)" in plan, plan


def test_followers_of_a_frequent_word_meet_its_total_in_several_groups(spark):
    lines = spark.createDataFrame([("the a the b the the",), ("the",), ("don't",), (None,)], "line string")
    got = {(r["word"], r["next_word"]): (r["n"], r["share"]) for r in text_ops.next_word_frequencies(lines).collect()}
    assert got == {("the", "a"): (1, 1 / 3), ("the", "b"): (1, 1 / 3), ("the", "the"): (1, 1 / 3), ("a", "the"): (1, 1.0),
                   ("b", "the"): (1, 1.0), ("don", "t"): (1, 1.0)}


def _log(spark, *rows):
    """Made-up log lines: hour, title and visits of each."""
    return spark.createDataFrame([(f"log{n}", 1, hour, hour, f"en {title} {visits} 0") for n, (hour, title, visits) in enumerate(rows)],
                                 "file_name string, line_no long, file_hour timestamp_ntz, received_at timestamp_ntz, line string")


def test_a_trend_compares_with_the_hour_and_the_day_before_and_not_across_gaps(spark):
    at = lambda day, hour=0: datetime(2026, 11, day, hour)
    lines = _log(spark, (at(2, 1), "Tea", 5), (at(2, 2), "Tea", 3), (at(2, 4), "Tea", 9), (at(3), "Tea", 20), (at(3), "Milk", 2),
                 (at(5), "Tea", 99))
    trend = pv.hourly_visit_trend(pv.hourly_language_visits(pv.hourly_page_totals(lines)))
    assert _rows(trend.select("visits", "change").where("file_hour < '2026-11-03'").na.fill(-99)) == [(3, -2), (5, -99), (9, -99)]
    rising = pageview_jobs.trending_pages_job(lines, _scratch("trending"), "monday").collect()
    assert sorted(tuple(r)[1:] for r in rising) == [("en", 1, "Tea", 20, 3), ("en", 2, "Milk", 2, 2)]


def test_loading_the_same_logs_again_gives_the_same_cells(spark):
    stored, root = _scratch("stored"), _scratch("cells")
    spark.createDataFrame([("en Tea", "stats", "visits", 1793581200000, "old"), ("r", "f", "q", 1, "x")], CELLS).write.parquet(stored)
    lines = _log(spark, (datetime(2026, 11, 2, 1, 30), "Tea", 5), (datetime(2026, 11, 2, 1), "Tea", 4))
    want = [("en Tea", "stats", "n_records", 1793581200000, "2"), ("en Tea", "stats", "visits", 1793581200000, "9"), ("r", "f", "q", 1, "x")]
    assert _rows(pageview_jobs.page_visits_cell_load_job(lines, stored, root, "monday")) == want
    assert _rows(pageview_jobs.page_visits_cell_load_job(lines, root, root, "again")) == want


def test_guarded_puts_alone_in_their_group_and_others_agree(spark):
    """One log where rows hold one request, several on one column, and several on different columns."""
    from support import CHECKS, replay_conditional_puts

    cells = [(f"r{n}", "f", "a", 1, "x") for n in range(6)]
    checks = [(1, "r0", "f", "a", "x", "r0", "f", "a", 2, "y"), (2, "r1", "f", "a", None, "r1", "f", "a", 2, "y"),
              (3, "r2", "f", "a", "x", "r2", "f", "a", 2, "y"), (4, "r2", "f", "a", "x", "r2", "f", "a", 3, "z"),
              (5, "r3", "f", "b", None, "r3", "f", "a", 2, "y"), (6, "r3", "f", "a", "y", "r3", "f", "b", 2, "z"),
              (7, "r4", "f", "b", None, "r5", "f", "a", 2, "y")]
    got = ops.conditional_put_outcomes(spark.createDataFrame(cells, CELLS), spark.createDataFrame(checks, CHECKS))
    assert_same_rows([tuple(r) for r in got.collect()], replay_conditional_puts(cells, checks)[0])
