"""Queries whose result SQL cannot state directly, checked against brute force or their error bounds.

- Ordered conditional puts are replayed one request at a time in plain Python.
- Approximate distinct counts and quantiles are held to their stated error.
- Per-row maps are rebuilt from the latest cells in Python.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from support import CELLS, CHECKS, assert_same_rows, duck, replay_conditional_puts
from support import table_folders
from tessera.operators import cells as ops
from tessera.plans import celltable as c
from tessera.plans import pagecounts as p

FOLDERS = pytest.mark.parametrize("folder", table_folders(), ids=lambda f: f.rstrip("/").rsplit("/", 1)[-1])

def test_conditional_puts_see_earlier_successes(spark):
    stored = [
        ("r1", "cf", "lock", 1, "free"),
        ("r1", "cf", "lock", 2, ""),            # latest value empty: counts as absent
        ("r1", "cf", "owner", 1, "ann"),
        ("r2", "cf", "lock", 5, "held"),
    ]
    checks = [
        (1, "r1", "cf", "lock", None, "r1", "cf", "lock", 10, "held"),      # empty guard -> applied
        (2, "r1", "cf", "lock", None, "r1", "cf", "owner", 11, "bob"),      # now held -> skipped
        (3, "r1", "cf", "lock", "held", "r1", "cf", "owner", 12, "cy"),     # sees seq 1 -> applied
        (4, "r1", "cf", "owner", "cy", "r1", "cf", "owner", 13, "dee"),     # sees seq 3 -> applied
        (5, "r1", "cf", "owner", "cy", "r1", "cf", "owner", 14, "eve"),     # stale guard -> skipped
        (6, "r2", "cf", "lock", "held", "r9", "cf", "lock", 15, "x"),       # other row -> rejected
        (7, "r3", "cf", "new", None, "r3", "cf", "new", 16, "first"),       # missing column -> applied
        (8, "r3", "cf", "new", None, "r3", "cf", "new", 17, "second"),      # now present -> skipped
        (9, "r2", "CF", "lock", "held", "r2", "CF", "lock", 18, "y"),       # family differs by case
        (10, "r2", "cf", "lock", "HELD", "r2", "cf", "lock", 19, "z"),      # value compared exactly
    ]
    table, outcomes = ops.apply_conditional_puts(spark.createDataFrame(stored, CELLS),
                                                 spark.createDataFrame(checks, CHECKS))
    want_outcomes, applied = replay_conditional_puts(stored, checks)
    assert dict(want_outcomes) == {1: "applied", 2: "skipped", 3: "applied", 4: "applied", 5: "skipped",
                                   6: "rejected", 7: "applied", 8: "skipped", 9: "skipped", 10: "skipped"}
    assert_same_rows([tuple(r) for r in outcomes.collect()], want_outcomes)
    assert_same_rows([tuple(r) for r in table.collect()], stored + applied)


def _table_rows(con, name, columns):
    return con.execute(f"SELECT {columns} FROM {name}").fetchall()


_CHECK_COLUMNS = ("seq, check_row_key, check_family, check_qualifier, expected, row_key, family, qualifier, "
                  "version, value")
_CELL_COLUMNS = "row_key, family, qualifier, version, value"


@FOLDERS
def test_apply_conditional_puts_query(spark, folder):
    con = duck(folder)
    want, _ = replay_conditional_puts(_table_rows(con, "cells", _CELL_COLUMNS),
                                      _table_rows(con, "cell_checks", _CHECK_COLUMNS))
    assert_same_rows([tuple(r) for r in c.apply_conditional_puts(spark, folder).collect()], want)


@FOLDERS
def test_cell_conditional_put_job(spark, folder):
    con = duck(folder)
    stored = _table_rows(con, "cells", _CELL_COLUMNS)
    _, applied = replay_conditional_puts(stored, _table_rows(con, "cell_checks", _CHECK_COLUMNS))
    got = [tuple(r) for r in c.cell_conditional_put_job(spark, folder).select(*ops.CELL_COLUMNS).collect()]
    assert_same_rows(got, stored + applied)


@FOLDERS
@pytest.mark.parametrize("job, guarded_by_absence", [(c.put_if_absent_job, True), (c.put_if_equals_job, False)])
def test_guarded_put_jobs(spark, folder, job, guarded_by_absence):
    con = duck(folder)
    stored = _table_rows(con, "cells", _CELL_COLUMNS)
    checks = [r for r in _table_rows(con, "cell_checks", _CHECK_COLUMNS) if (r[4] is None) == guarded_by_absence]
    _, applied = replay_conditional_puts(stored, checks)
    assert_same_rows([tuple(r) for r in job(spark, folder).collect()], stored + applied)


@FOLDERS
def test_cell_change_apply_job(spark, folder):
    con = duck(folder)
    checks = _table_rows(con, "cell_checks", _CHECK_COLUMNS)
    # Puts, then deletes over the table the puts left.
    con.execute(f"CREATE TABLE after_puts AS {c.PUTS_APPLIED_SQL}")
    con.execute("DROP VIEW cells")
    con.execute("CREATE VIEW cells AS SELECT * FROM after_puts")
    after_deletes = con.execute(c.DELETES_APPLIED_SQL).fetchall()
    _, applied = replay_conditional_puts(after_deletes, checks)
    got = [tuple(r) for r in c.cell_change_apply_job(spark, folder).select(*ops.CELL_COLUMNS).collect()]
    assert_same_rows(got, after_deletes + applied)


@FOLDERS
def test_cell_rows_as_maps(spark, folder):
    latest = duck(folder).execute(c.LATEST_CELLS_SQL).fetchall()
    maps = defaultdict(dict)
    for row_key, family, qualifier, _version, value in latest:
        maps[(row_key, family)][qualifier] = value
    got = {(r["row_key"], r["family"]): r["latest"] for r in c.cell_rows_as_maps(spark, folder).collect()}
    assert got == dict(maps)


@FOLDERS
def test_approx_titles_within_five_percent(spark, folder):
    exact = dict(duck(folder).execute(p.TITLES_PER_LANGUAGE_SQL).fetchall())
    rows = p.approx_titles_per_language(spark, folder).collect()
    got = {r["language"]: r["n_titles_approx"] for r in rows}
    assert len(rows) == len(got)
    assert set(got) == set(exact)
    for language, n in exact.items():
        assert got[language] >= 1
        assert abs(got[language] - n) <= 0.05 * n, (language, got[language], n)


@FOLDERS
def test_approx_visit_quantiles_within_rank_error(spark, folder):
    totals = duck(folder).execute(f"SELECT language, visits FROM ({p.PAGE_TOTALS_SQL})").fetchall()
    visits = defaultdict(list)
    for language, v in totals:
        visits[language].append(v)
    rows = p.approx_visit_quantiles(spark, folder).collect()
    assert sorted(r["language"] for r in rows) == sorted(visits)
    for r in rows:
        ordered = sorted(visits[r["language"]])
        m = len(ordered)
        assert r["n_titles"] == m
        for q, got in ((0.5, r["p50"]), (0.99, r["p99"])):
            target = math.ceil(q * m)
            # ranks (1-based) at which the returned value sits in the sorted visits
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks, (r["language"], q, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * m + 1, (r["language"], q, got)


def test_conditional_puts_on_one_hot_row(spark):
    """A single row holding a long log: a compare-and-set counter where every seventh guard is stale."""
    n = 20000
    stored = [("hot", "cf", "counter", 1, "0"), ("cold", "cf", "counter", 1, "0")]
    checks = spark.range(1, n + 1).select(
        F.col("id").alias("seq"),
        F.lit("hot").alias("check_row_key"),
        F.lit("cf").alias("check_family"),
        F.lit("counter").alias("check_qualifier"),
        F.when(F.col("id") % 7 == 0, F.lit("stale")).otherwise((F.col("id") - 1).cast("string")).alias("expected"),
        F.lit("hot").alias("row_key"),
        F.lit("cf").alias("family"),
        F.lit("counter").alias("qualifier"),
        (F.col("id") + 1).alias("version"),
        F.col("id").cast("string").alias("value"),
    )
    outcomes = ops.conditional_put_outcomes(spark.createDataFrame(stored, CELLS), checks)
    want, _ = replay_conditional_puts(stored, [tuple(r) for r in checks.collect()])
    assert_same_rows([tuple(r) for r in outcomes.collect()], want)
    assert sum(1 for _, status in want if status == ops.APPLIED) > 1


def test_conditional_puts_on_a_hot_row_of_independent_counters(spark):
    """One row with 40 compare-and-set counters, plus one request that guards one counter and writes another."""
    n = 8000
    stored = [("hot", "cf", f"c{i}", 1, "0") for i in range(40)]
    counter = F.concat(F.lit("c"), (F.col("id") % 40).cast("string"))
    step = (F.col("id") / 40).cast("long")
    checks = spark.range(1, n + 1).select(
        F.col("id").alias("seq"),
        F.lit("hot").alias("check_row_key"),
        F.lit("cf").alias("check_family"),
        counter.alias("check_qualifier"),
        F.when(F.col("id") % 11 == 0, F.lit("stale")).otherwise(
            F.when(step == 0, F.lit("0")).otherwise((step - 1).cast("string"))).alias("expected"),
        F.lit("hot").alias("row_key"),
        F.lit("cf").alias("family"),
        F.when(F.col("id") == 777, F.lit("c5")).otherwise(counter).alias("qualifier"),
        (F.col("id") + 1).alias("version"),
        step.cast("string").alias("value"),
    )
    outcomes = ops.conditional_put_outcomes(spark.createDataFrame(stored, CELLS), checks)
    want, _ = replay_conditional_puts(stored, [tuple(r) for r in checks.collect()])
    assert_same_rows([tuple(r) for r in outcomes.collect()], want)
    assert sum(1 for _, status in want if status == ops.APPLIED) > 40
