"""Comparison helpers: DuckDB views over a table folder and multiset row equality."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("pageview_lines", "corpus_lines", "cells", "cell_puts", "cell_gets", "cell_deletes", "cell_checks",
          "profile_updates")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return round(v, 9 - int(math.floor(math.log10(abs(v)))))
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(got, want) -> None:
    a, b = as_multiset(got), as_multiset(want)
    if a != b:
        only_got = list((a - b).elements())[:5]
        only_want = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(b.values())} expected; "
            f"unexpected {only_got}; missing {only_want}"
        )


# Schemas of hand-made cell tables and conditional-put logs.
CELLS = "row_key string, family string, qualifier string, version bigint, value string"
CHECKS = ("seq bigint, check_row_key string, check_family string, check_qualifier string, expected string, "
          "row_key string, family string, qualifier string, version bigint, value string")


def replay_conditional_puts(cells, checks):
    """Outcome of each conditional put, one request at a time in ``seq`` order."""
    state = {}
    for row_key, family, qualifier, version, value in sorted(cells, key=lambda r: (r[3] is None, r[3])):
        key = (row_key, family, qualifier)
        if key not in state or version >= state[key][0]:
            state[key] = (version, value)
    outcomes = []
    applied = []
    for seq, crk, cf, cq, expected, rk, f, q, version, value in sorted(checks, key=lambda r: r[0]):
        if rk != crk:
            outcomes.append((seq, "rejected"))
            continue
        guard = state.get((crk, cf, cq))
        if expected is None:
            ok = guard is None or guard[1] == ""
        else:
            ok = guard is not None and guard[1] == expected
        if ok:
            if (rk, f, q) not in state or version >= state[(rk, f, q)][0]:
                state[(rk, f, q)] = (version, value)
            applied.append((rk, f, q, version, value))
        outcomes.append((seq, "applied" if ok else "skipped"))
    return outcomes, applied


def table_folders() -> list[str]:
    """The folders every query is checked on: the smallest scale and the odd copy."""
    root = os.environ["TEST_DATA_DIR"]
    names = ["sf0.001", "odd"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]
