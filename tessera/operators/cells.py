"""Bulk operations on a versioned cell table.

A cell table holds one row per cell version: ``row_key, family, qualifier,
version, value``. A *column* is ``(row_key, family, qualifier)``, compared
exactly and case-sensitively, and its *latest* version is its cell with the
highest version. ``(column, version)`` is unique.

Requests (puts, reads, deletes, conditional puts) arrive as DataFrames and
every change returns a new table; nothing is updated in place. Changes are
anti-joins and unions keyed on the column, so Spark picks the join strategy:
with adaptive execution a small request batch is broadcast at run time and
the large table is filtered without being shuffled.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLUMN_KEY = ("row_key", "family", "qualifier")
CELL_COLUMNS = ("row_key", "family", "qualifier", "version", "value")
CELL_SCHEMA = "row_key string, family string, qualifier string, version bigint, value string"


def cell_schema(value_type: str = "string") -> str:
    """Schema of a cell table whose values have a type other than text, such as ``binary``."""
    return CELL_SCHEMA.removesuffix("string") + value_type


# Kinds of delete request: a whole row, a family of a row, every version of a
# column, or only the newest version of a column.
DELETE_KINDS = ("row", "family", "column", "latest")

APPLIED = "applied"
SKIPPED = "skipped"
REJECTED = "rejected"

# The fields of a wide profile update stored as qualifiers of the info family.
PROFILE_FIELDS = ("name", "email", "city", "plan", "locale", "bio")


def cells_only(df: DataFrame) -> DataFrame:
    return df.select(*CELL_COLUMNS)


def latest(cells: DataFrame) -> DataFrame:
    """The latest version of every column: one row per column with its version and value.

    Planned as a top-1 window per column; Spark keeps only the newest version
    per column on the map side before the shuffle.
    """
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.desc("version"))
    return (
        cells.select(*CELL_COLUMNS, F.row_number().over(w).alias("_rank"))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


# --- puts ---------------------------------------------------------------------------

def _put_is_valid():
    return (
        F.col("row_key").isNotNull()
        & F.col("family").isNotNull()
        & F.col("qualifier").isNotNull()
        & F.col("version").isNotNull()
        & F.col("value").isNotNull()
    )


def invalid_puts(puts: DataFrame) -> DataFrame:
    """Puts that change nothing, with the reason: the first missing part of the cell."""
    reason = (
        F.when(F.col("row_key").isNull(), F.lit("missing row_key"))
        .when(F.col("family").isNull(), F.lit("missing family"))
        .when(F.col("qualifier").isNull(), F.lit("missing qualifier"))
        .when(F.col("version").isNull(), F.lit("missing version"))
        .when(F.col("value").isNull(), F.lit("missing value"))
    )
    return puts.where(~_put_is_valid()).withColumn("reason", reason)


def winning_puts(puts: DataFrame, order_col: str = "seq") -> DataFrame:
    """Valid puts, one per (column, version): the one with the highest ``order_col``.

    Exact repeats collapse, and of two puts to the same cell version the later
    one wins. Only the put batch is shuffled here.
    """
    w = Window.partitionBy(*COLUMN_KEY, "version").orderBy(F.desc(order_col))
    return (
        puts.where(_put_is_valid())
        .select(*CELL_COLUMNS, F.row_number().over(w).alias("_rank"))
        .where(F.col("_rank") == 1)
        .select(*CELL_COLUMNS)
    )


def put_cells(cells: DataFrame, puts: DataFrame, order_col: str = "seq") -> DataFrame:
    """Batch upsert of single-cell puts.

    Every stored cell stays, except that a winning put to the same column and
    version replaces its value; every other winning put is added as a new
    version. No version is dropped, and applying a batch twice gives the same
    table. Invalid puts (a null part) change nothing; see :func:`invalid_puts`.
    """
    winners = winning_puts(puts, order_col)
    kept = cells_only(cells).join(
        winners.select(*COLUMN_KEY, "version"), on=[*COLUMN_KEY, "version"], how="left_anti"
    )
    return kept.unionByName(winners)


def profile_puts(updates: DataFrame, key: str = "row_key", version: str = "updated_ms",
                 order_col: str = "update_id", family: str = "info",
                 fields: tuple[str, ...] = PROFILE_FIELDS) -> DataFrame:
    """Cells written by wide rows: one put per non-null field, as ``family:field``.

    The result has the cell columns plus ``seq`` (the update id), ready for
    :func:`put_cells`; null fields write nothing.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value")) for c in fields])
    return (
        updates.select(
            F.col(key).alias("row_key"),
            F.col(version).cast("long").alias("version"),
            F.col(order_col).alias("seq"),
            F.inline(pairs),
        )
        .where(F.col("value").isNotNull())
        .select("row_key", F.lit(family).alias("family"), "qualifier", "version", "value", "seq")
    )


def put_rows(cells: DataFrame, updates: DataFrame, **kwargs) -> DataFrame:
    """Write several columns of each wide row at once; other columns stay.

    Of two updates giving one column the same version, the higher update id wins.
    """
    return put_cells(cells, profile_puts(updates, **kwargs), order_col="seq")


# --- reads --------------------------------------------------------------------------

def get_cell(cells: DataFrame, row_key: str, family: str, qualifier: str) -> DataFrame:
    """Exactly one row ``(version, value)`` of the column's latest version; nulls on a miss.

    The equality filter reaches the Parquet scan, so only matching row groups are read.
    """
    hit = cells.where(
        (F.col("row_key") == F.lit(row_key)) & (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
    )
    return hit.agg(F.max("version").alias("version"), F.max_by("value", "version").alias("value"))


def get_rows(cells: DataFrame, keys: DataFrame, key_col: str = "row_key") -> DataFrame:
    """Latest version of every column of each requested row; unknown rows give nothing."""
    wanted = keys.select(F.col(key_col).alias("row_key")).where(F.col("row_key").isNotNull()).distinct()
    return latest(cells.join(wanted, on="row_key", how="left_semi"))


def multi_get(cells: DataFrame, gets: DataFrame, id_col: str = "request_id") -> DataFrame:
    """One row per read request: the request, then its column's latest ``version`` and ``value``.

    Repeated requests each get a row. A miss (unknown row or column, a family
    differing in case, or a null request part) gives nulls.
    """
    wanted = gets.select(*COLUMN_KEY).dropna().distinct()
    newest = latest(cells.join(wanted, on=list(COLUMN_KEY), how="left_semi"))
    return gets.select(id_col, *COLUMN_KEY).join(newest, on=list(COLUMN_KEY), how="left").select(
        id_col, *COLUMN_KEY, "version", "value"
    )


def get_versions(cells: DataFrame, gets: DataFrame, max_versions: int = 3, id_col: str = "request_id") -> DataFrame:
    """Up to ``max_versions`` newest versions of each requested column, newest first.

    One row per request and found version: ``(request_id, row_key, family,
    qualifier, rank, version, value)`` with ``rank`` 1 for the latest. A
    request for a column with no cells (or with a null part) gives no rows.
    Spark keeps at most ``max_versions`` rows per column on the map side
    before the shuffle, so a column with a long history adds little to it.
    """
    wanted = gets.select(*COLUMN_KEY).dropna().distinct()
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.desc("version"))
    newest = (
        cells.join(wanted, on=list(COLUMN_KEY), how="left_semi")
        .select(*CELL_COLUMNS, F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= max_versions)
    )
    return gets.select(id_col, *COLUMN_KEY).join(newest, on=list(COLUMN_KEY), how="inner").select(
        id_col, *COLUMN_KEY, F.col("rank").cast("int").alias("rank"), "version", "value"
    )


def scan_row_range(cells: DataFrame, start_row: str, stop_row: str) -> DataFrame:
    """Latest version of every column of the rows with ``start_row <= row_key < stop_row``, in key order.

    The range is a plain filter on the row key, so it reaches the Parquet
    scan and skips row groups outside it; keys compare as byte strings.
    """
    in_range = cells.where((F.col("row_key") >= F.lit(start_row)) & (F.col("row_key") < F.lit(stop_row)))
    return latest(in_range).orderBy(*COLUMN_KEY)


def multi_get_as_of(cells: DataFrame, gets: DataFrame, as_of: int, id_col: str = "request_id") -> DataFrame:
    """Answer read requests as the table stood before ``as_of``: each column's newest version below it.

    One row per request, like :func:`multi_get`; a column with no version
    below ``as_of`` (or a request with a null part) gives nulls. The version
    bound is a plain filter, so it reaches the Parquet scan.
    """
    return multi_get(cells.where(F.col("version") < F.lit(as_of)), gets, id_col)


def row_sizes(cells: DataFrame) -> DataFrame:
    """Per row key: columns, stored versions and value bytes (UTF-8), to find hot rows.

    Returns ``(row_key, n_columns, n_versions, value_bytes)``. Aggregated per
    column first, then per row; both steps combine on the map side, so a row
    with very many cells adds little to either shuffle.
    """
    per_column = cells.groupBy(*COLUMN_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("value")).alias("b")
    )
    return per_column.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.sum("n").cast("long").alias("n_versions"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("value_bytes"),
    )


def rows_as_maps(cells: DataFrame) -> DataFrame:
    """One row per (row_key, family): a map from each qualifier to its latest value."""
    return latest(cells).groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("latest")
    )


def version_counts(cells: DataFrame) -> DataFrame:
    """Per column: number of stored versions, the oldest and the newest version."""
    return cells.groupBy(*COLUMN_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("version").alias("oldest_version"),
        F.max("version").alias("newest_version"),
    )


def retain_versions(cells: DataFrame, max_versions: int = 3) -> DataFrame:
    """Keep the newest ``max_versions`` versions of each column; the latest always survives."""
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.desc("version"))
    return (
        cells.select(*CELL_COLUMNS, F.row_number().over(w).alias("_rank"))
        .where(F.col("_rank") <= max_versions)
        .select(*CELL_COLUMNS)
    )


def value_history(cells: DataFrame) -> DataFrame:
    """Stored versions as periods: ``(row_key, family, qualifier, valid_from, valid_to, value)``.

    Neighbouring versions of a column with the same value form one period,
    which ends where the next one starts; a column's last period has no end.
    Both steps walk each column's sorted versions once, so a long history is
    never held in memory.
    """
    w = Window.partitionBy(*COLUMN_KEY).orderBy("version")
    before = F.lag(F.struct("value")).over(w)
    return (
        cells.select(*CELL_COLUMNS, (before.isNull() | ~before["value"].eqNullSafe(F.col("value"))).alias("_starts"))
        .where(F.col("_starts"))
        .select(*COLUMN_KEY, F.col("version").alias("valid_from"), F.lead("version").over(w).alias("valid_to"), "value")
    )


# The columns of an account row by family, and the text that a typed column may hold.
ACCOUNT_TEXTS = {"info": PROFILE_FIELDS, "prefs": ("theme", "tz", "lang")}
ACCOUNT_NUMBERS = {"logins": ("bigint", r"-?[0-9]+"), "score": ("double", r"-?[0-9]+(\.[0-9]+)?"),
                   "last_seen": ("timestamp_ntz", r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")}


def _typed(qualifier: str):
    """The value of a ``stats`` column in its type; null if it does not fit."""
    kind, pattern = ACCOUNT_NUMBERS[qualifier]
    text = F.when(F.col("value").rlike(f"\\A{pattern}\\z"), F.rtrim("value", F.lit("Z")))
    if kind != "timestamp_ntz":
        return text.try_cast(kind)
    # An hour of 24 or a second of 60 is no time of day.
    return F.when(F.substring(text, 12, 2) < "24", text).try_cast(kind)


def unfit_values(newest: DataFrame) -> DataFrame:
    """Latest cells (see :func:`latest`) of typed account columns whose value does not fit the type."""
    bad = F.lit(False)
    for qualifier in ACCOUNT_NUMBERS:
        bad = bad | ((F.col("qualifier") == qualifier) & _typed(qualifier).isNull())
    return newest.where((F.col("family") == "stats") & bad)


def account_rows(newest: DataFrame) -> DataFrame:
    """Latest cells (see :func:`latest`) as one typed row per row key.

    Names, contact and preferences stay text; a value of ``logins``, ``score``
    or ``last_seen`` that does not fit its type gives null. ``tags`` lists the
    row's ``t:`` qualifiers without that prefix, in order.
    """
    def held(family: str, qualifier: str, value):
        return F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), value)).alias(qualifier)

    texts = [held(family, q, F.col("value")) for family, names in ACCOUNT_TEXTS.items() for q in names]
    numbers = [held("stats", q, _typed(q)) for q in ACCOUNT_NUMBERS]
    tag = F.when((F.col("family") == "tags") & F.col("qualifier").startswith("t:"), F.substring("qualifier", 3, 1 << 30))
    return newest.groupBy("row_key").agg(*texts, *numbers, F.array_sort(F.collect_set(tag)).alias("tags"))


# --- comparing two tables -------------------------------------------------------------

def range_digests(cells: DataFrame, prefix: int = 2) -> DataFrame:
    """One row per key range, the row keys that share their first ``prefix`` characters: ``(range, n, a, b)``.

    ``a`` and ``b`` combine two 64-bit hashes of every cell in any order, so
    equal ranges have equal digests wherever and however they are stored.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *CELL_COLUMNS)).alias(name) for name, seed in (("a", 1), ("b", 2))]
    return cells.groupBy(F.substring("row_key", 1, prefix).alias("range")).agg(F.count(F.lit(1)).alias("n"), *hashes)


def differing_cells(main: DataFrame, copy: DataFrame, prefix: int = 2) -> DataFrame:
    """Cells that differ between a table and its copy, with a ``status`` and both values.

    ``missing`` cells are only in ``main``, ``extra`` ones only in ``copy``;
    ``changed`` ones hold different values. The digests of all key ranges are
    compared first (see :func:`range_digests`), and only ranges that differ are
    compared cell by cell.
    """
    digest = ["range", "n", "a", "b"]
    ours, theirs = range_digests(main, prefix), range_digests(copy, prefix)
    differing = (ours.unionByName(theirs).groupBy(*digest).agg(F.count(F.lit(1)).alias("sides"))
                 .where(F.col("sides") == 1).select("range").distinct())

    def cells_in_doubt(cells: DataFrame, name: str) -> DataFrame:
        ranged = cells.select(*CELL_COLUMNS, F.substring("row_key", 1, prefix).alias("range"))
        return ranged.join(differing, on="range", how="left_semi").select(
            *COLUMN_KEY, "version", F.struct("value").alias(name))

    both = cells_in_doubt(main, "main").join(cells_in_doubt(copy, "copy"), on=[*COLUMN_KEY, "version"], how="full")
    status = (F.when(F.col("copy").isNull(), F.lit("missing")).when(F.col("main").isNull(), F.lit("extra"))
              .when(~F.col("main").eqNullSafe(F.col("copy")), F.lit("changed")))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *COLUMN_KEY, "version", "status", F.col("main.value").alias("main_value"), F.col("copy.value").alias("copy_value"))


# --- deletes ------------------------------------------------------------------------

def _delete_problem():
    kind = F.col("kind")
    return (
        F.when(kind.isNull(), F.lit("missing kind"))
        .when(~kind.isin(*DELETE_KINDS), F.lit("unknown kind"))
        .when(F.col("row_key").isNull(), F.lit("missing row_key"))
        .when((kind != "row") & F.col("family").isNull(), F.lit("missing family"))
        .when(kind.isin("column", "latest") & F.col("qualifier").isNull(), F.lit("missing qualifier"))
    )


def ignored_deletes(deletes: DataFrame) -> DataFrame:
    """Delete requests that are ignored, with the reason (odd kind or a missing part)."""
    return deletes.withColumn("reason", _delete_problem()).where(F.col("reason").isNotNull())


def valid_deletes(deletes: DataFrame, kind: str | None = None) -> DataFrame:
    ok = deletes.where(_delete_problem().isNull())
    return ok if kind is None else ok.where(F.col("kind") == F.lit(kind))


def _row_targets(deletes):
    return valid_deletes(deletes, "row").select("row_key").distinct()


def _family_targets(deletes):
    return valid_deletes(deletes, "family").select("row_key", "family").distinct()


def _column_targets(deletes):
    return valid_deletes(deletes, "column").select(*COLUMN_KEY).distinct()


def latest_delete_columns(deletes: DataFrame) -> DataFrame:
    """The columns named by ``latest`` requests, the only ones that :func:`delete_changes` looks into."""
    return valid_deletes(deletes, "latest").select(*COLUMN_KEY).distinct()


def _latest_targets(cells, deletes):
    """(column, version) of the newest stored version of each column named by a 'latest' request."""
    return (
        cells.join(latest_delete_columns(deletes), on=list(COLUMN_KEY), how="left_semi")
        .groupBy(*COLUMN_KEY)
        .agg(F.max("version").alias("version"))
    )


def delete_rows(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove every cell of each row named by a ``row`` request."""
    return cells_only(cells).join(_row_targets(deletes), on="row_key", how="left_anti")


def delete_families(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove all columns and versions of a family within each requested row."""
    return cells_only(cells).join(_family_targets(deletes), on=["row_key", "family"], how="left_anti")


def delete_columns(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove every version of each requested column."""
    return cells_only(cells).join(_column_targets(deletes), on=list(COLUMN_KEY), how="left_anti")


def delete_latest(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove only the newest version of each requested column, exposing the one before it."""
    return cells_only(cells).join(_latest_targets(cells, deletes), on=[*COLUMN_KEY, "version"], how="left_anti")


def apply_deletes(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Apply one batch mixing row, family, column and latest deletes.

    Every request resolves against the same starting table, so repeats count
    once and missing targets do nothing; invalid requests are ignored (see
    :func:`ignored_deletes`).

    Row and family requests share one anti-join on the row key, where a null
    family stands for all of them; column and latest requests share one on the
    column key, where a null version stands for all versions.
    """
    start = cells_only(cells)
    whole = _row_targets(deletes).withColumn("family", F.lit(None).cast("string")).unionByName(_family_targets(deletes))
    single = (_column_targets(deletes).withColumn("version", F.lit(None).cast("bigint"))
              .unionByName(_latest_targets(start, deletes)))
    return _without(start, whole, single)


def _without(cells: DataFrame, whole: DataFrame, single: DataFrame) -> DataFrame:
    """``cells`` without the rows and families of ``whole`` and the columns and versions of ``single``.

    A null family or version stands for all of them. Where the cells and marks carry a ``commit``, a mark
    removes only cells of earlier commits.
    """
    for marks, key, optional in ((whole, ["row_key"], "family"), (single, list(COLUMN_KEY), "version")):
        gone = marks.select(*[F.col(c).alias(f"gone_{c}") for c in marks.columns])
        match = [F.col(c) == F.col(f"gone_{c}") for c in key]
        match.append(F.col(f"gone_{optional}").isNull() | (F.col(f"gone_{optional}") == F.col(optional)))
        if "commit" in cells.columns:
            match.append(F.col("commit") < F.col("gone_commit"))
        cells = cells.join(gone, match, "left_anti")
    return cells


# --- changes ------------------------------------------------------------------------

def as_put_changes(winners: DataFrame) -> DataFrame:
    """Winning puts as a change set: their cells, with ``deleted`` false."""
    return winners.select(*CELL_COLUMNS, F.lit(False).alias("deleted"))


def delete_changes(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """A batch of delete requests as a change set: marks with ``deleted`` true, where a null part stands for all.

    Only ``latest`` requests look into ``cells``, for the version that they remove.
    """
    marks = (_row_targets(deletes), _family_targets(deletes), _column_targets(deletes), _latest_targets(cells, deletes))
    empty = cells_only(cells).limit(0)
    found = empty
    for mark in marks:
        found = found.unionByName(mark, allowMissingColumns=True)
    return found.withColumn("deleted", F.lit(True))


def with_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """``cells`` after change sets, each numbered by ``commit``.

    Of puts to one cell version the latest commit's stays. A delete mark removes
    the cells that it covers and that an earlier commit left, not later ones.
    Changes are few beside the cells, so the joins can broadcast them and leave
    the stored cells where they are.
    """
    version = [*COLUMN_KEY, "version"]
    puts = (changes.where(~F.col("deleted")).groupBy(*version)
            .agg(F.max_by("value", "commit").alias("value"), F.max("commit").alias("commit")))
    kept = cells_only(cells).join(puts.select(*version), on=version, how="left_anti").withColumn("commit", F.lit(0).cast("bigint"))
    marks = changes.where(F.col("deleted"))
    whole = marks.where(F.col("qualifier").isNull()).groupBy("row_key", "family").agg(F.max("commit").alias("commit"))
    single = marks.where(F.col("qualifier").isNotNull()).groupBy(*version).agg(F.max("commit").alias("commit"))
    return _without(kept.unionByName(puts), whole, single).select(*CELL_COLUMNS)


# --- conditional puts -----------------------------------------------------------------

_GUARD_KEY = ("check_row_key", "check_family", "check_qualifier")


def guard_columns(checks: DataFrame) -> DataFrame:
    """The guard columns named by the requests, the only ones that :func:`conditional_put_outcomes` looks into."""
    return checks.select(*[F.col(g).alias(c) for g, c in zip(_GUARD_KEY, COLUMN_KEY)]).dropna().distinct()


def _guard_values(cells: DataFrame, checks: DataFrame) -> DataFrame:
    """Latest stored value of every guard column named by the requests."""
    return latest(cells.join(guard_columns(checks), on=list(COLUMN_KEY), how="left_semi")).select(
        *[F.col(c).alias(g) for g, c in zip(_GUARD_KEY, COLUMN_KEY)],
        F.col("value").alias("guard_value"),
        F.col("version").alias("guard_version"),
        F.lit(True).alias("guard_present"),
    )


def _guard_passes(expected, present, value):
    """Absent guard (null expected): no cell or an empty latest value. Otherwise exact equality."""
    return F.when(expected.isNull(), present.isNull() | (value == F.lit(""))).otherwise(
        F.coalesce(present & (value == expected), F.lit(False))
    )


def _judged(checks: DataFrame, guards: DataFrame) -> DataFrame:
    """Outcome of each conditional put by the stored value of its guard column: ``(seq, status)``."""
    status = (
        F.when(F.col("row_key") != F.col("check_row_key"), F.lit(REJECTED))
        .when(_guard_passes(F.col("expected"), F.col("guard_present"), F.col("guard_value")), F.lit(APPLIED))
        .otherwise(F.lit(SKIPPED))
    )
    return checks.join(guards, on=list(_GUARD_KEY), how="left").select(F.col("seq").cast("bigint").alias("seq"), status.alias("status"))


def check_outcomes(cells: DataFrame, checks: DataFrame) -> DataFrame:
    """Outcome of each conditional put judged alone against ``cells``: ``(seq, status)``.

    ``rejected`` when the put targets another row than its guard; else
    ``applied`` when the guard passes; else ``skipped``.
    """
    return _judged(checks, _guard_values(cells, checks))


def put_if_absent(cells: DataFrame, checks: DataFrame) -> DataFrame:
    """Outcomes of puts guarded by the absence (or emptiness) of a column, each judged alone."""
    return check_outcomes(cells, checks.where(F.col("expected").isNull()))


def put_if_equals(cells: DataFrame, checks: DataFrame) -> DataFrame:
    """Outcomes of puts guarded by a column's latest value equalling ``expected``, each judged alone."""
    return check_outcomes(cells, checks.where(F.col("expected").isNotNull()))


def applied_puts(checks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The cells of the puts whose outcome is ``applied``, one per cell version: the one with the highest ``seq``."""
    applied = checks.join(outcomes.where(F.col("status") == APPLIED).select("seq"), on="seq", how="left_semi")
    return cells_only(applied.groupBy(*COLUMN_KEY, "version").agg(F.max_by("value", "seq").alias("value")))


def with_applied_puts(cells: DataFrame, checks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every stored cell plus every put of ``checks`` whose outcome is ``applied``.

    A put with the key and version of a stored cell replaces it; of several
    such puts the one with the highest ``seq`` stays.
    """
    last = applied_puts(checks, outcomes)
    version = [*COLUMN_KEY, "version"]
    return cells_only(cells).join(last.select(*version), on=version, how="left_anti").select(*CELL_COLUMNS).unionByName(last)


def write_if_absent(cells: DataFrame, checks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the puts whose guard column is absent or empty: ``(new table, outcomes)``, each put judged alone."""
    outcomes = put_if_absent(cells, checks)
    return with_applied_puts(cells, checks, outcomes), outcomes


def write_if_equals(cells: DataFrame, checks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the puts whose guard column equals ``expected``: ``(new table, outcomes)``, each put judged alone."""
    outcomes = put_if_equals(cells, checks)
    return with_applied_puts(cells, checks, outcomes), outcomes


_REPLAY_COLUMNS = ("row_key", "_group_family", "_group_qualifier", "_kind", "seq", "family", "qualifier", "version", "value",
                   "check_family", "check_qualifier", "expected")
_SEED, _REQUEST = 0, 1
_ABSENT = object()


def _is_null(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x))


def _replay_logs(batches):
    """Replay sorted request streams: per group, seed values first, then requests in ``seq`` order.

    Holds only the latest value of each column the current group's requests
    touch, so memory does not grow with the length of a log.
    """
    current, state = _ABSENT, {}
    for batch in batches:
        seqs, statuses = [], []
        for row, group_family, group_qualifier, kind, seq, family, qualifier, version, value, check_family, \
                check_qualifier, expected in zip(*(batch[c] for c in _REPLAY_COLUMNS)):
            group = (row, None if _is_null(group_family) else group_family,
                     None if _is_null(group_qualifier) else group_qualifier)
            if group != current:
                current, state = group, {}
            put = (version, None if _is_null(value) else value)
            if kind == _SEED:
                state[(family, qualifier)] = put
                continue
            _, guard = state.get((check_family, check_qualifier), (None, _ABSENT))
            if _is_null(expected):
                ok = guard is _ABSENT or guard == ""
            else:
                ok = guard is not _ABSENT and guard == expected
            if ok and ((family, qualifier) not in state or version >= state[(family, qualifier)][0]):
                state[(family, qualifier)] = put
            seqs.append(int(seq))
            statuses.append(APPLIED if ok else SKIPPED)
        yield pd.DataFrame({"seq": pd.Series(seqs, dtype="int64"), "status": pd.Series(statuses, dtype=object)})


def _independent_columns(active: DataFrame) -> DataFrame:
    """Columns touched only by requests that guard and write that same column: ``(row_key, family, qualifier)``.

    Such a column's requests depend on each other but on nothing else in the
    row, so they can be replayed apart from the rest of the row. One
    combinable aggregation per (row, column) decides it.
    """
    same = (F.col("check_family").eqNullSafe(F.col("family"))
            & F.col("check_qualifier").eqNullSafe(F.col("qualifier"))).cast("int")
    touches = active.select(
        "row_key", F.col("check_family").alias("family"), F.col("check_qualifier").alias("qualifier"),
        same.alias("_same"),
    ).unionByName(active.select("row_key", "family", "qualifier", same.alias("_same")))
    return (
        touches.groupBy("row_key", "family", "qualifier")
        .agg(F.min("_same").alias("_all_same"))
        .where(F.col("_all_same") == 1)
        .select("row_key", "family", "qualifier", F.lit(True).alias("_independent"))
    )


def conditional_put_outcomes(cells: DataFrame, checks: DataFrame) -> DataFrame:
    """Outcomes of an ordered log of conditional puts, each seeing earlier successes: ``(seq, status)``.

    A put can only land on its guard's row (otherwise it is ``rejected``), so
    rows are independent, and within a row a column touched only by
    requests that guard and write that same column (a compare-and-set log)
    is independent of the rest of the row. Each such column is one replay
    group, and the other requests of a row form another. A request alone in
    its group depends on no other and is judged as in :func:`check_outcomes`.
    The rest are shuffled by group and sorted by ``seq`` after the stored latest
    values of the group's guard columns; one pass over each sorted partition
    replays them. Spark's sort spills to disk and the replay keeps one value per
    column the group touches, so a long log streams through its task
    instead of being gathered into memory, and a row with many independent
    columns is spread over many tasks.
    """
    rejected = checks.where(F.col("row_key") != F.col("check_row_key")).select(
        F.col("seq").cast("bigint").alias("seq"), F.lit(REJECTED).alias("status")
    )
    active = checks.where(F.col("row_key") == F.col("check_row_key"))
    independent = _independent_columns(active)
    guards = _guard_values(cells, active)
    none = F.lit(None).cast("string")

    guard_key = [F.col("r.row_key") == F.col("i.row_key"), F.col("r.check_family") == F.col("i.family"),
                 F.col("r.check_qualifier") == F.col("i.qualifier")]
    requests = active.alias("r").join(independent.alias("i"), on=guard_key, how="left").select(
        F.col("r.row_key").alias("row_key"),
        F.when(F.col("i._independent"), F.col("r.family")).alias("_group_family"),
        F.when(F.col("i._independent"), F.col("r.qualifier")).alias("_group_qualifier"),
        F.lit(_REQUEST).alias("_kind"),
        F.col("r.seq").cast("bigint").alias("seq"),
        F.col("r.family").alias("family"),
        F.col("r.qualifier").alias("qualifier"),
        F.col("r.version").cast("bigint").alias("version"),
        F.col("r.value").alias("value"),
        F.col("r.check_family").alias("check_family"),
        F.col("r.check_qualifier").alias("check_qualifier"),
        F.col("r.expected").alias("expected"),
    )
    group = ["row_key", "_group_family", "_group_qualifier"]
    lone = (requests.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("seq"))
            .where(F.col("n") == 1).select("seq"))
    alone = _judged(active.join(lone, on="seq", how="left_semi"), guards)
    requests = requests.join(lone, on="seq", how="left_anti")
    asked = requests.select(F.col("row_key").alias("check_row_key"), "check_family", "check_qualifier")
    seeds = guards.join(asked, on=list(_GUARD_KEY), how="left_semi").select(
        F.col("check_row_key").alias("row_key"),
        F.col("check_family").alias("family"),
        F.col("check_qualifier").alias("qualifier"),
        F.col("guard_version").alias("version"),
        F.col("guard_value").alias("value"),
    ).join(independent, on=["row_key", "family", "qualifier"], how="left").select(
        "row_key",
        F.when(F.col("_independent"), F.col("family")).alias("_group_family"),
        F.when(F.col("_independent"), F.col("qualifier")).alias("_group_qualifier"),
        F.lit(_SEED).alias("_kind"),
        F.lit(0).cast("bigint").alias("seq"),  # not null, so that pandas keeps whole numbers
        "family",
        "qualifier",
        "version",
        "value",
        none.alias("check_family"),
        none.alias("check_qualifier"),
        none.alias("expected"),
    )
    streams = (
        seeds.unionByName(requests)
        .repartition(*group)
        .sortWithinPartitions(*group, "_kind", "seq")
    )
    return streams.mapInPandas(_replay_logs, schema="seq bigint, status string").unionByName(alone).unionByName(rejected)


def apply_conditional_puts(cells: DataFrame, checks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply an ordered log of conditional puts: ``(new table, outcomes)``.

    Both results replay the log when they are computed. To replay it once,
    store the outcomes and give them to :func:`with_applied_puts`.
    """
    outcomes = conditional_put_outcomes(cells, checks)
    return with_applied_puts(cells, checks, outcomes), outcomes
