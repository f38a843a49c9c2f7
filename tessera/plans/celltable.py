"""Cell-table queries over the ``cells`` table of a folder and its request logs.

Each function takes a session and the folder holding the tables and returns
a DataFrame. Functions that change the table commit the new table as a
version of a fresh table folder under the session's shared checkpoint folder,
with their reports beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import cells as ops
from tessera.plans import cell_jobs, inputs
from tessera.sources.cells import read_cells
from tessera.session import fresh_dir

# The column read by the single-column lookups: a setting of the system account.
SYSTEM_ROW = "0000:acct:system"
SYSTEM_FAMILY = "prefs"
SYSTEM_QUALIFIER = "cfg:key_000"


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_cells(spark, inputs.cells_path(folder))


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.delete_rows(_cells(spark, folder), inputs.cell_deletes(spark, folder))


def delete_families(spark: SparkSession, folder: str) -> DataFrame:
    return ops.delete_families(_cells(spark, folder), inputs.cell_deletes(spark, folder))


def delete_columns(spark: SparkSession, folder: str) -> DataFrame:
    return ops.delete_columns(_cells(spark, folder), inputs.cell_deletes(spark, folder))


def delete_latest(spark: SparkSession, folder: str) -> DataFrame:
    return ops.delete_latest(_cells(spark, folder), inputs.cell_deletes(spark, folder))


def apply_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the mixed delete batch; ignored requests are reported with their reason."""
    root = fresh_dir(spark, "apply_deletes")
    cell_jobs.delete_changes_job(spark, inputs.cells_path(folder), inputs.cell_deletes(spark, folder), root, "deletes")
    return read_cells(spark, root)


def put_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the put batch; invalid puts are reported, not applied."""
    return cell_jobs.cell_put_list_job(spark, inputs.cells_path(folder), inputs.cell_puts(spark, folder),
                                       fresh_dir(spark, "put_cells"), "put_cells")


def put_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.put_rows(_cells(spark, folder), inputs.profile_updates(spark, folder))


def get_cell(spark: SparkSession, folder: str, row_key: str = SYSTEM_ROW, family: str = SYSTEM_FAMILY,
             qualifier: str = SYSTEM_QUALIFIER) -> DataFrame:
    return ops.get_cell(_cells(spark, folder), row_key, family, qualifier)


def get_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.get_rows(_cells(spark, folder), inputs.cell_gets(spark, folder))


def multi_get(spark: SparkSession, folder: str) -> DataFrame:
    return ops.multi_get(_cells(spark, folder), inputs.cell_gets(spark, folder))


def get_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The three newest versions of each requested column, ranked newest first."""
    return ops.get_versions(_cells(spark, folder), inputs.cell_gets(spark, folder), max_versions=3)


# Row-key bounds of the range scan: a quarter of the salted key space.
SCAN_START_ROW = "4000"
SCAN_STOP_ROW = "8000"


def scan_row_range(spark: SparkSession, folder: str) -> DataFrame:
    """Latest cells of every row whose key lies in the scan range, in key order."""
    return ops.scan_row_range(_cells(spark, folder), SCAN_START_ROW, SCAN_STOP_ROW)


# Point in time of the as-of reads, in the milliseconds of cell versions.
AS_OF_VERSION = 1793847000000


def multi_get_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The read batch answered as the cell table stood before the as-of time."""
    return ops.multi_get_as_of(_cells(spark, folder), inputs.cell_gets(spark, folder), AS_OF_VERSION)


def cell_row_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per row key: columns, stored versions and value bytes."""
    return ops.row_sizes(_cells(spark, folder))


def cell_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return ops.latest(_cells(spark, folder))


def cell_rows_as_maps(spark: SparkSession, folder: str) -> DataFrame:
    return ops.rows_as_maps(_cells(spark, folder))


def cell_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.version_counts(_cells(spark, folder))


def cell_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which value each column held, from which version until which."""
    return ops.value_history(_cells(spark, folder))


def cell_version_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The newest three versions of each column, committed as a new table version."""
    return cell_jobs.cell_version_retention_job(spark, inputs.cells_path(folder), fresh_dir(spark, "retention"), 3,
                                                "newest-three")


def put_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    return ops.put_if_absent(_cells(spark, folder), inputs.cell_checks(spark, folder))


def put_if_equals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.put_if_equals(_cells(spark, folder), inputs.cell_checks(spark, folder))


def apply_conditional_puts(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of the ordered conditional-put log; the updated table is committed beside them."""
    root = fresh_dir(spark, "conditional_puts")
    cell_jobs.cell_conditional_put_job(spark, inputs.cells_path(folder), inputs.cell_checks(spark, folder), root,
                                       "conditional_puts")
    return cell_jobs.read_report(spark, root, "outcomes")


# --- jobs -----------------------------------------------------------------------------

def cell_put_job(spark: SparkSession, folder: str) -> DataFrame:
    return cell_jobs.cell_put_job(spark, inputs.cells_path(folder), inputs.profile_updates(spark, folder),
                                  fresh_dir(spark, "cell_put_job"), "cell_put_job")


def account_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per account, for analysts."""
    return cell_jobs.account_table_job(spark, inputs.cells_path(folder), fresh_dir(spark, "accounts"))


def cell_put_list_job(spark: SparkSession, folder: str) -> DataFrame:
    return cell_jobs.cell_put_list_job(spark, inputs.cells_path(folder), inputs.cell_puts(spark, folder),
                                       fresh_dir(spark, "cell_put_list_job"), "cell_put_list_job")


def cell_get_job(spark: SparkSession, folder: str) -> DataFrame:
    return cell_jobs.cell_get_job(spark, inputs.cells_path(folder), SYSTEM_ROW, SYSTEM_FAMILY, SYSTEM_QUALIFIER)


def cell_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return cell_jobs.cell_batch_job(
        spark, inputs.cells_path(folder), inputs.cell_puts(spark, folder), inputs.cell_gets(spark, folder),
        inputs.cell_deletes(spark, folder), fresh_dir(spark, "cell_batch_job"), "cell_batch_job",
    )


def cell_buffered_put_job(spark: SparkSession, folder: str) -> DataFrame:
    return cell_jobs.cell_buffered_put_job(
        spark, inputs.cells_path(folder), inputs.cell_puts(spark, folder), inputs.cell_gets(spark, folder),
        fresh_dir(spark, "cell_buffered_put_job"), "cell_buffered_put_job",
    )


def cell_conditional_put_job(spark: SparkSession, folder: str) -> DataFrame:
    return cell_jobs.cell_conditional_put_job(spark, inputs.cells_path(folder), inputs.cell_checks(spark, folder),
                                              fresh_dir(spark, "cell_conditional_put_job"), "cell_conditional_put_job")


def put_if_absent_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cell table after the puts guarded by a column's absence, applied in order; their outcomes are reported."""
    return cell_jobs.put_if_absent_job(spark, inputs.cells_path(folder), inputs.cell_checks(spark, folder),
                                       fresh_dir(spark, "put_if_absent_job"), "put_if_absent_job")


def put_if_equals_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cell table after the puts guarded by a column's expected value, applied in order; their outcomes are reported."""
    return cell_jobs.put_if_equals_job(spark, inputs.cells_path(folder), inputs.cell_checks(spark, folder),
                                       fresh_dir(spark, "put_if_equals_job"), "put_if_equals_job")


def cell_change_apply_job(spark: SparkSession, folder: str) -> DataFrame:
    return cell_jobs.cell_change_apply_job(
        spark, inputs.cells_path(folder), inputs.cell_puts(spark, folder), inputs.cell_deletes(spark, folder),
        inputs.cell_checks(spark, folder), fresh_dir(spark, "cell_change_apply_job"), "cell_change_apply_job",
    )


def cell_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return cell_jobs.cell_table_roundtrip(spark, _cells(spark, folder), fresh_dir(spark, "cell_table_copy"), "cell_table_copy")


# --- expected results as DuckDB SQL, over ``cells`` and the request tables -------------
# Used by the tests to check the queries above; each names what it computes.

_KEY = "row_key, family, qualifier"
_LATEST = f"""
SELECT row_key, family, qualifier, version, value
FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY version DESC) AS rank FROM cells)
WHERE rank = 1
"""
LATEST_CELLS_SQL = _LATEST

ROWS_DELETED_SQL = """
SELECT row_key, family, qualifier, version, value FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM cell_deletes d WHERE d.kind = 'row' AND d.row_key = c.row_key)
"""
FAMILIES_DELETED_SQL = """
SELECT row_key, family, qualifier, version, value FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM cell_deletes d WHERE d.kind = 'family' AND d.row_key = c.row_key
                  AND d.family = c.family)
"""
COLUMNS_DELETED_SQL = """
SELECT row_key, family, qualifier, version, value FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM cell_deletes d WHERE d.kind = 'column' AND d.row_key = c.row_key
                  AND d.family = c.family AND d.qualifier = c.qualifier)
"""
_LATEST_TARGETS = """
SELECT c.row_key, c.family, c.qualifier, max(c.version) AS version FROM cells c
WHERE EXISTS (SELECT 1 FROM cell_deletes d WHERE d.kind = 'latest' AND d.row_key = c.row_key
              AND d.family = c.family AND d.qualifier = c.qualifier)
GROUP BY 1, 2, 3
"""
LATEST_DELETED_SQL = f"""
SELECT row_key, family, qualifier, version, value FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM ({_LATEST_TARGETS}) t WHERE t.row_key = c.row_key AND t.family = c.family
                  AND t.qualifier = c.qualifier AND t.version = c.version)
"""
DELETES_APPLIED_SQL = f"""
SELECT row_key, family, qualifier, version, value FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM cell_deletes d WHERE d.kind = 'row' AND d.row_key = c.row_key)
  AND NOT EXISTS (SELECT 1 FROM cell_deletes d WHERE d.kind = 'family' AND d.row_key = c.row_key
                  AND d.family = c.family)
  AND NOT EXISTS (SELECT 1 FROM cell_deletes d WHERE d.kind = 'column' AND d.row_key = c.row_key
                  AND d.family = c.family AND d.qualifier = c.qualifier)
  AND NOT EXISTS (SELECT 1 FROM ({_LATEST_TARGETS}) t WHERE t.row_key = c.row_key AND t.family = c.family
                  AND t.qualifier = c.qualifier AND t.version = c.version)
"""


def _upsert_sql(puts: str) -> str:
    """Cells with a batch of puts ``(seq, cell columns)`` applied; the highest seq wins per cell version."""
    return f"""
WITH winners AS (
  SELECT row_key, family, qualifier, version, value
  FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY}, version ORDER BY seq DESC) AS rank
        FROM ({puts})
        WHERE row_key IS NOT NULL AND family IS NOT NULL AND qualifier IS NOT NULL
          AND version IS NOT NULL AND value IS NOT NULL)
  WHERE rank = 1)
SELECT row_key, family, qualifier, version, value FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.row_key = c.row_key AND w.family = c.family
                  AND w.qualifier = c.qualifier AND w.version = c.version)
UNION ALL
SELECT * FROM winners
"""


PUTS_APPLIED_SQL = _upsert_sql("SELECT seq, row_key, family, qualifier, version, value FROM cell_puts")
PROFILE_PUTS_APPLIED_SQL = _upsert_sql("""
SELECT update_id AS seq, row_key, 'info' AS family, qualifier, updated_ms AS version, value
FROM (UNPIVOT (SELECT update_id, row_key, updated_ms, name, email, city, plan, locale, bio FROM profile_updates)
      ON name, email, city, plan, locale, bio INTO NAME qualifier VALUE value)
""")

SYSTEM_CELL_SQL = f"""
SELECT max(version) AS version, arg_max(value, version) AS value FROM cells
WHERE row_key = '{SYSTEM_ROW}' AND family = '{SYSTEM_FAMILY}' AND qualifier = '{SYSTEM_QUALIFIER}'
"""
REQUESTED_ROWS_SQL = f"""
SELECT * FROM ({_LATEST}) l WHERE l.row_key IN (SELECT row_key FROM cell_gets WHERE row_key IS NOT NULL)
"""
MULTI_GET_SQL = f"""
SELECT g.request_id, g.row_key, g.family, g.qualifier, l.version, l.value
FROM cell_gets g LEFT JOIN ({_LATEST}) l
  ON g.row_key = l.row_key AND g.family = l.family AND g.qualifier = l.qualifier
"""
VERSION_COUNTS_SQL = f"""
SELECT {_KEY}, CAST(count(*) AS BIGINT) AS n_versions, min(version) AS oldest_version,
       max(version) AS newest_version
FROM cells GROUP BY {_KEY}
"""
NEWEST_THREE_VERSIONS_SQL = f"""
SELECT row_key, family, qualifier, version, value
FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY version DESC) AS rank FROM cells)
WHERE rank <= 3
"""


def _check_outcomes_sql(where: str) -> str:
    return f"""
SELECT k.seq,
       CASE WHEN k.row_key <> k.check_row_key THEN 'rejected'
            WHEN k.expected IS NULL AND (l.value IS NULL OR l.value = '') THEN 'applied'
            WHEN k.expected IS NOT NULL AND l.value = k.expected THEN 'applied'
            ELSE 'skipped' END AS status
FROM cell_checks k LEFT JOIN ({_LATEST}) l
  ON k.check_row_key = l.row_key AND k.check_family = l.family AND k.check_qualifier = l.qualifier
WHERE {where}
"""


PUT_IF_ABSENT_SQL = _check_outcomes_sql("k.expected IS NULL")
PUT_IF_EQUALS_SQL = _check_outcomes_sql("k.expected IS NOT NULL")

_PUT_RESULT = f"({PUTS_APPLIED_SQL})"
PUT_BATCH_READS_SQL = f"""
SELECT g.request_id, l.version, l.value
FROM cell_gets g LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY version DESC) AS rank
                 FROM {_PUT_RESULT}) WHERE rank = 1) l
  ON g.row_key = l.row_key AND g.family = l.family AND g.qualifier = l.qualifier
"""
READS_AROUND_PUT_BATCH_SQL = f"""
SELECT g.request_id, b.value AS value_before, a.value AS value_after
FROM cell_gets g
LEFT JOIN ({_LATEST}) b ON g.row_key = b.row_key AND g.family = b.family AND g.qualifier = b.qualifier
LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY version DESC) AS rank
                 FROM {_PUT_RESULT}) WHERE rank = 1) a
  ON g.row_key = a.row_key AND g.family = a.family AND g.qualifier = a.qualifier
"""
STORED_CELLS_SQL = "SELECT row_key, family, qualifier, version, value FROM cells"

NEWEST_THREE_VERSIONS_PER_REQUEST_SQL = f"""
SELECT g.request_id, g.row_key, g.family, g.qualifier, CAST(c.rank AS INTEGER) AS rank, c.version, c.value
FROM cell_gets g
JOIN (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY version DESC) AS rank FROM cells) c
  ON g.row_key = c.row_key AND g.family = c.family AND g.qualifier = c.qualifier
WHERE c.rank <= 3
"""

ROW_RANGE_SCAN_SQL = f"""
SELECT row_key, family, qualifier, version, value FROM ({_LATEST})
WHERE row_key >= '4000' AND row_key < '8000'
"""

READS_AS_OF_SQL = f"""
SELECT g.request_id, g.row_key, g.family, g.qualifier, l.version, l.value
FROM cell_gets g
LEFT JOIN (SELECT row_key, family, qualifier, version, value
           FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY version DESC) AS rank
                 FROM cells WHERE version < {AS_OF_VERSION})
           WHERE rank = 1) l
  ON g.row_key = l.row_key AND g.family = l.family AND g.qualifier = l.qualifier
"""

ROW_SIZES_SQL = """
SELECT row_key, CAST(count(DISTINCT (family, qualifier)) AS BIGINT) AS n_columns,
       CAST(count(*) AS BIGINT) AS n_versions, CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS value_bytes
FROM cells GROUP BY row_key
"""

VALUE_HISTORY_SQL = f"""
WITH marked AS (
  SELECT *, lag(version) OVER w IS NULL OR lag(value) OVER w IS DISTINCT FROM value AS starts
  FROM cells WINDOW w AS (PARTITION BY {_KEY} ORDER BY version))
SELECT {_KEY}, version AS valid_from, lead(version) OVER (PARTITION BY {_KEY} ORDER BY version) AS valid_to, value
FROM marked WHERE starts
"""


def _account_column_sql(family: str, qualifier: str, value: str = "value") -> str:
    return f"max({value}) FILTER (family = '{family}' AND qualifier = '{qualifier}') AS {qualifier}"


ACCOUNTS_SQL = f"""
SELECT row_key, {", ".join(_account_column_sql("info", q) for q in ("name", "email", "city", "plan", "locale", "bio"))},
       {", ".join(_account_column_sql("prefs", q) for q in ("theme", "tz", "lang"))},
       {_account_column_sql("stats", "logins", "CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END")},
       {_account_column_sql("stats", "score",
                            "CASE WHEN regexp_full_match(value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(value AS DOUBLE) END")},
       {_account_column_sql("stats", "last_seen", "try_strptime(value, '%Y-%m-%dT%H:%M:%SZ')")},
       coalesce(list_sort(list(DISTINCT substr(qualifier, 3)) FILTER (family = 'tags' AND starts_with(qualifier, 't:'))), []) AS tags
FROM ({_LATEST}) GROUP BY row_key
"""
