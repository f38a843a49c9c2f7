"""Cell-table jobs: open a stored table, apply request batches, commit the changes.

Results are committed to a versioned output table (see
:mod:`tessera.sources.tables`), never over the table being read. A batch writes
its own cells and delete marks, however large the table is; readers merge them,
and :func:`compaction_job` folds them into the table now and then. Every commit
carries a tag naming the job step, so a rerun after a stop finds the finished
steps and gives the same table. Reports (invalid puts, ignored deletes,
conditional-put outcomes, read answers) are written inside the committed
version under ``_reports/``, which table readers skip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cells as ops
from tessera.sources import tables
from tessera.sources.cells import compact_cells, read_cells, store_order, write_changes

REPORTS = "_reports"


def commit_cells(table: DataFrame, root: str, tag: str) -> int:
    """Commit a whole cell table, sorted for storage."""
    return tables.commit(store_order(table), root, tag)


def read_report(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    return spark.read.parquet(f"{tables.version_path(spark, root, version)}/{REPORTS}/{name}")


def _value_type(puts: DataFrame) -> str:
    return puts.schema["value"].dataType.simpleString()


def _commit_changes(spark: SparkSession, source: str, root: str, tag: str,
                    build: Callable[[], tuple[DataFrame | None, dict[str, DataFrame]]]) -> int:
    """Commit what one step changes in the table at ``source``, with its reports, to ``root``.

    ``tag`` names the step's batch: the same batch again changes nothing, another one is applied.
    """
    def write(path: str, number: int) -> None:
        changes, reports = build()
        for name, report in reports.items():
            report.write.parquet(f"{path}/{REPORTS}/{name}")
        if changes is not None:
            write_changes(changes, path, number)

    return tables.commit_changes(spark, root, write, tag, source)


def put_changes_job(spark: SparkSession, cells_path: str, puts: DataFrame, root: str, tag: str) -> int:
    """Commit a batch of single-cell puts as changes to the table at ``cells_path``; invalid puts are reported."""
    return _commit_changes(spark, cells_path, root, tag, lambda: (
        ops.as_put_changes(ops.winning_puts(puts)), {"invalid_puts": ops.invalid_puts(puts)}))


def delete_changes_job(spark: SparkSession, cells_path: str, deletes: DataFrame, root: str, tag: str) -> int:
    """Commit a batch of deletes as changes to the table at ``cells_path``; ignored requests are reported."""
    return _commit_changes(spark, cells_path, root, tag, lambda: (
        ops.delete_changes(read_cells(spark, cells_path, columns=ops.latest_delete_columns(deletes)), deletes),
        {"ignored_deletes": ops.ignored_deletes(deletes)}))


def compaction_job(spark: SparkSession, root: str, tag: str) -> DataFrame:
    """Fold all changes committed so far into one whole table, and open it. Readers see the same cells as before."""
    return read_cells(spark, root, compact_cells(spark, root, tag))


def cell_put_job(spark: SparkSession, cells_path: str, updates: DataFrame, out_root: str,
                 job_id: str) -> DataFrame:
    """Store wide profile rows as ``info`` cells; returns the table with them."""
    v = _commit_changes(spark, cells_path, out_root, job_id,
                        lambda: (ops.as_put_changes(ops.winning_puts(ops.profile_puts(updates))), {}))
    return read_cells(spark, out_root, v)


def cell_put_list_job(spark: SparkSession, cells_path: str, puts: DataFrame, out_root: str,
                      job_id: str) -> DataFrame:
    """Validate and commit a batch of single-cell puts; invalid puts are reported, not applied.

    Values may be text or raw bytes: the stored cells have the type of the puts.
    """
    v = put_changes_job(spark, cells_path, puts, out_root, job_id)
    return read_cells(spark, out_root, v, _value_type(puts))


def account_table_job(spark: SparkSession, cells_path: str, out_dir: str) -> DataFrame:
    """Write one typed row per account, and the values that don't fit their type to a quarantine table beside them."""
    newest = ops.latest(read_cells(spark, cells_path))
    ops.unfit_values(newest).write.parquet(f"{out_dir}/quarantine")
    accounts = ops.account_rows(newest)
    accounts.write.parquet(f"{out_dir}/accounts")
    return spark.read.schema(accounts.schema).parquet(f"{out_dir}/accounts")


def cell_get_job(spark: SparkSession, cells_path: str, row_key: str, family: str, qualifier: str) -> DataFrame:
    """Open the stored table and read the latest ``(version, value)`` of one column."""
    return ops.get_cell(read_cells(spark, cells_path), row_key, family, qualifier)


def cell_batch_job(spark: SparkSession, cells_path: str, puts: DataFrame, gets: DataFrame, deletes: DataFrame,
                   out_root: str, job_id: str) -> DataFrame:
    """Puts, then reads against the put result, then deletes; commits after each write step.

    Returns the read answers ``(request_id, version, value)`` as stored in the
    final version's reports.
    """
    v1 = put_changes_job(spark, cells_path, puts, out_root, f"{job_id}/puts")

    def deletes_step():
        after_puts = read_cells(spark, out_root, v1)
        answers = ops.multi_get(after_puts, gets).select("request_id", "version", "value")
        return ops.delete_changes(after_puts, deletes), {
            "reads": answers,
            "ignored_deletes": ops.ignored_deletes(deletes),
        }

    v2 = _commit_changes(spark, out_root, out_root, f"{job_id}/deletes", deletes_step)
    return read_report(spark, out_root, "reads", v2)


def cell_buffered_put_job(spark: SparkSession, cells_path: str, puts: DataFrame, gets: DataFrame, out_root: str,
                          job_id: str) -> DataFrame:
    """Read, commit a put batch, read again from storage: ``(request_id, value_before, value_after)``.

    The stored cells are the first version of the output table, and the batch
    is committed to that same table. The first read opens the table as any
    reader would while the batch is written but not yet committed; the second
    opens the committed version.
    """
    _commit_changes(spark, cells_path, out_root, f"{job_id}/stored", lambda: (None, {}))

    def write(path: str, number: int) -> None:
        write_changes(ops.as_put_changes(ops.winning_puts(puts)), path, number)
        ops.invalid_puts(puts).write.parquet(f"{path}/{REPORTS}/invalid_puts")
        ops.multi_get(read_cells(spark, out_root), gets).select(
            "request_id", F.col("value").alias("value_before")
        ).write.parquet(f"{path}/{REPORTS}/reads_before")

    done = tables.commit_changes(spark, out_root, write, job_id)
    before = read_report(spark, out_root, "reads_before", done)
    after = ops.multi_get(read_cells(spark, out_root, done), gets).select(
        "request_id", F.col("value").alias("value_after")
    )
    return before.join(after, on="request_id", how="full").select("request_id", "value_before", "value_after")


def cell_conditional_put_job(spark: SparkSession, cells_path: str, checks: DataFrame, out_root: str,
                             job_id: str) -> DataFrame:
    """Apply an ordered log of conditional puts and commit; outcomes go to the reports."""
    v = _commit_conditional_puts(spark, cells_path, checks, out_root, job_id)
    return read_cells(spark, out_root, v)


def put_if_absent_job(spark: SparkSession, cells_path: str, checks: DataFrame, out_root: str, job_id: str) -> DataFrame:
    """Apply, in order, the puts guarded by the absence of a column: of several claims on one column the first wins."""
    return cell_conditional_put_job(spark, cells_path, checks.where(F.col("expected").isNull()), out_root, job_id)


def put_if_equals_job(spark: SparkSession, cells_path: str, checks: DataFrame, out_root: str, job_id: str) -> DataFrame:
    """Apply, in order, the puts guarded by a column's expected value, so that a writer who read an old value changes nothing."""
    return cell_conditional_put_job(spark, cells_path, checks.where(F.col("expected").isNotNull()), out_root, job_id)


def _commit_conditional_puts(spark: SparkSession, cells_path: str, checks: DataFrame, root: str, tag: str) -> int:
    """Commit the puts that an ordered log of conditional puts applies.

    The outcomes are written first and the changes are built from them as read
    back, so the log is replayed once.
    """
    def write(path: str, number: int) -> None:
        report = f"{path}/{REPORTS}/outcomes"
        guarded = read_cells(spark, cells_path, columns=ops.guard_columns(checks))
        ops.conditional_put_outcomes(guarded, checks).write.parquet(report)
        outcomes = spark.read.schema("seq bigint, status string").parquet(report)
        write_changes(ops.as_put_changes(ops.applied_puts(checks, outcomes)), path, number)

    return tables.commit_changes(spark, root, write, tag, cells_path)


def cell_change_apply_job(spark: SparkSession, cells_path: str, puts: DataFrame, deletes: DataFrame,
                          checks: DataFrame, out_root: str, job_id: str) -> DataFrame:
    """Puts, then deletes, then conditional puts, each step committed; returns the final table."""
    put_changes_job(spark, cells_path, puts, out_root, f"{job_id}/puts")
    delete_changes_job(spark, out_root, deletes, out_root, f"{job_id}/deletes")
    v3 = _commit_conditional_puts(spark, out_root, checks, out_root, f"{job_id}/checks")
    return read_cells(spark, out_root, v3)


def cell_table_roundtrip(spark: SparkSession, cells: DataFrame, out_root: str, job_id: str) -> DataFrame:
    """Commit a whole cell table to a new path, ordered by row key, and open it again."""
    return read_cells(spark, out_root, commit_cells(cells, out_root, job_id))


def cell_version_retention_job(spark: SparkSession, cells_path: str, out_root: str, max_versions: int,
                               job_id: str) -> DataFrame:
    """Prune every column to its newest ``max_versions`` versions and commit the result."""
    pruned = ops.retain_versions(read_cells(spark, cells_path), max_versions)
    return read_cells(spark, out_root, commit_cells(pruned, out_root, f"{job_id}-{max_versions}"))
