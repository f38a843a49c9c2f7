"""Page-view jobs: staged totals, three-stage language reports, validation and upserts.

Every stage writes into a folder that did not exist before and publishes it
with one rename, so a job never writes over its input, a stopped run leaves
only an unpublished staging folder, and a rerun of a finished stage reuses
its output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import field, parse_double_or_zero, parse_int64_or_zero, whitespace_fields
from tessera.operators import pageviews as pv
from tessera.plans import cell_jobs
from tessera.sources import fs, tables
from tessera.sources.sums import read_sums
from tessera.sources.staged import read_named, read_page_totals, write_named, write_page_totals
from tessera.sources.text import kv_line, read_lines, write_sorted_text

TOTALS_STAGE = "page_totals"
METRIC_STAGE = "per_language"
REPORT_STAGE = "report"
_RUN_FILE = "_RUN"


def publish(spark: SparkSession, path: str, run_id: str, write: Callable[[str], None]) -> str:
    """Run ``write`` into a staging folder beside ``path`` and rename it to ``path``.

    When ``path`` already holds the finished output of ``run_id``, it is kept
    and nothing is written. The output of another run is never reused.
    """
    if fs.exists(spark, path):
        marker = f"{path}/{_RUN_FILE}"
        if fs.exists(spark, marker) and fs.read_string(spark, marker) == run_id:
            return path
        raise FileExistsError(f"{path} exists but holds no finished output of run {run_id}")
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    write(staging)
    fs.write_string(spark, f"{staging}/{_RUN_FILE}", run_id)
    fs.rename(spark, staging, path)
    return path


def page_totals_job(lines: DataFrame, out_path: str, run_id: str, line_col: str = "line") -> DataFrame:
    """Clean raw log lines, total them per page and stage the totals as text at ``out_path``.

    Returns the totals read back from the staged text.
    """
    spark = lines.sparkSession
    totals = pv.page_totals(pv.clean_pageviews(lines, line_col))
    publish(spark, out_path, run_id, lambda p: write_page_totals(totals, p))
    return read_page_totals(spark, out_path)


def _report(lines: DataFrame, work_dir: str, run_id: str, name: str, metric_of: Callable[[DataFrame], DataFrame],
            metric: str, metric_type: str, line_col: str) -> DataFrame:
    spark = lines.sparkSession
    totals_path = f"{work_dir}/{TOTALS_STAGE}"
    named_path = f"{work_dir}/{METRIC_STAGE}"
    report_path = f"{work_dir}/{REPORT_STAGE}"

    # Stage 1: page totals staged as text.
    totals = page_totals_job(lines, totals_path, run_id, line_col)
    # Stage 2: the per-language metric saved under its name.
    per_language = metric_of(totals)
    publish(spark, named_path, run_id, lambda p: write_named({name: (per_language, "language", metric)}, p))
    # Stage 3: read back only that name and write the ranked report.
    ranked = read_named(spark, named_path, name, "language", metric, metric_type)
    order = [F.col(metric).desc(), F.col("language").asc()]
    publish(spark, report_path, run_id, lambda p: write_sorted_text(ranked, kv_line(metric, "language"), order, p))

    f = read_lines(spark, report_path).select(whitespace_fields("line").alias("f"))
    value = field(F.col("f"), 0)
    parsed = parse_double_or_zero(value) if metric_type == "double" else parse_int64_or_zero(value)
    return f.select(parsed.alias(metric), F.coalesce(field(F.col("f"), 1), F.lit("")).alias("language")).orderBy(*order)


def language_popularity_job(lines: DataFrame, work_dir: str, run_id: str, line_col: str = "line") -> DataFrame:
    """Three-stage report of distinct titles per language: ``(n_titles, language)`` in report order.

    Stages: page totals as text; per-language counts under the name
    ``titles``; the report as ``n_titles<TAB>language`` lines.
    """
    return _report(lines, work_dir, run_id, "titles", pv.titles_per_language, "n_titles", "long", line_col)


def language_average_job(lines: DataFrame, work_dir: str, run_id: str, line_col: str = "line") -> DataFrame:
    """Three-stage report of mean visits per distinct title: ``(avg_visits, language)`` in report order.

    Stages: page totals as text; per-language means under the name
    ``average``; the report as ``avg_visits<TAB>language`` lines.
    """
    return _report(lines, work_dir, run_id, "average", pv.avg_visits_per_language, "avg_visits", "double", line_col)


def named_output_roundtrip(totals: DataFrame, out_path: str) -> DataFrame:
    """Save titles and averages per language under two names in one folder; read back ``average``."""
    write_named(
        {
            "titles": (pv.titles_per_language(totals), "language", "n_titles"),
            "average": (pv.avg_visits_per_language(totals), "language", "avg_visits"),
        },
        out_path,
    )
    return read_named(totals.sparkSession, out_path, "average", "language", "avg_visits", "double")


def validation_job(lines: DataFrame, quarantine_path: str, line_col: str = "line",
                   keep: tuple[str, ...] = ("file_name", "line_no", "received_at")) -> DataFrame:
    """Classify every raw line and write short and excluded lines to a quarantine table.

    The quarantine holds the kept columns, the raw line and its status. The
    returned DataFrame has the status of every line.
    """
    statuses = pv.validate_pageview_lines(lines, line_col, keep=[*keep, line_col])
    rejected = statuses.where(F.col("status").isin(pv.STATUS_SHORT, pv.STATUS_EXCLUDED))
    publish(lines.sparkSession, quarantine_path, "quarantine", lambda p: rejected.write.parquet(p))
    return statuses.select(*keep, "status")


TRENDING_SCHEMA = "language string, rank int, title string, visits bigint, rise bigint, day date"


def trending_pages_job(lines: DataFrame, out_path: str, run_id: str, k: int = 10) -> DataFrame:
    """Write the daily report of rising pages to ``out_path``, one folder per day, and return it as read back.

    A filter on ``day`` opens only that day's folder.
    """
    spark = lines.sparkSession
    report = pv.trending_pages(pv.daily_page_visits(pv.first_arrivals(lines)), k)
    publish(spark, out_path, run_id, lambda p: report.repartition("day").write.partitionBy("day").parquet(p))
    return spark.read.schema(TRENDING_SCHEMA).parquet(out_path).select("day", "language", "rank", "title", "visits", "rise")


def late_visit_correction_job(lines: DataFrame, out_dir: str, run_id: str) -> DataFrame:
    """Write the published report of every day, and corrected ones for the days with late lines; return what changed.

    Reports lie in ``published`` and ``corrected`` under ``out_dir``, one folder per
    day; a day without late lines has no corrected one and keeps its published report.
    """
    spark = lines.sparkSession
    days_path = f"{out_dir}/by_arrival"
    by_arrival = pv.daily_visits_by_arrival(pv.first_arrivals(lines))
    publish(spark, days_path, run_id, lambda p: by_arrival.write.parquet(p))
    days = spark.read.schema(by_arrival.schema).parquet(days_path)
    late = days.where(F.col("n_late") > 0)
    reports = {"published": days.where(F.col("n_in_time") > 0).select("day", "language", F.col("published_visits").alias("visits")),
               "corrected": days.join(late.select("day").distinct(), on="day", how="left_semi")
               .select("day", "language", F.col("corrected_visits").alias("visits"))}
    for name, report in reports.items():
        publish(spark, f"{out_dir}/{name}", run_id, lambda p, r=report: r.repartition("day").write.partitionBy("day").parquet(p))
    return late.select("day", "language", "published_visits", "corrected_visits", "n_late")


def visit_forecast_job(lines: DataFrame, out_dir: str, run_id: str) -> DataFrame:
    """Write hourly forecasts and how well they did on the last known day; return the forecasts as read back.

    ``forecasts`` under ``out_dir`` holds the last known day and the one after it, whose ``visits`` are null. ``errors``
    holds the summed error of the known day beside that of repeating the day before.
    """
    spark = lines.sparkSession
    forecasts = pv.visit_forecast(pv.hourly_language_visits(pv.hourly_page_totals(pv.first_arrivals(lines))))
    publish(spark, f"{out_dir}/forecasts", run_id, lambda p: forecasts.write.parquet(p))
    written = spark.read.schema(forecasts.schema).parquet(f"{out_dir}/forecasts")
    publish(spark, f"{out_dir}/errors", run_id, lambda p: pv.forecast_errors(written).write.parquet(p))
    return written.select("file_hour", "language", "visits", "forecast")


def page_visits_cell_load_job(lines: DataFrame, cells_path: str, out_root: str, load_id: str) -> DataFrame:
    """Load hourly page totals into the cell table at ``cells_path`` and commit them to ``out_root``.

    Returns the table with them. An hour's totals have the hour as their version,
    so loading the same logs again, under any ``load_id``, replaces them by themselves.
    """
    spark = lines.sparkSession
    totals = pv.page_visit_cells(pv.first_arrivals(lines)).withColumn("seq", F.lit(0))
    return cell_jobs.cell_put_list_job(spark, cells_path, totals, out_root, load_id)


# --- incremental totals -------------------------------------------------------------

TOTALS_PART = "totals"
MERGED_LINES_PART = "merged_lines"
_TOTALS_SCHEMA = "language string, title string, n_records bigint, visits bigint"
_LINES_SCHEMA = "file_name string, line_no bigint"
# The ledger of merged lines is partitioned into this many buckets by a hash
# of the file name; a batch reads only the buckets of its own files.
LEDGER_BUCKETS = 1024


def _ledger_bucket(file_name: str = "file_name") -> F.Column:
    return F.pmod(F.xxhash64(F.col(file_name)), F.lit(LEDGER_BUCKETS)).cast("int")


def upsert_page_totals(batch: DataFrame, store_root: str, batch_tag: str, line_col: str = "line") -> int:
    """Add one batch of newly arrived log lines to a stored page-totals table.

    The store is a versioned table; each version holds the ``totals`` of its
    batch and the keys of the lines that it merged, partitioned by a hash
    bucket of the file name so that a batch reads only its files' buckets. A line ``(file_name,
    line_no)`` merged by any earlier version is skipped, so redelivered files
    and repeated rows count once; within the batch only the earliest copy of
    a line counts. The batch is committed under ``batch_tag``: rerunning a
    committed batch changes nothing, and a run stopped before its commit
    leaves the store as it was.
    """
    spark = batch.sparkSession
    done = tables.find_tag(spark, store_root, batch_tag)
    if done is not None:
        return done
    versions = tables.committed_versions(spark, store_root)
    if versions:
        # At most LEDGER_BUCKETS values: the ledger buckets this batch's files fall in.
        buckets = sorted(r[0] for r in batch.select(_ledger_bucket().alias("b")).distinct().collect())
        pattern = f"{store_root}/[vc]-*/{MERGED_LINES_PART}/bucket={{{','.join(map(str, buckets))}}}"
        if buckets and fs.matches_any(spark, pattern):
            merged_before = spark.read.schema(_LINES_SCHEMA).parquet(pattern)
        else:
            merged_before = spark.createDataFrame([], _LINES_SCHEMA)
    else:
        merged_before = spark.createDataFrame([], _LINES_SCHEMA)

    first = pv.first_arrivals(batch)
    keys = first.select(*pv.LINE_KEY)
    # Look up only this batch's keys in the ledger buckets of its files, then
    # drop the lines seen before.
    seen = merged_before.join(keys, on=list(pv.LINE_KEY), how="left_semi")
    fresh = first.join(seen, on=list(pv.LINE_KEY), how="left_anti")
    batch_totals = pv.page_totals(pv.clean_pageviews(fresh, line_col))

    def write(path: str, _: int) -> None:
        batch_totals.write.parquet(f"{path}/{TOTALS_PART}")
        ledger = fresh.select(*pv.LINE_KEY, _ledger_bucket().alias("bucket"))
        ledger.repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/{MERGED_LINES_PART}")

    return tables.commit_changes(spark, store_root, write, tag=batch_tag)


def read_upserted_totals(spark: SparkSession, store_root: str) -> DataFrame:
    """The page totals of all batches merged so far."""
    return read_sums(spark, store_root, _TOTALS_SCHEMA, pv.PAGE_KEY, TOTALS_PART)
