"""Inputs that a job must not lose: equal arrival times, later batches, long request numbers and older versions."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from support import CELLS, CHECKS
from tessera.operators import cells as ops
from tessera.plans import cell_jobs, pageview_jobs
from tessera.sources import tables
from tessera.sources.streams import parquet_stream
from tessera.streaming.pageviews import hourly_page_totals_stream, read_hourly_totals

LOG = "file_name string, line_no long, file_hour timestamp_ntz, received_at timestamp_ntz, line string"


def _scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_streamed_lines_with_equal_arrival_times_count_once_each(spark):
    base = _scratch("stream")
    source, result, checkpoint = (os.path.join(base, n) for n in ("source", "result", "checkpoint"))
    hour, arrived, again = datetime(2026, 11, 2, 3), datetime(2026, 11, 2, 4), datetime(2026, 11, 2, 5)
    names = [f"pagecounts-20261102-030000.{host}.gz" for host in "ab"]  # made-up log files of the same hour
    batches = [[(names[0], 1, hour, arrived, "en Tea 3 100")], [(names[1], 1, hour, arrived, "en Tea 4 100")],
               [(names[0], 1, hour, again, "en Tea 3 100"), (names[1], 2, hour, again, "en Tea 5 100")]]
    os.makedirs(source)
    for n, rows in enumerate(batches):  # each run restarts from the checkpoint
        spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(os.path.join(source, f"arrival-{n}"))
        hourly_page_totals_stream(parquet_stream(spark, os.path.join(source, "*"), LOG), result, checkpoint)
    row = read_hourly_totals(spark, result).collect()
    assert [(r["title"], r["n_records"], r["visits"]) for r in row] == [("Tea", 3, 12)]


def test_a_file_named_for_a_distant_hour_costs_no_other_line(spark):
    base = _scratch("stream")
    source, result, checkpoint = (os.path.join(base, n) for n in ("source", "result", "checkpoint"))
    os.makedirs(source)
    for n, (day, hour) in enumerate([("20990101", datetime(2099, 1, 1)), ("20261102", datetime(2026, 11, 2)),
                                     ("20261103", datetime(2026, 11, 3)), ("20990101", datetime(2099, 1, 1))]):
        arrived = datetime(2026, 11, 2 + n // 2, 12)
        row = (f"pagecounts-{day}-000000.a.gz", 1, hour, arrived, "en Tea 3 100")  # made-up log files
        spark.createDataFrame([row], LOG).coalesce(1).write.parquet(os.path.join(source, f"arrival-{n}"))
        query = hourly_page_totals_stream(parquet_stream(spark, os.path.join(source, "*"), LOG), result, checkpoint)
    assert query.lastProgress["eventTime"]["watermark"].startswith("2026-11-02T10")  # arrivals less 26 hours: old state goes
    rows = read_hourly_totals(spark, result).collect()
    assert sorted((r["file_hour"].year, r["file_hour"].day, r["n_records"]) for r in rows) == [(2026, 2, 1), (2026, 3, 1), (2099, 1, 1)]


def test_a_stream_remembers_lines_without_their_text(spark):
    base = _scratch("stream")
    source, result, checkpoint = (os.path.join(base, n) for n in ("source", "result", "checkpoint"))
    os.makedirs(source)
    name, hour = "pagecounts-20261102-030000.a.gz", datetime(2026, 11, 2, 3)  # a made-up log file
    digits = F.concat(*(F.sha2(F.concat("id", F.lit(f"-{n}")).cast("string"), 512) for n in range(4)))
    for n in range(2):  # the second delivery repeats the first and adds as many lines
        spark.range((n + 1) * 3000).select(
            F.lit(name).alias("file_name"), F.col("id").alias("line_no"), F.lit(hour).cast("timestamp_ntz").alias("file_hour"),
            F.lit(datetime(2026, 11, 2, 4 + n)).cast("timestamp_ntz").alias("received_at"),
            F.concat(F.lit("en "), digits, F.lit(" 2 100")).alias("line"),
        ).coalesce(1).write.parquet(os.path.join(source, f"arrival-{n}"))
        hourly_page_totals_stream(parquet_stream(spark, os.path.join(source, "*"), LOG), result, checkpoint)
    assert read_hourly_totals(spark, result).agg(F.sum("n_records"), F.sum("visits")).first()[:] == (6000, 12000)
    kept = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(checkpoint) for f in files)
    assert kept < 6000 * 512 // 10  # the lines hold 512 random digits each


def test_a_second_batch_of_puts_is_applied_and_a_repeated_one_is_not(spark):
    start, root = _scratch("start"), _scratch("cells")
    spark.createDataFrame([("r", "f", "a", 1, "stored")], CELLS).write.parquet(start)
    put = lambda seq, q: spark.createDataFrame([(seq, "r", "f", q, 2, "new")], f"seq bigint, {CELLS}")
    cell_jobs.cell_put_list_job(spark, start, put(1, "b"), root, "monday")
    for _ in range(2):
        table = cell_jobs.cell_put_list_job(spark, root, put(2, "c"), root, "tuesday")
    assert sorted(r["qualifier"] for r in table.collect()) == ["a", "b", "c"]
    assert tables.committed_versions(spark, root) == [1, 2]


def test_page_totals_of_another_run_are_never_returned(spark):
    path = _scratch("totals")
    lines = lambda text: spark.createDataFrame([(text,)], "line string")
    assert pageview_jobs.page_totals_job(lines("en Tea 3 1"), path, "monday").count() == 1
    assert pageview_jobs.page_totals_job(lines("en Tea 3 1"), path, "monday").count() == 1
    with pytest.raises(FileExistsError):
        pageview_jobs.page_totals_job(lines("en Milk 3 1"), path, "tuesday")


def test_ordered_puts_keep_long_numbers_and_respect_versions(spark):
    cells = spark.createDataFrame([("r", "f", "a", 10, "new")], CELLS)
    big = 9007199254740993
    checks = spark.createDataFrame([
        (big, "r", "f", "a", "new", "r", "f", "a", 5, "old"),  # older than the stored cell, which stays the latest
        (big + 1, "r", "f", "a", "new", "r", "f", "b", 11, "next"),
    ], CHECKS)
    table, outcomes = ops.apply_conditional_puts(cells, checks)
    assert sorted(map(tuple, outcomes.collect())) == [(big, ops.APPLIED), (big + 1, ops.APPLIED)]
    assert sorted((r["qualifier"], r["version"], r["value"]) for r in table.collect()) == [
        ("a", 5, "old"), ("a", 10, "new"), ("b", 11, "next")]
