"""Hourly page totals over a stream of page-view log lines.

Lines arrive in arrival order. A line is late, and left out, when it arrives
more than ``lateness`` after the start of its hour (24 hours after the hour
ends); lines of files without an hour are left out.

Each log line ``(file_name, line_no)`` must count once, as its earliest copy.
Every micro-batch first notes its line numbers beside the stream's progress, 64
to a row, and then counts only lines that no earlier batch noted. The notes hold
no text, so remembering a day of lines takes a small part of their size. A batch
reads back only notes on hours that its own punctual lines come from, and so
never the whole history. A batch that runs again after a stop finds its notes
and totals by its number, so nothing is counted twice or left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import pageviews as pv
from tessera.sources import tables
from tessera.sources.sums import read_sums
from tessera.streaming.sinks import batch_tag, run_to_end

HOURLY_TOTALS_SCHEMA = "file_hour timestamp_ntz, language string, title string, n_records bigint, visits bigint"
KEY = ("file_hour", "language", "title")


# The hour a log file covers, as written in its name: ``pagecounts-YYYYMMDD-HH0000.<host>.gz``.
_NAME_HOUR_PATTERN = r"pagecounts-([0-9]{8}-[0-9]{2})"
_NAME_HOUR_FORMAT = "yyyyMMdd-HH"

# Line numbers noted in one row: a block of 64 and a bit for each line of it. Lines without a number share one bit
# of a block that no number falls in.
_BLOCK = ("file_name", "block")
_NO_NUMBER = 1 << 60
_NOTES_SCHEMA = "file_name string, block bigint, lines bigint, punctual boolean, name_hour timestamp"


def _name_hour() -> F.Column:
    return F.try_to_timestamp(F.regexp_extract("file_name", _NAME_HOUR_PATTERN, 1), F.lit(_NAME_HOUR_FORMAT))


def _punctual(lateness_hours: int) -> F.Column:
    return F.col("received_at") <= F.col("file_hour") + F.expr(f"INTERVAL {lateness_hours} HOURS")


def _with_block(lines: DataFrame) -> DataFrame:
    return lines.withColumns({
        "block": F.coalesce(F.shiftright("line_no", 6), F.lit(_NO_NUMBER)),
        "bit": F.coalesce(F.col("line_no").bitwiseAND(63), F.lit(0)).cast("int"),
    })


def line_notes(lines: DataFrame, lateness_hours: int = 25) -> DataFrame:
    """Which lines of which files there are, 64 to a row, and whether one of them is in time."""
    return (
        _with_block(lines).groupBy(*_BLOCK)
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("lines"), F.max(_punctual(lateness_hours)).alias("punctual"))
        .withColumn("name_hour", _name_hour())
    )


def earliest_copies(lines: DataFrame, noted: DataFrame | None = None) -> DataFrame:
    """The earliest copy of each log line ``(file_name, line_no)``, without lines that are ``noted`` already."""
    # Dealt out by block, the lines meet the notes where they are.
    first = (
        _with_block(lines).repartition(*_BLOCK).groupBy(*_BLOCK, "bit")
        .agg(F.min(F.struct("received_at", "file_hour", "line")).alias("first"))
    )
    if noted is not None:
        before = noted.groupBy(*_BLOCK).agg(F.bit_or("lines").alias("lines"))
        first = first.join(before, on=list(_BLOCK), how="left").where(F.coalesce(F.getbit("lines", "bit"), F.lit(0)) == 0)
    return first.select("first.*")


def _earlier_notes(spark: SparkSession, notes_root: str, version: int) -> DataFrame | None:
    """Notes of the batches before ``version`` on the hours that its punctual lines come from or later ones."""
    whole, changes = tables.lineage(spark, notes_root, version)
    *earlier, own = [path for path in (whole, *(p for folder in changes for p in folder)) if path]
    notes = spark.read.schema(_NOTES_SCHEMA)
    oldest = notes.parquet(own).where("punctual").agg(F.min("name_hour")).first()[0]
    if not earlier or oldest is None:
        return None
    return notes.parquet(*earlier).where(F.col("name_hour") >= F.lit(oldest))


def hourly_page_totals_stream(lines: DataFrame, table_root: str, checkpoint: str,
                              lateness_hours: int = 25) -> StreamingQuery:
    """Keep hourly page totals of a log-line stream under ``table_root``, and notes on its lines under ``checkpoint``."""
    notes_root = f"{checkpoint}/line_notes"

    def add(batch: DataFrame, batch_id: int) -> None:
        spark, tag = batch.sparkSession, batch_tag(batch_id)
        if tables.find_tag(spark, table_root, tag) is not None:
            return
        version = tables.commit_changes(
            spark, notes_root, lambda path, _: line_notes(batch, lateness_hours).write.parquet(path), tag)
        first = earliest_copies(batch, _earlier_notes(spark, notes_root, version))
        totals = pv.hourly_page_totals(first.where(_punctual(lateness_hours)))
        tables.commit_changes(spark, table_root, lambda path, _: totals.write.parquet(path), tag)

    # Files whose name carries no hour cannot count. The watermark follows the arrivals, so a file named for a distant
    # hour does not push it ahead; notes on hours before it are not read any more.
    stream = (
        lines.select("file_name", "line_no", "file_hour", "received_at", "line",
                     F.col("received_at").cast("timestamp").alias("arrival"))
        .withWatermark("arrival", f"{lateness_hours + 1} hours")
        .where(_name_hour().isNotNull())
    )
    return run_to_end(stream, add, checkpoint)


def read_hourly_totals(spark: SparkSession, table_root: str) -> DataFrame:
    """The totals kept by :func:`hourly_page_totals_stream`: ``(file_hour, language, title, n_records, visits)``."""
    return read_sums(spark, table_root, HOURLY_TOTALS_SCHEMA, KEY)
