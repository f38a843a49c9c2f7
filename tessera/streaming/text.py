"""Running word counts and case counters over a stream of lines.

Each micro-batch is counted with the batch operators and stores its own counts;
reading adds them up, so the result after the last batch equals the batch count
over all lines, whatever the batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import text as ops
from tessera.sources.sums import read_sums
from tessera.streaming.sinks import run_to_end, sums_sink

WORD_COUNT_SCHEMA = "word string, n bigint"
CASE_COUNTERS_SCHEMA = "n_upper bigint, n_lower bigint"


def word_count_stream(lines: DataFrame, table_root: str, checkpoint: str, line_col: str = "line") -> StreamingQuery:
    """Keep running case-sensitive word counts of a line stream under ``table_root``."""
    stream = lines.select(F.col(line_col).alias("line"))
    return run_to_end(stream, sums_sink(table_root, ops.word_count), checkpoint)


def read_word_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The counts kept by :func:`word_count_stream`: ``(word, n)``."""
    return read_sums(spark, table_root, WORD_COUNT_SCHEMA, ("word",))


def case_counters_stream(lines: DataFrame, table_root: str, checkpoint: str, line_col: str = "line") -> StreamingQuery:
    """Keep running totals of tokens starting A-Z and a-z under ``table_root``."""
    stream = lines.select(F.col(line_col).alias("line"))
    return run_to_end(stream, sums_sink(table_root, ops.case_counters), checkpoint)


def read_case_counters(spark: SparkSession, table_root: str) -> DataFrame:
    """The totals kept by :func:`case_counters_stream`: one row ``(n_upper, n_lower)``."""
    return read_sums(spark, table_root, CASE_COUNTERS_SCHEMA, ())
