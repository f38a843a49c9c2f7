"""Plain-text sources and sinks.

Lines are read with Spark's text source, which splits on LF, CR and CR LF,
skips a byte-order mark opening a file, keeps blank lines and reads
compressed files. Writers produce UTF-8 lines ended by LF.

Sorted output is written by range partitioning: every task sorts one key
range and writes one file, and the files, taken in name order, are in key
order. The single-file option instead sends every line through one task,
which sorts it with spilling; use it only where one file is required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import with_global_position
from tessera.sources import fs


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of a file, folder or glob: ``(line)``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder written by Spark, numbered in file-name then line order: ``(pos, line)``.

    Each file split is read in order by one task, so ``(file name, split
    start, position within the task)`` is the line order; a distributed
    numbering then turns it into 1-based positions.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    numbered = with_global_position(raw, ["_file", "_block", "_row"], name="pos")
    return numbered.select("pos", "line")


def write_sorted_text(lines: DataFrame, text: Column, order: list[Column], path: str,
                      single_file: bool = False) -> None:
    """Write ``text`` lines in ``order`` to a new ``path``; fails when the path exists."""
    if fs.exists(lines.sparkSession, path):
        raise FileExistsError(path)
    if single_file:
        ordered = lines.repartition(1).sortWithinPartitions(*order)
    else:
        ordered = lines.orderBy(*order)
    ordered.select(text.alias("value")).write.mode("errorifexists").text(path)


def kv_line(key: str | Column, value: str | Column) -> Column:
    """``key<TAB>value``; numbers print in Java's decimal form (``3.0``, ``1.0E7``)."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(k.cast("string"), F.lit("\t"), v.cast("string"))


def write_kv_text(df: DataFrame, path: str, key: str, value: str, order_by: list[Column] | None = None,
                  single_file: bool = False) -> None:
    """Write ``key<TAB>value`` lines sorted by ``order_by`` (the key, ascending, by default).

    Strings sort in code-point order. Fails when ``path`` exists; with
    ``single_file`` exactly one data file is written.
    """
    order = order_by if order_by is not None else [F.col(key).asc()]
    write_sorted_text(df, kv_line(key, value), order, path, single_file=single_file)


def write_partitioned_text(df: DataFrame, path: str, partition_col: str, text: Column,
                           order: list[Column]) -> None:
    """Write one output folder per value of ``partition_col``, each sorted by ``order``.

    Rows are sorted by the partition column first, so the writer keeps the
    order inside each folder; a value with no rows has no folder.
    """
    if fs.exists(df.sparkSession, path):
        raise FileExistsError(path)
    (
        df.orderBy(F.col(partition_col).asc(), *order)
        .select(partition_col, text.alias("value"))
        .write.mode("errorifexists")
        .partitionBy(partition_col)
        .text(path)
    )


def read_kv_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines ``key<TAB>value`` split at the first tab: ``(key, value)`` strings."""
    lines = read_lines(spark, path)
    return lines.select(
        F.substring_index("line", "\t", 1).alias("key"),
        F.when(F.instr("line", "\t") > 0, F.expr("substring(line, instr(line, '\t') + 1)")).alias("value"),
    )


def write_text_files(lines: DataFrame, path: str, file_col: str, line_col: str, order_col: str) -> None:
    """Write one text file per value of ``file_col``, lines in ``order_col`` order, each ended by LF.

    All lines of one file go to one task; files land under
    ``path/<file_col>=<value>/``.
    """
    (
        lines.select(file_col, line_col, order_col)
        .repartition(F.col(file_col))
        .sortWithinPartitions(file_col, order_col)
        .select(file_col, line_col)
        .write.mode("errorifexists")
        .partitionBy(file_col)
        .text(path)
    )
