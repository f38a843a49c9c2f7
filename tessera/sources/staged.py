"""Staged text forms of page totals and per-language results.

Page totals are staged as ``language title<TAB>n_records visits`` lines and
per-language results as ``language<TAB>metric`` lines. Several named results
can share one output folder, one sub-folder per name, so a later stage reads
only the name it needs (Spark prunes the other folders).

Reading is lenient, as for raw logs: a line is split at whitespace runs after
trailing whitespace is removed, short lines are dropped and numbers that do
not parse become 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import field, parse_double_or_zero, parse_int64_or_zero, whitespace_fields
from tessera.sources.text import read_lines

NAME_COLUMN = "name"


def page_totals_lines(totals: DataFrame) -> DataFrame:
    """Page totals as staged text: ``(line)``."""
    return totals.select(
        F.concat(
            F.col("language"), F.lit(" "), F.col("title"), F.lit("\t"),
            F.col("n_records").cast("string"), F.lit(" "), F.col("visits").cast("string"),
        ).alias("line")
    )


def write_page_totals(totals: DataFrame, path: str) -> None:
    """Stage page totals as text at a new ``path``."""
    page_totals_lines(totals).write.mode("errorifexists").text(path)


def parse_page_totals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed page totals from staged lines: ``(language, title, n_records, visits)``."""
    f = lines.select(whitespace_fields(line_col).alias("f")).where(F.size("f") >= 4)
    return f.select(
        field(F.col("f"), 0).alias("language"),
        field(F.col("f"), 1).alias("title"),
        parse_int64_or_zero(field(F.col("f"), 2)).alias("n_records"),
        parse_int64_or_zero(field(F.col("f"), 3)).alias("visits"),
    )


def read_page_totals(spark: SparkSession, path: str) -> DataFrame:
    return parse_page_totals(read_lines(spark, path))


def named_lines(df: DataFrame, name: str, key: str, metric: str) -> DataFrame:
    """``(name, line)`` rows holding ``key<TAB>metric`` for one named result."""
    return df.select(
        F.lit(name).alias(NAME_COLUMN),
        F.concat(F.col(key).cast("string"), F.lit("\t"), F.col(metric).cast("string")).alias("line"),
    )


def write_named(results: dict[str, tuple[DataFrame, str, str]], path: str) -> None:
    """Write several ``(df, key, metric)`` results into one folder, one sub-folder per name.

    All names are written by one job into ``path/name=<name>/``.
    """
    parts = [named_lines(df, name, key, metric) for name, (df, key, metric) in results.items()]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    combined.write.mode("errorifexists").partitionBy(NAME_COLUMN).text(path)


def read_named(spark: SparkSession, path: str, name: str, key: str, metric: str,
               metric_type: str = "double") -> DataFrame:
    """Read only the files of one named result: ``(key, metric)``.

    A metric that does not parse becomes 0.
    """
    lines = spark.read.text(path).where(F.col(NAME_COLUMN) == F.lit(name))
    f = lines.select(whitespace_fields("value").alias("f")).where(F.size("f") >= 2)
    raw = field(F.col("f"), 1)
    value = parse_double_or_zero(raw) if metric_type == "double" else parse_int64_or_zero(raw)
    return f.select(field(F.col("f"), 0).alias(key), value.alias(metric))
