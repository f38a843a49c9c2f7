"""Loaders for the input tables, given the folder that holds them.

Each table is one Parquet dataset named ``<table>.parquet`` in the folder.
Loaders select only the columns a job uses, so the scan's read schema is
pruned; filters written later on these DataFrames reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, table))
    return df.select(*columns) if columns else df


def corpus_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Lines of plain-text volumes: line_id, file_name, line_no, collection, line."""
    return read_table(spark, folder, "corpus_lines", *(columns or ("line_id", "file_name", "line_no", "line")))


def pageview_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Raw page-view log lines: file_name, line_no, file_hour, received_at, line."""
    return read_table(spark, folder, "pageview_lines", *(columns or ("file_name", "line_no", "file_hour",
                                                                      "received_at", "line")))


def cells_path(folder: str) -> str:
    return table_path(folder, "cells")


def cell_puts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_puts", "seq", "row_key", "family", "qualifier", "version", "value")


def cell_gets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_gets", "request_id", "row_key", "family", "qualifier")


def cell_deletes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_deletes", "request_id", "kind", "row_key", "family", "qualifier")


def cell_checks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_checks", "seq", "check_row_key", "check_family", "check_qualifier",
                      "expected", "row_key", "family", "qualifier", "version", "value")


def profile_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_updates", "update_id", "row_key", "updated_ms", "name", "email",
                      "city", "plan", "locale", "bio")
