"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    The result no longer depends on the steps before it: a lost executor costs a re-read, not a
    recomputation, and every later use sees the same rows.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
