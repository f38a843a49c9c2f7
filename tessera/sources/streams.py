"""Streaming sources.

A folder receiving Parquet files is read as a stream: each micro-batch takes
the oldest files not yet processed, at most ``files_per_batch`` of them, so
files are processed in the order they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def parquet_stream(spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(path)
    )
