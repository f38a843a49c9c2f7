"""Stored totals that grow batch by batch.

Each batch commits only its own partial totals (see
:func:`tessera.sources.tables.commit_changes`), so it writes in proportion to
the batch and not to everything counted so far. Reading adds the parts up per
key; :func:`compact_sums` writes the added-up totals down as one whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import tables


def add_sums(parts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Partial totals added up per key: every column that is not a key is a 64-bit sum.

    Without keys the result is one row, of zeros if there are no parts.
    """
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in parts.columns if c not in keys]
    return parts.groupBy(*keys).agg(*totals)


def read_sums(spark: SparkSession, root: str, schema: str, keys: tuple[str, ...], part: str = "") -> DataFrame:
    """The totals under ``root``; an empty table before the first commit.

    ``part`` names the folder of the totals within each version, for tables that store more than totals.
    """
    if tables.latest_version(spark, root) is None:
        return add_sums(spark.createDataFrame([], schema), keys)
    whole, changes = tables.lineage(spark, root)
    paths = [path for path in (whole, *(p for folder in changes for p in folder)) if path]
    return add_sums(spark.read.schema(schema).parquet(*(f"{path}/{part}".rstrip("/") for path in paths)), keys)


def compact_sums(spark: SparkSession, root: str, schema: str, keys: tuple[str, ...], tag: str | None = None) -> int:
    """Commit the added-up totals as a whole table, so that readers no longer add up earlier batches."""
    return tables.commit(read_sums(spark, root, schema, keys), root, tag)
