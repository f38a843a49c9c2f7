"""Storage of versioned cell tables.

A stored cell table is either a plain Parquet path or a folder of committed
versions (see :mod:`tessera.sources.tables`). A batch of puts or deletes commits
only its own cells and delete marks; :func:`read_cells` merges them over the last
whole table, and :func:`compact_cells` writes the merged table down again.

Whole tables are range-partitioned and sorted by row key, family, qualifier and
version, so a row's cells sit together and key filters skip whole row groups.
Range partitioning on the full key (not the row key alone) spreads a very large
row over several files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import CELL_COLUMNS, COLUMN_KEY, cell_schema, with_changes
from tessera.sources import tables

_STORE_ORDER = ("row_key", "family", "qualifier", "version")


def read_cells(spark: SparkSession, path: str, version: int | None = None, value_type: str = "string",
               columns: DataFrame | None = None) -> DataFrame:
    """Open a stored cell table: a committed version (the latest by default), or a plain Parquet path.

    With ``columns`` (row_key, family, qualifier) only their cells are read and merged with the changes.
    """
    schema = cell_schema(value_type)

    def asked(found: DataFrame) -> DataFrame:
        return found if columns is None else found.join(columns, on=list(COLUMN_KEY), how="left_semi")

    if not tables.is_versioned(spark, path):
        return asked(spark.read.schema(schema).parquet(path))
    whole, changes = tables.lineage(spark, path, version)
    cells = spark.read.schema(schema).parquet(whole) if whole else spark.createDataFrame([], schema)
    if not changes:
        return asked(cells)
    # Commit numbers count within one folder of versions; later folders come after all commits of earlier ones.
    logs = [spark.read.schema(f"{schema}, deleted boolean, commit bigint").parquet(*paths)
            .withColumn("commit", F.col("commit") + (n << 40)) for n, paths in enumerate(changes)]
    log = reduce(DataFrame.unionByName, logs)
    if columns is not None:  # marks without a qualifier cover whole rows and families
        log = asked(log).unionByName(log.where(F.col("qualifier").isNull()))
    return with_changes(asked(cells), log)


def store_order(cells: DataFrame) -> DataFrame:
    """Cells laid out for storage: range-partitioned and sorted by key and version."""
    keys = [F.col(c) for c in _STORE_ORDER]
    return cells.select(*CELL_COLUMNS).repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_cells(cells: DataFrame, root: str, tag: str | None = None) -> int:
    """Commit a whole cell table as the next version under ``root``; returns the version number.

    Cells stay invisible to readers until the commit's final rename.
    """
    return tables.commit(store_order(cells), root, tag=tag)


def write_changes(changes: DataFrame, path: str, number: int) -> None:
    """Write the puts and delete marks of commit ``number`` (see :func:`tessera.sources.tables.commit_changes`)."""
    changes.withColumn("commit", F.lit(number).cast("bigint")).write.mode("append").parquet(path)


def compact_cells(spark: SparkSession, root: str, tag: str | None = None, value_type: str = "string") -> int:
    """Commit the present state of the table as a whole table, so that readers no longer merge earlier changes."""
    return write_cells(read_cells(spark, root, value_type=value_type), root, tag)
