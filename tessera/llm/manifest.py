"""Merkle manifests of a dataset: one root digest for all rows, and a witness for each row.

Rows are leaves of one tree per group, whose roots are leaves of a tree over the groups. Level by level, every
``arity`` neighbours have the hash of their joined digests as parent; the last run of a level may be shorter. A row's
witness holds the digests beside its own on the way up, so anyone who knows the root can check the row alone.

Leaves are appended to a tree in order. A subtree is open until its last sibling arrives, which completes the run and
extends the witnesses of all leaves below it. Tasks do this for aligned blocks of leaves, whose roots are then appended
in the same way, so a group of any size is spread over many tasks and needs a handful of rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.storage import saved

#: Marks the place of a leaf's own branch among the digests of a run.
_OWN = "*"


def row_digest(*columns: str) -> Column:
    """Digest of a row: SHA-256 over its columns, each as byte count, colon and text, or a hyphen where null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to: the manifest's root if the row is unchanged."""
    return F.aggregate(witness, leaf, lambda node, run: F.sha2(F.replace(run, F.lit(_OWN), node), 256))


def witness_digest(witness: Column) -> Column:
    """Digest of a witness: SHA-256 over its digests from the leaf up, left to right."""
    return F.sha2(F.replace(F.array_join(witness, ""), F.lit(_OWN), F.lit("")), 256)


def _append_all(nodes: list[str], height: int, arity: int) -> tuple[str, list[list[str]]]:
    """Append ``nodes`` to a tree of ``height`` levels: its root, and each node's witness."""
    witnesses: list[list[str]] = [[] for _ in nodes]
    runs: list[list[tuple[str, int, int]]] = [[] for _ in range(height + 1)]  # digest and leaves of each open subtree

    def complete(level: int) -> None:
        run, runs[level] = runs[level], []
        digests = [digest for digest, _, _ in run]
        for n, (_, first, end) in enumerate(run):
            beside = "".join([*digests[:n], _OWN, *digests[n + 1:]])
            for witness in witnesses[first:end]:
                witness.append(beside)
        append(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2])

    def append(level: int, digest: str, first: int, end: int) -> None:
        runs[level].append((digest, first, end))
        if level < height and len(runs[level]) == arity:
            complete(level)

    for n, node in enumerate(nodes):
        append(0, node, n, n + 1)
    for level in range(height):
        if runs[level]:
            complete(level)
    return runs[height][0][0], witnesses


def _climb(batches: Iterator[pa.RecordBatch], arity: int, block: int) -> Iterator[pa.RecordBatch]:
    """Add to each node its witness within its block, and the block's root. Blocks arrive whole and in order."""
    def finished(table: pa.Table) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(table["place"].to_numpy() % block == 0)
        nodes, heights = table["node"].to_pylist(), table["height"].to_numpy()
        roots, witnesses = [], []
        for a, b in zip(starts, [*starts[1:], len(nodes)], strict=True):
            root, found = _append_all(nodes[a:b], int(heights[a]), arity)
            roots += [root] * (b - a)
            witnesses += found
        done = table.append_column("witness", pa.array(witnesses, pa.list_(pa.string()))).append_column("root", pa.array(roots))
        yield from done.combine_chunks().to_batches()

    waiting = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            last = int(np.flatnonzero(table["place"].to_numpy() % block == 0)[-1])
            if last:
                yield from finished(table[:last])
            waiting = table[last:]
    if waiting is not None:
        yield from finished(waiting)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` within their ``group``, from 0, and the group's ``size``."""
    ordered = saved(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
                    .withColumn("part", F.spark_partition_id()).withColumn("row_number", F.monotonically_increasing_id()), "ordered")
    group = Window.partitionBy("of_group")
    runs = (ordered.groupBy(F.col("group").alias("of_group"), F.col("part").alias("of_part"))
            .agg(F.min("row_number").alias("first"), F.count(F.lit(1)).alias("n"))
            .withColumn("size", F.sum("n").over(group))
            .withColumn("before", F.sum("n").over(group.orderBy("of_part")) - F.col("n")))
    here = F.col("group").eqNullSafe(F.col("of_group")) & (F.col("part") == F.col("of_part"))
    return (ordered.join(saved(runs, "runs"), here)
            .withColumn("place", F.col("before") + F.col("row_number") - F.col("first"))
            .drop("of_group", "of_part", "first", "n", "before", "part", "row_number"))


def _trees(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """``nodes`` with the ``witness`` that leads each to its group's ``root``."""
    block = arity ** levels
    below = F.array(*(F.lit(arity ** n) for n in range(levels)))
    height = F.size(F.filter(below, lambda leaves: leaves < F.col("size")))
    number = F.floor(F.col("place") / block)
    sent = nodes.withColumn("height", height).repartition("group", number).sortWithinPartitions("group", "place")
    schema = T.StructType([*sent.schema.fields, T.StructField("witness", T.ArrayType(T.StringType())), T.StructField("root", T.StringType())])
    climbed = saved(sent.mapInArrow(partial(_climb, arity=arity, block=block), schema), "witnesses").drop("height")
    if climbed.filter(F.col("size") > block).isEmpty():
        return climbed
    roots = climbed.filter(F.col("place") % block == 0).select(
        "group", number.alias("place"), F.ceil(F.col("size") / block).alias("size"), F.col("root").alias("node"))
    above = _trees(roots, arity, levels).select(
        F.col("group").alias("of_group"), F.col("place").alias("of_block"), F.col("witness").alias("above"), F.col("root").alias("top"))
    return (climbed.join(above, F.col("group").eqNullSafe(F.col("of_group")) & (number == F.col("of_block")))
            .withColumn("witness", F.concat("witness", "above")).withColumn("root", F.col("top"))
            .drop("of_group", "of_block", "above", "top"))


def with_witnesses(rows: DataFrame, leaf: str, *, group_col: str, order_cols: list[str], into: str = "manifest",
                   arity: int = 3, levels: int = 8) -> DataFrame:
    """``rows`` with a column ``into``: their group's ``subroot``, the dataset's ``root``, and their ``witness`` to it.

    ``leaf`` names the column with each row's digest (see :func:`row_digest`). Leaves follow ``order_cols`` and then
    their digest, groups follow their name in byte order, with null first in both. ``levels`` sets how many levels one
    task builds at a time. Repeated rows are leaves of their own; an empty table gives an empty result.
    """
    columns = [c for c in rows.columns if c.lower() != into.lower()]
    leaves = rows.select(F.struct(*columns).alias("row"), F.col(group_col).alias("group"), F.col(leaf).alias("node"))
    trees = _trees(_placed(leaves, [*(f"row.{c}" for c in order_cols), "node"]), arity, levels)
    subroots = trees.filter(F.col("place") == 0).select(
        F.lit(0).alias("group"), F.struct("group").alias("name"), F.col("root").alias("node"))
    over = saved(_trees(_placed(subroots, ["name"]), arity, levels).select(
        F.col("name.group").alias("of_group"), F.col("witness").alias("above"), F.col("root").alias("top")), "subroots")
    return trees.join(over, F.col("group").eqNullSafe(F.col("of_group"))).select("row.*", F.struct(
        F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("witness", "above").alias("witness")).alias(into))
