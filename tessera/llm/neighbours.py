"""Approximate nearest neighbours by cross-polytope hashing.

A unit vector is turned by a fast pseudo-random rotation (random signs and a Hadamard transform, three times) and hashed
to its nearest signed axis. Each of several tables turns it differently. A query looks into the buckets of the axes
nearest to it, in every table, and what it finds is ranked by exact inner products.

Queries are held in blocks of bounded size, and the indexed vectors stream past each block in a fixed number of slices, so
no task holds a whole bucket, however many vectors fall into it. Of equal vectors only as many as can be an answer are
indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import saved

_BLOCK = 8192
_SLICES = 4


class _Best:
    """The ``k`` nearest vectors met so far by each query of a block."""

    def __init__(self, ids: np.ndarray, v: np.ndarray, open_buckets: np.ndarray, k: int):
        self.ids, self.v, self.open, self.k = ids, v, open_buckets, k
        self.found = np.full((len(ids), k), -1)
        self.score = np.full((len(ids), k), -np.inf)
        self.length = np.linalg.norm(v, axis=1)

    def meet(self, ids: np.ndarray, v: np.ndarray, buckets: np.ndarray) -> None:
        """Compare all queries with some vectors, each in its bucket."""
        longest = np.linalg.norm(v, axis=1).max()
        for a in range(0, len(self.ids), 256):
            part = slice(a, a + 256)
            rough = self.v[part] @ v.T  # correct but for its last digits, which depend on a vector's place in the matrix
            rough[~self.open[part][:, buckets] | (self.ids[part, None] == ids)] = -np.inf
            bar = self.score[part, -1]
            if len(ids) > self.k:
                bar = np.maximum(bar, np.partition(rough, -self.k, axis=1)[:, -self.k])
            bar = bar - 1e-12 * self.length[part] * longest
            row, place = np.nonzero((rough >= bar[:, None]) & (rough > -np.inf))
            held = np.repeat(np.arange(len(bar)), self.k)
            rows = np.concatenate([held, row])
            found = np.concatenate([self.found[part].ravel(), ids[place]])
            score = np.concatenate([self.score[part].ravel(), (self.v[a + row] * v[place]).sum(1)])
            order = np.lexsort((found, -score, rows))
            rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            first = order[rank < self.k]
            self.found[part], self.score[part] = found[first].reshape(-1, self.k), score[first].reshape(-1, self.k)

    def rows(self) -> pd.DataFrame:
        row, place = np.nonzero(self.score > -np.inf)
        return pd.DataFrame({"query_id": self.ids[row], "vec_id": self.found[row, place], "score": self.score[row, place]})


def _search(batches: Iterator[pd.DataFrame], k: int, n_buckets: int) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest per query and group. Of each group, all queries come before the first indexed vector."""
    group, asking, best = None, [], None
    for batch in batches:
        for key, rows in batch.groupby(["table", "block", "slice", "indexed"], sort=False):
            if key[:3] != group:
                if best is not None:
                    yield best.rows()
                group, asking, best = key[:3], [], None
            if not key[3]:
                asking.append(rows)
                continue
            if best is None:
                if not asking:
                    continue
                queries = pd.concat(asking)
                open_buckets = np.zeros((len(queries), n_buckets), bool)
                for row, buckets in zip(open_buckets, queries["buckets"], strict=True):
                    row[buckets] = True
                best = _Best(queries["id"].to_numpy(), np.stack(queries["v"].to_numpy()), open_buckets, k)
            for a in range(0, len(rows), 4096):
                some = rows[a:a + 4096]
                best.meet(some["id"].to_numpy(), np.stack(some["v"].to_numpy()), np.concatenate(some["buckets"].to_numpy()))
    if best is not None:
        yield best.rows()


def _rotations(dim: int, tables: int, seed: int) -> np.ndarray:
    """Random signs for three turns in each table, for vectors padded to a power of two."""
    return np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, 1 << max(dim - 1, 0).bit_length()))


def _turned(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    y = np.zeros((len(x), signs.shape[1]))
    y[:, :x.shape[1]] = x
    for turn in signs:
        y = y * turn
        width = 1
        while width < y.shape[1]:  # fast Hadamard transform
            pairs = y.reshape(len(y), -1, 2, width)
            y = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2).reshape(len(y), -1)
            width *= 2
        y /= np.sqrt(y.shape[1])
    return y


def _nearness(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """How near each vector is to each signed axis of a table."""
    y = _turned(x, signs)
    return np.concatenate([y, -y], 1)


def _valid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .filter(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0)))


def nearest(vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
            tables: int = 4, probes: int = 24, least: int = 2000, seed: int = 5) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` that ``is_query`` (over ``id``): ``query_id``, ``rank``,
    ``vec_id`` and ``score``, the inner product of the vectors as given. Ties go to the smaller id.

    A query looks into its ``probes`` nearest buckets of every table, and further until it has met ``least`` vectors, so
    a small table is searched whole. Vectors that are null, zero or hold null or non-finite components take no part, nor
    do rows without an id; all others must have equal length. Repeated rows with one id count as one.
    """
    valid = saved(_valid(vectors, id_col, vector_col).dropDuplicates(["id"]), "vectors")
    first = valid.select(F.size("v")).first()
    if first is None:
        return valid.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    signs = _rotations(first[0], tables, seed)
    n_buckets = 2 * signs.shape[2]

    # A query needs no more than k others of any group of equal vectors.
    copies = Window.partitionBy("v").orderBy("id")
    indexed = valid.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")

    @F.pandas_udf("array<int>")
    def bucket(v: pd.Series) -> pd.Series:
        x = np.stack(v.to_numpy())
        return pd.Series(list(np.stack([_nearness(x, s).argmax(1) for s in signs], 1).astype(np.int32)))

    hashed = saved(indexed.withColumn("buckets", bucket("v")), "buckets")
    placed = hashed.select("id", "v", F.posexplode("buckets").alias("table", "bucket"))
    sizes = np.zeros((tables, n_buckets), np.int64)  # fixed by the parameters, not by the data
    for r in placed.groupBy("table", "bucket").count().collect():
        sizes[r["table"], r["bucket"]] = r["count"]
    n_queries = valid.filter(is_query).count()
    blocks = max(1, -(-n_queries // _BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    @F.pandas_udf("array<struct<table:int,buckets:array<int>>>")
    def probed(v: pd.Series) -> pd.Series:
        x = np.stack(v.to_numpy())
        out: list[list[dict]] = [[] for _ in x]
        for t, s in enumerate(signs):
            order = np.argsort(-_nearness(x, s), axis=1, kind="stable")
            met = np.cumsum(sizes[t][order], axis=1) - sizes[t][order]
            for row, buckets, before in zip(out, order, met, strict=True):
                row.append({"table": t, "buckets": buckets[(np.arange(n_buckets) < probes) | (before < least)]})
        return pd.Series(out)

    columns = ["table", "block", "slice", "indexed", "id", "v", "buckets"]
    members = (placed.withColumn("block", every(blocks)).withColumn("slice", own(_SLICES)).withColumn("indexed", F.lit(True))
               .withColumn("buckets", F.array("bucket")).select(columns))
    asked = (valid.filter(is_query).select("id", "v", F.explode(probed("v")).alias("p")).select("id", "v", "p.*")
             .withColumn("block", own(blocks)).withColumn("slice", every(_SLICES)).withColumn("indexed", F.lit(False)).select(columns))
    group = ["table", "block", "slice"]
    met = asked.unionByName(members).repartition(*group).sortWithinPartitions(*group, "indexed")
    kind = valid.schema["id"].dataType.simpleString()
    found = met.mapInPandas(lambda batches: _search(batches, k, n_buckets), f"query_id {kind}, vec_id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.dense_rank().over(best)).filter(F.col("rank") <= k)
            .dropDuplicates(["query_id", "rank"]).select("query_id", "rank", "vec_id", "score"))
