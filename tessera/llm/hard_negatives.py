"""Hard negatives for contrastive training: near vectors with another label, inside a window below each positive.

Scores are exact inner products of whole-number vectors. Single-precision matrix products are fast but only exact for
small results, so vectors are multiplied modulo several small primes, one product each, and the Chinese remainder theorem
gives the signed score back. Anchors meet all vectors in blocks of bounded size, twice: first for their positives, then for
the negatives whose scores lie in the window that each positive sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import saved

_BLOCK = 16_384
_LEAST = np.iinfo(np.int64).min


def primes_beyond(bound: int) -> list[int]:
    """Primes below 256 whose product is more than ``2 * bound``, so that they tell all whole numbers up to ``bound`` apart."""
    chosen, product = [], 1
    for p in (p for p in range(255, 2, -1) if all(p % q for q in range(2, 16))):
        if product > 2 * bound + 1:
            return chosen
        chosen.append(p)
        product *= p
        if product >= 1 << 63:
            raise ValueError(f"inner products of up to {bound} do not fit in 64 bits")
    return chosen


def exact_products(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """``a @ b.T`` of whole-number matrices, exact while its values stay below half the product of the primes."""
    total, weight = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes:
        half = p // 2
        x, y = (((m + half) % p - half).astype(np.float32) for m in (a, b))
        width = (1 << 24) // half ** 2  # so many products of residues add up exactly in single precision
        residue = sum((x[:, n:n + width] @ y[:, n:n + width].T).astype(np.int64) for n in range(0, a.shape[1], width))
        total += (residue - total) % p * pow(weight, -1, p) % p * weight
        weight *= p
    return np.where(total > weight // 2, total - weight, total)


def _first(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` highest scores of each row, leaving out the least possible one; the leftmost first among equals."""
    k = min(k, scores.shape[1])
    bar = np.partition(scores, -k, axis=1)[:, -k]
    row, place = np.nonzero((scores >= bar[:, None]) & (scores > _LEAST))
    order = np.lexsort((place, -scores[row, place], row))
    row, place = row[order], place[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], place[rank < k]


def _whole_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: float) -> DataFrame:
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("v"))
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & usable)
            .withColumn("v", F.transform("v", lambda x: F.floor(x * scale))).dropDuplicates(["id"]))


def _in_blocks(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, chosen: Callable, schema: str) -> DataFrame:
    """Run ``chosen(anchors, rows)`` for every block of anchors with every block of rows, each in id order."""
    a, b = (max(1, -(-n // _BLOCK)) for n in (n_anchors, n_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = anchors.toDF(*anchors.columns).withColumn("a", own(a)).withColumn("b", every(b))
    right = rows.withColumn("b", own(b)).withColumn("a", every(a))

    def meet(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or given.empty:
            return pd.DataFrame({name.split()[0]: [] for name in schema.split(", ")})
        given = given.sort_values("id")
        x, parts = np.stack(given["v"].to_numpy()), []
        for n in range(0, len(asked), 256):
            some = asked[n:n + 256]
            parts.append(chosen(some, given, np.stack(some["v"].to_numpy()), x))
        return pd.concat(parts)

    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(meet, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: float = 256.0) -> DataFrame:
    """The hardest negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Anchors are the rows that ``is_anchor`` (over ``id``). Components are multiplied by ``scale`` and rounded down. An
    anchor's positives are the ``positives`` nearest others of its label, and each one's negatives the ``negatives``
    nearest of other labels that score from ``low`` to ``high`` percent of it. Ties go to the smaller id.

    Rows without an id, label or vector, or with null or non-finite components, take no part; all other vectors must have
    equal length. Repeated rows with one id count as one. An anchor without others of its label gives no rows.
    """
    rows = saved(_whole_vectors(vectors, id_col, label_col, vector_col, scale), "whole-vectors")
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n_rows, n_anchors, largest = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor), F.max(squares)).first()
    primes = primes_beyond(int((largest or 0) * (1 + 1e-9)) + 1)
    anchors = rows.filter(is_anchor)

    def near_with_label(some: pd.DataFrame, given: pd.DataFrame, a: np.ndarray, x: np.ndarray) -> pd.DataFrame:
        scores, ids = exact_products(a, x, primes), given["id"].to_numpy()
        other = some["label"].to_numpy()[:, None] != given["label"].to_numpy()
        scores[other | (some["id"].to_numpy()[:, None] == ids)] = _LEAST
        row, place = _first(scores, positives)
        return pd.DataFrame({"anchor_id": some["id"].to_numpy()[row], "positive_id": ids[place], "positive_score": scores[row, place]})

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = saved(_in_blocks(anchors, rows, n_anchors, n_rows, near_with_label, "anchor_id long, positive_id long, positive_score long")
                 .withColumn("n", F.row_number().over(best)).filter(F.col("n") <= positives), "positives")
    bars = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("n", "positive_id", "positive_score"))).alias("found"))
    asking = anchors.join(bars, "id").select(
        "id", "label", "v", F.col("found.positive_id").alias("positive_ids"), F.col("found.positive_score").alias("bars"))

    def near_below(some: pd.DataFrame, given: pd.DataFrame, a: np.ndarray, x: np.ndarray) -> pd.DataFrame:
        scores, ids = exact_products(a, x, primes), given["id"].to_numpy()
        scores[some["label"].to_numpy()[:, None] == given["label"].to_numpy()] = _LEAST
        found = []
        for n in range(positives):
            has = np.flatnonzero(some["bars"].map(len).to_numpy() > n)
            if len(has):
                bar = np.array([bars[n] for bars in some["bars"].iloc[has]], np.int64)[:, None]
                positive = np.array([known[n] for known in some["positive_ids"].iloc[has]], np.int64)
                inside = (scores[has] >= -(-low * bar // 100)) & (scores[has] <= high * bar // 100)
                row, place = _first(np.where(inside, scores[has], _LEAST), negatives)
                found.append(pd.DataFrame({
                    "anchor_id": some["id"].to_numpy()[has][row], "positive_id": positive[row], "negative_id": ids[place],
                    "positive_score": bar[row, 0], "negative_score": scores[has[row], place]}))
        return pd.concat(found)

    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (_in_blocks(asking, rows, n_anchors, n_rows, near_below,
                       "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
            .withColumn("rank", F.row_number().over(hardest)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
