"""Document quality from text statistics, by regularised quadratic discriminant analysis.

Each text is summed up in a few statistics of its characters, words and lines, transformed to be roughly normal.
Each class is a normal distribution with its own mean and a covariance shrunk towards its diagonal; a text's score
compares the two log densities, whose Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import SPACED, WordHasher, slices, text_bytes

STATISTICS = ("word_length", "upper", "digits", "marks", "stops", "symbols", "repeated_words")
#: Usual rates in prose, per byte for the first two and per word for the others. Each text is measured as if so many
#: words of such prose were added, so that a short text isn't judged by the chance of a few words.
_USUAL_WORD_BYTES, _USUAL, _ADDED_WORDS = 6.0, (0.02, 0.002, 0.002, 0.12, 0.002, 0.005), 40.0

_SLICE = 1 << 17  # arrays of this size stay in the processor's cache
_BYTE = np.arange(256)
_CLASSES = [  # upper-case letters, digits, ! and ?, other sentence marks, symbols rare in prose
    (_BYTE >= 0x41) & (_BYTE <= 0x5A), (_BYTE >= 0x30) & (_BYTE <= 0x39), np.isin(_BYTE, list(b"!?")),
    np.isin(_BYTE, list(b".,;:")), np.isin(_BYTE, list(b"#$%&*+/<=>@[\\]^_`{|}~"))]


def statistics(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    """One row of ``STATISTICS`` per text; a text without words gets the values of an empty one."""
    data, offsets = text_bytes(texts)
    words, first = hasher(texts)
    n_words, n_bytes = np.diff(first), np.diff(offsets)
    counts = []
    for members in _CLASSES:
        running = np.concatenate([[0], np.cumsum(members[data], dtype=np.int64)])
        counts.append(running[offsets[1:]] - running[offsets[:-1]])
    upper, digits, marks, stops, symbols = counts
    same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])])  # pairs of equal words up to each word
    last = np.maximum(first[1:] - 1, 0)
    repeated = np.where(n_words > 1, same[last] - same[np.minimum(first[:-1], last)], 0)
    added_bytes = _ADDED_WORDS * _USUAL_WORD_BYTES
    parts = ((upper, n_bytes, added_bytes), (digits, n_bytes, added_bytes), (marks, n_words, _ADDED_WORDS),
             (stops, n_words, _ADDED_WORDS), (symbols, n_words, _ADDED_WORDS), (repeated, n_words, _ADDED_WORDS))
    return np.stack([
        np.log((n_bytes + added_bytes) / (n_words + _ADDED_WORDS)),
        *(np.log((part + usual * added) / (whole + added)) for (part, whole, added), usual in zip(parts, _USUAL, strict=True)),
    ], 1)


def with_statistics(docs: DataFrame, text_col: str = "text", into: str = "statistics") -> DataFrame:
    """``docs`` without the text and with an array of its ``STATISTICS``. A null text counts as empty."""
    kept = [i for i, c in enumerate(docs.columns) if c not in (text_col, into)]
    text_at = docs.columns.index(text_col)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED)
        for batch in batches:
            for a, b in slices(batch.column(text_at), _SLICE):
                rows = batch.slice(a, b - a)
                values = statistics(rows.column(text_at), hasher)
                lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32),
                                                 pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in kept), lists],
                                                 names=[*(batch.schema.names[i] for i in kept), into])

    fields = [docs.schema.fields[i] for i in kept]
    return docs.mapInArrow(measure, T.StructType([*fields, T.StructField(into, T.ArrayType(T.DoubleType()))]))


@dataclass
class Discriminant:
    """Two normal distributions over transformed statistics, bad (0) and good (1)."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    inverse_factors: np.ndarray  # of each class covariance's Cholesky factor
    offsets: np.ndarray  # log prior minus half the log determinant

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        z = np.clip((x - self.centre) / self.scale, -8, 8)
        density = [o - 0.5 * (((z - m) @ f.T) ** 2).sum(1)
                   for o, m, f in zip(self.offsets, self.means, self.inverse_factors, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(samples: DataFrame, label_col: str = "label", x_col: str = "statistics", shrinkage: float = 0.05) -> Discriminant:
    """Fit on labelled rows; labels other than 0 and 1 are left out.

    Tasks sum up their rows; only one mean and one matrix of products per class reach the driver. A class without
    rows takes the other's place, and without any row every score is one half.
    """
    d = len(STATISTICS)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, d + 1, d + 1))
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, d)
            x = np.concatenate([np.ones((len(x), 1)), x], 1)
            label = batch.column(0).to_numpy()
            for c in (0, 1):
                total[c] += x[label == c].T @ x[label == c]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "v"])

    rows = samples.select(F.col(label_col).cast("int"), x_col).filter(F.col(label_col).isin(0, 1))
    sums = rows.mapInArrow(products, "at long, v double").groupBy("at").agg(F.sum("v").alias("v")).collect()
    total = np.zeros(2 * (d + 1) ** 2)
    for r in sums:
        total[r["at"]] = r["v"]
    total = total.reshape(2, d + 1, d + 1)
    n = total[:, 0, 0]
    pooled = total.sum(0)
    centre = pooled[0, 1:] / max(n.sum(), 1)
    scale = np.sqrt(np.maximum(np.diag(pooled)[1:] / max(n.sum(), 1) - centre ** 2, 1e-6))
    means, factors, offsets = np.zeros((2, d)), np.stack([np.eye(d)] * 2), np.zeros(2)
    for c in (0, 1):
        if n[c]:
            mean = total[c, 0, 1:] / n[c]
            spread = (total[c, 1:, 1:] / n[c] - np.outer(mean, mean)) / np.outer(scale, scale)
            spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + 1e-3 * np.eye(d)
            lower = np.linalg.cholesky(spread)
            means[c], factors[c] = (mean - centre) / scale, np.linalg.inv(lower)
            offsets[c] = np.log((n[c] + 1) / (n.sum() + 2)) - np.log(np.diag(lower)).sum()
    for c in (0, 1):
        if not n[c]:
            means[c], factors[c], offsets[c] = means[1 - c], factors[1 - c], offsets[1 - c]
    return Discriminant(centre, scale, means, factors, offsets)


def with_score(measured: DataFrame, model: Discriminant, x_col: str = "statistics", into: str = "score") -> DataFrame:
    """``measured`` with the model's probability that a text is good."""

    @F.pandas_udf("double")
    def score(x):
        import pandas as pd

        return pd.Series(model.score(np.stack(x.to_numpy())) if len(x) else np.zeros(0))

    return measured.withColumn(into, score(x_col))


def good_documents(docs: DataFrame, model: Discriminant, *, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, with their own columns only."""
    text_at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED)
        for batch in batches:
            for a, b in slices(batch.column(text_at), _SLICE):
                rows = batch.slice(a, b - a)
                yield rows.filter(pa.array(model.score(statistics(rows.column(text_at), hasher)) >= least))

    return docs.mapInArrow(keep, docs.schema)
