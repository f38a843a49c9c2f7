"""Benchmark passages in a training corpus, found with suffix arrays over the corpus.

The corpus is cut into shards of whole documents inside each task. A shard's word positions are sorted
by the words that follow them (a suffix array), and every benchmark suffix is binary-searched in it:
the matching positions are neighbours, so two searches bound all of them. Each match is then extended
to the longest verbatim run of words. Nothing is shuffled; each document is searched whole.

Words are runs of letters and digits, compared without case for A-Z. A benchmark item counts as found
where ``window`` of its consecutive words occur; an item with fewer words must occur whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.storage import free_name
from tessera.llm.words import ALPHANUMERIC, WordHasher, slices

MATCHES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("longest", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("n_words", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_MATCHES_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("longest", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


@dataclass
class BenchmarkBlock:
    """Benchmark suffixes as word codes. ``codes`` holds all items, with a 0 after each."""

    vocabulary: np.ndarray  # sorted word hashes; a word's code is its place here plus 1
    codes: np.ndarray
    suffixes: dict[int, np.ndarray]  # window length -> where each distinct window first begins in codes
    window_items: dict[int, list[list[str]]]  # the items that hold each of those windows

    @property
    def word_bits(self) -> int:
        return int(len(self.vocabulary) + 1).bit_length()


def benchmark_block(rows: list[tuple[str | None, str | None]], window: int) -> BenchmarkBlock:
    words, first = WordHasher(ALPHANUMERIC)(pa.array([text for _, text in rows], pa.string()))
    vocabulary, codes = np.unique(words, return_inverse=True)
    items = [codes[a:b] + 1 for a, b in zip(first[:-1], first[1:], strict=True)]
    flat = np.concatenate([np.append(x, 0) for x in items] or [np.zeros(0, np.int64)]).astype(np.uint64)
    found: dict[int, dict[bytes, tuple[int, set[str]]]] = {}
    at = 0
    for (item_id, _), item in zip(rows, items, strict=True):
        size = min(window, len(item))
        for k in range(len(item) - size + 1 if size else 0):
            place = found.setdefault(size, {}).setdefault(flat[at + k:at + k + size].tobytes(), (at + k, set()))
            if item_id is not None:
                place[1].add(item_id)
        at += len(item) + 1
    return BenchmarkBlock(
        vocabulary, flat,
        {size: np.array([a for a, _ in x.values()], np.int64) for size, x in found.items()},
        {size: [sorted(ids) for _, ids in x.values()] for size, x in found.items()})


def _packed(codes: np.ndarray, at: np.ndarray, count: int, bits: int, per_key: int) -> np.ndarray:
    """``count`` codes from each position in one integer, the first code highest; the rest of the key is 0."""
    key = np.zeros(len(at), np.uint64)
    for k in range(per_key):
        key = key << np.uint64(bits)
        if k < count:
            key |= codes[at + k]
    return key


def _bounds(column: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray,
            most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Within each sorted run column[low:high], the part whose values lie in least..most."""
    out = []
    for value, after in ((least, False), (most, True)):
        a, b = low.copy(), high.copy()
        while (open_ := a < b).any():
            mid = (a + b) // 2
            seen = column[np.minimum(mid, len(column) - 1)]
            right = open_ & ((seen <= value) if after else (seen < value))
            a, b = np.where(right, mid + 1, a), np.where(open_ & ~right, mid, b)
        out.append(a)
    return out[0], out[1]


class ShardSearch:
    """Searches one benchmark block in shards of documents."""

    def __init__(self, block: BenchmarkBlock):
        self.block = block
        self.hasher = WordHasher(ALPHANUMERIC)
        self.bits = block.word_bits
        self.per_key = 64 // self.bits
        self.depth = max(block.suffixes, default=0)

    def _suffix_array(self, codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Positions in the order of the ``depth`` words that follow, and those words, packed, in that order.

        Positions followed by fewer benchmark words than the shortest window can match nothing and are left out.
        """
        n = len(codes)
        stops = np.flatnonzero(codes == 0)
        run = np.repeat(stops, np.diff(np.concatenate([[-1], stops]))) - np.arange(n)
        at = np.flatnonzero(run >= min(self.block.suffixes))
        padded = np.concatenate([codes, np.zeros(self.depth + self.per_key, np.uint64)])
        keys = [_packed(padded, at + k, min(self.per_key, self.depth - k), self.bits, self.per_key)
                for k in range(0, self.depth, self.per_key)]
        order = np.lexsort(keys[::-1])
        return at[order], [k[order] for k in keys]

    def _occurrences(self, size: int, positions: np.ndarray, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Where each benchmark window of ``size`` words occurs: window numbers and shard positions."""
        windows = self.block.suffixes[size]
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(positions), np.int64)
        for key, done in zip(keys, range(0, size, self.per_key), strict=False):
            count = min(self.per_key, size - done)
            least = _packed(self.block.codes, windows + done, count, self.bits, self.per_key)
            rest = (1 << self.bits * (self.per_key - count)) - 1
            low, high = _bounds(key, low, high, least, least | np.uint64(rest))
        counts = high - low
        window = np.repeat(np.arange(len(windows)), counts)
        ranks = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return window, positions[ranks]

    def _extended(self, codes: np.ndarray, at: np.ndarray, suffix: np.ndarray, size: int) -> np.ndarray:
        """Length of the verbatim match of shard position and benchmark suffix, ``size`` words or more."""
        length = np.full(len(at), size, np.int64)
        growing = np.arange(len(at))
        while len(growing):
            a, b = at[growing] + length[growing], suffix[growing] + length[growing]
            growing = growing[(codes[a] != 0) & (codes[a] == self.block.codes[b])]
            length[growing] += 1
        return length

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, first = self.hasher(texts)
        n_docs, counts = len(texts), np.diff(first)
        if not self.block.suffixes:
            return self._result(n_docs, counts, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(n_docs, np.int64), {})
        place = np.minimum(np.searchsorted(self.block.vocabulary, words), len(self.block.vocabulary) - 1)
        known = self.block.vocabulary[place] == words
        doc = np.repeat(np.arange(n_docs), counts)
        codes = np.zeros(len(words) + n_docs, np.uint64)  # a 0 ends each document
        codes[np.arange(len(words)) + doc] = np.where(known, place + 1, 0)
        begins = first[:-1] + np.arange(n_docs)
        positions, keys = self._suffix_array(codes)
        change, longest, items = np.zeros(len(codes) + 1, np.int64), np.zeros(n_docs, np.int64), {}
        for size in self.block.suffixes if len(positions) else ():
            window, at = self._occurrences(size, positions, keys)
            np.add.at(change, at, 1)
            np.add.at(change, at + size, -1)
            owner = np.searchsorted(begins, at, "right") - 1
            np.maximum.at(longest, owner, self._extended(codes, at, self.block.suffixes[size][window], size))
            pairs = np.unique(owner * len(self.block.suffixes[size]) + window)
            for d, w in zip(*np.divmod(pairs, len(self.block.suffixes[size])), strict=True):
                items.setdefault(int(d), set()).update(self.block.window_items[size][w])
        hit = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
        starts, ends = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
        owner = np.searchsorted(begins, starts, "right") - 1
        return self._result(n_docs, counts, owner, np.stack([starts - begins[owner], ends - starts], 1), longest, items)

    @staticmethod
    def _result(n_docs, counts, owner, spans, longest, items) -> pa.Array:
        spans = spans.reshape(-1, 2)
        offsets = np.searchsorted(owner, np.arange(n_docs + 1)).astype(np.int32)
        n_hit = np.bincount(owner, spans[:, 1], n_docs).astype(np.int64)
        listed = pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], ["start", "n_words"])
        return pa.StructArray.from_arrays(
            [pa.array(counts.astype(np.int64)), pa.array(n_hit), pa.array(longest),
             pa.ListArray.from_arrays(pa.array(offsets), listed),
             pa.array([sorted(items.get(d, ())) for d in range(n_docs)], pa.list_(pa.string()))],
            fields=list(_MATCHES_ARROW))


def _benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int,
                      block_bytes: int) -> list[BenchmarkBlock]:
    """The benchmark in blocks of about ``block_bytes``, each fetched and packed by itself."""
    rows = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + total // block_bytes
    if n_blocks == 1:
        return [benchmark_block([tuple(r) for r in rows.collect()], window)]
    part = F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))
    return [benchmark_block([tuple(r) for r in rows.filter(part == b).collect()], window) for b in range(n_blocks)]


def _merged(column: F.Column, other: F.Column) -> F.Column:
    """Results of two benchmark blocks for the same document as one."""
    spans = F.array_sort(F.concat(column["spans"], other["spans"]))
    joined = F.aggregate(
        spans, F.expr("cast(array() as array<struct<start:bigint,n_words:bigint>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["start"] + F.element_at(done, -1)["n_words"] >= s["start"]),
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                (F.greatest(F.element_at(done, -1)["start"] + F.element_at(done, -1)["n_words"],
                            s["start"] + s["n_words"]) - F.element_at(done, -1)["start"]).alias("n_words")))),
        ).otherwise(F.concat(done, F.array(s))))
    return F.struct(
        column["n_words"].alias("n_words"),
        F.aggregate(joined, F.lit(0).cast("long"), lambda n, s: n + s["n_words"]).alias("n_hit"),
        F.greatest(column["longest"], other["longest"]).alias("longest"), joined.alias("spans"),
        F.array_sort(F.array_union(column["items"], other["items"])).alias("items"))


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, into: str = "matches", *, text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                           shard_bytes: int = 4 << 20, block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with a struct of what each row's text shares with the benchmark.

    The struct holds ``n_words`` of the text, ``n_hit`` words that lie in a match, the ``longest`` verbatim
    match in words, the matched ``spans`` (first word and length) and the ``items`` found, as sorted strings.

    A null or empty text has no words. Repeated rows each get their own, equal result. Repeated item ids
    count once; an item without an id marks words but isn't listed. An empty benchmark matches nothing.
    The benchmark goes to every task in blocks of ``block_bytes`` of text, one pass over the corpus each,
    so neither the driver nor a task holds more than a block at a time. A column already named ``into`` is replaced.
    """
    docs = docs.drop(into)
    for block in _benchmark_blocks(benchmark, item_id_col, item_text_col, window, block_bytes):
        column = free_name(docs, into)
        found = _searched(docs, docs.sparkSession.sparkContext.broadcast(block), column, text_col, shard_bytes)
        if column != into:
            found = found.withColumn(into, _merged(found[into], found[column])).drop(column)
        docs = found
    return docs


def _searched(docs: DataFrame, block, column: str, text_col: str, shard_bytes: int) -> DataFrame:
    text_at = docs.columns.index(text_col)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = ShardSearch(block.value)
        for batch in batches:
            for a, b in slices(batch.column(text_at), shard_bytes):
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*rows.columns, shard(rows.column(text_at))],
                                                 names=[*batch.schema.names, column])

    return docs.mapInArrow(search, T.StructType([*docs.schema.fields, T.StructField(column, MATCHES)]))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no benchmark passage, with their own columns only."""
    column = free_name(docs, "matches")
    found = with_benchmark_matches(docs, benchmark, column, **options)
    return found.filter(F.col(column)["n_hit"] == 0).drop(column)
