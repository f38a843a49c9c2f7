"""Near-duplicate documents by MinHash with tensored banding.

A text's word shingles are summed up in two collections of short MinHash keys. Each pair of a key from the first
and one from the second is a table key, so ``keys`` squared tables cost only ``2 * keys`` key computations. Texts
that share a table key are candidates, and a candidate is linked only after comparing the full shingle sets.

Copies don't multiply the work. Texts with equal shingle sets are one text from the start. Then each text is
compared with only one head of its tables; what is linked by that needs no further comparison, and only table keys
that still join different groups are searched for all their pairs. There, two texts meet only if a short bitmap of
each leaves it possible that they are similar enough, which never rules out a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import components
from tessera.llm.storage import saved
from tessera.llm.words import SPACED, WordHasher, mix, shingle_hashes, slices

_SLICE = 1 << 17  # arrays of this size stay in the processor's cache
_PARITY_WORDS = 8  # 64-bit words in the bitmap of a text


def _distinct(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shingles without repeats, and where each text's begin."""
    sets = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return np.concatenate([*sets, shingles[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _parities(members: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A bitmap per text: each bit tells whether an odd number of its shingles fall on that bit."""
    bits = np.zeros(len(sizes) * _PARITY_WORDS, np.uint64)
    at = mix(members + np.uint64(3)) % np.uint64(64 * _PARITY_WORDS)
    word = np.repeat(np.arange(len(sizes)) * _PARITY_WORDS, sizes) + (at >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(bits, word, np.uint64(1) << (at & np.uint64(63)))
    return bits


def _lists(values: np.ndarray, size: int) -> pa.ListArray:
    """Lists of ``size`` integers each."""
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, size, dtype=np.int32), pa.array(values.view(np.int64)))


def _signatures(docs: DataFrame, shingle_words: int, keys: int, hashes: int) -> DataFrame:
    """Per row of ``docs`` (id, text): the size of its shingle set, a 128-bit print, a bitmap and 2 * ``keys`` keys of it."""
    factors = mix(np.arange(1, 2 * keys * hashes + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED)
        for batch in batches:
            for a, b in slices(batch.column(1), _SLICE):
                members, first = _distinct(*shingle_hashes(*hasher(batch.column(1)[a:b]), shingle_words))
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)  # texts without words have nothing to sum up
                starts = first[full]
                prints = np.zeros((2, b - a), np.uint64)
                signed = np.zeros((2 * keys, b - a), np.uint64)
                if len(full):
                    prints[:, full] = [np.add.reduceat(mix(members + np.uint64(k)), starts) for k in (1, 2)]
                    for k in range(2 * keys):
                        for factor in factors[k * hashes:(k + 1) * hashes]:
                            least = np.minimum.reduceat(members * factor, starts)
                            signed[k, full] = mix(signed[k, full] + least + np.uint64(k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints),
                     _lists(_parities(members, sizes), _PARITY_WORDS), _lists(signed.T.ravel(), 2 * keys)],
                    names=["id", "n_shingles", "print_a", "print_b", "parity", "keys"])

    return docs.mapInArrow(sign, T.StructType([
        docs.schema["id"], *(T.StructField(n, T.LongType()) for n in ("n_shingles", "print_a", "print_b")),
        *(T.StructField(n, T.ArrayType(T.LongType())) for n in ("parity", "keys"))]))


def _shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED)
        for batch in batches:
            for a, b in slices(batch.column(1), _SLICE):
                members, first = _distinct(*shingle_hashes(*hasher(batch.column(1)[a:b]), shingle_words))
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(members.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], lists], names=["id", "members"])

    return docs.mapInArrow(collect, T.StructType([docs.schema["id"], T.StructField("members", T.ArrayType(T.LongType()))]))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    one, other = (sets.select(F.col("id").alias(c), F.col("members").alias(f"of_{c}")) for c in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(one, "a").join(other, "b").filter(
        both * 100 >= (F.size("of_a") + F.size("of_b") - both) * percent).select("a", "b")


def _grouped(texts: DataFrame, links: DataFrame) -> DataFrame:
    """``texts`` with the smallest id of each one's linked ``group``."""
    found = components(links)
    return saved(texts.drop("group").join(found, texts["id"] == found["node"], "left")
                 .withColumn("group", F.coalesce("root", "id")).drop("node", "root"), "groups")


def _open_pairs(grouped: DataFrame, keys: int, percent: int) -> DataFrame:
    """All pairs ``a``, ``b`` of texts that share a table key but no group yet and may be similar enough, each pair once.

    Texts meet on the keys of the first collection. A pair counts at the first key they share there, and only if they
    share one of the second collection too. Every bit in which two bitmaps differ stands for at least one shingle that
    only one of the texts has, so pairs with too many such bits are no links.
    """
    own = ["id", "group", "n_shingles", "parity", "keys"]
    key = grouped.select(*own, F.posexplode(F.slice("keys", 1, keys)).alias("place", "key"))
    mixed = key.groupBy("place", "key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    one = key.join(mixed.select("place", "key"), ["place", "key"])
    other = one.select("place", "key", *(F.col(c).alias(f"other_{c}") for c in own))
    differing = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("other_parity")[k])) for k in range(_PARITY_WORDS))
    same = F.zip_with("keys", "other_keys", lambda x, y: x == y)
    return one.join(other, ["place", "key"]).filter(
        (F.col("group") < F.col("other_group"))
        & (differing * (100 + percent) <= (F.col("n_shingles") + F.col("other_n_shingles")) * (100 - percent))
        & (F.array_position(same, True) == F.col("place") + 1)
        & F.array_contains(F.slice(same, keys + 1, keys), True)).select(F.col("id").alias("a"), F.col("other_id").alias("b"))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, keys: int = 14, hashes: int = 3) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (the smallest id it is linked to, over any number of links) and
    ``kept`` (whether that is its own id).

    Two texts are linked where their sets of distinct shingles overlap in ``percent`` of their union. Two texts
    just at 80 percent share a table key with a chance of 0.9999 at the default sizes, and more similar ones nearly
    always. A text with fewer words than a shingle is one shingle; one without words is linked with nothing. A row
    without an id stands alone: it is kept and has no component. Rows that repeat an id count as one text each
    and are all in their id's component.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = saved(_signatures(source, shingle_words, keys, hashes), "signatures")
    # Texts with the same set, under the smallest of their ids.
    same = ["n_shingles", "print_a", "print_b"]
    classes = saved(signed.filter("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("class")),
                    "classes")
    alone = signed.join(classes, (signed["id"] == classes["class"]) & (signed["print_a"] == classes["print_a"]),
                        "left_semi").dropDuplicates(["id"]).select("id", "n_shingles", "parity", "keys")
    groups = _linked_groups(saved(alone, "texts"), source, shingle_words, percent, keys)
    named = classes.join(groups, classes["class"] == groups["id"], "left").select(
        *same, F.coalesce("group", "class").alias("component_id"))
    return (signed.select("id", *same).join(named, same, "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _linked_groups(texts: DataFrame, source: DataFrame, shingle_words: int, percent: int, keys: int) -> DataFrame:
    """Groups of linked texts: ``id`` and ``group`` for each of ``texts`` (id, n_shingles, parity, keys)."""
    # Only a text that shares keys of both collections can share a table key; all others are done.
    key = texts.select("id", F.posexplode("keys").alias("place", "key"))
    shared = key.groupBy("place", "key").agg(F.count("*").alias("n")).filter("n > 1")
    candidates = (key.join(shared, ["place", "key"]).groupBy("id")
                  .agg(F.min("place").alias("low"), F.max("place").alias("high"), F.sum("n").alias("weight"))
                  .filter((F.col("low") < keys) & (F.col("high") >= keys)).select("id", "weight"))
    texts = saved(texts.join(candidates, "id"), "candidates")
    sets = saved(_shingle_sets(source.join(texts.select("id"), "id", "left_semi").dropDuplicates(["id"]), shingle_words),
                 "shingles")

    # First each text meets one head of the tables that pair equal places of both collections: the text of most weight.
    # The text that others were copied from shares more keys than its copies do among themselves, so it is their head.
    table = texts.select("id", "weight", F.explode(F.transform(F.sequence(F.lit(1), F.lit(keys)), lambda k: F.xxhash64(
        k, F.element_at("keys", k), F.element_at("keys", k + keys)))).alias("table_key"))
    heads = table.groupBy("table_key").agg(F.max(F.struct("weight", "id")).alias("head"), F.count("*").alias("n")).filter("n > 1")
    met = (table.join(heads, "table_key").filter("id <> head.id").groupBy("id")
           .agg(F.max("head").alias("head")).select(F.col("id").alias("a"), F.col("head.id").alias("b")))
    links = saved(_linked(met, sets, percent), "links")

    # Then all pairs in what the tables still join across groups.
    pairs = saved(_open_pairs(_grouped(texts, links), keys, percent), "pairs")
    return _grouped(texts, links.unionByName(_linked(pairs, sets, percent))).select("id", "group")
