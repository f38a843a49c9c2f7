"""Token ids of a corpus as Parquet list columns that can be read in part.

Layout: one row per document in ascending id order, files in the same order. Small columns (id, place,
length) are delta-encoded and lie in their own column chunks, so reading them skips the tokens. Token ids
are dictionary-encoded where a row group's vocabulary fits in a dictionary page and delta-encoded beyond.
Row groups and pages are kept small and carry page indexes, so a filter on the id reads only the pages
around those documents.
"""

from __future__ import annotations

from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import slices

#: Characters of Unicode's White_Space property.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = rf"[{_SPACE}][{_SPACE}]([{_SPACE}]|\z)"

#: How a byte-level tokenizer cuts text into words, and the characters that stand for the bytes of a word:
#: printable Latin-1 characters for themselves, the other bytes from U+0100 on.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTED]
_CHARACTERS = "".join(chr(b if b in _PRINTED else 256 + _OTHERS.index(b)) for b in range(256))


class _Known(dict):
    """Ids, as bytes of 32-bit integers, of each string asked for, found by ``encode`` the first time.

    At most about ``2 * most`` strings are kept: the older half goes unless it was used meanwhile.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int):
        super().__init__()
        self.encode, self.most, self.older = encode, most, {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            ids = self.encode(text)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[text] = ids
        return ids


class Encoder:
    """Encodes texts with a tokenizer file, reusing the ids of words already seen.

    A byte-level tokenizer always cuts a text before a space or line end that follows a character of another
    kind, or that is the last of a run of white space. So texts without longer runs can be cut before each of
    them, and every different piece looked up once. Other texts and other tokenizers are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        split = str(self.tokenizer.pre_tokenizer)
        self.by_piece = (self.tokenizer.normalizer is None and split.startswith("ByteLevel(")
                         and "add_prefix_space=False" in split and "use_regex=True" in split)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.words = _Known(self._word, 300_000)

    def _word(self, word: str) -> bytes:
        characters, _ = charmap_decode(word.encode(), "strict", _CHARACTERS)
        return array("i", [t.id for t in self.model.tokenize(characters)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        """The ids of a piece that follows a space, or of one that begins with a line end."""
        line_end = piece[:1] == "\n"
        text = piece[1:] if line_end else f" {piece}"
        word = text.rstrip(punctuation)
        if word[word[:1] == " ":].isalpha():  # one word and its punctuation, as most pieces are
            ids = self.words[word]
            if len(word) < len(text):
                ids += self.words[text[len(word):]]
        else:
            ids = b"".join(map(self.words.__getitem__, _WORDS.findall(text)))
        return self.words["\n"] + ids if line_end else ids

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, the same as encoding it whole."""
        if not self.by_piece:
            return [self._whole(text) for text in texts.to_pylist()]
        whole = pc.match_substring_regex(texts, _LONG_SPACE)
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        # A line end in front of each text makes its first piece one like the others; its ids are left out below.
        spaced = pc.replace_substring(pc.if_else(whole, "", texts), "\n", " \n")
        pieces = pc.split_pattern(pc.binary_join_element_wise("\n", spaced, ""), " ")
        different = pieces.flatten().dictionary_encode()
        known = [self._piece(piece) for piece in different.dictionary.to_numpy(zero_copy_only=False)]
        _, ends, ids = pa.array(known, pa.large_binary()).take(different.indices).buffers()
        ids, ends = np.frombuffer(ids, np.int32), np.frombuffer(ends, np.int64)[pieces.offsets.to_numpy()] // 4
        skipped = len(self.words["\n"]) // 4
        found = [ids[a + skipped:b] for a, b in pairwise(ends)]
        for n in np.flatnonzero(whole):
            found[n] = self._whole(texts[n].as_py())
        return found


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(tokenizer_file)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 0, row_group_bytes: int = 32 << 20, page_rows: int = 1_000) -> None:
    """Encode every text and write ``id_col``, ``part``, ``place``, ``n_tokens`` and ``tokens`` to a new path.

    ``end_id`` follows each document. ``part`` numbers the files in order and ``place`` counts the ids before
    a document within its part. A null text is written as an empty one; rows with equal ids stay, in order of
    their texts' hashes; null ids come first. An empty table gives an empty dataset.
    """
    order = ["doc_id", F.xxhash64("text")]
    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for a, b in slices(texts, 8 << 20):
                ids = [np.append(x, np.int32(end_id)) for x in encoder(texts[a:b])]
                ends = np.cumsum([len(x) for x in ids])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b], pa.array(np.full(b - a, part, np.int32)),
                    pa.array(place + np.concatenate([[0], ends[:-1]])), pa.array(np.diff(ends, prepend=0)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                             pa.array(np.concatenate(ids)))],
                    names=["doc_id", "part", "place", "n_tokens", "tokens"])
                place += int(ends[-1])

    schema = T.StructType([
        T.StructField("doc_id", ordered.schema[0].dataType), T.StructField("part", T.IntegerType()),
        T.StructField("place", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    writer = (ordered.mapInArrow(encode, schema).write
              .option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
              .option("parquet.block.size", row_group_bytes).option("parquet.page.row.count.limit", page_rows))
    for column in ("doc_id", "part", "place", "n_tokens"):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids in all documents before each.

    Select only the columns needed, and filter on ``doc_id`` to read only those documents' pages.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: bounded by the number of files, not by the rows in them.
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "tokens")


def with_checksum(tokens: DataFrame, into: str = "ids_crc32") -> DataFrame:
    """``tokens`` with, instead of the ids, the unsigned crc32 of each list as little-endian 32-bit integers."""
    kept = [f for f in tokens.schema.fields if f.name != "tokens"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        for batch in batches:
            lists = batch.column("tokens")
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            ends = lists.offsets.to_numpy()
            sums = [crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(sums, pa.int64())],
                                             names=[*(f.name for f in kept), into])

    return tokens.mapInArrow(digest, T.StructType([*kept, T.StructField(into, T.LongType())]))
