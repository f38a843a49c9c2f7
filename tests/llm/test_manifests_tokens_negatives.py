"""Byte-pair ids, Merkle manifests and hard negatives against plain versions, on small made-up rows."""

from __future__ import annotations

import os
import random
import tempfile
import zlib
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, hard_negatives, manifest, queries

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string"
VECTORS = "vec_id long, label int, embedding array<float>"
digest = lambda text: sha256(text.encode()).hexdigest()


def _folder(**tables) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def published(ranks_file):
    ranks = byte_pairs.TreeEncoder(ranks_file).ranks
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


# --- token ids

def _odd_texts() -> list[str]:
    """Made-up texts with runs, contractions and spaces that a cut can fall into, and a letter newer than the ranks."""
    pieces = ["a", "aa", " ", "  ", "\n", "'", "r", "e", "ll", "1", "23", "é", "漢", "字", "🙂", "-", "=", "　", "the", "Д", "\t", "՘"]
    draw = random.Random(1)
    mixed = ["".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(1500)]
    runs = ["".join(draw.choice(pieces) * draw.randint(1, 60) for _ in range(5)) for _ in range(1500)]
    return mixed + runs


def test_halves_join_to_the_ids_of_the_whole(ranks_file, published):
    encoder = byte_pairs.TreeEncoder(ranks_file, leaf_chars=7, leaf_bytes=3)  # so that even short texts are cut often
    for text in _odd_texts():
        ids = np.frombuffer(encoder.encoded(text), "<u4").tolist()
        assert ids == published.encode_ordinary(text), text
        assert encoder.decoded(ids).decode() == text


def test_long_runs_are_joined_like_short_ones(ranks_file, published):
    encoder = byte_pairs.TreeEncoder(ranks_file)
    for text in ("a" * 20_000, " " * 20_001 + "x", "-=" * 9_999, "straße" * 3_000):
        assert np.frombuffer(encoder.encoded(text), "<u4").tolist() == published.encode_ordinary(text)


def test_every_document_survives_the_round_trip(spark, published):
    texts = [None, "", "it's  fine \n", "naïve 漢字 🙂" * 200, "<|endoftext|>", "same", "same"]
    rows = spark.createDataFrame([(n, None, None, None, t) for n, t in enumerate(texts)], DOCUMENTS)
    got = queries.token_round_trip(spark, _folder(documents=rows)).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        ids = published.encode_ordinary(text or "")
        assert tuple(row) == (row["doc_id"], len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), digest(text or ""))
    assert queries.token_round_trip(spark, _folder(documents=rows.limit(0))).count() == 0


# --- manifests

def _parents(nodes: list[str]) -> list[str]:
    return [digest("".join(nodes[n:n + 3])) for n in range(0, len(nodes), 3)]


def _proof(nodes: list[str], place: int) -> tuple[list[tuple[str, str]], str]:
    """The digests before and after a node on each level, and the root."""
    steps = []
    while len(nodes) > 1:
        first = place - place % 3
        steps.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 3])))
        nodes, place = _parents(nodes), place // 3
    return steps, nodes[0]


def _plain_manifest(rows: list[tuple]) -> dict[int, tuple]:
    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [_proof([leaf(r) for r in groups[name]], 0)[1] for name in names]
    out = {}
    for n, name in enumerate(names):
        leaves = [leaf(r) for r in groups[name]]
        for place, row in enumerate(groups[name]):
            inner, subroot = _proof(leaves, place)
            outer, root = _proof(subroots, n)
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = leaf((*row[:4], text))
            for before, after in inner + outer:
                node = digest(before + node + after)
            out[row[0]] = (row[0], leaves[place], subroot, root, digest("".join(a + b for a, b in inner + outer)), node, node == root)
    return out


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 4, "": 1, "a": 28, "b": 9, "é": 10, "z": 3, "Z": 2}
    rows = []
    for source, size in sizes.items():
        for n in range(size):
            rows.append((len(rows) * 7 % 101, source, None if n % 5 == 0 else "fr", n, None if n % 4 == 3 else f"line {n}\nnext é"))
    table = spark.createDataFrame(rows, DOCUMENTS)
    got = {r["doc_id"]: tuple(r) for r in queries.document_manifest(spark, _folder(documents=table)).collect()}
    assert got == _plain_manifest(rows)
    assert {r[-1] for r in got.values()} == {True, False}
    assert queries.document_manifest(spark, _folder(documents=table.limit(0))).count() == 0


def test_blocks_of_any_size_give_the_same_witnesses(spark):
    rows = [(n, "hot" if n % 3 else "other") for n in range(100)] + [(None, "hot"), (5, "hot"), (5, "hot")]
    leaves = spark.createDataFrame(rows, "place long, source string").withColumn("manifest", F.lit("taken")).withColumn(
        "leaf", manifest.row_digest("place", "source"))
    found = [sorted(manifest.with_witnesses(leaves.repartition(5), "leaf", group_col="source", order_cols=["place"], levels=levels)
                    .selectExpr("place", "manifest.root", "manifest.witness").collect(), key=str) for levels in (1, 2, 8)]
    assert found[0] == found[1] == found[2]
    assert len(found[0]) == len(rows)


# --- hard negatives

def _plain_negatives(rows: list[tuple]) -> list[tuple]:
    vectors = {}
    for vec_id, label, v in rows:
        if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            vectors[vec_id] = ((label + 1) % 10 if vec_id % 7 == 0 else label, [int(np.floor(256 * float(np.float32(x)))) for x in v])
    out = []
    for anchor, (label, v) in vectors.items():
        if anchor % 50:
            continue
        near = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i, other) for i, (other, w) in vectors.items() if i != anchor)
        for score, positive, _ in [x for x in near if x[2] == label][:5]:
            inside = [x for x in near if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score][:3]
            out += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(inside, 1)]
    return sorted(out)


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(n, int(draw.integers(3)), (centres[n % 6] + draw.normal(size=8) / 2).tolist()) for n in range(400)]
    rows += [(400 + n, n % 3, rows[50][2]) for n in range(60)]  # copies: ties
    rows += [(500, 1, None), (501, None, rows[0][2]), (502, 1, [float("nan")] * 8), (503, 1, [None] * 8), (550, 9, rows[3][2])]
    table = spark.createDataFrame(rows, VECTORS)
    folder = _folder(embeddings=table)
    want = _plain_negatives(rows)
    assert len(want) > 50
    for block in (16_384, 100):  # at once, and in many blocks
        monkeypatch.setattr(hard_negatives, "_BLOCK", block)
        assert sorted(tuple(r) for r in queries.mined_negatives(spark, folder).collect()) == want
    assert queries.mined_negatives(spark, _folder(embeddings=table.limit(0))).count() == 0


def test_products_beyond_single_precision_are_exact():
    draw = np.random.default_rng(5)
    a, b = (draw.integers(-10**7, 10**7, (n, 1500)) for n in (7, 9))
    primes = hard_negatives.primes_beyond(1500 * 10**14)
    assert (hard_negatives.exact_products(a, b, primes) == a @ b.T).all()
    with pytest.raises(ValueError):
        hard_negatives.primes_beyond(1 << 62)
