"""Ready-made queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    byte_pairs,
    decontamination,
    hard_negatives,
    language_id,
    manifest,
    mixing,
    near_duplicates,
    neighbours,
    perspectives,
    quality,
    secret_scan,
    surrogates,
    token_table,
)
from tessera.llm.storage import saved
from tessera.plans.inputs import read_table
from tessera.session import fresh_dir


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages of ten words, and a digest of the items found."""
    found = decontamination.with_benchmark_matches(
        read_table(spark, folder, "documents", "doc_id", "text"),
        read_table(spark, folder, "benchmark", "item_id", "text"), window=10)
    m = F.col("matches")
    return found.select(
        "doc_id", m["n_words"].alias("n_words"), m["n_hit"].alias("n_hit"),
        F.size(m["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", m["items"]), 256).alias("items_sha256"),
        (m["n_hit"] > 0).alias("contaminated"), m["longest"].alias("longest_match"))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, read them back, and give each document's place, length and checksum."""
    path = fresh_dir(spark, "tokens")
    token_table.write_tokens(read_table(spark, folder, "documents", "doc_id", "text"), path,
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_table.with_checksum(token_table.read_tokens(spark, path))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that a mix of one and a half times the corpus takes from it."""
    documents = read_table(spark, folder, "documents", "doc_id", "source", "text")
    sized = saved(documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.with_copies(sized.withColumn("odds", mixing.length_odds(F.col("size"))), odds_col="odds").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four documents in five."""
    measured = saved(quality.with_statistics(read_table(spark, folder, "documents", "doc_id", "text")), "statistics")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels", "doc_id", "quality")
    model = quality.fit(measured.filter(~held_out).join(labels, "doc_id"), "quality")
    return quality.with_score(measured, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by four fifths of their word pairs, with the one document that each group keeps."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"),
                                           shingle_words=2, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled texts of two documents in three."""
    documents = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(documents.filter(~held_out))
    return language_id.with_language(documents.select("doc_id", held_out.alias("held_out"), "text"), model)


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all places."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    model = secret_scan.fit(secret_scan.labelled_strings(documents))
    found = secret_scan.with_secrets(documents, model, "found")
    counts = [secret_scan.number_of(F.col("found"), kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]]
    known = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(secret_scan.as_text(known), 256).alias("base_sha256"),
                        secret_scan.as_text(F.col("found")).alias("spans"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training example for each of its participants."""
    return perspectives.perspectives(read_table(spark, folder, "conversations", "conv_id", "turn", "role", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings", "vec_id", "embedding"), F.col("id") % 20 == 0)


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.pseudonymised(read_table(spark, folder, "documents", "doc_id", "text"), "corpus")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode its ids again, and give digests of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = read_table(spark, folder, "documents", "doc_id", "text").select(
        "doc_id", byte_pairs.token_ids(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.text_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document against the corpus manifest, after half of them lost their line ends."""
    documents = read_table(spark, folder, "documents", "doc_id", "source", "lang", "n_chars", "text")
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = saved(documents.withColumn("leaf", manifest.row_digest(*fields)).withColumn("text", altered)
                   .select("doc_id", "source", "leaf", manifest.row_digest(*fields).alias("found")), "leaves")
    proven = manifest.with_witnesses(leaves, "leaf", group_col="source", order_cols=["doc_id"])
    m = F.col("manifest")
    return proven.select(
        "doc_id", "leaf", m["subroot"].alias("subroot"), m["root"].alias("root"),
        manifest.witness_digest(m["witness"]).alias("proof_sha256"),
        manifest.folded(F.col("found"), m["witness"]).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, where every seventh vector counts for the next label."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "label", "embedding")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", label), F.col("id") % 50 == 0)
