"""From raw documents to token ids: quality, near-duplicates, benchmark passages, source mix, tokens.

Each stage takes the documents that the one before kept and returns a DataFrame; ``run`` writes each result as Parquet and
reads it back for the next stage, so a lost executor never reaches behind the stage that runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, mixing, near_duplicates, quality, token_table
from tessera.llm.storage import free_name, saved
from tessera.plans.inputs import read_table
from tessera.session import fresh_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the labels of these documents."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "quality")
    measured = quality.with_statistics(docs.select("doc_id", "text"))
    return quality.good_documents(docs, quality.fit(saved(measured, "statistics").join(labels, "doc_id"), "quality"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares four fifths of its five-word shingles: the one with the smallest id.

    Repeated rows and rows without an id are in groups like all others. Texts without words are a group where id and text
    are the same.
    """
    row = free_name(docs, "row")
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    known = rows.select(F.col(row).alias("row"), "doc_id", "text")
    groups = near_duplicates.near_duplicates(known.select("row", "text"), id_col="row", shingle_words=5, percent=80)
    worded = F.col("n_shingles") > 0
    kept = (known.select("row", "doc_id", F.xxhash64("text").alias("print"), F.col("text").isNull().alias("missing")).join(groups, "row")
            .groupBy(F.when(worded, F.col("component_id")), *(F.when(~worded, F.col(c)) for c in ("doc_id", "print", "missing")))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "print", "row")).alias("first")))
    return rows.join(kept.select(F.col("first.row").alias(row)), row, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents so that the sources reach their weights."""
    return mixing.mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of the mix and return them as read back."""
    path = fresh_dir(spark, "tokens")
    token_table.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_table.read_tokens(spark, path)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in a folder of tables: the token ids of the finished corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
