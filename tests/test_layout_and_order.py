"""Row order of the ranked reports and the file layout of text outputs and committed tables."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import key_hash_shard
from tessera.operators import text as text_ops
from tessera.plans import inputs, pagecounts, text_jobs
from tessera.plans.cell_jobs import cell_put_list_job, cell_table_roundtrip
from tessera.sources import tables
from tessera.sources.text import write_kv_text


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _data_files(path: str, pattern: str = "part-*") -> list[str]:
    return sorted(glob.glob(os.path.join(path, "**", pattern), recursive=True))


def test_language_reports_are_sorted_metric_first(spark, small_dir):
    popularity = [tuple(r) for r in pagecounts.language_popularity(spark, small_dir).collect()]
    assert popularity == sorted(popularity, key=lambda r: (-r[0], r[1]))
    ranking = [tuple(r) for r in pagecounts.language_average_ranking(spark, small_dir).collect()]
    assert ranking == sorted(ranking, key=lambda r: (-r[0], r[1]))
    assert len(ranking) == len({r[1] for r in ranking})


def test_word_count_report_writes_one_sorted_file_and_refuses_an_existing_path(spark, small_dir):
    lines = inputs.corpus_lines(spark, small_dir, "line")
    out = os.path.join(_scratch(), "counts")
    got = {r["word"]: r["n"] for r in text_jobs.word_count_report(lines, out).collect()}
    files = _data_files(out)
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        text_lines = fh.read().split("\n")
    assert text_lines[-1] == ""
    pairs = [line.split("\t") for line in text_lines[:-1]]
    words = [w for w, _ in pairs]
    assert words == sorted(words)
    assert {w: int(n) for w, n in pairs} == got
    want = {r["word"]: r["n"] for r in text_ops.word_count(lines).collect()}
    assert got == want
    with pytest.raises(FileExistsError):
        text_jobs.word_count_report(lines, out)


def test_sorted_text_parts_in_name_order_are_in_key_order(spark, small_dir):
    counts = text_ops.word_count(inputs.corpus_lines(spark, small_dir, "line").repartition(5))
    out = os.path.join(_scratch(), "parts")
    write_kv_text(counts, out, "word", "n")
    words = []
    for path in _data_files(out):
        with open(path, encoding="utf-8") as fh:
            words.extend(line.split("\t", 1)[0] for line in fh.read().splitlines())
    assert words == sorted(words)
    assert len(words) == counts.count()


def test_sharded_outputs_are_disjoint_sorted_and_complete(spark, small_dir):
    lines = inputs.corpus_lines(spark, small_dir, "line")
    out = os.path.join(_scratch(), "shards")
    got = text_jobs.sharded_word_count_job(lines, out)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "shard=*")))
    assert set(folders) <= {"shard=0", "shard=1", "shard=2"}
    for folder in folders:
        words = []
        for path in _data_files(os.path.join(out, folder)):
            with open(path, encoding="utf-8") as fh:
                words.extend(line.split("\t", 1)[0] for line in fh.read().splitlines())
        assert words == sorted(words)
    rows = got.collect()
    assert len(rows) == len({r["word"] for r in rows})
    want = {r["word"]: r["n"] for r in text_ops.word_count(lines).collect()}
    assert {r["word"]: r["n"] for r in rows} == want
    shard_of = {r[0]: r[1] for r in text_ops.word_count(lines).select("word", key_hash_shard("word")).collect()}
    assert all(shard_of[r["word"]] == r["shard"] for r in rows)


def test_routed_copies_of_long_lines_take_little_space(spark):
    line = " ".join(f"{w}{i}" for i in range(500) for w in ("low", "Up"))
    lines = spark.createDataFrame([(1, line), (2, "7 é"), (3, "...")], "line_id bigint, line string")
    out = os.path.join(_scratch(), "routed")
    got = text_jobs.line_routing_job(lines, out)
    want = {("lower", line): 500, ("upper", line): 500, ("other", "7 é"): 1}
    written = spark.read.text(out).groupBy("case_class", "value").count().collect()
    assert {(r[0], r[1]): r[2] for r in written} == want
    assert {(r[0], r[1]): r[2] for r in got.groupBy("case_class", "line").count().collect()} == want
    assert sum(os.path.getsize(path) for path in _data_files(out)) < 20 * len(line)
    with pytest.raises(FileExistsError):
        text_jobs.line_routing_job(lines, out)


def test_cell_job_rerun_finds_its_commit(spark, small_dir):
    root = os.path.join(_scratch(), "cells")
    puts = inputs.cell_puts(spark, small_dir)
    first = cell_put_list_job(spark, inputs.cells_path(small_dir), puts, root, "monday")
    again = cell_put_list_job(spark, inputs.cells_path(small_dir), puts, root, "monday")
    assert tables.committed_versions(spark, root) == [1]
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_stored_cell_table_is_sorted_by_key(spark, small_dir):
    root = os.path.join(_scratch(), "stored")
    stored = cell_table_roundtrip(spark, inputs.read_table(spark, small_dir, "cells"), root, "copy")
    key = ["row_key", "family", "qualifier", "version"]
    ordered = stored.withColumn("_file", F.input_file_name())
    for path in {r["_file"] for r in ordered.select("_file").distinct().collect()}:
        rows = [tuple(r) for r in ordered.where(F.col("_file") == path).select(*key).collect()]
        assert rows == sorted(rows)
