"""Streaming jobs: results stored per micro-batch equal the batch answer, survive a restart from
the checkpoint without counting anything twice, and a rerun with nothing new changes nothing."""

from __future__ import annotations

import os
import tempfile

from support import assert_same_rows
from tessera.operators import cells as cell_ops
from tessera.operators import text as text_ops
from tessera.sources import tables
from tessera.sources.cells import read_cells
from tessera.sources.streams import parquet_stream
from tessera.streaming import cells as cell_streams
from tessera.streaming import text as text_streams

LINES = "line_id long, line string"


def _write_batches(spark, folder, batches, schema, first=0):
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i:03d}"))


def test_word_count_stream_restarts_without_double_counting(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, result, checkpoint = (os.path.join(base, n) for n in ("source", "result", "checkpoint"))
    # Made-up lines for the test, including an empty one and non-ASCII letters.
    first = [[(1, "The cat sat"), (2, "the Cat")], [(3, ""), (4, "café au lait")]]
    second = [[(5, "cat cat CAT"), (6, "x_1 y2")]]
    os.makedirs(source)
    _write_batches(spark, source, first, LINES)

    def run():
        stream = parquet_stream(spark, os.path.join(source, "*"), LINES)
        text_streams.word_count_stream(stream, result, checkpoint)

    run()
    _write_batches(spark, source, second, LINES, first=len(first))
    run()
    versions = tables.committed_versions(spark, result)
    run()
    assert tables.committed_versions(spark, result) == versions

    everything = spark.createDataFrame([r for b in first + second for r in b], LINES)
    got = [tuple(r) for r in text_streams.read_word_counts(spark, result).collect()]
    assert_same_rows(got, [tuple(r) for r in text_ops.word_count(everything).collect()])


def test_cell_put_stream_matches_the_batch_upsert(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, result, checkpoint = (os.path.join(base, n) for n in ("source", "result", "checkpoint"))
    schema = "seq long, row_key string, family string, qualifier string, version long, value string"
    start = spark.createDataFrame([("r1", "cf", "a", 1, "old"), ("r2", "cf", "a", 1, "keep")],
                                  "row_key string, family string, qualifier string, version long, value string")
    batches = [
        [(1, "r1", "cf", "a", 1, "replaced"), (2, "r1", "cf", "b", 5, "new")],
        [(3, "r1", "cf", "b", 5, "later wins"), (4, "r3", "cf", "a", 2, None)],  # a null value changes nothing
        [(5, "r3", "cf", "a", 2, "")],
    ]
    os.makedirs(source)
    _write_batches(spark, source, batches[:2], schema)

    def run():
        stream = parquet_stream(spark, os.path.join(source, "*"), schema)
        cell_streams.cell_puts_stream(stream, start, result, checkpoint)

    run()
    _write_batches(spark, source, batches[2:], schema, first=2)
    run()
    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    want = cell_ops.put_cells(start, everything)
    got = read_cells(spark, result)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
