"""Exactly-once stored results for Structured Streaming jobs.

A stream's result lives in a versioned table (see
:mod:`tessera.sources.tables`). Each micro-batch commits only what it changes,
tagged with the batch id. The stream's checkpoint keeps the source offsets, so
after a stop the job resumes at the first batch not yet committed; if the stop
fell between the commit and the checkpoint, the replayed batch finds its tag and
changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tessera.sources import tables


def batch_tag(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def changes_sink(root: str, write: Callable[[DataFrame, str, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function committing what ``write(batch, path, version_number)`` writes as changes to ``root``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.commit_changes(batch.sparkSession, root, lambda path, number: write(batch, path, number), batch_tag(batch_id))

    return handle


def sums_sink(root: str, totals: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function adding each batch's ``totals`` to those under ``root`` (see :mod:`tessera.sources.sums`)."""
    return changes_sink(root, lambda batch, path, _: totals(batch).write.parquet(path))


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Process everything available now through ``sink`` and stop.

    With the same ``checkpoint`` a later call resumes where this one ended.
    """
    writer = (
        stream.writeStream.foreachBatch(sink)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
