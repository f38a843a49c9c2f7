"""Upserting a stream of single-cell puts into a stored cell table.

The stored table is seeded once from the starting cells; each micro-batch
commits its winning puts as changes to it, with its invalid puts reported.
Batches arrive in put order, so a later batch's put to the same cell version
replaces an earlier one, as within a batch the highest ``seq`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import cells as ops
from tessera.plans.cell_jobs import REPORTS
from tessera.sources.cells import write_cells, write_changes
from tessera.streaming.sinks import changes_sink, run_to_end


def _write_puts(batch: DataFrame, path: str, number: int) -> None:
    write_changes(ops.as_put_changes(ops.winning_puts(batch)), path, number)
    ops.invalid_puts(batch).write.parquet(f"{path}/{REPORTS}/invalid_puts")


def cell_puts_stream(puts: DataFrame, start_cells: DataFrame, table_root: str, checkpoint: str) -> StreamingQuery:
    """Upsert a put stream into the cell table at ``table_root``, seeded from ``start_cells``.

    Open the table with :func:`tessera.sources.cells.read_cells`.
    """
    write_cells(start_cells, table_root, tag="seed")
    return run_to_end(puts, changes_sink(table_root, _write_puts), checkpoint)
