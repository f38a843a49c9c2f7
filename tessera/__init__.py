"""tessera: batch and streaming text statistics, page-view reports and versioned
cell tables, written as Spark DataFrame jobs.

Subpackages:

- ``tessera.functions``: column expressions (tokens, case classes, log parsing).
- ``tessera.operators``: DataFrame-to-DataFrame operators.
- ``tessera.sources``: readers, writers and the versioned table store.
- ``tessera.plans``: multi-stage jobs that read, transform and commit output.
- ``tessera.streaming``: Structured Streaming jobs with restartable progress.
"""

__version__ = "0.1.0"
