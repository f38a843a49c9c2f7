"""A folder of committed table versions.

A commit writes beside the versions that are there and becomes visible with one
rename, so a reader always sees a whole version and a job never writes over the
version it reads. A version is either a whole table or only what changed::

    v-00000001-<tag>/    a whole table: Parquet files, _SUCCESS
    c-00000002-<tag>/    changes to the version before it
    b-00000003-<tag>/    changes to a table elsewhere, named in its file _FROM
    _staging-<id>/       a write in progress (left behind if a job stops)

A small batch commits only its changes. Readers merge them over the last whole
table (see :func:`lineage`); committing a whole table again ends that chain.

A commit may carry a tag naming the work it holds (a job and its inputs, or a
stream batch); its digest is part of the folder's name. Committing a tag that is
already committed does nothing and returns the existing version, so a rerun after
a stop gives the same table and a replayed stream batch changes nothing. One
writer per table is assumed.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tessera.sources import fs

_NAME = re.compile(r"([vcb])-([0-9]{8,})(?:-([0-9a-f]{16}))?")
_WHOLE, _CHANGES, _BRANCH = "v", "c", "b"
_FROM_FILE = "_FROM"


class _Version(NamedTuple):
    number: int
    kind: str
    tag: str | None
    path: str


def _digest(tag: str | None) -> str | None:
    return None if tag is None else hashlib.sha256(tag.encode()).hexdigest()[:16]


def _versions(spark: SparkSession, root: str) -> list[_Version]:
    found = [(_NAME.fullmatch(name), name) for name in fs.list_names(spark, root)]
    return sorted((_Version(int(m[2]), m[1], m[3], f"{root}/{name}") for m, name in found if m), key=lambda v: v.number)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return [v.number for v in _versions(spark, root)]


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def version_path(spark: SparkSession, root: str, version: int | None = None) -> str:
    """The folder of a version (the latest by default)."""
    for v in reversed(_versions(spark, root)):
        if version is None or v.number == version:
            return v.path
    raise FileNotFoundError(f"no committed version {'' if version is None else version} under {root}")


def find_tag(spark: SparkSession, root: str, tag: str) -> int | None:
    """The version committed with ``tag``, if any (newest first)."""
    wanted = _digest(tag)
    return next((v.number for v in reversed(_versions(spark, root)) if v.tag == wanted), None)


def _commit(spark: SparkSession, root: str, write: Callable[[str, int], None], tag: str | None, kind: str) -> int:
    if tag is not None:
        done = find_tag(spark, root, tag)
        if done is not None:
            return done
    fs.mkdirs(spark, root)
    number = (latest_version(spark, root) or 0) + 1
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    write(staging, number)
    if (latest_version(spark, root) or 0) + 1 != number:
        raise FileExistsError(f"version {number} of {root} was committed by another writer")
    fs.rename(spark, staging, f"{root}/{'-'.join(filter(None, [kind, f'{number:08d}', _digest(tag)]))}")
    return number


def commit_with(spark: SparkSession, root: str, write: Callable[[str], None], tag: str | None = None) -> int:
    """Run ``write(staging_path)`` and publish what it wrote, a whole table, as the next version.

    Returns the committed version number. With a ``tag`` already committed,
    nothing is written and that version is returned.
    """
    return _commit(spark, root, lambda path, _: write(path), tag, _WHOLE)


def commit_changes(spark: SparkSession, root: str, write: Callable[[str, int], None], tag: str | None = None,
                   source: str | None = None) -> int:
    """Run ``write(staging_path, version_number)`` and publish what it wrote as changes to the version before.

    With a ``source`` other than ``root`` they are changes to the present state
    of the table there, a plain Parquet path or another folder of versions. Its
    files are read in place, not copied: keep them until a whole table is
    committed under ``root``.
    """
    if source is None or source.rstrip("/") == root.rstrip("/"):
        return _commit(spark, root, write, tag, _CHANGES)

    def write_branch(path: str, number: int) -> None:
        origin = {"path": source, "version": latest_version(spark, source)}
        write(path, number)
        fs.mkdirs(spark, path)
        fs.write_string(spark, f"{path}/{_FROM_FILE}", json.dumps(origin))

    return _commit(spark, root, write_branch, tag, _BRANCH)


def commit(df: DataFrame, root: str, tag: str | None = None) -> int:
    """Write ``df`` as Parquet and publish it as the next version of the table at ``root``."""
    return commit_with(df.sparkSession, root, lambda path: df.write.mode("errorifexists").parquet(path), tag)


def lineage(spark: SparkSession, root: str, version: int | None = None) -> tuple[str | None, list[list[str]]]:
    """What a version consists of: the path of the last whole table and the changes made since.

    Changes are lists of folders, one list for each folder of versions they lie in, all oldest first. The
    path is null for a table that has only ever seen changes.
    """
    changes: list[list[str]] = []
    while True:
        known = [v for v in _versions(spark, root) if version is None or v.number <= version]
        if not known:
            raise FileNotFoundError(f"no committed version {'' if version is None else version} under {root}")
        start = next((n for n in reversed(range(len(known))) if known[n].kind != _CHANGES), None)
        if start is None:
            return None, [[v.path for v in known], *changes]
        first = known[start]
        if first.kind == _WHOLE:
            later = [v.path for v in known[start + 1:]]
            return first.path, [later, *changes] if later else changes
        changes.insert(0, [v.path for v in known[start:]])
        origin = json.loads(fs.read_string(spark, f"{first.path}/{_FROM_FILE}"))
        if origin["version"] is None:
            return origin["path"], changes
        root, version = origin["path"], origin["version"]


def open_table(spark: SparkSession, root: str, version: int | None = None, schema: str | None = None) -> DataFrame:
    """Read a committed whole table (the latest version by default)."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(spark, root, version))


def is_versioned(spark: SparkSession, path: str) -> bool:
    return bool(committed_versions(spark, path))
