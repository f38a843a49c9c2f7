"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of how likely a character is after the three before it. Characters are UTF-16 code units
in lower case, with every run of other characters as one space. A text gets the language with the lowest cross-entropy
per character; one whose cross-entropy is far above that of other texts in its language is marked as rejected.

Every run that occurs is counted and kept, so the models grow with the texts. They are cut into blocks by the last
character but one: all that a run needs, down to pairs, lies in its own block. A block is a set of sorted arrays, searched
for a whole batch of texts at once, and the texts pass by one block after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.storage import free_name, saved
from tessera.llm.words import mix, slices

ORDER = 4
_UNIT = np.uint64(16)
_DISCOUNT = 0.75
_ALPHABET = 2000.0  # every character has at least the chance of one in so many
_BEFORE_LAST = "(shiftrightunsigned(run, 16) & 65535)"  # of a packed run, in SQL
_SLICE = 1 << 17  # arrays of this size stay in the processor's cache
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _units() -> np.ndarray:
    """What each UTF-16 code unit counts as: its lower case, or a space where it can't be part of a word."""
    from unicodedata import category

    out = np.full(1 << 16, 0x20, np.uint16)
    for u in range(1, 1 << 16):
        if category(chr(u))[0] in "LM" or 0xD800 <= u < 0xE000:
            low = chr(u).lower()
            out[u] = ord(low) if len(low) == 1 else u
    return out


def character_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each character with the three before it, packed in one integer, and where each text's runs begin."""
    gap = "\0" * (ORDER - 1)
    joined = gap + gap.join(t.replace("\0", " ") + "\0" for t in texts)
    raw = np.frombuffer(joined.encode("utf-16-le", "surrogatepass"), np.uint16)
    mark, units = raw == 0, _units()[raw]
    space = units == 0x20
    keep = np.ones(len(units), bool)
    keep[1:] = ~(space[1:] & space[:-1]) | mark[1:]
    units, mark = units[keep].astype(np.uint32), mark[keep]
    pairs = units.copy()
    pairs[1:] |= units[:-1] << np.uint32(16)
    runs = pairs.astype(np.uint64)
    runs[2:] |= pairs[:-2].astype(np.uint64) << np.uint64(32)
    # ORDER - 1 marks stand before each text and one after it.
    ends = np.flatnonzero(mark)[ORDER - 1::ORDER]
    return runs[~mark], np.concatenate([[0], ends - (ORDER - 1) - ORDER * np.arange(len(ends))])


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(values, starts) if len(keys) else values


def run_counts(labelled: DataFrame) -> DataFrame:
    """How often each character run occurs per language, over all rows of ``labelled`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                texts = batch.filter(pa.compute.equal(batch.column(0), lang)).column(1)
                for a, b in slices(texts, _SLICE):
                    runs, n = np.unique(character_runs(texts[a:b].to_pylist())[0], return_counts=True)
                    old = total.get(lang, (runs[:0], n[:0]))
                    total[lang] = _sums(np.concatenate([old[0], runs]), np.concatenate([old[1], n]))
        for lang, (runs, n) in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs.view(np.int64)),
                                              pa.array(n)], names=["lang", "run", "n"])

    return labelled.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _before_last(runs: np.ndarray) -> np.ndarray:
    return (runs >> _UNIT) & np.uint64(0xFFFF)


class _Level:
    """Runs of one length: the discounted chance of each in every language, and what is left to shorter ones."""

    def __init__(self, lang: np.ndarray, run: np.ndarray, n: np.ndarray, languages: int):
        self.runs, self.contexts = np.unique(run), np.unique(run >> _UNIT)
        self.seen = np.zeros((len(self.runs), languages))
        self.rest = np.ones((len(self.contexts), languages))
        for k in range(languages):
            mine, count = run[lang == k], n[lang == k]
            begins, total = _sums(mine >> _UNIT, count)
            _, kinds = _sums(mine >> _UNIT, np.ones(len(mine)))
            self.seen[np.searchsorted(self.runs, mine), k] = (count - _DISCOUNT) / total[np.searchsorted(begins, mine >> _UNIT)]
            self.rest[np.searchsorted(self.contexts, begins), k] = _DISCOUNT * kinds / total


class ModelBlock:
    """The part of all models for runs whose last character but one lies in ``low`` to ``high``, both included."""

    def __init__(self, low: int, high: int, lang: np.ndarray, run: np.ndarray, n: np.ndarray, letters: _Level):
        self.low, self.high, self.levels = np.uint64(low), np.uint64(high), [letters]
        languages = letters.seen.shape[1]
        for length in range(ORDER, 1, -1):
            self.levels.insert(1, _Level(lang, run, n, languages))
            # A shorter run counts by how many different characters stand before it.
            following = [_sums(run[lang == k] & np.uint64((1 << 16 * (length - 1)) - 1), np.ones((lang == k).sum()))
                         for k in range(languages)]
            lang = np.repeat(np.arange(languages), [len(f[0]) for f in following])
            run = np.concatenate([f[0] for f in following] or [run[:0]])
            n = np.concatenate([f[1] for f in following] or [n[:0]])
        self._lay_out()

    def chance(self, runs: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Chance of each run's last character after the others, one column per language."""
        level = self.levels[length - 1]
        if not length:
            return np.full((len(runs), level.seen.shape[1]), 1 / _ALPHABET)
        shorter = self.chance(runs & np.uint64((1 << 16 * (length - 1)) - 1), length - 1)
        return (_rows(level.runs, level.seen, runs, 0.0)
                + _rows(level.contexts, level.rest, runs >> _UNIT, 1.0) * shorter)

    def _lay_out(self) -> None:
        """Store the final chances of the longest runs for fast search: sorted hashes, indexed by their first bits."""
        runs = self.levels[-1].runs
        hashes = mix(runs)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64((1 << 64) - 1))
        self.logs = np.log(np.append(self.chance(runs), np.ones((1, self.levels[0].seen.shape[1])), 0)).astype(np.float32)[
            np.append(order, len(runs))]
        bits = max(len(runs), 2).bit_length()
        self.starts = np.searchsorted(hashes[order], np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        self.deepest = int(np.diff(self.starts, append=len(runs)).max())

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands or would stand, and which are missing."""
        at = self.starts[hashes >> np.uint64(65 - len(self.starts).bit_length())]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        for _ in range(self.deepest):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        return at, np.flatnonzero(self.hashes[at] != hashes)

    def log_chances(self, texts: list[str]) -> np.ndarray:
        """Per text: how many of its characters this block judges, and the sum of their log chances in each language."""
        runs, first = character_runs(texts)
        own = (_before_last(runs) >= self.low) & (_before_last(runs) <= self.high)
        if not own.all():
            runs, first = runs[own], np.concatenate([[0], np.cumsum(own)])[first]
        at, missing = self._find(mix(runs))
        logs = np.take(self.logs, at, axis=0)
        distinct, place = np.unique(runs[missing], return_inverse=True)
        logs[missing] = np.log(self.chance(distinct)).astype(np.float32)[place]
        out = np.zeros((len(texts), 1 + logs.shape[1]))
        out[:, 0] = np.diff(first)
        full = np.flatnonzero(out[:, 0])
        if len(full):
            out[full, 1:] = np.add.reduceat(logs, first[full], axis=0, dtype=np.float64)
        return out


def _rows(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    if not len(keys):
        return np.full((len(wanted), values.shape[1]), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], default)


@dataclass
class LanguageModels:
    """All models: the stored ``counts`` of character runs and how they are cut into blocks."""

    counts: DataFrame  # lang, run, n
    languages: list[str]
    letters: _Level  # single characters; at most as many as there are UTF-16 code units
    ranges: list[tuple[int, int]]  # of the last character but one, for each block
    limits: dict[str, float]  # highest usual cross-entropy per language

    def _numbered(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        place = pa.compute.index_in(rows.column("lang"), pa.array(self.languages, pa.string()))
        return place.to_numpy(), rows.column("run").to_numpy().view(np.uint64), rows.column("n").to_numpy().astype(float)

    def block(self, low: int, high: int) -> ModelBlock:
        rows = self.counts.filter(f"{_BEFORE_LAST} between {low} and {high}").toArrow()
        return ModelBlock(low, high, *self._numbered(rows), self.letters)


def _models(counts: DataFrame, block_runs: int) -> LanguageModels:
    """Models from stored ``counts``, in blocks of about ``block_runs`` rows."""
    last, pair = F.expr("run & 65535"), F.expr("run & 4294967295")
    letters = (counts.select("lang", pair.alias("run")).distinct().groupBy("lang", last.alias("run"))
               .agg(F.count(F.lit(1)).alias("n")).toArrow())
    model = LanguageModels(counts, sorted(letters.column("lang").unique().to_pylist()), None, [], {})
    model.letters = _Level(*model._numbered(letters), len(model.languages))
    low, held = 0, 0
    for unit, n in sorted(counts.groupBy(F.expr(_BEFORE_LAST).alias("unit")).count().collect()):
        if held and held + n > block_runs:
            model.ranges.append((low, unit - 1))
            low, held = unit, 0
        held += n
    model.ranges.append((low, 0xFFFF))
    return model


def fit(labelled: DataFrame, *, usual: float = 0.995, block_runs: int = 1 << 21) -> LanguageModels:
    """Models of all languages in ``labelled`` (lang, text), from every one of its rows and all their character runs.

    A language's rejection limit is the cross-entropy that a share ``usual`` of its texts stays below. Every row counts
    for it, judged by models that learned from the other half of the rows; copies of a text lie in one half. The final
    models learn from both halves. A language with too few rows to tell that share has no limit. Rows without a language
    or text are left out.

    About ``block_runs`` runs are in memory at once, or those around one character, if they are more.
    """
    labelled = labelled.select("lang", "text").filter("lang is not null and text is not null")
    halves = [labelled.filter(F.pmod(F.xxhash64("lang", "text"), F.lit(2)) == k) for k in range(2)]
    counts = [saved(run_counts(half), "runs") for half in halves]
    every = counts[0].unionByName(counts[1]).groupBy("lang", "run").agg(F.sum("n").alias("n"))
    model = _models(saved(every, "runs"), block_runs)
    judged = [with_language(half, _models(others, block_runs)).filter("lang = lang_pred").select("lang", "entropy")
              for half, others in zip(halves, reversed(counts))]
    limits = judged[0].unionByName(judged[1]).groupBy("lang").agg(
        F.percentile_approx("entropy", usual, 10_000).alias("limit"), F.count(F.lit(1)).alias("n"))
    model.limits = dict(limits.filter(F.col("n") * (1 - usual) >= usual).select("lang", "limit").collect())
    return model


def with_language(docs: DataFrame, model: LanguageModels, text_col: str = "text") -> DataFrame:
    """``docs`` without the text and with ``lang_pred``, ``score``, ``entropy`` and ``rejected``.

    ``score`` is the chance of the language among all learned ones. A text that is null or has no letter, and any text
    where nothing was learned, gets ``und``, score 0, no entropy, and is rejected. Result columns replace old ones.
    """
    results = ["lang_pred", "score", "entropy", "rejected"]
    docs = docs.drop(*results)
    sums = free_name(docs, "log_chances")
    for place, (low, high) in enumerate(model.ranges):
        if place:  # each block reads the texts anew, so that a task holds one block at a time
            docs = saved(docs, "log-chances")
        docs = _with_log_chances(docs, model.block(low, high), text_col, sums, last=place == len(model.ranges) - 1)
    size, logs = F.get(sums, 0), F.slice(sums, F.lit(2), F.size(sums))
    best = F.array_max(logs)
    known = (size > 0) & (F.size(sums) > 1)
    names = F.array(*map(F.lit, [*model.languages, UNKNOWN]))
    limits = F.array(*(F.lit(float(model.limits.get(name, np.inf))) for name in [*model.languages, UNKNOWN]))
    place = F.array_position(logs, best).cast("int") - 1
    entropy = F.when(known, -best / size)
    return docs.select(
        *(F.col(f"`{c}`") for c in docs.columns if c != sums),
        F.when(known, F.get(names, place)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, 1 / F.aggregate(logs, F.lit(0.0), lambda total, x: total + F.exp(x - best))).otherwise(0.0).alias("score"),
        entropy.alias("entropy"), F.coalesce(entropy > F.get(limits, place), F.lit(True)).alias("rejected"))


def _with_log_chances(docs: DataFrame, block: ModelBlock, text_col: str, sums: str, last: bool) -> DataFrame:
    """``docs`` with what ``block`` adds to ``sums``: :meth:`ModelBlock.log_chances`, all 0 for texts without a letter.

    The text itself is dropped after the ``last`` block.
    """
    text_at, before = docs.columns.index(text_col), docs.columns.index(sums) if sums in docs.columns else None
    kept = [i for i in range(len(docs.columns)) if i != before and not (last and i == text_at)]
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        letter = regex.compile(r"\p{L}")
        for batch in batches:
            for a, b in slices(batch.column(text_at), _SLICE):
                rows = batch.slice(a, b - a)
                texts = rows.column(text_at).fill_null("").to_pylist()
                found = shared.value.log_chances([t if letter.search(t) else "" for t in texts])
                if before is not None:
                    found += rows.column(before).flatten().to_numpy().reshape(found.shape)
                offsets = np.arange(len(found) + 1, dtype=np.int32) * np.int32(found.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(i) for i in kept), pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))],
                    names=[*(batch.schema.names[i] for i in kept), sums])

    return docs.mapInArrow(add, T.StructType([*(docs.schema.fields[i] for i in kept), T.StructField(sums, T.ArrayType(T.DoubleType()))]))
