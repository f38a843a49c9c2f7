"""Secrets in texts: known forms, and strings that look random to a character model.

Known forms are assigned passwords and tokens, access key ids and long hexadecimal strings. Beyond those, two Markov
models say how likely each character follows the one before: one learned from secrets, one from ordinary words and
identifiers. A long string whose log-likelihood ratio favours the first is reported too. Everything runs in built-in
column functions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.matches import matches
from tessera.llm.storage import free_name, saved

#: An assigned secret: its second group, which needs this many characters.
_ASSIGNED = r"""(?i)(?=[aps-t])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ASSIGNED_LENGTH = 6
#: Strings that the models judge: long runs of the characters that keys, hashes and identifiers are written in.
_LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
#: Known forms that can only stand within such a string.
_WITHIN_LONG = {"access": "AKIA[A-Z0-9]{16,}", "hex": "(?<![0-9a-f])[0-9a-f]{24,}+"}
#: What random keys are written in.
_ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_",
              string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits, string.digits + "ABCDEF")
#: All kinds of spans, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")


def _pairs(token: Column) -> Column:
    """Each character of an ASCII string with the one before, as one number below 128 * 128."""
    codes = F.transform(F.filter(F.split(token, ""), lambda c: c != ""), F.ascii)
    return F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                      lambda a, b: a * 128 + b)


def _screened(docs: DataFrame, text_col: str) -> tuple[DataFrame, Column, Column, Column]:
    """``docs`` with two notes per text, the text, and these notes: whether it has long strings and assigned secrets."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    long, assigned = free_name(docs, "has_long"), free_name(docs, "has_assigned")
    screened = docs.withColumns({long: text.rlike(_LONG), assigned: text.rlike("[:=]") & text.rlike(_ASSIGNED)})
    return screened, text, F.col(long), F.col(assigned)


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples for ``fit`` from a corpus itself: ``token``, each long string, and ``secret``, whether it is of a known form."""
    screened, text, long, assigned = _screened(docs.select(text_col), text_col)
    values = F.when(assigned, F.regexp_extract_all(text, F.lit(_ASSIGNED), F.lit(2))).otherwise(F.expr("cast(array() as array<string>)"))
    token = F.col("token")
    return (screened.filter(long)
            .select(F.explode(F.regexp_extract_all(text, F.lit(_LONG), F.lit(0))).alias("token"), values.alias("values"))
            .select("token", (F.array_contains("values", token) | token.rlike("|".join(_WITHIN_LONG.values()))).alias("secret")))


def _score(token: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of a string per pair of its characters."""
    pairs = _pairs(token)
    return F.aggregate(pairs, F.lit(0.0), lambda s, pair: s + F.element_at(ratios, pair + 1)) / F.size(pairs)


@dataclass
class SecretModel:
    ratios: list[float]  # of each character after each other, secret against ordinary
    least: float  # what a string must score per pair of characters to look random


def _usual_score(ratios: np.ndarray) -> float:
    """What 99 of 100 random strings of 32 characters reach, whichever of the alphabets they are written in."""
    random = np.random.default_rng(0)
    drawn = (random.choice([ord(c) for c in alphabet], (10_000, 32)) for alphabet in _ALPHABETS)
    return min(float(np.quantile(ratios[codes[:, :-1] * 128 + codes[:, 1:]].mean(1), 0.01)) for codes in drawn)


def fit(samples: DataFrame) -> SecretModel:
    """A model of secrets against ordinary strings, from every sample (token, secret) and random strings of several alphabets.

    Random strings of each alphabet weigh as much as all secrets among the samples, so keys in a form that the samples
    lack are found too. The least score lies halfway between what random strings and what ordinary samples usually score,
    or at the first where that is lower. At most 2 * 128 * 128 counts reach the driver.
    """
    samples = saved(samples.filter(F.col("token").isNotNull() & F.col("secret").isNotNull()).select("token", "secret"), "strings")
    counts = {True: np.zeros(128 * 128), False: np.zeros(128 * 128)}
    for secret, pair, n in samples.select("secret", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy("secret", "pair").count().collect():
        counts[secret][pair] = n
    random = np.zeros(128 * 128)
    for alphabet in _ALPHABETS:
        codes = np.array([ord(c) for c in alphabet])
        random[(codes[:, None] * 128 + codes).ravel()] += 1 / len(codes) ** 2
    counts[True] += random * max(counts[True].sum(), 1 << 16)

    def by_first(n: np.ndarray) -> np.ndarray:
        return np.repeat(n.reshape(128, 128).sum(1), 128)

    # Where few samples tell, both kinds are taken to be random, which favours neither.
    prior = (random + 1e-5) / by_first(random + 1e-5)

    def logs(n: np.ndarray) -> np.ndarray:
        return np.log((n + 32 * prior) / (by_first(n) + 32))

    ratios = logs(counts[True]) - logs(counts[False])
    usual = _usual_score(ratios)
    ordinary = samples.filter(~F.col("secret") & (F.length("token") > 1)).agg(
        F.percentile_approx(_score(F.col("token"), F.lit(ratios)), 0.999, 10_000)).first()[0]
    return SecretModel(ratios.tolist(), usual if ordinary is None else min(usual, (usual + ordinary) / 2))


def _span(match: Column, kind: str, offset: Column | int = 0) -> Column:
    return F.struct((match["start"] + offset).alias("start"), F.lit(KINDS.index(kind)).alias("order"),
                    (match["end"] + offset).alias("end"), F.lit(kind).alias("kind"))


def _within(long: Column, kind: str) -> Column:
    """Spans of a known form in all long strings."""
    return F.flatten(F.transform(long, lambda outer: F.transform(
        matches(outer["found"], _WITHIN_LONG[kind], outer["found"].rlike(_WITHIN_LONG[kind])),
        lambda m: _span(m, kind, outer["start"]))))


def with_secrets(docs: DataFrame, model: SecretModel, into: str = "secrets", *, text_col: str = "text",
                 least: float | None = None) -> DataFrame:
    """``docs`` with all secrets in each text: an array of ``start``, ``order``, ``end`` and ``kind``, by start and kind.

    Spans of the known forms are always there. A string counts as ``random`` where it overlaps none of those and its
    log-likelihood ratio is at least ``least`` per pair of characters, by default the model's own limit. A null text has no secrets. A column already
    named ``into`` is replaced.
    """
    docs = docs.drop(into)
    screened, text, has_long, has_assigned = _screened(docs, text_col)
    ratios = F.lit(np.array(model.ratios))  # one constant of the plan
    limit = model.least if least is None else least

    def looks_random(long: Column) -> Column:
        return _score(long["found"], ratios) >= limit

    own = [F.col(f"`{c}`") for c in docs.columns]
    long, known = free_name(screened, "long_strings"), free_name(screened, "known_forms")
    found = screened.select("*", matches(text, _LONG, has_long).alias(long))
    assigned = F.transform(F.filter(matches(text, _ASSIGNED, has_assigned, group=2), lambda m: F.length(m["found"]) >= _ASSIGNED_LENGTH),
                           lambda m: _span(m, "assign"))
    found = found.select("*", F.concat(assigned, *(_within(F.col(long), kind) for kind in _WITHIN_LONG)).alias(known))
    others = F.filter(F.transform(F.filter(long, looks_random), lambda m: _span(m, "random")), lambda g: ~F.exists(
        known, lambda k: (k["start"] < g["end"]) & (g["start"] < k["end"])))
    return found.select(*own, F.array_sort(F.concat(known, others)).alias(into))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def number_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
