"""Column expressions for word tokens.

A token is a maximal run of ASCII letters, ASCII digits and underscore. Every
other character separates tokens, so accented and non-Latin letters, non-ASCII
digits, apostrophes and hyphens all split words: ``café`` gives ``caf`` and
``don't`` gives ``don`` and ``t``. Case is kept.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a token is made of: ASCII letters, ASCII digits and underscore.
TOKEN_PATTERN = r"[A-Za-z0-9_]+"

LOWER = "lower"
UPPER = "upper"
OTHER = "other"
CASE_CLASSES = (LOWER, UPPER, OTHER)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: str | Column) -> Column:
    """Array of the tokens of ``line`` in order; a null line gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def initial(word: str | Column) -> Column:
    """First character of a token, upper-cased (at most 37 values: A-Z, 0-9, _)."""
    return F.upper(F.substring(_col(word), 1, 1))


def starts_upper(word: str | Column) -> Column:
    """True when the first character is an ASCII capital A-Z."""
    first = F.substring(_col(word), 1, 1)
    return (first >= F.lit("A")) & (first <= F.lit("Z"))


def starts_lower(word: str | Column) -> Column:
    """True when the first character is an ASCII small letter a-z."""
    first = F.substring(_col(word), 1, 1)
    return (first >= F.lit("a")) & (first <= F.lit("z"))


def case_class(word: str | Column) -> Column:
    """'lower' for a first character a-z, 'upper' for A-Z, 'other' for a digit or '_'."""
    return (
        F.when(starts_lower(word), F.lit(LOWER))
        .when(starts_upper(word), F.lit(UPPER))
        .otherwise(F.lit(OTHER))
    )


def count_starting_upper(token_array: Column) -> Column:
    """Number of tokens in an array whose first character is A-Z."""
    return F.size(F.filter(token_array, starts_upper))


def count_starting_lower(token_array: Column) -> Column:
    """Number of tokens in an array whose first character is a-z."""
    return F.size(F.filter(token_array, starts_lower))


def count_in_class(token_array: Column, cls: str) -> Column:
    """Number of tokens in an array that fall in case class ``cls``."""
    return F.size(F.filter(token_array, lambda t: case_class(t) == F.lit(cls)))


def key_hash_shard(word: str | Column, shards: int = 3) -> Column:
    """Shard of a word under the fixed text-key hash.

    H starts at 1 and becomes ``31 * H + code`` for each character from left
    to right; the shard is ``(H mod 2^31) mod shards``. Reducing modulo 2^31
    at every step gives the same residue as exact arithmetic and keeps the fold
    inside 64-bit integers. Tokens are ASCII, so a character's code is its byte.
    """
    codes = F.transform(F.split(_col(word), ""), lambda ch: F.ascii(ch).cast("long"))
    h = F.aggregate(
        codes,
        F.lit(1).cast("long"),
        lambda acc, code: F.pmod(acc * F.lit(31) + code, F.lit(2**31).cast("long")),
    )
    return F.pmod(h, F.lit(shards).cast("long")).cast("int")
