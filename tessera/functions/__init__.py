"""Column expressions shared by the operators: tokens, case classes, key hash and log parsing."""

from tessera.functions.parsing import (
    parse_double_or_zero,
    parse_int32,
    parse_int32_or_zero,
    parse_int64_or_zero,
    strip_trailing_whitespace,
    whitespace_fields,
)
from tessera.functions.text import (
    CASE_CLASSES,
    TOKEN_PATTERN,
    case_class,
    initial,
    key_hash_shard,
    starts_lower,
    starts_upper,
    tokens,
)

__all__ = [
    "CASE_CLASSES",
    "TOKEN_PATTERN",
    "case_class",
    "initial",
    "key_hash_shard",
    "parse_double_or_zero",
    "parse_int32",
    "parse_int32_or_zero",
    "parse_int64_or_zero",
    "starts_lower",
    "starts_upper",
    "strip_trailing_whitespace",
    "tokens",
    "whitespace_fields",
]
