"""Column expressions on small hand-made rows, including odd ones, against plain-Python rules."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tessera.functions import parsing, text
from tessera.operators import pageviews as pv


def _one_column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_tokens_split_on_every_non_ascii_word_character(spark):
    lines = ["Hello, world!", "café don't x-ray", "", None, "  __init__ 42nd\tÉcole", "ÄÖÜ", "a b"]
    got = [r[0] for r in _one_column(spark, lines).select(text.tokens("s")).collect()]
    want = [re.findall(r"[A-Za-z0-9_]+", s) if s is not None else [] for s in lines]
    assert got == want


def test_case_class_and_initial(spark):
    words = ["apple", "Zebra", "9lives", "_x", "a", "Z"]
    rows = _one_column(spark, words).select(text.case_class("s"), text.initial("s")).collect()
    assert [tuple(r) for r in rows] == [
        ("lower", "A"), ("upper", "Z"), ("other", "9"), ("other", "_"), ("lower", "A"), ("upper", "Z"),
    ]


def _text_key_shard(word: str, shards: int = 3) -> int:
    h = 1
    for ch in word:
        h = (31 * h + ord(ch)) & 0xFFFFFFFF
    h = h - (1 << 32) if h >= (1 << 31) else h
    return (h & 0x7FFFFFFF) % shards


def test_key_hash_shard_matches_the_fixed_text_hash(spark):
    words = ["a", "the", "Zebra", "x" * 200, "_", "0", "antidisestablishmentarianism", "ab", "ba"]
    got = [r[0] for r in _one_column(spark, words).select(text.key_hash_shard("s")).collect()]
    assert got == [_text_key_shard(w) for w in words]


def test_parse_int32_accepts_signed_unicode_digits_in_range(spark):
    cases = {
        "42": 42, "+7": 7, "-13": -13, "007": 7, "٣٤": 34, "१२३": 123, "2147483647": 2147483647,
        "-2147483648": -2147483648, "2147483648": None, "1.5": None, "": None, " 1": None, "1e3": None,
        "abc": None, "-": None, "12x": None,
    }
    got = [r[0] for r in _one_column(spark, list(cases)).select(parsing.parse_int32("s")).collect()]
    assert got == list(cases.values())
    zero = [r[0] for r in _one_column(spark, ["x", None, "5"]).select(parsing.parse_int32_or_zero("s")).collect()]
    assert zero == [0, 0, 5]


def test_whitespace_fields_keep_a_leading_empty_field(spark):
    lines = ["en Main_Page 3 100", "  en a 1 2", "en\tb\x0b4\x0c5\r\n", "en c", "fr d 1 2 extra  \t"]
    got = [r[0] for r in _one_column(spark, lines).select(parsing.whitespace_fields("s")).collect()]
    want = [re.split(r"[ \t\n\x0b\x0c\r]+", s.rstrip(" \t\n\x0b\x0c\r")) for s in lines]
    assert got == want


def test_parse_pageviews_on_odd_lines(spark):
    # Made-up log lines for the test.
    lines = [
        "en Main_Page 12 3400",
        "EN.b Book 5 10",           # project code merges into its language, lower-cased
        "de Seite bad 1",           # count that does not parse becomes 0
        "fr Page",                  # too short: dropped
        "en Main_Page 12 3400",     # repeated line counts again
        "en\\.x Hidden 3 1",        # excluded code is parsed here, filtered later; language ends at the dot
        "  ja Title 1 1",           # leading whitespace: empty code, fields shift right
        "es Página 99999999999 1",  # out of 32-bit range becomes 0
    ]
    df = _one_column(spark, lines, "line string")
    got = [tuple(r) for r in pv.parse_pageviews(df).collect()]
    assert got == [
        ("en", "en", "Main_Page", 12),
        ("EN.b", "en", "Book", 5),
        ("de", "de", "Seite", 0),
        ("en", "en", "Main_Page", 12),
        ("en\\.x", "en\\", "Hidden", 3),
        ("", "", "ja", 0),
        ("es", "es", "Página", 0),
    ]
    kept = pv.filter_projects(pv.parse_pageviews(df))
    assert sorted(r["title"] for r in kept.collect()) == ["Book", "Main_Page", "Main_Page", "Página", "Seite", "ja"]
    main = pv.filter_projects(pv.parse_pageviews(df), main_only=True)
    assert sorted(r["title"] for r in main.collect()) == ["Main_Page", "Main_Page", "Página", "Seite", "ja"]


def test_page_totals_count_repeats_and_sum_visits(spark):
    lines = ["en A 1 0", "en A 2 0", "EN A 4 0", "en B x 0", "en.d A 8 0"]
    totals = pv.page_totals(pv.clean_pageviews(_one_column(spark, lines, "line string")))
    got = sorted(tuple(r) for r in totals.select("language", "title", "n_records", "visits").collect())
    assert got == [("en", "A", 4, 15), ("en", "B", 1, 0)]


def test_first_arrivals_keep_earliest_copy(spark):
    rows = [
        ("f1", 1, "2024-01-01 00:00:00", "en A 1 0"),
        ("f1", 1, "2024-01-02 00:00:00", "en A 1 0"),
        ("f1", 1, "2024-01-01 00:00:00", "en A 1 0"),
        ("f1", 2, "2024-01-03 00:00:00", "en B 1 0"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, received_at string, line string").withColumn(
        "received_at", F.to_timestamp("received_at"))
    got = sorted((r["file_name"], r["line_no"], str(r["received_at"])) for r in pv.first_arrivals(df).collect())
    assert got == [("f1", 1, "2024-01-01 00:00:00"), ("f1", 2, "2024-01-03 00:00:00")]
