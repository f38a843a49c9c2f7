"""Properties over generated inputs: totals agree, shards partition the counts, a single group's
two-level mean is the plain mean, results do not depend on partitioning, ordered conditional
puts match a one-request-at-a-time replay, and log lines parse as a plain model of the rules says."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from support import CELLS, CHECKS, assert_same_rows, replay_conditional_puts
from tessera.operators import cells as cell_ops
from tessera.operators import pageviews as pv
from tessera.operators import text as text_ops

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Letters of both cases, digits, underscore, and separators including non-ASCII letters.
_CHARS = st.sampled_from(list("aAbBzZ09_ -.,'\t") + ["é", "ß", "Ж", "٣"])
LINES = st.lists(st.text(_CHARS, max_size=30), min_size=0, max_size=25)


def _lines_df(spark, lines, partitions=None):
    df = spark.createDataFrame([(i, "g%d" % (i % 3), s) for i, s in enumerate(lines)],
                               "line_id long, grp string, line string")
    return df.repartition(partitions) if partitions else df


def _python_tokens(lines):
    return [w for s in lines for w in re.findall(r"[A-Za-z0-9_]+", s)]


@SETTINGS
@given(lines=LINES)
def test_word_counts_sum_to_the_token_total(spark, lines):
    df = _lines_df(spark, lines)
    counts = {r["word"]: r["n"] for r in text_ops.word_count(df).collect()}
    assert counts == dict(Counter(_python_tokens(lines)))
    assert sum(counts.values()) == df.select(text_ops.tokens("line").alias("t")).selectExpr(
        "coalesce(sum(size(t)), 0)").first()[0]


@SETTINGS
@given(lines=LINES)
def test_shards_partition_the_word_counts(spark, lines):
    df = _lines_df(spark, lines)
    sharded = [tuple(r) for r in text_ops.word_count_sharded(df).select("shard", "word", "n").collect()]
    assert all(0 <= shard < 3 for shard, _, _ in sharded)
    assert len({w for _, w, _ in sharded}) == len(sharded)
    assert {w: n for _, w, n in sharded} == {r["word"]: r["n"] for r in text_ops.word_count(df).collect()}


@SETTINGS
@given(lines=LINES)
def test_one_group_two_level_mean_is_the_plain_mean(spark, lines):
    df = _lines_df(spark, lines).selectExpr("'all' AS grp", "line")
    plain = {r["initial"]: r["avg_length"] for r in text_ops.avg_length_by_initial(df).collect()}
    grouped = {r["initial"]: r["avg_length"] for r in text_ops.macro_avg_length(df, "grp").collect()}
    assert plain.keys() == grouped.keys()
    assert all(abs(plain[k] - grouped[k]) <= 1e-9 * max(1.0, plain[k]) for k in plain)


@SETTINGS
@given(lines=LINES, partitions=st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, lines, partitions):
    one = _lines_df(spark, lines, 1)
    many = _lines_df(spark, lines, partitions)
    for op in (text_ops.word_count, text_ops.case_counters, text_ops.avg_length_by_initial):
        assert_same_rows([tuple(r) for r in op(many).collect()], [tuple(r) for r in op(one).collect()])
    assert_same_rows([tuple(r) for r in text_ops.macro_avg_length(many, "grp").collect()],
                     [tuple(r) for r in text_ops.macro_avg_length(one, "grp").collect()])


_ROWS = st.sampled_from(["r1", "r2"])
_COLS = st.sampled_from(["a", "b"])
_VALUES = st.sampled_from(["", "x", "y"])


@st.composite
def _checks_log(draw):
    n = draw(st.integers(min_value=0, max_value=20))
    log = []
    for seq in range(1, n + 1):
        guard_row = draw(_ROWS)
        row = guard_row if draw(st.integers(0, 5)) else draw(_ROWS)
        expected = draw(st.one_of(st.none(), _VALUES))
        log.append((seq, guard_row, "cf", draw(_COLS), expected, row, "cf", draw(_COLS), 100 + seq,
                    draw(_VALUES)))
    return log


@SETTINGS
@given(stored_values=st.lists(st.tuples(_ROWS, _COLS, _VALUES), max_size=4, unique_by=lambda t: t[:2]),
       checks=_checks_log())
def test_ordered_conditional_puts_match_a_sequential_replay(spark, stored_values, checks):
    stored = [(r, "cf", c, 1, v) for r, c, v in stored_values]
    table, outcomes = cell_ops.apply_conditional_puts(spark.createDataFrame(stored, CELLS),
                                                      spark.createDataFrame(checks, CHECKS))
    want, applied = replay_conditional_puts(stored, checks)
    assert_same_rows([tuple(r) for r in outcomes.collect()], want)
    assert_same_rows([tuple(r) for r in table.collect()], stored + applied)


_WS = " \t\n\x0b\x0c\r"
_CODES = st.sampled_from(["en", "EN", "en.b", "de.m.q", "en\\.x", "", ".", "..", "fr"])
_TITLES = st.sampled_from(["Main_Page", "Café", "A", "a", "Ж", "x.y"])
_COUNTS = st.sampled_from(["0", "12", "-3", "+4", "٣٤", "2147483647", "2147483648", "1.5", "1e3", "1_000", "x", ""])
_SEPS = st.sampled_from([" ", "\t", "  ", " \x0b"])


@st.composite
def _log_line(draw):
    fields = [draw(_CODES), draw(_TITLES), draw(_COUNTS), draw(st.sampled_from(["100", "x", ""]))]
    fields = fields[: draw(st.integers(min_value=1, max_value=4))] + draw(st.lists(_TITLES, max_size=2))
    line = "".join(f + draw(_SEPS) for f in fields)
    return draw(st.sampled_from(["", " "])) + line + draw(st.sampled_from(["", " ", "\r", "\t "]))


def _python_parse(line):
    fields = re.split("[" + re.escape(_WS) + "]+", line.rstrip(_WS))
    if len(fields) < 4:
        return None
    text = fields[2]
    value = 0
    # \d matches decimal digits of every script, as the parser accepts.
    if re.fullmatch(r"[+-]?\d+", text):
        digits = "".join(str(int(ch)) if ch.isdigit() else ch for ch in text)
        parsed = int(digits)
        if -(2 ** 31) <= parsed < 2 ** 31:
            value = parsed
    return fields[0], fields[0].split(".")[0].lower(), fields[1], value


@SETTINGS
@given(lines=st.lists(_log_line(), max_size=30))
def test_log_parsing_matches_a_plain_model(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    want = [p for p in map(_python_parse, lines) if p is not None]
    assert_same_rows([tuple(r) for r in pv.parse_pageviews(df).collect()], want)
    kept = [p for p in want if "\\." not in p[0]]
    statuses = [r["status"] for r in pv.validate_pageview_lines(df).collect()]
    assert statuses.count("ok") + statuses.count("bad_visits") == len(kept)
    totals = pv.page_totals(pv.clean_pageviews(df)).collect()
    assert sum(r["n_records"] for r in totals) == len(kept)
    assert sum(r["visits"] for r in totals) == sum(p[3] for p in kept)
