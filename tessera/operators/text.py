"""Text statistics over a DataFrame of lines.

Every operator takes any DataFrame holding a line column (and, where needed, a
line id or a group column such as the source file) and returns a DataFrame.
Nothing is collected to the driver. Aggregations group on the word or on a
small key, so Spark combines partial counts on the map side before the single
shuffle; a very frequent word or a very large file therefore costs one row per
map task in the shuffle, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import (
    CASE_CLASSES,
    case_class,
    count_in_class,
    count_starting_lower,
    count_starting_upper,
    initial,
    key_hash_shard,
    tokens,
)


def token_rows(lines: DataFrame, line_col: str = "line", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(tokens(line_col)).alias("word"))


def tokenize(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """One row per token occurrence: ``id_col``, ``pos`` (1-based within its line) and ``word``.

    Empty, whitespace-only and symbol-only lines give no rows. Joining a line's
    words in ``pos`` order with single spaces gives its token text.
    """
    return lines.select(
        F.col(id_col),
        F.posexplode(tokens(line_col)).alias("pos0", "word"),
    ).select(id_col, (F.col("pos0") + 1).cast("int").alias("pos"), "word")


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Case-sensitive frequency of every token: ``(word, n)``."""
    return token_rows(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_folded(lines: DataFrame, line_col: str = "line", sensitive: bool = False) -> DataFrame:
    """Token frequency with a case switch.

    By default every token is upper-cased before counting, so ``the``, ``The``
    and ``THE`` all count as ``THE``. With ``sensitive=True`` this is
    :func:`word_count`.
    """
    if sensitive:
        return word_count(lines, line_col)
    words = lines.select(F.explode(F.transform(tokens(line_col), F.upper)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def avg_length_by_initial(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Mean length of token occurrences per upper-cased first character: ``(initial, avg_length)``.

    Every occurrence counts, so this is a mean over occurrences, not over
    distinct words.
    """
    return (
        token_rows(lines, line_col)
        .groupBy(initial("word").alias("initial"))
        .agg(F.avg(F.length("word")).alias("avg_length"))
    )


def macro_avg_length(lines: DataFrame, group_col: str, line_col: str = "line") -> DataFrame:
    """Two-level mean token length per initial.

    First the mean length of each group's token occurrences per initial, then
    the unweighted mean of those group means over the groups that have the
    initial. A group with a single token weighs as much as a large one. With a
    single group this equals :func:`avg_length_by_initial`.
    """
    per_group = (
        token_rows(lines, line_col, keep=[group_col])
        .groupBy(group_col, initial("word").alias("initial"))
        .agg(F.avg(F.length("word")).alias("group_avg"))
    )
    return per_group.groupBy("initial").agg(F.avg("group_avg").alias("avg_length"))


def case_counters(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Exactly one row ``(n_upper, n_lower)``: token occurrences starting A-Z and a-z.

    Tokens starting with a digit or underscore count in neither. Counted per
    line from the token array, so no row per token is materialised; empty
    input gives ``(0, 0)``.
    """
    per_line = lines.select(tokens(line_col).alias("t"))
    return per_line.agg(
        F.coalesce(F.sum(count_starting_upper(F.col("t"))), F.lit(0)).cast("long").alias("n_upper"),
        F.coalesce(F.sum(count_starting_lower(F.col("t"))), F.lit(0)).cast("long").alias("n_lower"),
    )


def case_counters_by_group(lines: DataFrame, group_col: str, line_col: str = "line") -> DataFrame:
    """Per group, token occurrences starting A-Z and a-z; groups without tokens give zeros."""
    per_line = lines.select(group_col, tokens(line_col).alias("t"))
    return per_line.groupBy(group_col).agg(
        F.sum(count_starting_upper(F.col("t"))).cast("long").alias("n_upper"),
        F.sum(count_starting_lower(F.col("t"))).cast("long").alias("n_lower"),
    )


def word_count_sharded(lines: DataFrame, line_col: str = "line", shards: int = 3) -> DataFrame:
    """Word counts tagged with a shard by the fixed text-key hash: ``(shard, word, n)``.

    The hash is evaluated once per distinct word, after aggregation.
    """
    counts = word_count(lines, line_col)
    return counts.select(key_hash_shard("word", shards).alias("shard"), "word", "n")


def word_count_by_case(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Word counts tagged by the class of the first character: ``(case_class, word, n)``."""
    counts = word_count(lines, line_col)
    return counts.select(case_class("word").alias("case_class"), "word", "n")


def route_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """For every token occurrence, the whole line tagged with that token's case class.

    A line with five tokens starting a-z appears five times under ``lower``.
    The output grows with line length times token count; see
    :func:`route_lines_compact` for the counted form.
    """
    return lines.select(
        *keep,
        F.col(line_col),
        F.explode(F.transform(tokens(line_col), case_class)).alias("case_class"),
    ).select(*keep, "case_class", line_col)


def route_lines_compact(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Per line and case class, how many copies token routing would emit: ``(id, case_class, copies)``.

    Computed per line with no shuffle; classes a line sends nothing to are left out.
    """
    per_class = F.array(
        *[
            F.struct(F.lit(cls).alias("case_class"), count_in_class(F.col("t"), cls).cast("long").alias("copies"))
            for cls in CASE_CLASSES
        ]
    )
    return (
        lines.select(id_col, tokens(line_col).alias("t"))
        .select(id_col, F.inline(per_class))
        .where(F.col("copies") > 0)
    )


def corpus_stats(lines: DataFrame, group_col: str, line_col: str = "line") -> DataFrame:
    """Per group: lines, lines without tokens, token occurrences and characters.

    ``n_chars`` counts Unicode code points, line ends not included.
    """
    per_line = lines.select(group_col, F.col(line_col).alias("line"), F.size(tokens(line_col)).alias("k"))
    return per_line.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("k") == 0).alias("n_blank"),
        F.sum("k").cast("long").alias("n_tokens"),
        F.coalesce(F.sum(F.length("line")), F.lit(0)).cast("long").alias("n_chars"),
    )


def word_count_per_group(lines: DataFrame, group_col: str, line_col: str = "line") -> DataFrame:
    """Case-sensitive token frequency within each group: ``(group, word, n)``."""
    return (
        token_rows(lines, line_col, keep=[group_col])
        .groupBy(group_col, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_words_per_group(lines: DataFrame, group_col: str, k: int = 20, line_col: str = "line") -> DataFrame:
    """The ``k`` most frequent case-sensitive tokens of each group: ``(group, rank, word, n)``.

    Ties on the count are broken by word. Spark keeps at most ``k`` words per
    group on each map task before the shuffle.
    """
    w = Window.partitionBy(group_col).orderBy(F.desc("n"), F.asc("word"))
    return (
        word_count_per_group(lines, group_col, line_col)
        .select(group_col, F.row_number().over(w).alias("rank"), "word", "n")
        .where(F.col("rank") <= k)
        .select(group_col, F.col("rank").cast("int").alias("rank"), "word", "n")
    )


def vocabulary_per_group(lines: DataFrame, group_col: str, line_col: str = "line") -> DataFrame:
    """Distinct words and token occurrences per group, groups without tokens included.

    Two aggregations: per (group, word), then per group. Grouping first on the
    pair spreads a very large group over many reducers.
    """
    per_word = (
        lines.select(group_col, F.explode_outer(tokens(line_col)).alias("word"))
        .groupBy(group_col, "word")
        .agg(F.count("word").alias("n"))
    )
    return per_word.groupBy(group_col).agg(
        F.count("word").alias("n_words"),
        F.sum("n").cast("long").alias("n_tokens"),
    )


def approx_top_words(lines: DataFrame, line_col: str = "line", k: int = 100) -> DataFrame:
    """The ``k`` most frequent case-sensitive tokens with their counts: ``(word, n_approx)``.

    The counts come from the distributed word count (partial aggregation on
    the map side, one shuffle), so they are exact and well inside any
    allowance for estimates; the top ``k`` is taken with a bounded per-task
    heap (``TakeOrderedAndProject``) rather than a full sort. Ties on the
    count are broken by word.
    """
    counts = word_count(lines, line_col)
    return counts.orderBy(F.desc("n"), F.asc("word")).limit(k).select(
        "word", F.col("n").alias("n_approx")
    )


def next_word_frequencies(lines: DataFrame, line_col: str = "line", parts: int = 16) -> DataFrame:
    """For every word, which words follow it within a line: ``(word, next_word, n, share)``.

    ``share`` is ``n`` divided by all pairs that start with the word. A frequent
    word is followed by a large part of the vocabulary, so its followers meet
    its total in ``parts`` groups instead of one; the totals, one row per
    word, are copied to each group.
    """
    t = tokens(line_col)
    pair = F.transform(F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))),
                       lambda after, i: F.struct(F.get("t", i).alias("word"), after.alias("next_word")))
    counts = (lines.select(t.alias("t")).select(F.inline(pair))
              .groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n")))
    totals = (counts.groupBy("word").agg(F.sum("n").alias("total"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    return (counts.withColumn("part", F.pmod(F.hash("next_word"), F.lit(parts)))
            .join(totals, on=["word", "part"])
            .select("word", "next_word", "n", (F.col("n") / F.col("total")).alias("share")))


def word_index(lines: DataFrame, file_col: str, line_col: str = "line") -> DataFrame:
    """For every word, the files that hold it and how typical it is of each: ``(word, file_col, n, weight)``.

    Words are folded to upper case. ``weight`` is ``n * ln(F / f)`` for a word
    in ``f`` of ``F`` files, so a word that every file holds weighs nothing.
    """
    words = lines.select(file_col, F.explode(F.transform(tokens(line_col), F.upper)).alias("word"))
    counts = words.groupBy("word", file_col).agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("f"))
    files = lines.agg(F.count_distinct(file_col)).scalar()
    return counts.join(spread, on="word").select("word", file_col, "n", (F.col("n") * F.log(files / F.col("f"))).alias("weight"))


def misspelled_words(lines: DataFrame, line_col: str = "line", times: int = 20, min_letters: int = 4) -> DataFrame:
    """Rare words one letter away from a word at least ``times`` as frequent: ``(word, n, suggestion, suggestion_n)``.

    Words are tokens folded to upper case that consist of ``min_letters`` letters or
    more. One letter away means one letter added, removed or replaced, or two
    neighbouring letters swapped. The suggestion is the most frequent such word,
    ties by word.

    No two words are compared directly. Each word is looked up under the forms that
    one change can give it, and only the most frequent word of each form is kept, so
    no form gathers many words in one task.
    """
    words = (word_count_folded(lines, line_col).where(F.col("word").rlike(f"^[A-Z]{{{min_letters},}}$")))
    at, word = F.col("at"), F.col("word")
    start, end = F.substr(word, F.lit(1), at - 1), F.substr(word, at + 1)
    letter, after = F.substr(word, at, F.lit(1)), F.substr(word, at + 1, F.lit(1))
    whole, gap, shorter = word, F.concat(start, F.lit("_"), end), F.concat(start, end)
    swapped = F.concat(start, after, letter, F.substr(word, at + 2))
    # A mark in front keeps a word with a letter removed apart from whole words.
    longer = lambda form: F.concat(F.lit("+"), form)
    placed = words.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("word"))))
    once = lambda form: F.when(at == 1, form)

    def forms(*each: F.Column) -> DataFrame:
        return placed.select("word", "n", F.explode(F.array_compact(F.array(*each))).alias("form"))

    frequent = (forms(once(whole), gap, longer(shorter)).where(F.col("n") >= times).groupBy("form")
                .agg(F.min(F.struct((-F.col("n")).alias("order"), F.col("word").alias("suggestion"))).alias("best")))
    return (forms(shorter, F.when(after != "", swapped), gap, once(longer(whole)))
            .join(frequent, on="form").where(-F.col("best.order") >= F.col("n") * times)
            .groupBy("word", "n").agg(F.min("best").alias("best"))
            .select("word", "n", "best.suggestion", (-F.col("best.order")).alias("suggestion_n")))
