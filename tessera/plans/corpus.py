"""Text-statistics queries over the ``corpus_lines`` table of a folder.

Each function takes a session and the folder holding the tables and returns
a DataFrame. Jobs that write files put them in a new folder under the shared
checkpoint folder of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import text as ops
from tessera.plans import inputs, text_jobs
from tessera.session import fresh_dir


def _lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return inputs.corpus_lines(spark, folder, *columns)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence of every corpus line: ``(line_id, pos, word)``."""
    return ops.tokenize(_lines(spark, folder, "line_id", "line"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive frequency of every token: ``(word, n)``."""
    return ops.word_count(_lines(spark, folder, "line"))


def word_count_folded(spark: SparkSession, folder: str, sensitive: bool = False) -> DataFrame:
    """Token frequency, upper-cased unless ``sensitive``: ``(word, n)``."""
    return ops.word_count_folded(_lines(spark, folder, "line"), sensitive=sensitive)


def avg_length_by_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Mean token length per upper-cased initial: ``(initial, avg_length)``."""
    return ops.avg_length_by_initial(_lines(spark, folder, "line"))


def macro_avg_length(spark: SparkSession, folder: str) -> DataFrame:
    """Mean token length per initial within each file, then averaged over files."""
    return ops.macro_avg_length(_lines(spark, folder, "file_name", "line"), "file_name")


def case_counters(spark: SparkSession, folder: str) -> DataFrame:
    """One row of corpus totals: tokens starting A-Z and a-z."""
    return ops.case_counters(_lines(spark, folder, "line"))


def word_count_sharded(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts tagged with one of three shards by the fixed key hash."""
    return ops.word_count_sharded(_lines(spark, folder, "line"), shards=3)


def word_count_by_case(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts tagged with the case class of the first character."""
    return ops.word_count_by_case(_lines(spark, folder, "line"))


def route_lines_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Per line and case class, the copies token routing would emit."""
    return ops.route_lines_compact(_lines(spark, folder, "line_id", "line"))


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, blank lines, token occurrences and characters."""
    return ops.corpus_stats(_lines(spark, folder, "file_name", "line"), "file_name")


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive token frequency within each file: ``(file_name, word, n)``."""
    return ops.word_count_per_group(_lines(spark, folder, "file_name", "line"), "file_name")


def word_count_per_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive token frequency within each collection: ``(collection, word, n)``.

    Lines whose collection is unknown (null) form one group of their own.
    """
    return ops.word_count_per_group(_lines(spark, folder, "collection", "line"), "collection")


def top_words_per_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent case-sensitive tokens of each collection, ranked."""
    return ops.top_words_per_group(_lines(spark, folder, "collection", "line"), "collection", k=20)


def vocabulary_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words and token occurrences per file, files without tokens included."""
    return ops.vocabulary_per_group(_lines(spark, folder, "file_name", "line"), "file_name")


def case_counters_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, tokens starting A-Z and a-z."""
    return ops.case_counters_by_group(_lines(spark, folder, "file_name", "line"), "file_name")


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent case-sensitive tokens with their counts."""
    return ops.approx_top_words(_lines(spark, folder, "line"), k=100)


def next_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """For every word, the words that follow it within a line, as counts and shares."""
    return ops.next_word_frequencies(_lines(spark, folder, "line"))


def misspelled_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Likely typing and scanning errors: rare words one letter away from a much more frequent one."""
    return ops.misspelled_words(_lines(spark, folder, "line"))


# --- jobs that write text -------------------------------------------------------------

def write_kv_text(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts written as sorted ``word<TAB>n`` files, read back in order: ``(pos, line)``."""
    out = fresh_dir(spark, "word_counts_text")
    return text_jobs.word_count_text_positions(_lines(spark, folder, "line"), out)


def word_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """The search index of the corpus: for every word, the files that hold it and its weight in each."""
    return text_jobs.word_index_job(_lines(spark, folder, "file_name", "line"), fresh_dir(spark, "word_index"))


def word_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean token length per initial, written as one sorted text file and read back."""
    return text_jobs.word_length_report(_lines(spark, folder, "line"), fresh_dir(spark, "word_length_report"))


def word_length_grouped_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file then across-file mean token length per initial, written as one sorted file."""
    return text_jobs.word_length_grouped_report(
        _lines(spark, folder, "file_name", "line"), "file_name", fresh_dir(spark, "word_length_grouped_report")
    )


def word_count_case_option_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts with the session's case option (folded by default), written as one sorted file."""
    return text_jobs.word_count_case_option_report(
        _lines(spark, folder, "line"), fresh_dir(spark, "word_count_case_option_report")
    )


def case_counter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Case totals gathered as job metrics while writing no records."""
    return text_jobs.case_counter_job(_lines(spark, folder, "line"))


def sharded_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts written to three shard outputs, each sorted by word, and read back."""
    return text_jobs.sharded_word_count_job(_lines(spark, folder, "line"), fresh_dir(spark, "sharded_word_count"))


def case_class_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts written to one output per case class, each sorted by word, and read back."""
    return text_jobs.case_class_word_count_job(
        _lines(spark, folder, "line"), fresh_dir(spark, "case_class_word_count")
    )


def line_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line written once per token under the token's case class."""
    return text_jobs.line_routing_job(_lines(spark, folder, "line_id", "line"), fresh_dir(spark, "line_routing"))


# --- expected results as DuckDB SQL, over the table ``corpus_lines`` ------------------
# Used by the tests to check the queries above; each names what it computes.

_TOKENS = "regexp_extract_all(line, '[A-Za-z0-9_]+')"
_TOKEN_ROWS = f"(SELECT file_name, line_id, unnest({_TOKENS}) AS word FROM corpus_lines)"
_CASE_CLASS = ("CASE WHEN ascii(word) BETWEEN 97 AND 122 THEN 'lower' "
               "WHEN ascii(word) BETWEEN 65 AND 90 THEN 'upper' ELSE 'other' END")

TOKENIZE_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, word
FROM (SELECT line_id, unnest(t) AS word, unnest(generate_series(1, len(t))) AS pos
      FROM (SELECT line_id, {_TOKENS} AS t FROM corpus_lines))
"""

WORD_COUNT_SQL = f"SELECT word, CAST(count(*) AS BIGINT) AS n FROM {_TOKEN_ROWS} GROUP BY word"

WORD_COUNT_FOLDED_SQL = f"SELECT upper(word) AS word, CAST(count(*) AS BIGINT) AS n FROM {_TOKEN_ROWS} GROUP BY 1"

AVG_LENGTH_BY_INITIAL_SQL = f"""
SELECT upper(left(word, 1)) AS initial, avg(length(word)) AS avg_length FROM {_TOKEN_ROWS} GROUP BY 1
"""

MACRO_AVG_LENGTH_SQL = f"""
SELECT initial, avg(file_avg) AS avg_length
FROM (SELECT file_name, upper(left(word, 1)) AS initial, avg(length(word)) AS file_avg
      FROM {_TOKEN_ROWS} GROUP BY 1, 2)
GROUP BY initial
"""

CASE_COUNTERS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE ascii(word) BETWEEN 65 AND 90) AS BIGINT) AS n_upper,
       CAST(count(*) FILTER (WHERE ascii(word) BETWEEN 97 AND 122) AS BIGINT) AS n_lower
FROM {_TOKEN_ROWS}
"""

WORD_COUNT_SHARDED_SQL = f"""
SELECT CAST(list_reduce(list_prepend(1, list_transform(string_split(word, ''), lambda ch: ascii(ch))),
                        lambda h, c: (h * 31 + c) % 2147483648) % 3 AS INTEGER) AS shard,
       word, n
FROM ({WORD_COUNT_SQL})
"""

WORD_COUNT_BY_CASE_SQL = f"SELECT {_CASE_CLASS} AS case_class, word, n FROM ({WORD_COUNT_SQL})"

ROUTE_LINES_COMPACT_SQL = f"""
SELECT line_id, {_CASE_CLASS} AS case_class, CAST(count(*) AS BIGINT) AS copies
FROM {_TOKEN_ROWS} GROUP BY 1, 2
"""

LINE_ROUTING_SQL = f"""
SELECT line_id, {_CASE_CLASS} AS case_class, line
FROM (SELECT line_id, line, unnest({_TOKENS}) AS word FROM corpus_lines)
"""

CORPUS_STATS_SQL = f"""
SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE len(t) = 0) AS BIGINT) AS n_blank,
       CAST(sum(len(t)) AS BIGINT) AS n_tokens, CAST(sum(length(line)) AS BIGINT) AS n_chars
FROM (SELECT file_name, line, {_TOKENS} AS t FROM corpus_lines)
GROUP BY file_name
"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_name, word, CAST(count(*) AS BIGINT) AS n FROM {_TOKEN_ROWS} GROUP BY 1, 2
"""

VOCABULARY_PER_FILE_SQL = f"""
SELECT f.file_name, CAST(coalesce(count(DISTINCT w.word), 0) AS BIGINT) AS n_words,
       CAST(count(w.word) AS BIGINT) AS n_tokens
FROM (SELECT DISTINCT file_name FROM corpus_lines) f LEFT JOIN {_TOKEN_ROWS} w ON f.file_name = w.file_name
GROUP BY f.file_name
"""

CASE_COUNTERS_BY_FILE_SQL = f"""
SELECT f.file_name,
       CAST(count(w.word) FILTER (WHERE ascii(w.word) BETWEEN 65 AND 90) AS BIGINT) AS n_upper,
       CAST(count(w.word) FILTER (WHERE ascii(w.word) BETWEEN 97 AND 122) AS BIGINT) AS n_lower
FROM (SELECT DISTINCT file_name FROM corpus_lines) f LEFT JOIN {_TOKEN_ROWS} w ON f.file_name = w.file_name
GROUP BY f.file_name
"""

TOP_WORDS_SQL = f"SELECT word, n AS n_approx FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100"

WORD_COUNT_TEXT_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY word) AS BIGINT) AS pos, word || chr(9) || CAST(n AS VARCHAR) AS line
FROM ({WORD_COUNT_SQL})
"""

CORPUS_TEXT_LINES_SQL = """
SELECT CASE WHEN suffix(t, chr(13)) THEN left(t, length(t) - 1) ELSE t END AS line
FROM (SELECT CASE WHEN line_no = 1 AND prefix(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t
      FROM corpus_lines)
"""

WORD_COUNT_PER_COLLECTION_SQL = f"""
SELECT collection, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT collection, unnest({_TOKENS}) AS word FROM corpus_lines)
GROUP BY 1, 2
"""

TOP_WORDS_PER_COLLECTION_SQL = f"""
SELECT collection, CAST(rank AS INTEGER) AS rank, word, n
FROM (SELECT *, row_number() OVER (PARTITION BY collection ORDER BY n DESC, word) AS rank
      FROM ({WORD_COUNT_PER_COLLECTION_SQL}))
WHERE rank <= 20
"""

NEXT_WORDS_SQL = """
WITH lines AS (SELECT regexp_extract_all(line, '[A-Za-z0-9_]+') AS t FROM corpus_lines),
pairs AS (SELECT t[i] AS word, t[i + 1] AS next_word FROM (SELECT t, unnest(range(1, len(t))) AS i FROM lines))
SELECT word, next_word, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
FROM pairs GROUP BY word, next_word
"""
WORD_INDEX_SQL = """
WITH words AS (SELECT file_name, upper(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word FROM corpus_lines)
SELECT word, file_name, CAST(count(*) AS BIGINT) AS n,
       count(*) * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM words GROUP BY word, file_name
"""
MISSPELLED_WORDS_SQL = f"""
WITH words AS (SELECT * FROM ({WORD_COUNT_FOLDED_SQL}) WHERE regexp_full_match(word, '[A-Z]{{4,}}'))
SELECT w.word, w.n, arg_min(f.word, (-f.n, f.word)) AS suggestion, max(f.n) AS suggestion_n
FROM words w JOIN words f ON f.n >= 20 * w.n AND abs(length(w.word) - length(f.word)) <= 1
     AND damerau_levenshtein(w.word, f.word) = 1
GROUP BY w.word, w.n
"""
