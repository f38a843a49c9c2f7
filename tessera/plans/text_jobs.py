"""Text-statistics jobs that write their results as text.

Each job takes a DataFrame of lines and a new output path, writes the output
and returns the result read back from what it wrote, so the returned rows are
what a downstream reader of the files would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_double_or_zero, parse_int64_or_zero
from tessera.functions.text import CASE_CLASSES, starts_lower, starts_upper
from tessera.operators import text as ops
from tessera.sources import fs
from tessera.sources.text import (
    kv_line,
    read_kv_text,
    read_lines_in_order,
    write_kv_text,
    write_partitioned_text,
)

# Job setting that turns case-sensitive counting on for the case-option report.
SENSITIVE_OPTION = "tessera.wordcount.sensitive"


def _read_counts(spark: SparkSession, path: str, key: str = "word", metric: str = "n") -> DataFrame:
    kv = read_kv_text(spark, path)
    return kv.select(F.col("key").alias(key), parse_int64_or_zero("value").alias(metric))


def _read_means(spark: SparkSession, path: str, key: str = "initial") -> DataFrame:
    kv = read_kv_text(spark, path)
    return kv.select(F.col("key").alias(key), parse_double_or_zero("value").alias("avg_length"))


def word_count_report(lines: DataFrame, out_path: str, line_col: str = "line", single_file: bool = True) -> DataFrame:
    """Count every token and write ``word<TAB>n`` lines ascending by word, as one file by default."""
    write_kv_text(ops.word_count(lines, line_col), out_path, "word", "n", single_file=single_file)
    return _read_counts(lines.sparkSession, out_path)


def word_count_text_positions(lines: DataFrame, out_path: str, line_col: str = "line",
                              single_file: bool = False) -> DataFrame:
    """Write word counts as sorted ``word<TAB>n`` text and read the files back in order: ``(pos, line)``."""
    write_kv_text(ops.word_count(lines, line_col), out_path, "word", "n", single_file=single_file)
    return read_lines_in_order(lines.sparkSession, out_path)


def word_length_report(lines: DataFrame, out_path: str, line_col: str = "line") -> DataFrame:
    """Mean token length per initial, written as ``initial<TAB>avg_length`` lines in one file."""
    write_kv_text(ops.avg_length_by_initial(lines, line_col), out_path, "initial", "avg_length", single_file=True)
    return _read_means(lines.sparkSession, out_path)


def word_length_grouped_report(lines: DataFrame, group_col: str, out_path: str, line_col: str = "line") -> DataFrame:
    """Two-level mean token length per initial (mean per group, then over groups), in one file."""
    means = ops.macro_avg_length(lines, group_col, line_col)
    write_kv_text(means, out_path, "initial", "avg_length", single_file=True)
    return _read_means(lines.sparkSession, out_path)


def word_count_case_option_report(lines: DataFrame, out_path: str, line_col: str = "line",
                                  sensitive: bool | None = None) -> DataFrame:
    """Word counts with a case option, written as sorted ``word<TAB>n`` lines in one file.

    The option defaults to the session setting ``tessera.wordcount.sensitive``
    (false when unset): upper-cased counting unless it is true.
    """
    if sensitive is None:
        sensitive = lines.sparkSession.conf.get(SENSITIVE_OPTION, "false").strip().lower() == "true"
    counts = ops.word_count_folded(lines, line_col, sensitive=sensitive)
    write_kv_text(counts, out_path, "word", "n", single_file=True)
    return _read_counts(lines.sparkSession, out_path)


def case_counter_job(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Count tokens starting A-Z and a-z as job-level metrics; no data records are written.

    The totals are gathered with an :class:`~pyspark.sql.Observation` while the
    tokens stream through a sink that writes nothing, and returned as one row.
    """
    spark = lines.sparkSession
    obs = Observation("case_counters")
    words = ops.token_rows(lines, line_col)
    observed = words.observe(
        obs,
        F.count_if(starts_upper("word")).alias("n_upper"),
        F.count_if(starts_lower("word")).alias("n_lower"),
    )
    observed.write.format("noop").mode("overwrite").save()
    totals = obs.get
    return spark.createDataFrame(
        [(int(totals.get("n_upper") or 0), int(totals.get("n_lower") or 0))], "n_upper bigint, n_lower bigint"
    )


def _read_partitioned_counts(spark: SparkSession, path: str, partition_col: str, partition_type: str) -> DataFrame:
    raw = spark.read.text(path)
    return raw.select(
        F.col(partition_col).cast(partition_type).alias(partition_col),
        F.substring_index("value", "\t", 1).alias("word"),
        parse_int64_or_zero(F.substring_index("value", "\t", -1)).alias("n"),
    )


def sharded_word_count_job(lines: DataFrame, out_path: str, line_col: str = "line", shards: int = 3) -> DataFrame:
    """Word counts written to one output per shard (``shard=0`` to ``shard=2``), each sorted by word."""
    counts = ops.word_count_sharded(lines, line_col, shards)
    write_partitioned_text(counts, out_path, "shard", kv_line("word", "n"), [F.col("word").asc()])
    return _read_partitioned_counts(lines.sparkSession, out_path, "shard", "int").select("shard", "word", "n")


def case_class_word_count_job(lines: DataFrame, out_path: str, line_col: str = "line") -> DataFrame:
    """Word counts written to one output per case class of the first character, each sorted by word."""
    counts = ops.word_count_by_case(lines, line_col)
    write_partitioned_text(counts, out_path, "case_class", kv_line("word", "n"), [F.col("word").asc()])
    return _read_partitioned_counts(lines.sparkSession, out_path, "case_class", "string").select(
        "case_class", "word", "n"
    )


def line_routing_job(lines: DataFrame, out_path: str, line_col: str = "line", id_col: str = "line_id",
                     compression: str = "gzip") -> DataFrame:
    """For every token, write its whole line as plain text under the token's case class.

    The files hold only the line text (``case_class=<class>/part-*.txt.gz``);
    the returned DataFrame is the routed rows ``(line_id, case_class, line)``.
    The text grows with the square of a line's length, but a line's copies
    stand next to each other, so compressed files stay about as small as the
    corpus. Text readers unpack them; ``none`` as ``compression`` writes ``.txt`` files.
    """
    routed = ops.route_lines(lines, line_col, keep=[id_col])
    if fs.exists(lines.sparkSession, out_path):
        raise FileExistsError(out_path)
    # One write for each class: a single one would have to sort all copies by class first.
    for name in CASE_CLASSES:
        routed.where(F.col("case_class") == name).select(line_col).write.text(
            f"{out_path}/case_class={name}", compression=compression)
    return routed.select(F.col(id_col).alias("line_id"), "case_class", F.col(line_col).alias("line"))


INDEX_SCHEMA = "word string, file_name string, n bigint, weight double"


def _index_shard(word) -> F.Column:
    return F.pmod(F.xxhash64(word), F.lit(64)).cast("int")


def word_index_job(lines: DataFrame, out_path: str, file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """Build the word index of a corpus and write it to ``out_path``; returns the whole index as read back.

    The index lies in folders by a hash of the word and is sorted by word within
    them, so :func:`index_entries` opens one folder and reads only the row
    groups that hold its word. A word that very many files hold is spread over
    several files of its folder.
    """
    index = ops.word_index(lines, file_col, line_col).withColumnRenamed(file_col, "file_name")
    order = ["shard", "word", "file_name"]
    (index.withColumn("shard", _index_shard("word")).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("shard").parquet(out_path))
    return _read_index(lines.sparkSession, out_path).drop("shard")


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{INDEX_SCHEMA}, shard int").parquet(path)


def index_entries(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files that hold ``word`` (in any case), from an index written by :func:`word_index_job`."""
    wanted = F.lit(word.upper())
    return _read_index(spark, path).where((F.col("shard") == _index_shard(wanted)) & (F.col("word") == wanted)).drop("shard")
