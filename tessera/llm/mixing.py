"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Where a target exceeds the source, every document is taken in
whole copies first; the rest is a sample without replacement. For the sample each document draws a random
number u from its id and is ranked by its random odds u/(1-u) divided by its inclusion odds p/(1-p); the
documents with the lowest ranks are taken until the words are used up.

The cut is found from word counts per source and rank interval, so no source is ever sorted or gathered in one
task. A document that would overshoot is passed over, and smaller ones after it fill the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import free_name, saved

_WORD = r"[^\x20\x09-\x0D]+"
_INTERVALS = 1 << 16
_ROUNDS = 6


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def length_odds(size: Column) -> Column:
    """Factor on the inclusion odds of a text of ``size`` words, from 0 to 2: stubs and menus are taken less often than prose."""
    return 2 * size / (size + 100.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target`` words.

    Sources in code point order, null last, weigh ``weights``, repeating. They share ``share`` times all words by
    weight. No target exceeds ``most`` times its source; the excess goes to the others by weight, until none is
    above. These windows run over one row per source.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    weighed = weighed.withColumn("limit", F.col("source_size") * most)
    # Sources reach their limits in this order; those before the first that stays below it are full.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = (order.rowsBetween(Window.unboundedPreceding, -1),
                     order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    leveled = weighed.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return leveled.withColumn("open_level", open_level).select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.col("open_level") * F.col("weight"), F.col("limit"))).alias("target"))


def _interval(u: Column, odds: Column, chance: Column) -> Column:
    """Which of the equal rank intervals a document falls in: rank r, from 0 to infinity, lies at r/(1+r)."""
    rank = (u / (1 - u)) / (odds * chance / (1 - chance))
    return F.floor(rank / (1 + rank) * _INTERVALS)


def _sample_cuts(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the whole copies of each source and the ``cuts`` that admit documents to its sample."""
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = (targets.withColumn("certain", F.floor(copies)).withColumn("chance", copies - F.floor(copies))
             .withColumn("left", F.col("target") - F.col("certain") * F.col("source_size"))
             .withColumn("low", F.lit(0).cast("long"))
             .withColumn("cuts", F.expr("cast(array() as array<struct<low:bigint,high:bigint,most:double>>)")))
    for n in range(_ROUNDS):
        state = saved(state, "mix")
        # The last round may overshoot, where that comes nearer to the target than stopping short.
        over = 2.0 if n == _ROUNDS - 1 else 1.0
        at = _interval(F.col("u"), F.col("odds"), F.col("chance"))
        fitting = (measured.withColumnRenamed("source", "from_source").join(
                       state.select("source", "chance", "left", "low"), F.col("from_source").eqNullSafe(F.col("source")))
                   .withColumn("at", at)
                   .filter((F.col("chance") > 0) & (F.col("at") >= F.col("low"))
                           & (F.col("size") > 0) & (F.col("size") <= F.col("left") * over))
                   .groupBy("source", "at").agg(F.sum("size").alias("words"), F.first("left").alias("left")))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("at"))
        fits = F.col("running") - F.col("words") * (1 - 1 / over) <= F.col("left")
        cut = (fitting.withColumn("running", running).groupBy("source").agg(
            F.coalesce(F.min(F.when(~fits, F.col("at"))), F.lit(_INTERVALS + 1)).alias("high"),
            F.coalesce(F.max(F.when(fits, F.col("running"))), F.lit(0)).alias("filled"))
            .withColumnRenamed("source", "cut_source"))
        state = (state.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
                 .withColumn("cuts", F.when(F.col("high").isNull(), F.col("cuts")).otherwise(F.concat("cuts", F.array(
                     F.struct("low", F.col("high").cast("long").alias("high"), (F.col("left") * over).alias("most"))))))
                 .withColumn("left", F.col("left") - F.coalesce("filled", F.lit(0)))
                 .withColumn("low", F.coalesce(F.col("high") + 1, "low").cast("long"))
                 .drop("cut_source", "high", "filled"))
    return saved(state.select("source", "source_size", "target", "certain", "chance", "cuts"), "mix")


def with_copies(docs: DataFrame, *, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
                odds_col: str | None = None, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    ``odds_col`` may hold a positive factor on a document's inclusion odds, such as a quality; null counts as 1.
    A null source is a source of its own. Documents of size 0 get their source's whole copies. Rows with the
    same id and size are taken alike, and reruns with the same ``seed`` agree. Columns already named as the
    results are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    source, u, odds, size = (free_name(docs, n) for n in ("mix_source", "mix_u", "mix_odds", "mix_size"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(size_col)), 12)
    docs = (docs.withColumn(u, (draw + 0.5) / float(1 << 52)).withColumn(size, F.col(size_col).cast("long"))
            .withColumn(odds, F.coalesce(F.col(odds_col), F.lit(1.0)) if odds_col else F.lit(1.0)))
    measured = saved(docs.select(F.col(source_col).alias("source"), F.col(size).alias("size"), F.col(u).alias("u"),
                                 F.col(odds).alias("odds")), "mix-sizes")
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = free_name(docs, "mix_plan")
    plans = _sample_cuts(measured, source_targets(sizes, weights, share, most)).select(
        F.col("source").alias(source), F.struct("source_size", "target", "certain", "chance", "cuts").alias(plan))
    p = F.col(plan)
    at = _interval(F.col(u), F.col(odds), p["chance"])
    sampled = F.exists(p["cuts"], lambda c: (at >= c["low"]) & (at < c["high"]) & (F.col(size) <= c["most"]))
    copies = p["certain"] + ((F.col(size) > 0) & (p["chance"] > 0) & sampled).cast("long")
    return (docs.join(plans, F.col(source_col).eqNullSafe(F.col(source)))
            .withColumns({"source_size": p["source_size"], "target": p["target"], "copies": copies}).drop(source, u, odds, size, plan))


def mixed(docs: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its own columns only.

    Documents of a source are drawn by :func:`length_odds`, unless ``odds_col`` names other odds.
    """
    size, odds = free_name(docs, "words"), free_name(docs, "odds")
    kept = docs.columns
    clash = {c: f"kept_{i}" for i, c in enumerate(kept)}
    plain = docs.select(*(F.col(f"`{c}`").alias(clash[c]) for c in kept), word_count(F.col(text_col)).alias(size))
    if "odds_col" in options:
        odds = clash[options.pop("odds_col")]
    else:
        plain = plain.withColumn(odds, length_odds(F.col(size)))
    named = {k: clash[options.pop(k, d)] for k, d in (("id_col", "doc_id"), ("source_col", "source"))}
    taken = with_copies(plain, size_col=size, odds_col=odds, **named, **options)
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return (taken.filter(F.col("copies") > 0).withColumn("repeat", repeats)
            .select(*(F.col(clash[c]).alias(c) for c in kept)))
