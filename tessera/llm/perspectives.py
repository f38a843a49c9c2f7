"""A dialogue of several speakers as training examples, one from each speaker's point of view.

For every participant the dialogue is rendered with that speaker as the assistant and all others as named users. Masks
give the character ranges to learn from: what the speaker said, with the mark that ends it. Everything runs in built-in
column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import with_global_position

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"


def _rendered(turns: Column, speaker: Column, instructions: tuple[str, ...]) -> Column:
    """Each turn as ``head``, ``body`` and whether it is learned."""

    # A mark that a speaker typed must not end a turn, and a name stays in its line.
    unmarked = lambda typed: F.regexp_replace(typed, r"<\|(im_start|im_end)\|>", "<$1>")

    def render(turn: Column) -> Column:
        mine = turn["speaker"].eqNullSafe(speaker)
        role = (F.when(turn["speaker"].isin(*instructions), F.lit("system")).when(mine, F.lit("assistant"))
                .otherwise(F.concat(F.lit("user name="), F.regexp_replace(
                    unmarked(F.coalesce(turn["speaker"], F.lit("unknown"))), r"\R", " "))))
        said = unmarked(F.coalesce(turn["text"], F.lit("")))
        return F.struct(F.concat(F.lit(_OPEN), role, F.lit("\n")).alias("head"),
                        F.concat(said, F.lit(_CLOSE)).alias("body"), mine.alias("learned"))

    return F.transform(turns, render)


def _masks(turns: Column) -> Column:
    """Start and end of each learned body in the joined text, in code points."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("masks"))

    def add(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(turn["head"])
        end = begin + F.length(turn["body"])
        mask = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(turn["learned"], F.concat(done["masks"], mask))
                        .otherwise(done["masks"]).alias("masks"))

    return F.aggregate(turns, start, add, lambda done: done["masks"])


def _in_parts(said: DataFrame, part_turns: int) -> DataFrame:
    """``said`` with the ``part`` of its conversation that each turn falls in by its position."""
    ordered = with_global_position(said, ["conv_id", "turn", "speaker", "text"], "place")
    first = ordered.groupBy(F.col("conv_id").alias("of")).agg(F.min("place").alias("first"))
    return (ordered.join(first, F.col("conv_id").eqNullSafe(F.col("of")))
            .withColumn("part", F.floor((F.col("place") - F.col("first")) / part_turns)).drop("of", "first", "place"))


def perspectives(turns: DataFrame, *, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                 text_col: str = "text", instructions: tuple[str, ...] = ("system",), part_turns: int = 512) -> DataFrame:
    """One row per conversation, part and participant: ``speaker``, ``n_turns``, ``text`` and ``masks``.

    Speakers named in ``instructions`` don't take part; what they say stands as system turns for everyone. Turns are in
    order of their number, then speaker and text; repeated turns stay. A missing speaker is a participant of their own,
    called unknown. A missing text is an empty turn; missing conversation ids form one conversation, and turns without a
    number come first.

    A conversation of more than ``part_turns`` turns is cut into parts of that many, numbered from 0, so one of any length
    spreads over many tasks. Each participant gets every part, also those in which they say nothing.
    """
    said = turns.select(F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.col(speaker_col).alias("speaker"), F.col(text_col).alias("text"))
    takes_part = lambda speaker: ~F.coalesce(speaker.isin(*instructions), F.lit(False))
    parts = _in_parts(said, part_turns).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    participants = said.filter(takes_part(F.col("speaker"))).select(F.col("conv_id").alias("of"), "speaker").distinct()
    each = parts.join(participants, F.col("conv_id").eqNullSafe(F.col("of")))
    each = each.withColumn("rendered", _rendered(F.col("turns"), F.col("speaker"), instructions))
    return each.select(
        "conv_id", "part", F.coalesce("speaker", F.lit("unknown")).alias("speaker"), F.size("turns").alias("n_turns"),
        F.array_join(F.transform("rendered", lambda t: F.concat(t["head"], t["body"])), "\n").alias("text"),
        _masks(F.col("rendered")).alias("masks"))
