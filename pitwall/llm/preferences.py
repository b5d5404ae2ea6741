"""Preference pairs for tuning chat models: one shared prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written, and the role whose turns are learned.
HEAD, TAIL = "<|{role}|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def _turn(turn: Column) -> Column:
    before, after = HEAD.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after), turn["text"], F.lit(TAIL))


def _written(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _turn), "")


def _learned(turns: Column) -> Column:
    """Where the learned turns' texts and end marks lie in the written completion."""
    nothing = F.array().cast("array<struct<start:int,end:int>>")

    def place(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(_turn(turn))
        start = end - F.length(turn["text"]) - len(TAIL)
        span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
        spans = F.when(turn["role"] == LEARNED_ROLE, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), place, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair of conversations from their turns.

    ``turns`` has ``pair_id``, ``chosen`` (whether the turn is of the preferred side),
    ``turn``, ``role`` and ``text``. The longest run of first turns that both sides share
    becomes ``prompt``; the rest of either side becomes ``chosen`` and ``rejected``, with
    the code-point ranges to learn from in ``chosen_mask`` and ``rejected_mask``.
    ``prompt_turns`` counts the shared turns.

    Turns equal in number, role and text are copies of one. Others that share a number all
    stay, by role and text. Null roles and texts count as empty. Rows without a pair, side
    or turn number are left out. A side without turns, or wholly shared, has an empty
    completion.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    said = (
        turns.where("pair_id is not null and chosen is not null and turn is not null")
        .select("pair_id", "turn", "chosen", F.struct(empty("role"), empty("text")).alias("said")).distinct()
    )
    side = lambda chosen: F.transform(
        F.array_sort(F.collect_list(F.when(F.col("chosen") == chosen, F.struct("turn", "said")))), lambda turn: turn["said"])
    pairs = said.groupBy("pair_id").agg(side(True).alias("one"), side(False).alias("other"))
    differs = F.zip_with("one", "other", lambda a, b: ~a.eqNullSafe(b))
    position = F.array_position(differs, True)
    shared = F.when(position > 0, position - 1).otherwise(F.size("one")).cast("int")
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name), F.lit(1)))
    return pairs.withColumn("prompt_turns", shared).select(
        "pair_id", "prompt_turns", _written(F.slice("one", 1, F.col("prompt_turns"))).alias("prompt"),
        _written(rest("one")).alias("chosen"), _learned(rest("one")).alias("chosen_mask"),
        _written(rest("other")).alias("rejected"), _learned(rest("other")).alias("rejected_mask"))
