"""Preference pairs as one shared prompt and two completions with loss masks, in Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
OPENING, MIDDLE, CLOSING = "<|im_start|>", "\n", "<|im_end|>\n"


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows of ``conv_id, turn, role, text``, in the order of ``turn``.

    Exact repeats count once. Other rows with one turn number follow each other by role and
    text. A null role or text counts as empty, a null turn number comes first.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_set(turn), lambda a, b: F.when(a < b, -1).when(a > b, 1).otherwise(0))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def _opened(turn: Column) -> Column:
    return F.concat(F.lit(OPENING), turn.role, F.lit(MIDDLE))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opened(t), t.text, F.lit(CLOSING))), "")


def _learned(turns: Column) -> Column:
    """Character ranges of the rendered turns that the model learns: what the assistant says, closing mark included."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state.at + F.length(_opened(turn))
        length = F.length(turn.text) + len(CLOSING)
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        spans = F.when(turn.role == LEARNED_ROLE, F.concat(state.spans, span)).otherwise(state.spans)
        return F.struct((start + length).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, empty, add, lambda s: s.spans)


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Return ``pair_id, n_common, prompt``, both completions and their learned spans for every pair.

    ``pairs`` has ``pair_id`` and the turn lists ``chosen`` and ``rejected`` of ``role, text``.
    The longest run of equal turns that both begin with is rendered once, as ``prompt``; what
    follows in each is its completion. ``chosen_spans`` and ``rejected_spans`` are the ranges
    of a completion that count for the loss. Nulls count as empty, equal lists leave two empty
    completions, and repeated or clashing ids and other columns change nothing.
    """
    clean = lambda c: F.transform(
        F.coalesce(c, F.array().cast("array<struct<role:string,text:string>>")),
        lambda t: F.struct(F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")),
    )
    sides = pairs.select("pair_id", clean(F.col("chosen")).alias("chosen"), clean(F.col("rejected")).alias("rejected"))
    both = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(a == b, F.lit(False)))
    first_apart = F.array_position(both, False).cast("int")
    split = sides.withColumn("n_common", F.when(first_apart > 0, first_apart - 1).otherwise(F.size("chosen")))
    rest = lambda c: F.slice(c, F.col("n_common") + 1, F.size(c))
    return split.select(
        "pair_id",
        "n_common",
        _rendered(F.slice("chosen", F.lit(1), F.col("n_common"))).alias("prompt"),
        _rendered(rest("chosen")).alias("chosen"),
        _rendered(rest("rejected")).alias("rejected"),
        _learned(rest("chosen")).alias("chosen_spans"),
        _learned(rest("rejected")).alias("rejected_spans"),
    )
