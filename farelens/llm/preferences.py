"""Preference pairs as training text: one prompt and two masked completions.

The turns that the chosen and the rejected conversation have in common are
rendered once as the prompt.  What follows becomes the two completions, each with
the character spans that a trainer should learn from: the assistant's replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_ROW = 256
TRAINED_ROLE = "assistant"


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(turn["head"], turn["body"])), "")


def _trained_spans(turns: Column) -> Column:
    """``start, end`` of every assistant body in the rendered ``turns``."""
    kind = "struct<at:int,spans:array<struct<start:int,end:int>>>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")).cast(kind)

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans")).cast(kind)

    return F.aggregate(turns, empty, add)["spans"]


def preference_rows(turns: DataFrame) -> DataFrame:
    """``pair_id, part, prompt, chosen, rejected, chosen_spans, rejected_spans``.

    ``turns`` holds ``pair_id, side`` (``chosen`` or ``rejected``), ``turn, role,
    text``; other columns are ignored.  A turn is rendered as ``<|role|>``, a line
    break, its text and ``<|end|>`` with a line break; the end mark is trained
    with the reply.  The prompt ends before the first turn in which the two sides
    differ; two equal conversations are all prompt.

    A null role is ``user``, a null text empty, and a null turn comes first.  Rows
    equal in all fields count once; several texts at one turn stand in order of
    role and text.  A side without turns gives an empty completion, and rows with
    another side are no part of a pair.

    ``part`` is 0 for all but very long conversations: each row holds at most
    ``TURNS_PER_ROW`` turn numbers, and the texts of a pair's rows follow one
    another, so no conversation has to fit into one task."""
    sides = turns.where(F.col("side").isin("chosen", "rejected")).select(
        "pair_id",
        F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        (F.col("side") == "chosen").alias("in_chosen"),
    )
    merged = sides.groupBy("pair_id", "turn", "role", "text").agg(
        F.max("in_chosen").alias("in_chosen"), F.max(~F.col("in_chosen")).alias("in_rejected")
    )
    differs = merged.groupBy(F.col("pair_id").alias("_pair")).agg(
        F.min(F.when(~(F.col("in_chosen") & F.col("in_rejected")), F.col("turn"))).alias("split")
    )
    placed = merged.join(differs, F.col("pair_id").eqNullSafe(F.col("_pair")), "left").select(
        "pair_id",
        F.floor(F.greatest("turn", F.lit(0)) / TURNS_PER_ROW).alias("part"),
        F.struct(
            "turn", "role", "text",
            F.concat(F.lit("<|"), "role", F.lit("|>\n")).alias("head"),
            F.concat("text", F.lit("<|end|>\n")).alias("body"),
            (F.col("split").isNull() | (F.col("turn") < F.col("split"))).alias("shared"),
            "in_chosen", "in_rejected",
        ).alias("turn"),
    )
    rows = placed.groupBy("pair_id", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    pick = lambda test: F.filter("turns", test)
    rows = rows.select(
        "pair_id", "part",
        pick(lambda turn: turn["shared"]).alias("prompt"),
        pick(lambda turn: ~turn["shared"] & turn["in_chosen"]).alias("chosen"),
        pick(lambda turn: ~turn["shared"] & turn["in_rejected"]).alias("rejected"),
    )
    return rows.select(
        "pair_id", "part",
        *(_rendered(F.col(name)).alias(name) for name in ("prompt", "chosen", "rejected")),
        _trained_spans(F.col("chosen")).alias("chosen_spans"),
        _trained_spans(F.col("rejected")).alias("rejected_spans"),
    )
