"""Preference examples from pairs of conversations that start alike.

A preference pair is two conversations, one chosen and one rejected. Their
longest common run of first turns is rendered once as the prompt. Each side's
remaining turns become a completion with a mask that tells which characters a
model should learn from: those of assistant turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "<|{role}|>\n"
FOOTER = "\n"
LEARNED_ROLE = "assistant"


def render_turn(role: Column, text: Column) -> Column:
    """One turn as text: a header with the role, the text, a line break."""
    before, after = HEADER.split("{role}")
    return F.concat(F.lit(before), F.coalesce(role, F.lit("")), F.lit(after), F.coalesce(text, F.lit("")), F.lit(FOOTER))


def _joined(turns: Column) -> Column:
    """Rendered turns as one text, in order."""
    return F.array_join(F.transform(F.array_sort(turns), lambda t: t["rendered"]), "")


def _mask(turns: Column) -> Column:
    """Start and end, in characters of the completion, of what assistant turns say."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(turn["rendered"])
        first = end - F.length(turn["text"]) - len(FOOTER)
        span = F.array(F.struct(first.cast("int").alias("start"), end.cast("int").alias("end")))
        learned = turn["role"].eqNullSafe(F.lit(LEARNED_ROLE))
        return F.struct(end.alias("at"), F.when(learned, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(F.array_sort(turns), start, step, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from ``turns`` (pair_id, chosen, turn, role, text; ``chosen`` is true or false).

    Columns: pair_id, prompt_turns, prompt, chosen, rejected, chosen_mask and
    rejected_mask. Turns agree when position, role and text do, nulls
    included. Masks are spans of characters that bear loss: the text of an
    assistant turn and its closing line break. A side that ends with the
    prompt, or is missing, has an empty completion and no spans. Repeated
    turns count once; of different turns at one position all are kept, in
    order of role and text, and end the prompt there. Rows with a null
    pair_id, side or position take no part.
    """
    rows = turns.select("pair_id", F.col("chosen").alias("side"), "turn", "role", "text")
    rows = rows.where("pair_id is not null and side is not null and turn is not null").distinct()
    content = F.sha2(F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}), 256)
    at_turn = rows.groupBy("pair_id", "turn").agg(
        F.count_if("side").alias("chosen"), F.count_if(~F.col("side")).alias("rejected"),
        F.min(content).alias("least"), F.max(content).alias("most"),
    )
    agree = (F.col("chosen") == 1) & (F.col("rejected") == 1) & (F.col("least") == F.col("most"))
    split = at_turn.groupBy("pair_id").agg(F.min(F.when(~agree, F.col("turn"))).alias("split"))
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    placed = rows.join(split, "pair_id").withColumn("part", F.when(shared, F.lit("prompt")).when(F.col("side"), F.lit("chosen")).otherwise(F.lit("rejected")))
    placed = placed.where("part != 'prompt' or side")  # the prompt once
    turn = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"), render_turn(F.col("role"), F.col("text")).alias("rendered"))
    parts = {p: F.collect_list(F.when(F.col("part") == p, turn)) for p in ("prompt", "chosen", "rejected")}
    pairs = placed.groupBy("pair_id").agg(*(turns.alias(p) for p, turns in parts.items()))
    return pairs.select(
        "pair_id",
        F.size("prompt").alias("prompt_turns"),
        *(_joined(F.col(p)).alias(p) for p in parts),
        _mask(F.col("chosen")).alias("chosen_mask"),
        _mask(F.col("rejected")).alias("rejected_mask"),
    )
