"""Preference pairs as one shared prompt and two masked completions.

A pair holds two conversations, one preferred to the other.  The longest run
of equal turns that both begin with is rendered once, as the prompt; what
follows in each is rendered as its completion.  Only what the assistant says
is to be learned: each completion comes with the character ranges of its
assistant turns, end marker included, and a trainer masks all else.

Turns are equal when role and text are; null counts as empty.  Conversations
that are equal throughout give two empty completions, an empty one an empty
prompt.  Repeated rows of a turn count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"


def gather_turns(turns: DataFrame, key: str = "conv_id", name: str = "turns") -> DataFrame:
    """One row per conversation: its turns in order, as an array.

    A conversation is one text in the end and must fit into a row.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.array_distinct(F.collect_list(turn)))
    return turns.groupBy(key).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name))


def _clean(turns: Column) -> Column:
    return F.transform(F.coalesce(turns, F.array().cast(TURNS)), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))


def _head(turn: Column) -> Column:
    before, after = OPEN.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def render(turns: Column) -> Column:
    """The text of an array of turns."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(CLOSE))), "")


def learned_ranges(turns: Column) -> Column:
    """Character ranges [start, end) of the assistant's words in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("ranges"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(turn["text"]) + F.lit(len(CLOSE))
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["ranges"], own))
                        .otherwise(state["ranges"]).alias("ranges"))

    return F.aggregate(turns, start, step, lambda state: state["ranges"])


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace two columns of turns by the prompt and the masked completions.

    Adds prompt, prompt_turns, and for either side its completion and its
    learned ranges (chosen_completion, chosen_learned, ...).
    """
    a, b = F.col("_chosen"), F.col("_rejected")
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    common = F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")
    rest = lambda turns: F.slice(turns, F.col("prompt_turns") + 1, F.greatest(F.size(turns), F.lit(1)))
    return (pairs.withColumns({"_chosen": _clean(F.col(chosen)), "_rejected": _clean(F.col(rejected))})
            .withColumn("prompt_turns", common)
            .withColumns({
                "prompt": render(F.slice(a, F.lit(1), F.col("prompt_turns"))),
                "chosen_completion": render(rest(a)), "chosen_learned": learned_ranges(rest(a)),
                "rejected_completion": render(rest(b)), "rejected_learned": learned_ranges(rest(b))})
            .drop("_chosen", "_rejected", chosen, rejected))
