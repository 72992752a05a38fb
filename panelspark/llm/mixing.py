"""Mixing sources to target weights by budgets handed down a tree.

The levels (for example domain, language, source) form a tree whose leaves
are groups of documents.  A total number of tokens is handed down from the
root: each node splits its budget among its children in proportion to their
weights.  A child that cannot use its share, because it has fewer tokens than
that even when read ``max_epochs`` times, is given all it can use and its
siblings share the rest; only what a whole family cannot use goes back to
its ancestors, since a node's capacity is the sum of its leaves'.

Each leaf then reads its documents in epochs, every epoch in its own random
order made from the seed, up to its budget: whole epochs first, then the
documents of the last epoch that begin before the budget is reached.

Null level values form nodes of their own.  Documents without tokens are
never selected.  The order depends on ids and the seed alone, so a repeated
run or a lost task gives the same selection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import materialise

#: Each leaf's random order is cut into so many slots, whose token sums give
#: the running total at every slot; so no task adds up a whole leaf.
SLOTS = 1 << 14


def split_budgets(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``.

    ``nodes`` has a row per child with its ``capacity`` and its parent's
    budget; the result has the child's own budget instead.  Children are
    taken by rising capacity for their weight: those whose fair share of what
    is left covers their capacity are filled, the others share the remainder.
    """
    family = Window.partitionBy(*parent)
    order = family.orderBy(F.col("capacity") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    share = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    full = nodes.withColumn("full", F.col("capacity") <= F.col("weight") * share)
    used = F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(family)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    return full.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(
        F.col("weight") * (F.col("budget") - used) / open_weight)).drop("full")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], total: float, max_epochs: int,
                 weights: Mapping[str, float], temper: float) -> DataFrame:
    """Token budget of each leaf; ``leaves`` has its ``supply`` of tokens.

    ``weights`` maps a node, written as its level values joined by "/", to
    its weight among its siblings.  Nodes not named weigh their own supply
    raised to ``temper``: 1 keeps the natural shares, 0 makes them equal.
    """
    given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    leaves = leaves.withColumn("capacity", F.col("supply") * float(max_epochs))
    budgets: DataFrame = leaves.groupBy().agg(
        F.least(F.lit(float(total)), F.sum("capacity")).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        node = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in path])
        own = F.pow("supply", F.lit(temper))
        nodes = (leaves.groupBy(*path).agg(F.sum("supply").alias("supply"),
                                           F.sum("capacity").alias("capacity"))
                 .withColumn("node", node)
                 .withColumn("weight", F.coalesce(given[F.col("node")], own) if weights else own))
        if depth == 1:
            nodes = nodes.crossJoin(budgets)  # one row: the root's budget
        else:
            above = budgets.select(*[F.col(c).alias(f"_{c}") for c in path[:-1]], "budget")
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in path[:-1]]
            nodes = nodes.join(above, same).drop(*[f"_{c}" for c in path[:-1]])
        budgets = split_budgets(nodes.where("weight > 0"), path[:-1])
    return budgets.select(*levels, "supply", "budget")


def select_mixture(docs: DataFrame, levels: Sequence[str], tokens: Column, share: float,
                   max_epochs: int = 4, weights: Mapping[str, float] | None = None,
                   temper: float = 0.5, seed: int = 17) -> DataFrame:
    """How often each document is read: doc_id, the levels, tokens, epochs.

    ``share`` is the total budget as a part of all tokens of ``docs``.
    Documents that are not selected are left out.
    """
    leaf = F.to_json(F.struct(*levels))
    sized = materialise(docs.select("doc_id", *levels, tokens.cast("long").alias("tokens"))
                        .where("tokens > 0").withColumn("leaf", leaf), "mixture-sizes")
    leaves = materialise(sized.groupBy("leaf", *levels).agg(F.sum("tokens").alias("supply")),
                         "mixture-leaves")
    total = leaves.agg(F.sum("supply")).first()[0] or 0
    budgets = (leaf_budgets(leaves, levels, total * share, max_epochs, weights or {}, temper)
               .withColumn("leaf", leaf)
               .withColumn("whole", F.floor(F.col("budget") / F.col("supply") + 1e-9))
               .withColumn("rest", F.col("budget") - F.col("whole") * F.col("supply"))
               .select("leaf", "whole", "rest"))

    # The order in the epoch that is cut: a hash of seed, epoch and id.
    placed = sized.join(budgets, "leaf").withColumn(
        "place", F.xxhash64(F.lit(seed), F.col("whole"), F.col("doc_id")))
    placed = placed.withColumn("slot", F.pmod("place", F.lit(SLOTS)))
    sums = placed.groupBy("leaf", "slot").agg(F.sum("tokens").alias("in_slot"))
    earlier = Window.partitionBy("leaf").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("leaf", "slot", F.coalesce(F.sum("in_slot").over(earlier), F.lit(0)).alias("start"))
    in_slot = (Window.partitionBy("leaf", "slot").orderBy("place", "doc_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("start") + F.coalesce(F.sum("tokens").over(in_slot), F.lit(0))
    epochs = F.col("whole") + F.when(begins < F.col("rest") - 1e-6, 1).otherwise(0)
    return (placed.join(starts, ["leaf", "slot"])
            .select("doc_id", *levels, "tokens", epochs.cast("int").alias("epochs"))
            .where("epochs > 0"))
