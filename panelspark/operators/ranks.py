"""Ranks and rank correlations over any number of rows.

``correlate`` ranks the few rows of a key in one window.  Here the rows are
single report lines: their values are counted, the counts are cut into slices
by value, and each slice is ranked on its own from where the one before ends.
No task sees all values of a measure, and rows with equal values travel as one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import materialise, spread_rows


def mean_ranks(counts: DataFrame, group: str, value: str, n: str) -> DataFrame:
    """Mean 1-based rank of every distinct value of a group; tied rows share theirs.

    ``counts`` has one row per group and value, which ``n`` rows hold.
    Returns ``(group, value, n, rank)``.
    """
    # Written out: where slices end is found from a sample and must not change afterwards.
    sliced = materialise(counts.repartitionByRange(group, value).withColumn("_slice", F.spark_partition_id()), "value-slices")
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "_slice").agg(F.sum(n).alias("_rows"))
              .select(group, "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    upto = F.sum(n).over(Window.partitionBy(group, "_slice").orderBy(value))
    return (sliced.withColumn("_upto", upto).join(starts, [group, "_slice"])
            .select(group, value, n, (F.col("_start") + F.col("_upto") - (F.col(n) - 1) / 2).alias("rank")))


def spearman_of_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Spearman's rho of every pair of measures over the rows that have both.

    Null and not-a-number are missing.  Returns ``(measure_a, measure_b, n,
    rho)``, one row for each pair; rho is null with fewer than two rows or a
    constant measure.
    """
    pairs = list(combinations(measures, 2))
    value = {m: F.nanvl(F.col(m).cast("double"), F.lit(None).cast("double")) for m in measures}
    both = F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), value[a].alias("a"), value[b].alias("b"))
                               for i, (a, b) in enumerate(pairs)]))
    # Each row is counted once for every pair.
    met = materialise(spread_rows(df.select(*measures), *measures).select(both.alias("p")).select("p.*").where("a is not null and b is not null")
                      .groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("n")), "value-pairs")
    # Both sides of a pair are groups of their own: 2 * pair and 2 * pair + 1.
    sides = met.select("n", F.explode(F.array(F.struct((2 * F.col("pair")).alias("side"), F.col("a").alias("value")),
                                              F.struct((2 * F.col("pair") + 1).alias("side"), F.col("b").alias("value")))).alias("s"))
    ranks = materialise(mean_ranks(sides.groupBy("s.side", "s.value").agg(F.sum("n").alias("n")), "side", "value", "n"), "value-ranks")

    def of(column: str, odd: int) -> DataFrame:
        return (ranks.where(F.col("side") % 2 == odd)
                .select(F.floor(F.col("side") / 2).cast("int").alias("pair"), F.col("value").alias(column), F.col("rank").alias(f"rank_{column}")))

    total = met.groupBy("pair").agg(F.sum("n").alias("rows"))
    # The mean of all ranks is known, so one pass gives covariance and variances.
    middle = (F.col("rows") + 1) / 2
    a, b = F.col("rank_a") - middle, F.col("rank_b") - middle
    sums = (met.join(of("a", 0), ["pair", "a"]).join(of("b", 1), ["pair", "b"]).join(F.broadcast(total), "pair")  # a row per pair
            .groupBy("pair").agg(F.sum("n").alias("n"), F.sum(F.col("n") * a * b).alias("ab"),
                                 F.sum(F.col("n") * a * a).alias("aa"), F.sum(F.col("n") * b * b).alias("bb")))
    rho = F.try_divide(F.col("ab"), F.sqrt("aa") * F.sqrt("bb"))
    names = df.sparkSession.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "pair int, measure_a string, measure_b string")
    return names.join(sums, "pair", "left").select(
        "measure_a", "measure_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(rho.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho))).alias("rho"))
