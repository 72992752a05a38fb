"""Periods of days: found by their gaps, compared by what they share, and filled from the past.

* ``periods``: days with no long gap between them belong together;
* ``overlapping``: pairs of periods with common days;
* ``last_known``: the newest value at or before a day.

All work on keys of any size and never compare all rows with all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days in one bucket or slice of time.
SLICE_DAYS = 28


def slice_of(day: Column | str) -> Column:
    """Number of the slice of time that a day belongs to."""
    return F.floor(F.unix_date(day) / SLICE_DAYS)


def periods(days: DataFrame, keys: Sequence[str], day: str = "day", max_gap: int = 1) -> DataFrame:
    """Longest series of days in which neighbours are at most ``max_gap`` days apart.

    Repeated days count once, null keys are keys of their own, null days are
    left out.  Returns ``(keys..., first_day, last_day, days)``.
    """
    distinct = days.where(F.col(day).isNotNull()).select(*keys, F.col(day).alias("_day")).distinct()
    order = Window.partitionBy(*keys).orderBy("_day")
    begins = F.coalesce(F.datediff("_day", F.lag("_day").over(order)) > max_gap, F.lit(True))
    return (distinct.withColumn("_begins", begins.cast("int"))
            .withColumn("_period", F.sum("_begins").over(order))
            .groupBy(*keys, "_period").agg(F.min("_day").alias("first_day"), F.max("_day").alias("last_day"),
                                           F.count(F.lit(1)).cast("int").alias("days"))
            .drop("_period"))


def overlapping(table: DataFrame, key: str, start: str = "first_day", end: str = "last_day") -> DataFrame:
    """Pairs of periods of different keys that share days, each pair once, the smaller key as ``a``.

    Every period is put into all slices of time that it touches.  A pair meets
    in several of them and is reported in the one where its later period
    starts.  Returns structs ``a`` and ``b`` with the columns of ``table``, and ``shared_days``.
    """
    placed = table.select(F.struct(*table.columns).alias("p"), F.explode(F.sequence(slice_of(start), slice_of(end))).alias("slice"))
    a, b = placed.withColumnRenamed("p", "a"), placed.withColumnRenamed("p", "b")
    later = F.greatest(f"a.{start}", f"b.{start}")
    earlier_end = F.least(f"a.{end}", f"b.{end}")
    return (a.join(b, "slice").where((F.col(f"a.{key}") < F.col(f"b.{key}")) & (later <= earlier_end) & (slice_of(later) == F.col("slice")))
            .select("a", "b", (F.datediff(earlier_end, later) + 1).alias("shared_days")))


def last_known(events: DataFrame, facts: DataFrame, keys: Sequence[str], day: str, values: Sequence[str]) -> DataFrame:
    """Every row of ``events`` with the newest non-null of each of ``values`` at or before its day.

    ``facts`` has ``keys``, ``day`` and ``values``; on a day with several
    values the largest counts.  Events without a day, or with a null key, get
    nulls.  Both tables are put into one order and values are carried along.
    A key with very many rows is cut into slices of time; each takes over the
    last values of those before, so no task needs all of the key's rows.
    """
    values = list(values)
    facts = (facts.where(F.col(day).isNotNull()).groupBy(*keys, day).agg(*[F.max(v).alias(v) for v in values])
             .withColumn("_slice", slice_of(day)))
    ends = facts.groupBy(*keys, "_slice").agg(*[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.col(day))).alias(v) for v in values])
    rows = (events.select(*keys, F.col(day), F.struct(*events.columns).alias("_event"))
            .withColumn("_slice", slice_of(day)))
    # What each slice of either table starts with: one row per key and slice.
    slices = ends.unionByName(rows.select(*keys, "_slice").distinct(), allowMissingColumns=True)
    before = Window.partitionBy(*keys).orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1)
    starts = slices.select(*keys, "_slice", *[F.last(v, ignorenulls=True).over(before).alias(v) for v in values]).distinct()
    carried = (starts.withColumn("_order", F.lit(0))
               .unionByName(facts.withColumn("_order", F.lit(1)), allowMissingColumns=True)
               .unionByName(rows.withColumn("_order", F.lit(2)), allowMissingColumns=True))
    so_far = (Window.partitionBy(*keys, "_slice").orderBy(F.coalesce(F.col(day), F.lit("0001-01-01").cast("date")), "_order")
              .rowsBetween(Window.unboundedPreceding, 0))
    usable = F.col(day).isNotNull()
    for k in keys:
        usable = usable & F.col(k).isNotNull()
    return (carried.select("_event", *[F.when(usable, F.last(v, ignorenulls=True).over(so_far)).alias(v) for v in values])
            .where(F.col("_event").isNotNull()).select("_event.*", *values))
