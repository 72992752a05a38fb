"""Group totals of cumulative measures.

All totals are plain ``groupBy().agg(sum)``: Spark plans a partial
aggregation in every map task, so a key holding a third of the rows is
reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREND_MEASURES = ("confirmed", "recovered", "deaths")


def daily_totals(df: DataFrame, time_col: str = "last_update",
                 measures: Sequence[str] = TREND_MEASURES,
                 keys: Sequence[str] = (), day_col: str = "day") -> DataFrame:
    """Sums of ``measures`` per ``keys`` and calendar day of ``time_col``.

    Rows with a null time form one extra group with a null day.
    """
    return (df.groupBy(*keys, F.to_date(F.col(time_col)).alias(day_col))
            .agg(*[F.sum(m).alias(m) for m in measures]))


def group_totals(df: DataFrame, keys: Sequence[str],
                 measures: Sequence[str]) -> DataFrame:
    """Sums of ``measures`` per distinct ``keys`` (nulls form their own values)."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def place_update_totals(harmonised: DataFrame) -> DataFrame:
    """Counts per update time, province, country and coordinates."""
    return group_totals(
        harmonised,
        ["last_update", "province_state", "country_region", "latitude", "longitude"],
        ["deaths", "recovered", "confirmed"])
