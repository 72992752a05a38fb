"""Wide-to-long reshaping of per-day time series.

The wide series hold one row per place and one column per day.  The reshape
is Spark's ``unpivot`` (an Expand node: narrow, no shuffle); the day column
names become dates.  All day columns must share one type, which is checked on
the schema before any job runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_ID_COLUMNS = ("province_state", "country_region", "lat", "lon")

# Day columns of the wide series are named like d_2023_01_22.
DAY_COLUMN_FORMAT = "'d_'yyyy_MM_dd"


class MixedTypesError(ValueError):
    """The value columns of a wide table do not share one type."""


def value_columns(df: DataFrame, ids: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in set(ids)]


def check_one_type(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``MixedTypesError`` unless all ``columns`` share one type."""
    types = {df.schema[c].dataType.simpleString() for c in columns}
    if len(types) != 1:
        raise MixedTypesError(
            f"date columns must share one type, found {sorted(types)}")


def wide_to_long(df: DataFrame, ids: Sequence[str] = SERIES_ID_COLUMNS,
                 value_col: str = "value", date_col: str = "date",
                 name_format: str = DAY_COLUMN_FORMAT) -> DataFrame:
    """One row per input row and day column: ``(ids..., date, value)``.

    ``date`` is the day column's name read with ``name_format``; the value is
    the cell, nulls kept, cast to bigint.
    """
    cols = value_columns(df, ids)
    check_one_type(df, cols)
    long = df.unpivot(list(ids), cols, "_day_name", value_col)
    return long.select(
        *ids,
        F.to_date(F.try_to_timestamp(F.col("_day_name"), F.lit(name_format))).alias(date_col),
        F.col(value_col).cast("bigint").alias(value_col))


def country_series(df: DataFrame, value_col: str, key: str = "country_region",
                   ids: Sequence[str] = SERIES_ID_COLUMNS) -> DataFrame:
    """Sum of a wide series over all rows of each key, one row per key and day (nulls ignored).

    The day columns are summed before they become rows, so the reshape expands
    one row per key instead of one per place.
    """
    days = value_columns(df, ids)
    check_one_type(df, days)
    totals = df.groupBy(key).agg(*[F.sum(day).alias(day) for day in days])
    return wide_to_long(totals, (key,), value_col)
