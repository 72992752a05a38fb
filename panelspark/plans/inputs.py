"""Inputs shared by the analyses: the harmonised reports and cleaned tables.

All functions are lazy: they return DataFrames whose plans start at the
Parquet scans of ``data_dir``, so each analysis prunes to the columns it uses.
A job that runs many analyses over one folder can register a materialised
harmonised table with :func:`shared_reports`; while it is registered, every
analysis of that folder starts from it instead of harmonising again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators.harmonise import harmonise_reports
from panelspark.sources.tables import DAILY_REPORTS, load_table

# Country used by the one-country analyses when none is given: the country
# with the most report lines in the outbreak tables.
DEFAULT_COUNTRY = "Dozeveos"

# Materialised harmonised tables by (application id, data folder).
_SHARED: dict[tuple[str, str], DataFrame] = {}


def harmonised_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report lines of ``data_dir`` in harmonised form."""
    shared = _SHARED.get((spark.sparkContext.applicationId, data_dir))
    if shared is not None:
        return shared
    return harmonise_reports(load_table(spark, data_dir, DAILY_REPORTS))


@contextmanager
def shared_reports(spark: SparkSession, data_dir: str, table: DataFrame) -> Iterator[None]:
    """Serve ``table`` as the harmonised reports of ``data_dir`` inside the block."""
    key = (spark.sparkContext.applicationId, data_dir)
    _SHARED[key] = table
    try:
        yield
    finally:
        _SHARED.pop(key, None)
