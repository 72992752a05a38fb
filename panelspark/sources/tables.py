"""Readers for the panel tables stored as Parquet.

A data folder holds one Parquet file (or folder) per table.  Parquet is read
with an explicit column list by the callers' ``select``; Catalyst prunes the
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables an outbreak data folder holds.
DAILY_REPORTS = "daily_reports"
PLACES = "places"
STATE_REPORTS = "state_reports"
SERIES_CONFIRMED = "series_confirmed"
SERIES_RECOVERED = "series_recovered"
MOBILITY = "mobility"
FORECAST_HORIZON = "forecast_horizon"
HORIZON_COUNTS = "horizon_counts"
RAW_FILES = "raw_files"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as that system takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Names, sizes and times of a table's files: another value once its data change."""
    fs, path = file_system(spark, table_path(data_dir, name))
    files = fs.listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().getName(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
