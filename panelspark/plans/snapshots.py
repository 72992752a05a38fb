"""Ranking analyses at the most recent update.

Counts are cumulative, so the rows stamped with the most recent update time
hold each place's whole count.  These analyses rank countries by deaths,
confirmed, active and recovered counts, mean incidence rate and case-fatality
ratio, give worldwide totals and per-country profiles, and expose the latest
rows and update times themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.timeparse import parse_update_time, update_time_shape
from panelspark.operators import harmonise as H
from panelspark.operators import snapshot as S
from panelspark.plans.inputs import DEFAULT_COUNTRY, harmonised_reports
from panelspark.sources.tables import DAILY_REPORTS, load_table


def _rank(spark: SparkSession, data_dir: str, measure: str, k: int) -> DataFrame:
    return S.rank_measure_latest(harmonised_reports(spark, data_dir), measure, k)


def rank_deaths_latest(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top countries by summed deaths at the latest update, with min and max."""
    return _rank(spark, data_dir, "deaths", k)


def rank_confirmed_latest(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top countries by summed confirmed cases at the latest update."""
    return _rank(spark, data_dir, "confirmed", k)


def rank_active_latest(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top countries by summed active cases (harmonised, may be negative)."""
    return _rank(spark, data_dir, "active", k)


def rank_recovered_latest(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top countries by summed recovered cases at the latest update."""
    return _rank(spark, data_dir, "recovered", k)


def rank_incidence_latest(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top countries by the mean incidence rate of their latest rows."""
    return S.rank_incidence_latest(harmonised_reports(spark, data_dir), k)


def rank_case_fatality_latest(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top countries by deaths per 100 confirmed cases at the latest update."""
    return S.rank_case_fatality_latest(harmonised_reports(spark, data_dir), k)


def case_fatality_of_country(spark: SparkSession, data_dir: str,
                             country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Case-fatality ratio of one country at the latest update."""
    return S.case_fatality_of(harmonised_reports(spark, data_dir), country)


def world_totals_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide totals and mean rates over countries at the latest update."""
    return S.world_totals_latest(harmonised_reports(spark, data_dir))


def country_profile_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country's six snapshot measures and its place in each ranking."""
    return S.country_profile_latest(harmonised_reports(spark, data_dir))


def latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All harmonised rows stamped with the most recent update time."""
    cols = ["report_file", "province_state", "country_region", "admin2",
            "last_update", "confirmed", "deaths", "recovered", "active"]
    return S.latest_snapshot(harmonised_reports(spark, data_dir).select(*cols))


def latest_update_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent update time of each country."""
    return S.latest_per_key(harmonised_reports(spark, data_dir))


def snapshot_per_country_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country totals at each country's own most recent update."""
    return S.snapshot_per_key_latest(harmonised_reports(spark, data_dir))


def ingest_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonised report table from the daily report lines of ``data_dir``."""
    return harmonised_reports(spark, data_dir).select(*H.HARMONISED_COLUMNS)


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct country name as written in the reports."""
    return load_table(spark, data_dir, DAILY_REPORTS).select("country_region").distinct()


def parse_update_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct update-time text with its parse, shape number and row count.

    Counting happens per text first (partial aggregation), and the parse runs
    once per distinct text instead of once per row.
    """
    counts = (load_table(spark, data_dir, DAILY_REPORTS)
              .groupBy("last_update").agg(F.count(F.lit(1)).alias("rows")))
    return counts.select(
        "last_update",
        parse_update_time(F.col("last_update")).alias("parsed"),
        update_time_shape(F.col("last_update")).alias("shape"),
        "rows",
    )


def audit_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is wrong with each report file: one row per file with counts of its lines.

    Repeated lines, unreadable update times, times before the file's day,
    contradicting counts, and counts below an earlier day's for the same place.
    """
    raw = load_table(spark, data_dir, DAILY_REPORTS)
    # Equal lines are judged once and counted as often as they occur.
    lines = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("times"))
             .withColumn("day", F.try_to_date(F.regexp_extract("report_file", r"\d{2}-\d{2}-\d{4}", 0), "MM-dd-yyyy")))
    days = (lines.where("combined_key is not null and confirmed is not null")
            .groupBy("combined_key", "day").agg(F.max("confirmed").alias("top")))
    before = (Window.partitionBy("combined_key").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = days.select("combined_key", "day", F.max("top").over(before).alias("earlier"))
    time = parse_update_time(F.col("last_update"))
    counted = {
        "unreadable_time": time.isNull(),
        "stale": F.to_date(time) < F.col("day"),
        "contradicting": F.col("active") != F.col("confirmed") - F.col("deaths") - F.col("recovered"),
        "falling": F.col("confirmed") < F.col("earlier"),
    }
    return (lines.join(earlier, ["combined_key", "day"], "left").groupBy("report_file", "day")
            .agg(F.sum("times").alias("lines"), F.sum(F.col("times") - 1).alias("repeated"),
                 *[F.sum(F.when(c, F.col("times")).otherwise(0)).alias(n) for n, c in counted.items()]))
