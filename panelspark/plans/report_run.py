"""The whole outbreak report as one job, from the raw tables to every result.

The daily report lines are harmonised once and that table is materialised
(written under ``out_dir``, else below the cluster's shared folder), so the rankings, totals, trends,
correlations and model frames all start from it instead of harmonising the
raw lines again.  Every analysis then runs to completion: with ``out_dir``
its result is written there as Parquet, one folder per analysis; without, it
is computed with the ``noop`` sink.  Row counts come from an observed
aggregate on the same pass, so no analysis is run twice.

The result has one row per analysis: its name, result rows, seconds taken
and the folder written (null without ``out_dir``).
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelspark.plans import models, series, snapshots, trends
from panelspark.plans.inputs import shared_reports
from panelspark.session import materialise

Analysis = Callable[[SparkSession, str], DataFrame]

# The analyses of the report, in the order they run.
ANALYSES: tuple[tuple[str, Analysis], ...] = (
    ("rank_deaths_latest", snapshots.rank_deaths_latest),
    ("rank_confirmed_latest", snapshots.rank_confirmed_latest),
    ("rank_active_latest", snapshots.rank_active_latest),
    ("rank_recovered_latest", snapshots.rank_recovered_latest),
    ("rank_incidence_latest", snapshots.rank_incidence_latest),
    ("rank_case_fatality_latest", snapshots.rank_case_fatality_latest),
    ("world_totals_latest", snapshots.world_totals_latest),
    ("country_profile_latest", snapshots.country_profile_latest),
    ("snapshot_per_country_latest", snapshots.snapshot_per_country_latest),
    ("daily_totals_worldwide", trends.daily_totals_worldwide),
    ("daily_totals_by_country", trends.daily_totals_by_country),
    ("correlation_worldwide", trends.correlation_worldwide),
    ("correlation_by_country", trends.correlation_by_country),
    ("trend_worldwide", trends.trend_worldwide),
    ("trend_by_country", trends.trend_by_country),
    ("trend_by_country_contains", trends.trend_by_country_contains),
    ("forest_world_predict", models.forest_world_predict),
    ("forest_world_rmse", models.forest_world_rmse),
    ("forest_state_predict", models.forest_state_predict),
    ("forest_state_rmse", models.forest_state_rmse),
    ("forecast_all_countries", series.forecast_all_countries),
    ("forecast_fit_rmse", series.forecast_fit_rmse),
    ("forecast_grid_all_countries", series.forecast_grid_all_countries),
    ("forecast_settings", series.forecast_settings),
    ("forecast_chart_confirmed", series.forecast_chart_confirmed),
    ("forecast_chart_recovered", series.forecast_chart_recovered),
    ("mobility_correlation_by_country", series.mobility_correlation_by_country),
    ("mobility_lagged_correlation", series.mobility_lagged_correlation),
)

SUMMARY_SCHEMA = "analysis string, rows long, seconds double, output string"


def _run_one(spark: SparkSession, data_dir: str, name: str, fn: Analysis,
             out_dir: str | None) -> tuple[str, int, float, str | None]:
    # The clock starts before the plan is built: model searches fit while
    # their analysis DataFrame is being created.
    start = time.perf_counter()
    df = fn(spark, data_dir)
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    path = f"{out_dir.rstrip('/')}/{name}" if out_dir else None
    if path:
        observed.write.mode("overwrite").parquet(path)
    else:
        observed.write.format("noop").mode("overwrite").save()
    return name, int(obs.get["rows"]), round(time.perf_counter() - start, 3), path


def outbreak_report_run(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None,
                        analyses: tuple[tuple[str, Analysis], ...] = ANALYSES,
                        ingest: Analysis = snapshots.ingest_daily_reports) -> DataFrame:
    """Run the ingest and every analysis of ``data_dir``; one summary row each.

    ``ingest`` gives the harmonised reports.  With ``raw_files.raw_daily_reports``
    they come from the delivered CSV files instead of the table of report lines.
    """
    start = time.perf_counter()
    reports = ingest(spark, data_dir)
    path = f"{out_dir.rstrip('/')}/ingest_daily_reports" if out_dir else None
    if path:
        reports.write.mode("overwrite").parquet(path)
        table = spark.read.parquet(path)
    else:
        table = materialise(reports, "harmonised")
    ingest_rows = table.count()
    summary = [("ingest_daily_reports", ingest_rows,
                round(time.perf_counter() - start, 3), path)]
    with shared_reports(spark, data_dir, table):
        for name, fn in analyses:
            summary.append(_run_one(spark, data_dir, name, fn, out_dir))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
