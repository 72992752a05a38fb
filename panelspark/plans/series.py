"""Wide time series, mobility indicators and linear forecasts.

* the wide confirmed/recovered series reshaped to one row per place and day,
  and summed to one row per country and day;
* the mobility report summed per country and day, joined to the confirmed
  series, and rank-correlated with it (one country, or all countries, also
  with the case counts taken 0 to 21 days after the mobility day);
* day-of-year features, the closed-form elastic-net forecast of every
  country, its fit error, the cross-validated model search per country, and
  chart-ready actual-plus-forecast points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.timeparse import parse_date
from panelspark.operators import correlate as C
from panelspark.operators import forecast as FC
from panelspark.operators.reshape import country_series, wide_to_long
from panelspark.operators.trends import append_forecast
from panelspark.plans.inputs import DEFAULT_COUNTRY
from panelspark.sources.tables import (FORECAST_HORIZON, HORIZON_COUNTS, MOBILITY, PLACES, SERIES_CONFIRMED,
                                       SERIES_RECOVERED, load_table)

KEY = "country_region"

# Mobility measures: source column prefix and output name.
MOBILITY_MEASURES = (
    ("retail_and_recreation", "retail_and_recreation_pcfb"),
    ("grocery_and_pharmacy", "grocery_and_pharmacy_pcfb"),
    ("parks", "parks_pcfb"),
    ("transit_stations", "transit_stations_pcfb"),
    ("workplaces", "workplaces_pcfb"),
    ("residential", "residential_pcfb"),
)
MOBILITY_SUFFIX = "_percent_change_from_baseline"

# Largest delay, in days, between a mobility change and the case counts
# that the lagged correlation looks at.
MAX_MOBILITY_LAG = 21

# Farthest day ahead on which past forecasts are compared with what came.
BACKTEST_DAYS = 10


def wide_to_long_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide confirmed series as one row per place and day."""
    return wide_to_long(load_table(spark, data_dir, SERIES_CONFIRMED), value_col="confirmed")


def wide_to_long_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide recovered series as one row per place and day."""
    return wide_to_long(load_table(spark, data_dir, SERIES_RECOVERED), value_col="recovered")


def country_series_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cumulative confirmed count per country (provinces summed)."""
    return country_series(load_table(spark, data_dir, SERIES_CONFIRMED), "confirmed")


def country_series_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cumulative recovered count per country (provinces summed)."""
    return country_series(load_table(spark, data_dir, SERIES_RECOVERED), "recovered")


def mobility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six mobility changes summed per country and day."""
    m = load_table(spark, data_dir, MOBILITY)
    return (m.groupBy(KEY, parse_date(F.col("date")).alias("date"))
            .agg(*[F.sum(f"{src}{MOBILITY_SUFFIX}").alias(out)
                   for src, out in MOBILITY_MEASURES]))


def mobility_panel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country-day of mobility with the country's confirmed count."""
    mob = mobility_daily(spark, data_dir)
    conf = country_series_confirmed(spark, data_dir)
    joined = mob.join(conf, [KEY, "date"], "inner")
    return joined.select(KEY, "date", "confirmed", *[out for _, out in MOBILITY_MEASURES])


def _mobility_pairs():
    return [(src, "confirmed", out) for src, out in MOBILITY_MEASURES]


def mobility_correlation_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed-versus-mobility Spearman correlations of every country."""
    joined = mobility_panel_join(spark, data_dir)
    cols = ["confirmed", *[out for _, out in MOBILITY_MEASURES]]
    return C.spearman_pairs(joined, _mobility_pairs(), [KEY], require_complete=cols,
                            pair_col="measure")


def mobility_lagged_correlation(spark: SparkSession, data_dir: str,
                                max_lag: int = MAX_MOBILITY_LAG) -> DataFrame:
    """Confirmed counts against each mobility measure ``lag`` days earlier.

    For every country and every lag from 0 to ``max_lag`` days, the Spearman
    correlation of the confirmed count on day ``d + lag`` with each mobility
    measure on day ``d``: how long a change in movement takes to reach the
    case counts.  Each country-day of mobility is repeated once per lag
    before one join with the confirmed series; the ranks are then taken per
    (country, lag) in one pass, so all countries and lags are one job.
    Returns ``(country_region, lag, measure, rho, n)``.
    """
    measures = [out for _, out in MOBILITY_MEASURES]
    shifted = (mobility_daily(spark, data_dir)
               .select(KEY, "date", *measures,
                       F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
               .withColumn("date", F.date_add(F.col("date"), F.col("lag"))))
    joined = shifted.join(country_series_confirmed(spark, data_dir), [KEY, "date"], "inner")
    return C.spearman_pairs(joined, _mobility_pairs(), [KEY, "lag"],
                            require_complete=["confirmed", *measures], pair_col="measure")


def mobility_correlation_country(spark: SparkSession, data_dir: str,
                                 country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Confirmed-versus-mobility Spearman correlations of one country."""
    joined = mobility_panel_join(spark, data_dir).where(F.col(KEY) == F.lit(country))
    cols = ["confirmed", *[out for _, out in MOBILITY_MEASURES]]
    return C.spearman_pairs(joined.drop(KEY), _mobility_pairs(), require_complete=cols,
                            pair_col="measure")


def add_day_features(series: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows with a date, plus day of year and days since the earliest date."""
    dated = series.where(F.col(date_col).isNotNull())
    first = dated.agg(F.min(date_col)).scalar()
    return dated.withColumns({
        "date_of_year": F.dayofyear(date_col).cast("int"),
        "day_index": F.datediff(F.col(date_col), first).cast("int"),
    })


def day_of_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country confirmed series with day-of-year and day-index features."""
    return add_day_features(country_series_confirmed(spark, data_dir)).select(
        KEY, "date", "confirmed", "date_of_year", "day_index")


def _horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, FORECAST_HORIZON).select("date_of_year")


def forecast_all_countries(spark: SparkSession, data_dir: str,
                           alpha: float = FC.DEFAULT_ALPHA,
                           lam: float = FC.DEFAULT_LAMBDA) -> DataFrame:
    """Closed-form elastic-net line of every country, scored on the horizon."""
    feats = day_of_year_features(spark, data_dir)
    models = FC.fit_lines(feats, "date_of_year", "confirmed", [KEY], alpha, lam)
    return FC.score(models, _horizon(spark, data_dir), "date_of_year", [KEY])


def forecast_fit_rmse(spark: SparkSession, data_dir: str,
                      alpha: float = FC.DEFAULT_ALPHA,
                      lam: float = FC.DEFAULT_LAMBDA) -> DataFrame:
    """Each country's fit error of its line on its own training days."""
    feats = day_of_year_features(spark, data_dir)
    models = FC.fit_lines(feats, "date_of_year", "confirmed", [KEY], alpha, lam)
    return FC.residual_rmse(feats, models, "date_of_year", "confirmed", [KEY])


def forecast_backtest_by_country(spark: SparkSession, data_dir: str, days: int = BACKTEST_DAYS) -> DataFrame:
    """How far each country's line would have missed one to ten days ahead, had it been drawn on every day.

    Beside it stands the error of assuming no change, which a useful forecast must beat.
    """
    return FC.backtest_lines(day_of_year_features(spark, data_dir), "date_of_year", "confirmed", "date", [KEY], days)


def _recovered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_day_features(country_series_recovered(spark, data_dir))


def forecast_search(spark: SparkSession, data_dir: str, measure: str = "confirmed",
                    country: str | None = DEFAULT_COUNTRY, min_rows: int = 0,
                    offset: float = 0.0) -> FC.SearchResult:
    """Cross-validated linear model search and horizon forecasts.

    ``country=None`` runs the search separately for every country in one
    job.  ``settings`` holds the chosen settings and CV RMSE per country.
    """
    feats = (day_of_year_features(spark, data_dir) if measure == "confirmed"
             else _recovered_features(spark, data_dir))
    if country is not None:
        feats = feats.where(F.col(KEY) == F.lit(country))
    best = FC.cross_validated_lines(feats, "date_of_year", measure, [KEY], min_rows=min_rows)
    preds = FC.score(best, _horizon(spark, data_dir), "date_of_year", [KEY], offset=offset)
    return FC.SearchResult(settings=best, predictions=preds)


def forecast_country_confirmed(spark: SparkSession, data_dir: str,
                               country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's confirmed forecast from the cross-validated search."""
    res = forecast_search(spark, data_dir, "confirmed", country)
    return res.predictions.select("date_of_year", "prediction")


def forecast_country_recovered(spark: SparkSession, data_dir: str,
                               country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's recovered forecast, plus the charts' fixed offset."""
    res = forecast_search(spark, data_dir, "recovered", country,
                          offset=FC.RECOVERED_CHART_OFFSET)
    return res.predictions.select("date_of_year", "prediction")


def forecast_grid_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated search run per country (3+ rows) in one job."""
    res = forecast_search(spark, data_dir, "confirmed", None, min_rows=3)
    return res.predictions.select(KEY, "date_of_year", "prediction")


def forecast_grid_all_countries_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each country's searched model is off on the days counted after the series end."""
    lines = FC.cross_validated_lines(day_of_year_features(spark, data_dir), "date_of_year",
                                     "confirmed", [KEY], min_rows=3)
    counted = (load_table(spark, data_dir, HORIZON_COUNTS).groupBy(KEY, "date_of_year")
               .agg(F.sum("confirmed").alias("actual")).where("actual is not null"))
    error = F.col("intercept") + F.col("slope") * F.col("date_of_year") - F.col("actual")
    return (lines.join(counted, KEY, "left")
            .groupBy(KEY, F.col("alpha").alias("elastic_net"), F.col("lam").alias("regularisation"))
            .agg(F.count("actual").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse")))


def forecast_chart_confirmed(spark: SparkSession, data_dir: str,
                             country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Chart points: actual confirmed series, then the closed-form forecast."""
    actual = (country_series_confirmed(spark, data_dir)
              .where((F.col(KEY) == F.lit(country)) & F.col("date").isNotNull()))
    fc = forecast_all_countries(spark, data_dir).where(F.col(KEY) == F.lit(country))
    return append_forecast(actual.drop(KEY), fc.drop(KEY), actual_order="date",
                           actual_value="confirmed")


def forecast_chart_recovered(spark: SparkSession, data_dir: str,
                             country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Chart points: actual recovered series, then the offset forecast."""
    actual = (country_series_recovered(spark, data_dir)
              .where((F.col(KEY) == F.lit(country)) & F.col("date").isNotNull()
                     & F.col("recovered").isNotNull()))
    fc = forecast_country_recovered(spark, data_dir, country)
    return append_forecast(actual.drop(KEY), fc, actual_order="date",
                           actual_value="recovered")


def seven_day_incidence_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases of each country and day, of the week up to it, and per 100,000 people.

    A value is null when the earlier day it is compared with is missing.
    """
    series = country_series_confirmed(spark, data_dir)

    def earlier(days: int) -> DataFrame:
        return series.select(KEY, F.date_add("date", days).alias("date"),
                             F.col("confirmed").alias(f"before_{days}"))

    people = (load_table(spark, data_dir, PLACES)
              .where("province_state is null and admin2 is null").groupBy(KEY)
              .agg(F.min_by(F.struct("population"), "uid").alias("place"))
              .select(KEY, "place.population"))
    week = F.col("confirmed") - F.col("before_7")
    return (series.join(earlier(1), [KEY, "date"], "left").join(earlier(7), [KEY, "date"], "left")
            .join(people, KEY, "left")
            .select(KEY, "date", (F.col("confirmed") - F.col("before_1")).alias("new_cases"),
                    week.alias("week_cases"), "population",
                    F.try_divide(F.lit(100000) * week, F.col("population")).alias("incidence")))


def forecast_settings(spark: SparkSession, data_dir: str,
                      country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Settings and cross-validated RMSE that the model search chose for one country."""
    def chosen(measure: str) -> DataFrame:
        found = forecast_search(spark, data_dir, measure, country).settings
        return found.select(F.lit(measure).alias("measure"), "max_iter", "tol", "solver",
                            "alpha", "lam", "cv_rmse")
    return chosen("confirmed").unionByName(chosen("recovered"))
