"""Coordinate preparation, model frames and random-forest predictions.

Worldwide model: place/update totals whose missing coordinates are filled
within their province and country, enriched with the place lookup's uid, code
and population by equal coordinates, restricted to complete rows and labelled
train/test by a cutoff time.  State model: the hot country's cleaned
state-level reports joined to the lookup by snapped coordinates.  Each frame
feeds a random forest tuned by 5-fold cross-validation that predicts confirmed
cases of the test rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import forest as RF
from panelspark.operators import places as P
from panelspark.operators.harmonise import clean_state_reports
from panelspark.operators.split import DEFAULT_CUTOFF, drop_unsplit, temporal_split
from panelspark.operators.totals import place_update_totals
from panelspark.plans.inputs import harmonised_reports
from panelspark.sources.csv_files import write_csv
from panelspark.sources.tables import DAILY_REPORTS, PLACES, STATE_REPORTS, load_table, table_version

log = logging.getLogger(__name__)

LABEL = "confirmed"
FILL_COLUMNS = ["last_update", "province_state", "country_region", "latitude",
                "longitude", "confirmed"]


def _grouped_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fill_within_group(place_update_totals(harmonised_reports(spark, data_dir)))


def fill_coordinates_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place/update totals with null coordinates filled from their group."""
    return _grouped_filled(spark, data_dir).select(*FILL_COLUMNS)


def fill_coordinates_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates still missing after the group fill taken from the lookup."""
    filled = P.fill_from_lookup(_grouped_filled(spark, data_dir),
                                load_table(spark, data_dir, PLACES))
    return filled.select(*FILL_COLUMNS)


def enrich_by_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-filled rows with the lookup's uid, code3 and population."""
    enriched = P.enrich_by_coordinates(_grouped_filled(spark, data_dir),
                                       load_table(spark, data_dir, PLACES))
    return enriched.select("last_update", "latitude", "longitude", "deaths", "recovered",
                           "confirmed", "uid", "code3", "population")


WORLD_FRAME_COLUMNS = ["last_update", "latitude", "longitude", "deaths", "recovered",
                       "confirmed", "uid", "code3", "population"]


def forest_world_frame(spark: SparkSession, data_dir: str,
                       cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Complete enriched rows labelled train or test (rows at the cutoff dropped)."""
    rows = enrich_by_coordinates(spark, data_dir).dropna(subset=WORLD_FRAME_COLUMNS)
    return drop_unsplit(temporal_split(rows, cutoff))


def ingest_state_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned state-level reports of the hot country."""
    return clean_state_reports(load_table(spark, data_dir, STATE_REPORTS))


def snap_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """State report coordinates snapped to the 5e-8 grid."""
    raw = load_table(spark, data_dir, STATE_REPORTS)
    return P.snap_coordinates(raw).select("province_state", "uid", "last_update",
                                          "latitude", "longitude")


STATE_FRAME_COLUMNS = ["last_update", "latitude", "longitude", "confirmed", "deaths",
                       "recovered", "active", "incident_rate", "people_tested",
                       "mortality_rate", "testing_rate", "population"]


def state_model_frame(spark: SparkSession, data_dir: str,
                      cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Cleaned state reports with lookup population, complete rows, train/test."""
    states = ingest_state_reports(spark, data_dir)
    enriched = P.enrich_by_coordinates(states, load_table(spark, data_dir, PLACES),
                                       columns=("population", "code3"))
    rows = enriched.select(*STATE_FRAME_COLUMNS).dropna()
    return drop_unsplit(temporal_split(rows, cutoff))


# Fitted forests are kept per Spark application, data folder and state of its
# files, so the prediction, error and settings reports of one run share one
# search, and new data get a new one.
_FITS: dict[tuple, tuple[RF.ForestFit, DataFrame]] = {}


def _frame(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    if model == "world":
        return forest_world_frame(spark, data_dir)
    if model == "state":
        return state_model_frame(spark, data_dir)
    raise ValueError(f"model must be 'world' or 'state', not {model!r}")


def fit_model(spark: SparkSession, data_dir: str, model: str = "world",
              parallelism: int | None = None) -> tuple[RF.ForestFit, DataFrame]:
    """The cross-validated forest of ``model`` and its frame."""
    inputs = (DAILY_REPORTS if model == "world" else STATE_REPORTS, PLACES)
    key = (spark.sparkContext.applicationId, data_dir, model,
           *[table_version(spark, data_dir, name) for name in inputs])
    if key not in _FITS:
        frame = _frame(spark, data_dir, model)
        features = RF.feature_columns(frame, LABEL, exclude=("last_update", "split"))
        train = frame.where(F.col("split") == "train")
        fit = RF.fit_forest(train, LABEL, features, parallelism=parallelism)
        log.info("%s forest: maxDepth=%s maxBins=%s cv_rmse=%s", model,
                 fit.max_depth, fit.max_bins, fit.cv_rmse)
        _FITS[key] = (fit, frame)
    return _FITS[key]


def _test_predictions(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    fit, frame = fit_model(spark, data_dir, model)
    return fit.predict(frame.where(F.col("split") == "test"))


def forest_world_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions of confirmed cases for the worldwide test rows."""
    return _test_predictions(spark, data_dir, "world").select(
        "last_update", "latitude", "longitude", "deaths", "recovered", "confirmed",
        "population", "prediction")


def forest_world_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and MSE of the worldwide forest."""
    return RF.regression_metrics(_test_predictions(spark, data_dir, "world"), LABEL)


def forest_state_predict(spark: SparkSession, data_dir: str,
                         output_path: str | None = None) -> DataFrame:
    """Forest predictions for the state test rows; optionally written as CSV."""
    pred = _test_predictions(spark, data_dir, "state").select(
        "last_update", "latitude", "longitude", "confirmed", "deaths", "population",
        "prediction")
    if output_path:
        write_csv(pred, output_path)
    return pred


def forest_state_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and MSE of the state-level forest."""
    return RF.regression_metrics(_test_predictions(spark, data_dir, "state"), LABEL)


def forest_best_params(spark: SparkSession, data_dir: str, model: str = "world") -> DataFrame:
    """Settings of the forest the search chose, as (param, value) text rows."""
    fit, _ = fit_model(spark, data_dir, model)
    return spark.createDataFrame(fit.params(), "param string, value string")


def forest_baseline_rmse(spark: SparkSession, data_dir: str, model: str = "world") -> DataFrame:
    """RMSE on the test rows of predicting the mean training label."""
    frame = _frame(spark, data_dir, model)
    return RF.mean_baseline_rmse(frame.where(F.col("split") == "train"),
                                 frame.where(F.col("split") == "test"), LABEL)


def model_rows_lost_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why grouped report rows of each country never reach the worldwide model.

    Each row counts once, under the first reason that applies: no update time,
    no coordinates, no place there, no population; or as usable.
    """
    places = (load_table(spark, data_dir, PLACES).where("lat is not null and long_ is not null")
              .groupBy(F.col("lat").alias("latitude"), F.col("long_").alias("longitude"))
              .agg(F.count(F.lit(1)).alias("places"), F.count("population").alias("populated")))
    rows = _grouped_filled(spark, data_dir).join(places, ["latitude", "longitude"], "left")
    reason = (F.when(F.col("last_update").isNull(), "no_time")
              .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "no_coordinates")
              .when(F.col("places").isNull(), "no_place")
              .when(F.col("populated") == 0, "no_population").otherwise("usable"))
    reasons = ["no_time", "no_coordinates", "no_place", "no_population", "usable"]
    return (rows.withColumn("reason", reason).groupBy("country_region")
            .agg(F.count(F.lit(1)).alias("grouped"),
                 *[F.count_if(F.col("reason") == r).alias(r) for r in reasons]))
