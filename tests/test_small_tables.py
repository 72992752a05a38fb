"""Analyses of small hand-made tables, with the expected rows written out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from panelspark.plans import models, series, snapshots
from panelspark.sources.tables import load_table

REPORTS = ("report_file string, province_state string, country_region string, last_update string, latitude double, "
           "longitude double, confirmed long, deaths long, recovered long, active long, incidence_rate double, "
           "case_fatality_ratio double, admin2 string, combined_key string")


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def line(file, time, confirmed, key="K", deaths=0, recovered=0, active=None, country="A", lat=1.0, province=None):
    return (file, province, country, time, lat, 2.0, confirmed, deaths, recovered, active, None, None, None, key)


def test_audit_counts_each_fault_and_every_repeat(spark, tmp_path):
    first, second = "03-24-2023.csv", "03-25-2023.csv"
    save(spark, tmp_path, "daily_reports", [
        line(first, "2023-03-24T01:00:00", 10), line(first, "2023-03-24T01:00:00", 10), line(first, "n/a", 5, key=None),
        line(second, "2023-03-24T01:00:00", 9, active=9), line(second, "2023-03-25T01:00:00", 12, active=1),
    ], REPORTS)
    out = [tuple(r) for r in snapshots.audit_daily_reports(spark, str(tmp_path)).orderBy("day").collect()]
    assert out == [(first, dt.date(2023, 3, 24), 3, 1, 1, 0, 0, 0), (second, dt.date(2023, 3, 25), 2, 0, 0, 1, 1, 1)]


def test_every_lost_row_has_one_reason(spark, tmp_path):
    file, time = "03-24-2023.csv", "2023-03-24T01:00:00"
    save(spark, tmp_path, "daily_reports", [
        line(file, time, 1, province="p1"), line(file, "n/a", 1, province="p1"), line(file, time, 1, lat=None, province="p2"),
        line(file, time, 1, lat=7.0, province="p3"), line(file, time, 1, lat=8.0, province="p4")], REPORTS)
    save(spark, tmp_path, "places", [(1.0, 2.0, 5), (1.0, 2.0, None), (8.0, 2.0, None)],
         "lat double, long_ double, population long")
    assert [tuple(r) for r in models.model_rows_lost_by_country(spark, str(tmp_path)).collect()] == [("A", 5, 1, 1, 1, 1, 1)]


def test_seven_day_incidence(spark, tmp_path):
    days = [f"d_2023_01_{d:02d}" for d in range(1, 10)]
    save(spark, tmp_path, "series_confirmed", [("A", "x", 1.0, 2.0, *[i * i for i in range(9)]), ("B", None, None, None, *[3] * 9)],
         "country_region string, province_state string, lat double, lon double, " + ", ".join(f"{d} int" for d in days))
    save(spark, tmp_path, "places", [(2, "A", None, None, 999), (1, "A", None, None, 2000), (0, "A", "x", None, 7)],
         "uid long, country_region string, province_state string, admin2 string, population long")
    out = {(r["country_region"], r["date"].day): tuple(r)[2:] for r in
           series.seven_day_incidence_by_country(spark, str(tmp_path)).collect()}
    assert out["A", 1] == (None, None, 2000, None)
    assert out["A", 9] == (15, 63, 2000, 3150.0)
    assert out["B", 9] == (0, 0, None, None) and len(out) == 18


def test_states_find_the_places_they_lie_in(spark, data_root):
    """Coordinates that differ by noise alone are equal once snapped."""
    for scale in ("sf0.001", "sf0.01", "sf0.1"):
        folder = f"{data_root}/{scale}"
        places = load_table(spark, folder, "places").where("lat is not null and long_ is not null")
        states = models.ingest_state_reports(spark, folder).where("latitude is not null").select(
            "uid", "latitude", "longitude").distinct()
        known = places.select("uid", "lat", "long_")
        near = states.join(known, "uid").where("abs(latitude - lat) < 2.5e-8 and abs(longitude - long_) < 2.5e-8")
        assert near.count() > 0
        assert near.where((F.col("latitude") != F.col("lat")) | (F.col("longitude") != F.col("long_"))).count() == 0


def test_forecast_error_on_days_counted_later(spark, tmp_path):
    """A flat series is predicted as it is; a country without later counts has no error."""
    days = ", ".join(f"d_2023_01_{d:02d} int" for d in range(1, 10))
    save(spark, tmp_path, "series_confirmed", [("A", None, None, None, *[300] * 9), ("B", None, None, None, *[5] * 9)],
         "country_region string, province_state string, lat double, lon double, " + days)
    save(spark, tmp_path, "horizon_counts", [("A", "p", 250, 100), ("A", "q", 250, 203), ("A", "p", 251, 304), ("A", "p", 252, None)],
         "country_region string, province_state string, date_of_year int, confirmed long")
    found = {r["country_region"]: (r["n"], r["rmse"]) for r in
             series.forecast_grid_all_countries_rmse(spark, str(tmp_path)).collect()}
    assert found == {"A": (2, pytest.approx(12.5 ** 0.5)), "B": (0, None)}
