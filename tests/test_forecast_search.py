"""Closed-form elastic-net lines and the cross-validated model search."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelspark.plans import series


def _series_rows():
    # A small made-up cumulative series with a repeated day, a null label and
    # a flat stretch, for one key; a second key with a single row.
    rows = [("A", d, float(100 + 7 * d + (d % 5) ** 2)) for d in range(1, 40)]
    rows += [("A", 12, 190.0), ("A", 41, None), ("A", 42, 400.0), ("A", 43, 400.0)]
    rows += [("B", 5, 10.0)]
    return rows


def _xy(key):
    pts = [(x, y) for k, x, y in _series_rows() if k == key and y is not None]
    return np.array([p[0] for p in pts], float), np.array([p[1] for p in pts], float)


def _closed_form_np(x, y, alpha, lam, population):
    n = len(x)
    if n < 2:
        return None, None
    ddof = 0 if population else 1
    sx, sy = np.std(x, ddof=ddof), np.std(y, ddof=ddof)
    if sx == 0 or sy == 0:
        return None, None
    r = np.corrcoef(x, y)[0, 1]
    k = 1.0 if population else (n - 1) / n
    b = np.sign(r) * max(k * abs(r) - alpha * lam / sy, 0) / (k + (1 - alpha) * lam / sy) * sy / sx
    return b, y.mean() - b * x.mean()


def _second_differences(values):
    v = np.array(values, float)
    return np.diff(v, 2)


def test_country_forecast_laws(spark, sf_mid):
    pred = series.forecast_country_confirmed(spark, sf_mid).orderBy("date_of_year").collect()
    assert len(pred) == 31
    vals = [r["prediction"] for r in pred]
    assert np.allclose(_second_differences(vals), 0, atol=1e-6 * max(1.0, abs(vals[0])))
    feats = series.day_of_year_features(spark, sf_mid).where(
        F.col("country_region") == "Dozeveos").where("confirmed IS NOT NULL")
    r = feats.select(F.corr("date_of_year", "confirmed")).head()[0]
    slope = vals[1] - vals[0]
    assert slope == 0 or np.sign(slope) == np.sign(r)


def test_recovered_offset_moves_level_only(spark, sf_mid):
    shifted = series.forecast_search(spark, sf_mid, "recovered", offset=300.0)
    plain = series.forecast_search(spark, sf_mid, "recovered", offset=0.0)
    a = sorted((r["date_of_year"], r["prediction"]) for r in shifted.predictions.collect())
    b = sorted((r["date_of_year"], r["prediction"]) for r in plain.predictions.collect())
    assert len(a) == 31
    assert all(x[1] - y[1] == pytest.approx(300.0) for x, y in zip(a, b))


def test_grid_search_per_country_is_independent(spark, sf_mid):
    full = series.forecast_grid_all_countries(spark, sf_mid)
    alone = series.forecast_search(spark, sf_mid, "confirmed", "Dozeveos").predictions
    a = sorted((r["date_of_year"], r["prediction"])
               for r in full.where("country_region = 'Dozeveos'").collect())
    b = sorted((r["date_of_year"], r["prediction"]) for r in alone.collect())
    assert [d for d, _ in a] == [d for d, _ in b]
    assert [p for _, p in a] == pytest.approx([p for _, p in b], rel=1e-9)
    per_country = full.groupBy("country_region").count().collect()
    assert all(r["count"] == 31 for r in per_country)
