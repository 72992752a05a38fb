"""Lagged mobility correlations against a brute-force pandas computation."""

import math

import numpy as np

from panelspark.plans import series

MEASURES = [out for _, out in series.MOBILITY_MEASURES]


def _brute(mob, conf, max_lag):
    out = {}
    conf = conf.dropna(subset=["date"])
    for lag in range(max_lag + 1):
        shifted = mob.dropna(subset=["date"]).copy()
        shifted["date"] = shifted["date"] + np.timedelta64(lag, "D")
        joined = shifted.merge(conf, on=["country_region", "date"], how="inner")
        for country, g in joined.groupby("country_region"):
            g = g.dropna(subset=["confirmed", *MEASURES])
            for name, m in series.MOBILITY_MEASURES:
                rc, rm = g["confirmed"].rank(method="average"), g[m].rank(method="average")
                ok = len(g) >= 2 and rc.std() > 0 and rm.std() > 0
                rho = float(np.corrcoef(rc, rm)[0, 1]) if ok else None
                out[(country, lag, name)] = (rho, len(g))
    return out


def test_lagged_correlation_matches_brute_force(spark, sf_small):
    max_lag = 5
    got = series.mobility_lagged_correlation(spark, sf_small, max_lag=max_lag)
    assert got.columns == ["country_region", "lag", "measure", "rho", "n"]
    mob = series.mobility_daily(spark, sf_small).toPandas()
    conf = series.country_series_confirmed(spark, sf_small).toPandas()
    for df in (mob, conf):
        df["date"] = df["date"].astype("datetime64[ns]")
    expected = _brute(mob, conf, max_lag)
    rows = {(r["country_region"], r["lag"], r["measure"]): (r["rho"], r["n"])
            for r in got.collect()}
    # Keys with no complete row appear with n 0 in the Spark result only.
    assert {k for k, v in rows.items() if v[1] > 0} == {k for k, v in expected.items() if v[1] > 0}
    for key, (rho, n) in expected.items():
        got_rho, got_n = rows[key]
        assert got_n == n, key
        if rho is None:
            assert got_rho is None, key
        else:
            assert math.isclose(got_rho, rho, rel_tol=1e-9, abs_tol=1e-9), key


def test_lag_zero_equals_same_day_correlation(spark, sf_small):
    lagged = (series.mobility_lagged_correlation(spark, sf_small, max_lag=0)
              .where("lag = 0").drop("lag"))
    same_day = series.mobility_correlation_by_country(spark, sf_small)
    assert lagged.exceptAll(same_day).count() == 0
    assert same_day.exceptAll(lagged).count() == 0
