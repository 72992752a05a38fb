"""Reporting areas, periods and levels against their reference SQL and against plain loops."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelspark.operators.nearest import distance_km, nearest
from panelspark.operators.periods import last_known, overlapping, periods
from panelspark.operators.ranks import spearman_of_rows
from panelspark.plans import reporting
from panelspark.plans.sql import reference_sql
from panelspark.session import spread_rows
from tests.frames import assert_same_rows

DAY = dt.date(2023, 1, 1)


@pytest.mark.parametrize("name", ["reporting_periods_by_area", "places_without_reports", "reports_against_series",
                                  "report_totals_by_level", "correlation_report_lines", "resolve_country_names"])
def test_matches_reference_sql(spark, sf_mid, name):
    assert_same_rows(getattr(reporting, name)(spark, sf_mid), reference_sql(name), sf_mid)


def test_ranks_of_rows_with_ties_gaps_and_constants(spark):
    rng = random.Random(1)
    rows = [(rng.choice([0.0, 0.0, 1.0, rng.random(), None, math.nan]), rng.choice([0.0, rng.random(), None]), 5.0, None)
            for _ in range(3000)]
    out = {(r["measure_a"], r["measure_b"]): r for r in spearman_of_rows(
        spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5), "abcd").collect()}
    kept = np.array([r[:2] for r in rows if None not in r[:2] and not math.isnan(r[0])])
    ranks = [(v[:, None] > v).sum(1) + ((v[:, None] == v).sum(1) + 1) / 2 for v in kept.T]
    assert out["a", "b"]["n"] == len(kept) and out["a", "b"]["rho"] == pytest.approx(np.corrcoef(*ranks)[0, 1], abs=1e-12)
    assert out["a", "c"]["rho"] is None and (out["c", "d"]["n"], out["c", "d"]["rho"]) == (0, None) and len(out) == 6


def test_nearest_place_equals_a_search_of_all(spark):
    rng = random.Random(2)
    spot = lambda: (round(rng.uniform(-90, 90), 3), round(rng.uniform(-180, 180), 3))
    points = [spot() for _ in range(300)] + [(0.0, 179.99), (0.0, -180.0), (89.99, 10.0), (-90.0, 0.0), (48.0, 11.0), (1.7986, 0.0)]
    places = [spot() for _ in range(600)] + [(0.0, -179.99), (0.0, 180.0), (89.99, -170.0), (-89.9, 99.0), (48.0, 11.0), (48.0, 11.0), (0.0, 0.0)]
    left = spark.createDataFrame([(*p, "x") for p in points], "latitude double, longitude double, note string")
    right = spark.createDataFrame([(*p, i) for i, p in enumerate(places)], "lat double, long_ double, uid int")
    every = (left.crossJoin(right).withColumn("km", distance_km(*map(F.col, ("latitude", "longitude", "lat", "long_"))))
             .groupBy("latitude", "longitude").agg(F.min(F.struct("km", "uid")).alias("best")))
    expected = {(r[0], r[1]): (r["best"]["uid"], r["best"]["km"]) for r in every.collect() if r["best"]["km"] <= 200}
    out = nearest(left, right, ["uid"], 200.0).collect()
    assert len(out) == len(points) and {r["note"] for r in out} == {"x"}
    assert {(r["latitude"], r["longitude"]): (r["uid"], r["distance_km"]) for r in out if r["uid"] is not None} == expected
    found = {(r["latitude"], r["longitude"]): r for r in out}
    assert found[48.0, 11.0]["distance_km"] == 0.0 and found[48.0, 11.0]["uid"] == 604
    assert found[0.0, -180.0]["distance_km"] == 0.0 and found[0.0, 179.99]["distance_km"] < 3


def test_nearest_population_keeps_every_coordinate(spark, sf_small):
    out = reporting.nearest_population_by_coordinates(spark, sf_small).collect()
    assert len({(r["latitude"], r["longitude"]) for r in out}) == len(out) > 0
    assert all((r["uid"] is None) == (r["population"] is None) == (r["distance_km"] is None) for r in out)
    assert sum(r["distance_km"] == 0 for r in out) > len(out) / 2


def test_periods_end_after_gaps_longer_than_allowed(spark):
    days = [("a", d) for d in (0, 1, 1, 3, 6, 7)] + [(None, 2), (None, 4), ("b", None)]
    table = spark.createDataFrame([(k, None if d is None else DAY + dt.timedelta(d)) for k, d in days], "k string, day date")
    found = sorted((r["k"] or "", (r["first_day"] - DAY).days, (r["last_day"] - DAY).days, r["days"]) for r in periods(table, ["k"], "day", 2).collect())
    assert found == [("", 2, 4, 2), ("a", 0, 3, 3), ("a", 6, 7, 2)]


def test_overlapping_periods_equal_a_loop_over_all_pairs(spark):
    rng = random.Random(3)
    rows = [(f"k{rng.randrange(12)}", s, s + rng.choice([0, 0, 3, 40, 200])) for s in (rng.randrange(400) for _ in range(120))]
    table = spark.createDataFrame([(k, DAY + dt.timedelta(s), DAY + dt.timedelta(e)) for k, s, e in rows], "k string, first_day date, last_day date")
    day = lambda d: (d - DAY).days
    found = sorted((r["a"]["k"], day(r["a"]["first_day"]), r["b"]["k"], day(r["b"]["first_day"]), r["shared_days"])
                   for r in overlapping(table, "k").collect())
    expected = []
    for pair in combinations(rows, 2):
        (a, sa, ea), (b, sb, eb) = sorted(pair)
        if a != b and max(sa, sb) <= min(ea, eb):
            expected.append((a, sa, b, sb, min(ea, eb) - max(sa, sb) + 1))
    assert found == sorted(expected)


def test_waves_follow_from_incidence(spark, sf_small):
    high = {}
    for r in reporting.seven_day_incidence_by_country(spark, sf_small).where("incidence >= 50").collect():
        high.setdefault(r["country_region"], set()).add(r["date"])
    waves = reporting.overlapping_outbreak_waves(spark, sf_small).collect()
    assert len({tuple(r)[:4] for r in waves}) == len(waves) > 0
    one = dt.timedelta(1)
    for r in waves:
        assert r["country_a"] < r["country_b"]
        both = set()
        for side in "ab":
            days = {r[f"start_{side}"] + one * i for i in range((r[f"end_{side}"] - r[f"start_{side}"]).days + 1)}
            country = high[r[f"country_{side}"]]
            assert days <= country and not {min(days) - one, max(days) + one} & country
            both = days & both if both else days
        assert len(both) == r["shared_days"]


def test_last_known_values_equal_a_loop(spark):
    rng = random.Random(4)
    day = lambda d: None if d is None else DAY + dt.timedelta(d)
    facts = [(rng.choice(["x", "y", None]), rng.choice([None, *range(0, 200, 3)]), rng.choice([None, float(rng.randrange(9))]),
              rng.choice([None, 1.0])) for _ in range(150)]
    events = [(i, rng.choice(["x", "y", "z", None]), rng.choice([None, rng.randrange(-5, 260)])) for i in range(200)]
    out = last_known(spark.createDataFrame([(i, k, day(d)) for i, k, d in events] * 2, "i int, k string, day date"),
                     spark.createDataFrame([(k, day(d), v, w) for k, d, v, w in facts], "k string, day date, v double, w double"),
                     ["k"], "day", ["v", "w"]).collect()
    assert len(out) == 400
    for r in out:
        i, k, d = events[r["i"]]
        for column, place in (("v", 2), ("w", 3)):
            known = [(f[1], f[place]) for f in facts if None not in (k, d, f[1], f[place]) and f[0] == k and f[1] <= d]
            assert r[column] == (max(known)[1] if known else None)


def test_state_reports_take_the_state_before_the_country(spark, sf_small):
    out = reporting.state_reports_with_mobility(spark, sf_small)
    assert out.count() == reporting.ingest_state_reports(spark, sf_small).count()
    assert out.where("workplaces_pcfb is not null").count() > 0


def test_summaries_come_close_to_all_lines(spark, sf_mid):
    lines = [(r["day"], (r["country_region"], r["province_state"], r["admin2"]), r["incidence_rate"]) for r in
             spark.read.parquet(f"{sf_mid}/daily_reports.parquet").withColumn("day", reporting.report_day()).collect()]
    found = reporting.report_summary_by_period(spark, sf_mid).collect()
    first = min(d for d, _, _ in lines)
    start = {"week": lambda d: d - dt.timedelta(d.weekday()), "month": lambda d: d.replace(day=1), "all": lambda d: first}
    assert {(r["period"], r["first_day"]) for r in found} == {(p, s(d)) for p, s in start.items() for d in {x[0] for x in lines}}
    for r in found:
        mine = [x for x in lines if start[r["period"]](x[0]) == r["first_day"]]
        assert r["lines"] == len(mine) and abs(r["places"] / len({x[1] for x in mine}) - 1) < 0.05
        rates = np.array([x[2] for x in mine if x[2] is not None and not math.isnan(x[2])])
        for q, column in ((0.5, "incidence_median"), (0.9, "incidence_p90")):
            v = r[column]
            assert (v is None) == (len(rates) == 0)
            assert v is None or (rates < v).mean() <= q + 0.01 and (rates <= v).mean() >= q - 0.01


def test_no_task_gets_more_than_its_share_of_rows(spark):
    rows = spark.range(0, 10_000, numPartitions=1)
    sizes = spread_rows(rows, "id", rows_per_task=1000).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 10 and sum(r["count"] for r in sizes) == 10_000 and max(r["count"] for r in sizes) < 1500
    assert spread_rows(rows, "id").rdd.getNumPartitions() == 1
