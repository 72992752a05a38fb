"""Where, when and how completely areas report, and what their outbreaks share.

* periods without a break for every country, province and district, and places
  that never report;
* totals at every level of area, and summaries of any period from small
  sketches of its days;
* rank correlations over single report lines;
* the nearest known population of every reported coordinate, and the last
  known mobility of every state report;
* the country of the lookup that each written country name stands for;
* outbreak waves of different countries that share days, and differences
  between the two sources of confirmed counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.timeparse import parse_date
from panelspark.operators.matching import resolve_names
from panelspark.operators.nearest import nearest, on_earth
from panelspark.operators.periods import last_known, overlapping, periods
from panelspark.operators.ranks import spearman_of_rows
from panelspark.plans.inputs import harmonised_reports
from panelspark.plans.models import fill_coordinates_within_group, ingest_state_reports
from panelspark.plans.series import (KEY, MOBILITY_MEASURES, MOBILITY_SUFFIX, country_series_confirmed,
                                     seven_day_incidence_by_country)
from panelspark.session import materialise, spread_rows
from panelspark.sources.tables import DAILY_REPORTS, MOBILITY, PLACES, load_table

AREA = ("country_region", "province_state", "admin2")
MEASURES = ("confirmed", "deaths", "recovered", "active", "incidence_rate", "case_fatality_ratio")
#: Report days at most so many days apart belong to one reporting period.
REPORT_GAP_DAYS = 2
#: Weekly new cases per 100,000 people from which a country is in an outbreak wave.
WAVE_INCIDENCE = 50
#: Farthest place whose population may stand for that of a coordinate.
NEAREST_KM = 200.0
#: Sketch sizes: a standard error of 0.8 % of the places, and of about 0.4 % of the rank of a quantile.
PLACES_LOG_SIZE, QUANTILE_SIZE = 14, 800


def report_day(file: Column | str = "report_file") -> Column:
    """The day that a report file's name tells."""
    return F.try_to_date(F.regexp_extract(file, r"\d{2}-\d{2}-\d{4}", 0), "MM-dd-yyyy")


def reporting_periods_by_area(spark: SparkSession, data_dir: str, max_gap: int = REPORT_GAP_DAYS) -> DataFrame:
    """Periods in which countries, provinces and districts reported without a break, and the silence after each.

    A line reports for its country and for its province and district, if it names them.
    """
    country, province, district = [F.trim(c) for c in AREA]
    none = F.lit(None).cast("string")

    def area(p: Column, d: Column) -> Column:
        return F.struct(country.alias(AREA[0]), p.alias(AREA[1]), d.alias(AREA[2]))

    lines = load_table(spark, data_dir, DAILY_REPORTS).select(*AREA, report_day().alias("day")).distinct()
    areas = F.array_compact(F.array(area(none, none), F.when(province.isNotNull(), area(province, none)),
                                    F.when(district.isNotNull(), area(province, district))))
    days = lines.select("day", F.explode(areas).alias("area")).select("area.*", "day")
    found = periods(days, AREA, "day", max_gap)
    # An area's periods follow each other; few enough for a window by area.
    following = F.expr(f"lead(first_day) OVER (PARTITION BY {', '.join(AREA)} ORDER BY first_day)")
    newest = load_table(spark, data_dir, DAILY_REPORTS).select("report_file").distinct().agg(F.max(report_day())).scalar()
    silent = F.coalesce(F.datediff(following, "last_day") - 1, F.datediff(newest, "last_day"))
    return found.select(*AREA, "first_day", "last_day", F.col("days").alias("report_days"), silent.alias("silent_days"))


def places_without_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the lookup that no report line names.

    A line names its country, its province, its district and every mix of them,
    so each place is one lookup among the names of all lines.
    """
    names = [F.trim(c).alias(f"_{c}") for c in AREA]
    named = load_table(spark, data_dir, DAILY_REPORTS).select(*names).distinct()
    for c in AREA[1:]:
        named = named.withColumn(f"_{c}", F.explode(F.array(F.col(f"_{c}"), F.lit(None).cast("string"))))
    places = load_table(spark, data_dir, PLACES)
    same = [F.trim(places[c]).eqNullSafe(F.col(f"_{c}")) for c in AREA]
    return (places.join(named.distinct(), same[0] & same[1] & same[2], "left_anti")
            .select("uid", *AREA, "combined_key", "population"))


def resolve_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country of the lookup that every written country name stands for, and how it was recognised.

    Aliases, accents, case and stray spaces would otherwise split a country's series.
    """
    written = load_table(spark, data_dir, DAILY_REPORTS).groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    found = resolve_names(written, load_table(spark, data_dir, PLACES), KEY)
    return found.select(F.col(KEY).alias("written"), "country", "match", "rows")


def report_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and reporting places per day for the world, every country and every province.

    Lines are summed per place first, so one pass gives all levels and the
    places are simply counted.  ``level`` tells a province without a name from
    its country's total.
    """
    counts = ("confirmed", "recovered", "deaths")
    places = (harmonised_reports(spark, data_dir).groupBy(F.to_date("last_update").alias("day"), *AREA)
              .agg(*[F.sum(c).alias(c) for c in counts]))
    day, country, province = F.col("day"), F.col(AREA[0]), F.col(AREA[1])
    levels = places.groupingSets([[day], [day, country], [day, country, province]], day, country, province).agg(
        F.grouping_id().alias("_level"), *[F.sum(c).alias(c) for c in counts], F.count(F.lit(1)).alias("places"))
    name = F.when(F.col("_level") == 3, "world").when(F.col("_level") == 1, "country").otherwise("province")
    return levels.select(name.alias("level"), *AREA[:2], "day", *counts, "places")


def summarise_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One small row per report day: lines, a sketch of its places and a sketch of its incidence rates."""
    place = F.to_json(F.struct(*AREA))
    rate = F.nanvl("incidence_rate", F.lit(None).cast("double"))
    return (load_table(spark, data_dir, DAILY_REPORTS).groupBy(report_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg(place, PLACES_LOG_SIZE).alias("places"),
                 F.kll_sketch_agg_double(rate, QUANTILE_SIZE).alias("incidence"), F.count(rate).alias("rates")))


def summarise_periods(days: DataFrame) -> DataFrame:
    """Weeks, months and the whole time from the summaries of their days alone."""
    starts = F.create_map(F.lit("week"), F.trunc("day", "week"), F.lit("month"), F.trunc("day", "month"),
                          F.lit("all"), days.agg(F.min("day")).scalar())
    merged = (days.select("*", F.explode(starts).alias("period", "first_day")).groupBy("period", "first_day")
              .agg(F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("places")).alias("places"),
                   F.kll_merge_agg_double(F.when(F.col("rates") > 0, F.col("incidence")), QUANTILE_SIZE).alias("_incidence"),
                   F.sum("rates").alias("_rates")))
    quantile = lambda q: F.when(F.col("_rates") > 0, F.kll_sketch_get_quantile_double("_incidence", F.lit(q)))
    return merged.select("period", "first_day", "lines", "places", quantile(0.5).alias("incidence_median"),
                         quantile(0.9).alias("incidence_p90"))


def report_summary_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting places and incidence of every week and month, from stored summaries of the report days."""
    return summarise_periods(materialise(summarise_report_days(spark, data_dir), "report-day-summaries"))


def correlation_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlations of all pairs of measures over the single report lines."""
    return spearman_of_rows(harmonised_reports(spark, data_dir).select(*MEASURES), MEASURES)


def nearest_population_by_coordinates(spark: SparkSession, data_dir: str, max_km: float = NEAREST_KM) -> DataFrame:
    """Every reported coordinate with the population of the nearest place of the lookup.

    Finds a population for rows that miss the lookup's coordinates by a little
    and would be lost to the worldwide model.
    """
    points = (fill_coordinates_within_group(spark, data_dir).where(on_earth(F.col("latitude"), F.col("longitude")))
              .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("rows")))
    places = load_table(spark, data_dir, PLACES).where(on_earth(F.col("lat"), F.col("long_")) & F.col("population").isNotNull())
    return nearest(points, places, ("uid", "population"), max_km)


def state_reports_with_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """State reports with the last known mobility of the state, or else of its country."""
    measures = [out for _, out in MOBILITY_MEASURES]
    mobility = (load_table(spark, data_dir, MOBILITY).where("sub_region_2 is null")
                .select(KEY, F.col("sub_region_1").alias("province_state"), parse_date(F.col("date")).alias("day"),
                        *[F.col(f"{src}{MOBILITY_SUFFIX}").alias(out) for src, out in MOBILITY_MEASURES]))
    reports = ingest_state_reports(spark, data_dir).select(
        "province_state", KEY, "last_update", "uid", "confirmed", F.to_date("last_update").alias("day"))
    of_state = last_known(reports, mobility.where("province_state is not null"), (KEY, "province_state"), "day", measures)
    of_country = mobility.where("province_state is null").select(KEY, "day", *[F.col(m).alias(f"_{m}") for m in measures])
    both = last_known(of_state, of_country, (KEY,), "day", [f"_{m}" for m in measures])
    return both.select("province_state", KEY, "last_update", "uid", "confirmed", *[F.coalesce(m, f"_{m}").alias(m) for m in measures])


def overlapping_outbreak_waves(spark: SparkSession, data_dir: str, incidence: float = WAVE_INCIDENCE) -> DataFrame:
    """Pairs of outbreak waves in different countries that share days."""
    high = seven_day_incidence_by_country(spark, data_dir).where(F.col("incidence") >= incidence)
    waves = materialise(periods(high, (KEY,), "date"), "outbreak-waves")
    return overlapping(waves, KEY).select(
        F.col(f"a.{KEY}").alias("country_a"), F.col("a.first_day").alias("start_a"), F.col(f"b.{KEY}").alias("country_b"),
        F.col("b.first_day").alias("start_b"), F.col("a.last_day").alias("end_a"), F.col("b.last_day").alias("end_b"), "shared_days")


def reports_against_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed counts of each country and day by report files and by wide series, and their difference."""
    reported = (spread_rows(load_table(spark, data_dir, DAILY_REPORTS), "report_file", *AREA).distinct().groupBy(KEY, report_day().alias("day"))
                .agg(F.sum("confirmed").alias("reported")))
    series = country_series_confirmed(spark, data_dir).select(KEY, F.col("date").alias("day"), F.col("confirmed").cast("bigint").alias("series"))
    return reported.join(series, [KEY, "day"], "full").withColumn("difference", F.col("reported") - F.col("series"))
