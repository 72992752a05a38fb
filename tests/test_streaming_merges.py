"""Merges that fold a micro-batch into a streaming result table.

Rows are small and built here, with the odd cases the stream must survive:
null place parts, two lines at the same time, stale lines arriving after
newer ones, null update times and null counts.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelspark.streaming import reports as R

LINES = ("country_region string, province_state string, admin2 string, "
         "last_update timestamp, confirmed bigint, deaths bigint, "
         "recovered bigint, active bigint")

T1, T2, T3 = datetime(2020, 5, 1, 10), datetime(2020, 5, 2, 10), datetime(2020, 5, 3, 10)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES).withColumn("day", F.to_date("last_update"))


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is None, str(v)) for v in r])


def _fold(spark, merge, schema, batches):
    table = spark.createDataFrame([], schema)
    for rows in batches:
        table = merge(table, _lines(spark, rows))
        table = spark.createDataFrame(table.collect(), schema)
    return table


def _current_places(spark, folder, batches):
    """Land the batches one after the other, restarting the stream for each; returns the table after the last."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{folder}/landing/{i}")
        stream = spark.readStream.schema(LINES).parquet(f"{folder}/landing/*")
        R.run_until_caught_up(R.start_current_places(stream, f"{folder}/table", f"{folder}/checkpoint"))
    return R.current_places_table(spark, f"{folder}/table")


def test_current_places_keeps_newest_line_and_ignores_stale(spark, tmp_path):
    first = [("A", None, None, T2, 20, 2, 1, 17),
             ("A", "p", None, T1, 5, 0, 0, 5),
             ("B", None, None, None, 9, 9, 9, 9)]
    second = [("A", None, None, T1, 10, 1, 0, 9),      # stale: older than stored
              ("A", "p", None, T3, 7, 1, 1, 5),        # newer: replaces
              ("C", "q", "r", T2, None, None, None, None)]
    got = _current_places(spark, tmp_path, [first, second])
    assert _sorted(got.collect()) == _sorted([
        ("A", None, None, T2, 20, 2, 1, 17),
        ("A", "p", None, T3, 7, 1, 1, 5),
        ("C", "q", "r", T2, None, None, None, None),
    ])


def test_current_places_tie_keeps_one_whole_line(spark, tmp_path):
    batch = [("A", None, None, T2, 20, 2, 1, 17), ("A", None, None, T2, 30, 3, 1, 26)]
    got = _current_places(spark, tmp_path, [batch, batch])
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == 1 and rows[0] in batch


def test_a_batch_writes_only_the_places_it_names(spark, tmp_path):
    many = [("A", f"p{i}", None, T1, i, 0, 0, i) for i in range(50)]
    table = _current_places(spark, tmp_path, [many, [("A", "p7", None, T2, 99, 0, 0, 99)]])
    written = [spark.read.parquet(str(f)).count() for f in sorted((tmp_path / "table/changes").glob("batch=*"))]
    assert sorted(w for w in written if w) == [1, 50]
    assert table.count() == 50 and table.where("province_state = 'p7'").first()["confirmed"] == 99


def test_a_table_refuses_another_checkpoint(spark, tmp_path):
    _current_places(spark, tmp_path, [[("A", None, None, T1, 1, 0, 0, 1)]])
    stream = spark.readStream.schema(LINES).parquet(f"{tmp_path}/landing/*")
    for start in (R.start_current_places,
                  lambda s, table, checkpoint: R.start_table_stream(s, R.VersionedTable(spark, table), R.LATEST_DEATHS_SCHEMA,
                                                                    R.merge_latest_deaths, checkpoint)):
        with pytest.raises(Exception, match="another checkpoint"):
            R.run_until_caught_up(start(stream, f"{tmp_path}/table", f"{tmp_path}/other-{id(start)}"))


def test_daily_totals_add_up_in_any_batching(spark):
    rows = [("A", "p", None, T1, 1, 1, 1, 0), ("A", "q", None, T1, 2, None, 1, 0),
            ("A", None, None, T2, 5, 1, 0, 4), ("B", None, None, T1, 7, 0, 0, 7)]
    whole = _fold(spark, R.merge_daily_totals, R.DAILY_TOTALS_SCHEMA, [rows])
    split = _fold(spark, R.merge_daily_totals, R.DAILY_TOTALS_SCHEMA,
                  [rows[2:], [], rows[:1], rows[1:2]])
    assert _sorted(whole.collect()) == _sorted(split.collect())
    a_day1 = [r for r in whole.collect() if r["country_region"] == "A" and r["day"] == T1.date()]
    assert (a_day1[0]["confirmed"], a_day1[0]["deaths"]) == (3, 1)


def test_latest_deaths_follow_the_newest_time(spark):
    old = [("A", "p", None, T1, 1, 4, 0, 0), ("B", None, None, T1, 1, 9, 0, 0)]
    new = [("A", "p", None, T2, 1, 5, 0, 0), ("A", "q", None, T2, 1, 2, 0, 0)]
    late_equal = [("B", None, None, T2, 1, 7, 0, 0), ("B", None, None, T1, 1, 50, 0, 0)]
    got = _fold(spark, R.merge_latest_deaths, R.LATEST_DEATHS_SCHEMA, [old, new, late_equal])
    assert _sorted(got.collect()) == [
        (T2, "A", 2, 5, 7),
        (T2, "B", 7, 7, 7),
    ]
