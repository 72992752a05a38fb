"""Delivered source files: parsing, corrections and the tables made from them."""

import datetime as dt

import pytest
from panelspark.streaming import delivered

OLD = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
NEW = "Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Case-Fatality_Ratio"
DAY = "daily_reports/desk/01-22-2023.csv"
NEXT = "daily_reports/desk/01-23-2023.csv"


def save(spark, folder, files, name="raw_files"):
    spark.createDataFrame(files, "delivery long, path string, content string").write.parquet(
        f"{folder}/{name}.parquet")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_the_stream_keeps_newest_deliveries_in_any_order(spark, tmp_path):
    """An older delivery that comes later, one that comes twice, and a stream that starts anew."""
    source, table = tmp_path / "in", str(tmp_path / "table")
    checkpoint = str(tmp_path / "checkpoint")

    def deliver(name, files, checkpoint=checkpoint):
        save(spark, source, files, f"raw_files-{name}")
        return [tuple(r)[:2] + (r["country_region"], r["confirmed"], r["active"]) for r in delivered.ingest_delivered_reports(
            spark, str(source), table, checkpoint).orderBy("path", "country_region").collect()]

    third = (3, DAY, f"{NEW}\n,,A,2023-03-24T01:00:00,1,2,7,1,1,4,14.2\n,,A,2023-03-24T01:00:00,1,2,7,1,1,4,14.2")
    kept = [(DAY, 3, "A", 7, 4), (DAY, 3, "A", 7, 4)]
    assert deliver("a", [third, (2, DAY, f"{OLD}\n,Z,n/a,1,1,1")]) == kept
    assert deliver("b", [(1, DAY, f"{OLD}\n,Z,n/a,1,1,1"), third, (4, NEXT, f"{OLD}\n, B,n/a,3,1,")]) == [
        *kept, (NEXT, 4, " B", 3, 2)]
    assert deliver("c", [(5, NEXT, OLD)]) == kept
    assert deliver("d", [(6, "places/a.csv", "UID\n1")], str(tmp_path / "another")) == kept
