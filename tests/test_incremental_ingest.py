"""The incremental ingest over small report files: repeats, restarts, lost progress."""

from panelspark.operators.harmonise import RAW_REPORT_COLUMNS
from panelspark.streaming.ingest import LINE_SCHEMA, HarmonisedTable, harmonised_table, lines_to_store, start_incremental_ingest
from panelspark.streaming.reports import run_until_caught_up

SCHEMA = ", ".join(f"{name} {dtype if isinstance(dtype, str) else dtype.simpleString()}"
                   for name, dtype in RAW_REPORT_COLUMNS.items())


def _deliver(spark, folder, *lines):
    """Land (report_file, country, province, confirmed) lines as one source file."""
    rows = [{"report_file": f, "country_region": c, "province_state": p, "confirmed": n,
             "last_update": "2023-07-02 04:40:01"} for f, c, p, n in lines]
    full = [tuple(row.get(name) for name in RAW_REPORT_COLUMNS) for row in rows]
    spark.createDataFrame(full, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _held(spark, table):
    rows = harmonised_table(spark, table).select("report_file", "country_region", "province_state", "confirmed")
    return sorted((tuple(r) for r in rows.collect()), key=str)


def test_lines_are_held_once_over_restarts_and_a_new_checkpoint(spark, tmp_path):
    source, table = str(tmp_path / "landing"), str(tmp_path / "table")
    first = [("a/1.csv", "A", None, 1), ("a/1.csv", "A", "p", 2), ("2.csv", "A", None, 3)]
    later = [("2.csv", "B", None, 4), ("3.csv", "A", None, 5)]

    def run(checkpoint):
        run_until_caught_up(start_incremental_ingest(spark, source, table, str(tmp_path / checkpoint), 1))
        return _held(spark, table)

    _deliver(spark, source, *first, first[0])
    assert run("progress") == sorted(first, key=str)
    _deliver(spark, source, *first)
    _deliver(spark, source, *later)
    assert run("progress") == sorted(first + later, key=str)
    assert run("progress started over") == sorted(first + later, key=str)


def test_a_part_that_was_never_recorded_does_not_count(spark, tmp_path):
    source, table = str(tmp_path / "landing"), str(tmp_path / "table")
    _deliver(spark, source, ("1.csv", "A", None, 1))
    run_until_caught_up(start_incremental_ingest(spark, source, table, str(tmp_path / "progress")))
    store = HarmonisedTable(spark, table)
    # Lines as a batch leaves them that stops before it records its part.
    lost = spark.read.parquet(store.lines).selectExpr("* except (country_region, part)", "'B' country_region",
                                                      "'stopped' part")
    rows = spark.createDataFrame(lost.collect(), lost.schema)
    rows.write.mode("append").partitionBy("file_key", "part").parquet(store.lines)
    assert _held(spark, table) == [("1.csv", "A", None, 1)]
    _deliver(spark, source, ("1.csv", "B", None, 1))
    run_until_caught_up(start_incremental_ingest(spark, source, table, str(tmp_path / "progress")))
    assert _held(spark, table) == [("1.csv", "A", None, 1), ("1.csv", "B", None, 1)]


def test_a_table_without_any_batch_is_empty(spark, tmp_path):
    assert _held(spark, str(tmp_path / "table")) == []


def test_a_batch_is_moved_once_to_drop_repeats_and_stored_lines(spark, capsys):
    def lines(*keys):
        return spark.createDataFrame([(f, p, c, None, *[None] * 10) for f, c, p in keys], LINE_SCHEMA)

    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        new = lines_to_store(lines(("1", "A", None), ("1", "A", None), ("1", "A", "p"), ("2", "A", None)), lines(("1", "A", "p"), ("2", "A", None)))
        new.explain("simple")
        assert [(r.report_file, r.country_region, r.province_state) for r in new.collect()] == [("1", "A", None)]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # the batch and the stored lines
