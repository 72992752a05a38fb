"""The harmonised report table kept current from delivered, sometimes corrected files.

Each micro-batch writes the lines of its files as a new part of the table, then
records in a ledger which deliveries that part holds.  Readers take the lines of
each path's newest recorded delivery, from one part.  So nothing of an older
delivery shows, in whatever order they arrive, and a batch that is replayed, or
a delivery that is read twice, changes nothing.  A batch reads nothing that is
stored already and replaces no file: its cost follows its own size.

Layout: ``<table>/lines/part=<id>/`` and ``<table>/ledger/``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark.plans.raw_files import delivered_report_lines
from panelspark.session import scratch_path
from panelspark.sources.raw_files import of_source
from panelspark.sources.tables import DAILY_REPORTS, RAW_FILES, table_path
from panelspark.streaming.reports import run_until_caught_up

DELIVERY_SCHEMA = "delivery bigint, path string, content string"

LINE_SCHEMA = (
    "path string, delivery bigint, province_state string, country_region string, last_update timestamp, "
    "latitude double, longitude double, confirmed bigint, deaths bigint, recovered bigint, active bigint, "
    "incidence_rate double, case_fatality_ratio double, admin2 string, combined_key string")

# Files of the delivery table that one micro-batch takes unless told otherwise.
FILES_PER_TRIGGER = 64


def _store(batch: DataFrame, table_dir: str) -> None:
    """Add the newest delivery of each path in ``batch`` to the table."""
    part = uuid.uuid4().hex
    newest = batch.groupBy("path").agg(F.max("delivery").alias("delivery"),
                                       F.max_by("content", "delivery").alias("content"))
    lines = delivered_report_lines(newest).drop("report_file", "lat_lon")
    lines.write.parquet(f"{table_dir}/lines/part={part}")
    # One file, so the part's deliveries appear to readers all at once.
    (batch.groupBy("path").agg(F.max("delivery").alias("delivery")).withColumn("part", F.lit(part))
     .coalesce(1).write.mode("append").parquet(f"{table_dir}/ledger"))


def start_delivered_ingest(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                           files_per_trigger: int = FILES_PER_TRIGGER,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start taking the daily reports among the deliveries that land in ``source``.

    Without ``processing_time`` the stream stops once it has caught up.
    """
    deliveries = (spark.readStream.schema(DELIVERY_SCHEMA)
                  .option("maxFilesPerTrigger", files_per_trigger).parquet(source))

    writer = (of_source(deliveries, DAILY_REPORTS).writeStream
              .foreachBatch(lambda batch, _: _store(batch, table_dir))
              .option("checkpointLocation", checkpoint_dir).queryName("ingest_delivered_reports"))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def delivered_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every line of each path's newest delivery."""
    ledger = spark.read.schema("path string, delivery bigint, part string").parquet(f"{table_dir}/ledger")
    newest = (ledger.groupBy("path").agg(F.max(F.struct("delivery", "part")).alias("at"))
              .select("path", "at.*"))
    lines = spark.read.schema(f"{LINE_SCHEMA}, part string").parquet(f"{table_dir}/lines")
    return lines.join(newest, ["path", "delivery", "part"], "left_semi").drop("part")


def ingest_delivered_reports(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                             checkpoint_dir: str | None = None) -> DataFrame:
    """Bring the report table up to date with the deliveries of ``data_dir``, and return it.

    With the same ``table_dir`` and ``checkpoint_dir`` as before, only new
    deliveries are read.  Both are made below the shared folder if not given.
    """
    table_dir = table_dir or scratch_path(spark, "delivered-reports")
    checkpoint_dir = checkpoint_dir or scratch_path(spark, "delivered-reports-stream")
    # A pattern, since a stream takes a single file only by one.
    source = table_path(data_dir, f"{RAW_FILES}*")
    run_until_caught_up(start_delivered_ingest(spark, source, table_dir, checkpoint_dir))
    return delivered_reports(spark, table_dir)
