"""Incremental ingest: new daily report files merged into the harmonised table.

A report line is identified by (report_file, country_region, province_state,
admin2), nulls equal.  The table holds each identity once, however often its
file is delivered and however the stream is stopped and restarted.

Layout: ``<table>/lines/file_key=<k>/part=<p>/`` and ``<table>/ledger/``.  A
micro-batch writes the lines that the table lacks as a new part, then records
the part in the ledger; parts that aren't recorded don't count.  Report files
are dealt into a fixed number of folders by their names, so a batch lists and
reads only the folders of the report files in it, and never more than there are.  What a batch stores depends on the lines that are held, not
on its number: a replayed batch adds nothing twice, and neither does a stream
that starts over with a new checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark.streaming.reports import report_stream
from panelspark.streaming.versioned import path_exists

IDENTITY = ("report_file", "country_region", "province_state", "admin2")

LINE_SCHEMA = (
    "report_file string, province_state string, country_region string, admin2 string, last_update timestamp, "
    "latitude double, longitude double, confirmed bigint, deaths bigint, recovered bigint, active bigint, "
    "incidence_rate double, case_fatality_ratio double, combined_key string")
OUTPUT_COLUMNS = [column.split()[0] for column in LINE_SCHEMA.split(", ")]

# Folders that report files are dealt into.  A table keeps the number it began with.
FILE_KEYS = 256

# Source files that one micro-batch takes unless told otherwise.
FILES_PER_TRIGGER = 64


def lines_to_store(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """One line of each identity in ``batch`` that ``stored`` lacks.

    Structs are equal if their nulls are, too.  With one such key for both
    steps, lines are moved and sorted once to drop repeats and stored ones.
    """
    identity = F.struct(*IDENTITY).alias("_identity")
    earlier = F.lag(F.lit(True)).over(Window.partitionBy("_identity").orderBy("_identity"))
    return (batch.select("*", identity).withColumn("_repeat", earlier).where("_repeat is null")
            .join(stored.select(identity), "_identity", "left_anti").drop("_identity", "_repeat"))


class HarmonisedTable:
    """The harmonised report table, grown batch by batch without repeats."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.lines = f"{path.rstrip('/')}/lines"
        self.ledger = f"{path.rstrip('/')}/ledger"

    def _recorded(self, folders: list[str]) -> DataFrame:
        """The lines in ``folders`` whose part the ledger holds."""
        if not folders or not path_exists(self.spark, self.ledger):
            return self.spark.createDataFrame([], LINE_SCHEMA)
        lines = (self.spark.read.schema(f"{LINE_SCHEMA}, file_key string, part string")
                 .option("basePath", self.lines).parquet(*folders))
        parts = self.spark.read.schema("part string").parquet(self.ledger)
        return lines.join(parts, "part", "left_semi").select(*OUTPUT_COLUMNS)

    def read(self) -> DataFrame:
        """Every stored line, identity columns first."""
        return self._recorded([self.lines])

    def merge_batch(self, batch: DataFrame) -> None:
        """Store the lines of ``batch`` whose identity is not stored yet."""
        key = F.pmod(F.xxhash64(F.coalesce("report_file", F.lit(""))), F.lit(FILE_KEYS)).cast("string")
        # FILE_KEYS at most, however many report files the batch holds.
        keys = [row.file_key for row in batch.select(key.alias("file_key")).distinct().collect()]
        folders = [f"{self.lines}/file_key={key}" for key in keys]
        stored = self._recorded([f for f in folders if path_exists(self.spark, f)])
        new = lines_to_store(batch.select(*OUTPUT_COLUMNS, key.alias("file_key")), stored)
        part = uuid.uuid4().hex
        # Few files for each report file, while a very large one is split among tasks.
        (new.withColumn("part", F.lit(part)).hint("rebalance", "file_key")
         .write.mode("append").partitionBy("file_key", "part").parquet(self.lines))
        (self.spark.createDataFrame([(part,)], "part string").coalesce(1)
         .write.mode("append").parquet(self.ledger))


def start_incremental_ingest(spark: SparkSession, source_dir: str, table_dir: str,
                             checkpoint_dir: str, files_per_trigger: int = FILES_PER_TRIGGER,
                             available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """Start merging the report files arriving in ``source_dir`` into ``table_dir``."""
    table = HarmonisedTable(spark, table_dir)
    writer = (report_stream(spark, source_dir, files_per_trigger).writeStream
              .foreachBatch(lambda batch, _: table.merge_batch(batch))
              .option("checkpointLocation", checkpoint_dir)
              .queryName("ingest_daily_reports_incremental"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def harmonised_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The harmonised table kept by the incremental ingest."""
    return HarmonisedTable(spark, table_dir).read()
