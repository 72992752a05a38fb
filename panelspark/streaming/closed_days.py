"""Counts of report days, published once when corrections have become unlikely.

Every desk delivers one file for each day, and may deliver it again with
corrections.  A desk's newest day so far is its watermark: a path closes when
the desk delivers a file of a day more than ``CLOSED_AFTER_DAYS`` later.  The
newest delivery that came in time is then published, country by country, and
never changes; deliveries that come later are listed apart.

Between batches only the watermarks and the sums of open paths are kept, both
as versioned tables, so a batch costs the same however long the stream has
run.  All a batch writes is named by its number: one that runs again after a
stop finds the state as it was and replaces what it had written.  How files are
cut into batches makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark.plans.raw_files import delivered_report_lines
from panelspark.session import materialise, scratch_path
from panelspark.sources.raw_files import of_source
from panelspark.sources.tables import DAILY_REPORTS, RAW_FILES, table_path
from panelspark.streaming.delivered import DELIVERY_SCHEMA, FILES_PER_TRIGGER
from panelspark.streaming.reports import run_until_caught_up
from panelspark.streaming.versioned import VersionedTable, claim_table, path_exists

CLOSED_AFTER_DAYS = 7
COUNTS = ("confirmed", "recovered", "deaths")

DESK_SCHEMA = "desk string, newest date"
LATE_SCHEMA = "path string, day date, delivery bigint"
PUBLISHED_SCHEMA = ("path string, country_region string, day date, delivery bigint, "
                    "confirmed bigint, recovered bigint, deaths bigint")
# One row per country of a delivery, or one without ``lines`` if it has none.
OPEN_SCHEMA = f"desk string, lines bigint, {PUBLISHED_SCHEMA}"
PUBLISHED_COLUMNS = [column.split()[0] for column in PUBLISHED_SCHEMA.split(", ")]


def arrivals(batch: DataFrame, desks: DataFrame) -> DataFrame:
    """``(desk, path, day, delivery, late)`` of a batch's deliveries, given each desk's newest day before it."""
    day = F.try_to_date(F.regexp_extract("path", r"(\d{2}-\d{2}-\d{4})\.csv$", 1), "MM-dd-yyyy")
    before = Window.partitionBy("desk").orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    rows = batch.select(F.regexp_replace("path", "/[^/]*$", "").alias("desk"), "path", day.alias("day"), "delivery").distinct()
    newest = F.greatest("newest", F.max("day").over(before))
    return (rows.join(desks, "desk", "left")
            .withColumn("late", F.coalesce(F.datediff(newest, "day") > CLOSED_AFTER_DAYS, F.lit(False))).drop("newest"))


def summed(batch: DataFrame, arrived: DataFrame) -> DataFrame:
    """Counts per country of the newest timely delivery of each path (columns of ``OPEN_SCHEMA``)."""
    newest = arrived.where(~F.col("late")).groupBy("desk", "path", "day").agg(F.max("delivery").alias("delivery"))
    files = batch.dropDuplicates(["path", "delivery"]).join(newest, ["path", "delivery"], "left_semi")
    sums = (delivered_report_lines(files).groupBy("path", "delivery", "country_region")
            .agg(F.count(F.lit(1)).alias("lines"), *[F.sum(c).alias(c) for c in COUNTS]))
    return newest.join(sums, ["path", "delivery"], "left").select("desk", "lines", *PUBLISHED_COLUMNS)


class ClosedDays:
    """The tables that the stream keeps below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.desks = VersionedTable(spark, f"{self.path}/desks")
        self.open = VersionedTable(spark, f"{self.path}/open")

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        desks = self.desks.read_version(self.desks.latest_before(batch_id), DESK_SCHEMA)
        held = self.open.read_version(self.open.latest_before(batch_id), OPEN_SCHEMA)
        arrived = materialise(arrivals(batch, desks), "arrivals")
        newest = (desks.unionByName(arrived.select("desk", F.col("day").alias("newest")))
                  .groupBy("desk").agg(F.max("newest").alias("newest")))
        rows = held.unionByName(summed(batch, arrived))
        latest = rows.groupBy("path").agg(F.max("delivery").alias("delivery"))
        rows = materialise(rows.join(latest, ["path", "delivery"], "left_semi").join(newest, "desk", "left")
                           .withColumn("closed", F.coalesce(F.datediff("newest", "day") > CLOSED_AFTER_DAYS, F.lit(False))), "open-days")
        closed = rows.where("closed and lines is not null").select(*PUBLISHED_COLUMNS)
        closed.write.mode("overwrite").parquet(f"{self.path}/published/batch={batch_id}")
        (arrived.where("late").select("path", "day", "delivery")
         .write.mode("overwrite").parquet(f"{self.path}/late/batch={batch_id}"))
        self.open.write_version(rows.where("not closed").select("desk", "lines", *PUBLISHED_COLUMNS), batch_id)
        self.desks.write_version(newest, batch_id)

    def _all(self, name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).drop("batch")

    def published(self) -> DataFrame:
        """Counts per country of every closed path."""
        return self._all("published", PUBLISHED_SCHEMA)

    def late(self) -> DataFrame:
        """Deliveries that came after their path had closed."""
        return self._all("late", LATE_SCHEMA)


def start_closed_days(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                      files_per_trigger: int = FILES_PER_TRIGGER, processing_time: str | None = None) -> StreamingQuery:
    """Start publishing closed report days from the deliveries that land in ``source``.

    Without ``processing_time`` the stream stops once it has caught up.
    """
    table = ClosedDays(spark, table_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        claim_table(batch.sparkSession, table_dir, checkpoint_dir)
        table.add_batch(batch, batch_id)

    deliveries = (spark.readStream.schema(DELIVERY_SCHEMA)
                  .option("maxFilesPerTrigger", files_per_trigger).parquet(source))
    writer = (of_source(deliveries, DAILY_REPORTS).writeStream.foreachBatch(add)
              .option("checkpointLocation", checkpoint_dir).queryName("stream_closed_report_days"))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def stream_closed_report_days(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                              checkpoint_dir: str | None = None) -> DataFrame:
    """Bring the published report days up to date with the deliveries of ``data_dir``, and return them.

    With the same ``table_dir`` and ``checkpoint_dir`` as before, only new
    deliveries are read.  Both are made below the shared folder if not given.
    """
    table_dir = table_dir or scratch_path(spark, "closed-report-days")
    checkpoint_dir = checkpoint_dir or scratch_path(spark, "closed-report-days-stream")
    # A pattern, since a stream takes a single file only by one.
    run_until_caught_up(start_closed_days(spark, table_path(data_dir, f"{RAW_FILES}*"), table_dir, checkpoint_dir))
    return ClosedDays(spark, table_dir).published()
