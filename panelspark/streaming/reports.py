"""Streaming jobs over a folder of arriving daily report files.

Each job reads new report files with Structured Streaming's file source,
harmonises the lines exactly as the batch ingest does, and keeps a result
table current.  The first two fold every micro-batch into a small
:class:`VersionedTable`, the third keeps its places in Spark's state store:

* ``daily totals``: sums per country and day.  Sums are additive, so a batch
  is pre-aggregated to one row per (country, day) before it meets the table;
  a stale line simply adds to its own day's row whenever it arrives.
* ``deaths at the latest update``: per-country min, max and sum of deaths over
  the lines stamped with the largest update time seen so far.  A batch with a
  newer time replaces the table; lines of an older time are ignored; lines
  equal to the stored time add to it, however late they arrive.
* ``current place reports``: per place the line with the newest update time.
  Older lines never replace a stored one.  Each batch writes only the places
  that its lines name, so it costs the same however many places there are.

The stream's checkpoint records which files each batch took, so a restarted
job neither skips nor repeats a file, and the batch-id versioning of the table
makes a replayed batch overwrite its own half-written result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelspark.operators.harmonise import RAW_REPORT_COLUMNS, harmonise_reports
from panelspark.operators.snapshot import top_k
from panelspark.operators.totals import TREND_MEASURES, daily_totals
from panelspark.streaming.versioned import VersionedTable, claim_table, path_exists

KEY = "country_region"
PLACE_KEYS = ("country_region", "province_state", "admin2")
PLACE_VALUES = ("last_update", "confirmed", "deaths", "recovered", "active")

RAW_REPORT_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in RAW_REPORT_COLUMNS.items()])

DAILY_TOTALS_SCHEMA = ("country_region string, day date, confirmed bigint, "
                       "recovered bigint, deaths bigint")
LATEST_DEATHS_SCHEMA = ("last_update timestamp, country_region string, "
                        "min_deaths bigint, max_deaths bigint, sum_deaths bigint")
CURRENT_PLACES_SCHEMA = ("country_region string, province_state string, admin2 string, "
                         "last_update timestamp, confirmed bigint, deaths bigint, "
                         "recovered bigint, active bigint")


def report_stream(spark: SparkSession, source_dir: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Harmonised lines of the Parquet report files arriving in ``source_dir``.

    ``source_dir`` may be a glob (``landing/*``) when each delivery is its
    own sub-folder.  ``files_per_trigger`` bounds the files one micro-batch
    takes, which bounds the batch's memory at any arrival rate.
    """
    reader = spark.readStream.schema(RAW_REPORT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return harmonise_reports(reader.parquet(source_dir))


# --- merges: (table so far, harmonised batch) -> new table -------------------

def merge_daily_totals(prev: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's per-country daily sums to the stored ones."""
    partial = daily_totals(batch, keys=(KEY,))
    both = prev.unionByName(partial.select(*prev.columns))
    return (both.groupBy(KEY, "day")
            .agg(*[F.sum(m).alias(m) for m in TREND_MEASURES])
            .select(*prev.columns))


def merge_latest_deaths(prev: DataFrame, batch: DataFrame) -> DataFrame:
    """Per-country deaths statistics at the largest update time seen so far."""
    partial = (batch.where(F.col("last_update").isNotNull())
               .groupBy("last_update", KEY)
               .agg(F.min("deaths").alias("min_deaths"),
                    F.max("deaths").alias("max_deaths"),
                    F.sum("deaths").alias("sum_deaths")))
    both = prev.unionByName(partial.select(*prev.columns))
    latest = both.where(F.col("last_update") == both.agg(F.max("last_update")).scalar())
    return (latest.groupBy("last_update", KEY)
            .agg(F.min("min_deaths").alias("min_deaths"),
                 F.max("max_deaths").alias("max_deaths"),
                 F.sum("sum_deaths").alias("sum_deaths"))
            .select(*prev.columns))


# --- running a job -----------------------------------------------------------

def start_table_stream(stream: DataFrame, table: VersionedTable, schema: str,
                       merge: Callable[[DataFrame, DataFrame], DataFrame],
                       checkpoint_dir: str, available_now: bool = True,
                       processing_time: str | None = None,
                       name: str | None = None) -> StreamingQuery:
    """Start folding ``stream`` into ``table`` with ``merge``, batch by batch.

    With ``available_now`` the query takes every file present at start (in
    as many batches as the per-trigger bound asks) and stops; otherwise it
    runs on a processing-time trigger until stopped.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        claim_table(batch.sparkSession, table.path, checkpoint_dir)
        table.merge_batch(batch, batch_id, schema, merge)

    return _start(stream.writeStream.foreachBatch(fold), checkpoint_dir, available_now, processing_time, name)


def _start(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool,
           processing_time: str | None, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_current_places(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                         processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start keeping the newest line of each place, grouped with null keys equal.

    ``max`` of a struct led by ``last_update`` picks the newest line whole.
    What a batch changed is written under its number: a batch that runs again
    replaces its own changes and nothing else.
    """
    newest = (stream.where(F.col("last_update").isNotNull()).groupBy(*PLACE_KEYS)
              .agg(F.max(F.struct(*PLACE_VALUES)).alias("newest")))

    def write(changes: DataFrame, batch_id: int) -> None:
        claim_table(changes.sparkSession, table_dir, checkpoint_dir)
        (changes.select(*PLACE_KEYS, "newest.*")
         .write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/changes/batch={batch_id}"))

    return _start(newest.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir, available_now, processing_time, name)


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query to finish (available-now) and surface its error."""
    query.awaitTermination(timeout_s)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def daily_totals_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current per-country daily totals kept by the daily-totals stream."""
    return VersionedTable(spark, table_dir).read_current(DAILY_TOTALS_SCHEMA)


def rank_deaths_table(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` countries by deaths at the latest update, from the stream's table."""
    stats = (VersionedTable(spark, table_dir).read_current(LATEST_DEATHS_SCHEMA)
             .select(KEY, "min_deaths", "max_deaths", "sum_deaths"))
    return top_k(stats, [("sum_deaths", True), (KEY, False)], k)


def current_places_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current row per place kept by the place-reports stream: the newest of its changes."""
    changes = f"{table_dir.rstrip('/')}/changes"
    if not path_exists(spark, changes):
        return spark.createDataFrame([], CURRENT_PLACES_SCHEMA)
    return (spark.read.schema(CURRENT_PLACES_SCHEMA).parquet(changes).groupBy(*PLACE_KEYS)
            .agg(F.max(F.struct(*PLACE_VALUES)).alias("newest")).select(*PLACE_KEYS, "newest.*"))


STREAM_JOBS = {
    "daily_totals_by_country": (DAILY_TOTALS_SCHEMA, merge_daily_totals),
    "rank_deaths_latest": (LATEST_DEATHS_SCHEMA, merge_latest_deaths),
}


def start_report_job(spark: SparkSession, job: str, source_dir: str, table_dir: str,
                     checkpoint_dir: str, files_per_trigger: int | None = None,
                     available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start one of :data:`STREAM_JOBS`, or ``current_place_reports``, over the report files of ``source_dir``."""
    stream = report_stream(spark, source_dir, files_per_trigger)
    if job == "current_place_reports":
        return start_current_places(stream, table_dir, checkpoint_dir, available_now, processing_time, name=job)
    schema, merge = STREAM_JOBS[job]
    return start_table_stream(stream, VersionedTable(spark, table_dir), schema, merge,
                              checkpoint_dir, available_now, processing_time, name=job)
