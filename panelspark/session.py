"""Spark session helpers.

Jobs never pick machine-local temporary folders: anything they must write
(lineage cuts, streaming state, intermediate tables) goes below the shared
folder the cluster names in ``spark.checkpoint.dir``, or below the session's
warehouse folder where that setting is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  AQE re-plans joins and coalesces
# shuffle partitions at run time; skew-join splitting handles the hot country.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "panelspark",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session configured as the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder shared by all machines of the cluster for intermediate data.

    Read from ``spark.checkpoint.dir``, else from the checkpoint directory of
    the running context, else from the session's warehouse folder, which every
    machine reaches as well.
    """
    return (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/panelspark/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder, and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialise(df: DataFrame, purpose: str, options: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder, with the writer's ``options``, and read it back.

    Cuts the lineage at a table that survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows that one task gets from :func:`spread_rows`.
ROWS_PER_TASK = 250_000


def spread_rows(df: DataFrame, *columns: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt by ``columns`` over more tasks the more rows it has.

    An aggregate first keeps every group of a task in memory, and a task that
    reads a well compressed file can hold many millions of rows.
    """
    return df.repartition(max(1, -(-df.count() // rows_per_task)), *columns)
