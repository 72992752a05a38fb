"""Result tables kept current by streaming micro-batches.

Structured Streaming's ``foreachBatch`` hands every micro-batch to a function
together with a batch id that is stable across restarts: a batch that was
started but not committed to the checkpoint is replayed with the same id and
the same input files.  A ``VersionedTable`` uses that id to make upserts
exactly-once without a transactional table format: batch ``b`` reads the
newest committed version older than ``b``, merges its rows in, and writes
version ``b`` (overwriting a half-written attempt).  Readers take the newest
committed version, so they never see a partial merge.

The tables kept this way are small aggregates (one row per country and day,
per place, or per country); each version is a full, compact copy of them.
A table keeps its two newest versions; older ones that the same job wrote
are removed once a newer version is committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
SUCCESS_MARKER = "_SUCCESS"
OWNER_PREFIX = "_stream-"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


def claim_table(spark: SparkSession, table_dir: str, checkpoint_dir: str) -> None:
    """Make the stream of ``checkpoint_dir`` the owner of a table; an error if it has another one."""
    metadata = spark.read.json(f"{checkpoint_dir.rstrip('/')}/metadata", schema="id string").first()
    fs, root = hadoop_fs(spark, table_dir)
    names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
    owners = {name.removeprefix(OWNER_PREFIX) for name in names if name.startswith(OWNER_PREFIX)}
    if owners - {metadata["id"]}:
        raise ValueError(f"{table_dir} belongs to a stream with another checkpoint than {checkpoint_dir}; "
                         "go on with that one, or begin a new table")
    if not owners:
        fs.create(hadoop_fs(spark, f"{table_dir.rstrip('/')}/{OWNER_PREFIX}{metadata['id']}")[1]).close()


class VersionedTable:
    """A Parquet table stored as numbered, fully written versions."""

    def __init__(self, spark: SparkSession, path: str, keep: int = 2):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep = keep
        self._written: set[int] = set()

    def _version_path(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version}"

    def committed_versions(self) -> list[int]:
        fs, root = hadoop_fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(VERSION_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), SUCCESS_MARKER)
                if fs.exists(marker):
                    out.append(int(name[len(VERSION_PREFIX):]))
        return sorted(out)

    def latest_before(self, version: int) -> int | None:
        older = [v for v in self.committed_versions() if v < version]
        return older[-1] if older else None

    def read_version(self, version: int | None, schema: str) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._version_path(version))

    def read_current(self, schema: str) -> DataFrame:
        versions = self.committed_versions()
        return self.read_version(versions[-1] if versions else None, schema)

    def write_version(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._version_path(version))
        self._written.add(version)
        self._drop_superseded()

    def _drop_superseded(self) -> None:
        """Remove versions this object wrote that are older than the kept ones."""
        kept = self.committed_versions()[-self.keep:]
        if len(kept) < self.keep:
            return
        fs, _ = hadoop_fs(self.spark, self.path)
        jvm = self.spark.sparkContext._jvm
        for version in sorted(v for v in self._written if v < kept[0]):
            fs.delete(jvm.org.apache.hadoop.fs.Path(self._version_path(version)), True)
            self._written.discard(version)

    def merge_batch(self, batch: DataFrame, batch_id: int, schema: str,
                    merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write version ``batch_id`` = ``merge(previous, batch)``."""
        prev = self.read_version(self.latest_before(batch_id), schema)
        self.write_version(merge(prev, batch), batch_id)
