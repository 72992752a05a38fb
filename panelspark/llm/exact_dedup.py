"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256 digest, with one
row for each text seen so far and the id of the document that holds it.  A
batch of new documents is first reduced to one holder for each digest, which
also flattens texts with very many copies before anything is shuffled; a
sort-merge anti-join with the index leaves the texts that are new, and these
are appended.  Adding a batch again changes nothing.

Texts are compared as they are; a null text counts as the empty text.  Of
equal texts in one batch the row with the largest id stays; a text that the
index already knows keeps its earlier holder.  Rows without an id hold a text
only if no row with an id does.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import materialise, scratch_path
from panelspark.sources.tables import file_system

#: Name of the empty file that tells an index's number of buckets; readers of the table pass over it.
BUCKETS = "_buckets-"


def digest(text: str = "text"):
    """SHA-256 of a text column in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


class DigestIndex:
    """The digests of all texts seen so far, kept below ``location``.

    The number of buckets is chosen when the index is created, by default the
    session's number of shuffle partitions, and kept beside the data.  An index
    that exists is opened with its own number, whatever the session's settings.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        self.name = "text_digests_" + hashlib.md5(location.encode()).hexdigest()[:16]
        self.buckets = self._kept_buckets(location, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            "LOCATION '{}'".format(location.replace("'", "\\'")))

    def _kept_buckets(self, location: str, wanted: int) -> int:
        """The number of buckets of the index at ``location``; a new index gets the wanted one."""
        fs, folder = file_system(self.spark, location)
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        kept = [name.removeprefix(BUCKETS) for name in names if name.startswith(BUCKETS)]
        if kept:
            return int(kept[0])
        if names:
            raise ValueError(f"{location} holds files but no digest index")
        fs.create(file_system(self.spark, f"{location}/{BUCKETS}{wanted}")[1]).close()
        return wanted

    def close(self) -> None:
        """Take the index out of the session's catalog; its files stay and can be opened again."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def table(self) -> DataFrame:
        """Columns digest and keep_id, one row for each text."""
        return self.spark.table(self.name)

    def add(self, digests: DataFrame) -> None:
        """Append the texts of a batch (columns doc_id, digest) that are new."""
        holders = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        new = holders.join(self.table().hint("merge"), "digest", "left_anti")
        (new.repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.insertInto(self.name))
        self.spark.catalog.refreshTable(self.name)


def index_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add documents to the index; returns the digest of every row.

    The rows are added in two batches, the larger ids first, so that over the
    whole table the largest id of each text is its holder.
    """
    digests = materialise(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                      digest().alias("digest")), "digests")
    middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    later = F.coalesce(F.col("doc_id") >= F.lit(middle), F.lit(False))
    index.add(digests.where(later))
    index.add(digests.where(~later))
    return digests


def duplicate_groups(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per document: who holds its text, and how many rows share it.

    Columns doc_id, keep_id, group_size, kept, text_sha256.  Rows that repeat
    both id and text are all reported, each as kept if its id is the holder's.
    """
    digests = index_documents(docs, index)
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    # Written out, so that both sides of the last join are shuffled for it and
    # a digest with very many rows can be split among tasks.
    groups = materialise(sizes.join(index.table(), "digest"), "digest-groups")
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that hold their texts, with all their columns.

    Of rows that repeat both id and text one stays.
    """
    index_documents(docs, index)
    # Digest and id together spread the copies of a frequent text over tasks.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    holders = index.table().select(
        F.col("digest").alias("_digest"),
        F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias("_id"))
    return (docs.select(F.struct("*").alias("row"), digest().alias("_digest"), key.alias("_id"))
            .join(holders, ["_digest", "_id"], "left_semi")
            .dropDuplicates(["_digest", "_id"]).select("row.*"))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a folder of its own below the shared folder."""
    return DigestIndex(spark, scratch_path(spark, "digest-index"))
