"""Groups of near copies: documents whose word shingles overlap enough.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more; a group is all that chains of links connect.

1. Every document is sketched: the size of its set, a digest of it, and 40
   bands of five minhashes each.  Documents with equal sets count once.
2. Documents that agree in a band may be similar.  A linked pair agrees in no
   band with probability below (1 - 0.8**5)**40, about 1 in 8 million.  Bands
   are named after the smallest id in them, so a document that agrees with
   another one in many bands still meets it in one block.
3. Each block is joined exactly with a signature tree, which returns a few
   links that connect what is connected.  Blocks larger than ``BLOCK`` are
   joined in parts that all hold the block's first document.  In a second
   pass, those outside the block's largest group are dealt into parts again;
   every two of these parts meet, and each meets every part of the largest
   group.  So no task holds more than two parts, however few are linked.
4. Where more than one part is outside the largest group, as with documents
   that only share a template, the block is first divided by rare shingles:
   of two similar sets, each holds one of the other's rarest fifth.  What a
   template adds is frequent, so it no longer brings its documents together.
5. Links are followed to connected groups by repeated joins.

Null and wordless texts are linked with nothing.  Rows without an id belong
to the group of documents with the same set of shingles, if there are any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.shingles import mixed, shingle_sets
from panelspark.llm.signature_tree import links
from panelspark.session import materialise

PERCENT = 80
BANDS, ROWS = 40, 5
#: Documents in one part of a block at most, apart from chance.
BLOCK = 4096
#: Bits of the filter that picks the texts to compare: 16 MB.
FILTER_BITS = 1 << 27
#: Counters that tell frequent shingles from rare ones: 8 MB for any number of shingles.
COUNTERS = 1 << 20
SKETCH = "struct<shingles: long, low: long, high: long, bands: array<long>>"


def _factors() -> np.ndarray:
    """An odd factor for each minhash: multiplying by it reorders all hashes."""
    return mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def sketch(text: Column) -> Column:
    """Size, digest and minhash bands of each text's set of shingles."""
    @F.arrow_udf(SKETCH)
    def sketches(texts: pa.Array) -> pa.Array:
        factors, names = _factors()[:, None], mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        sizes, low, high, bands = [], [], [], []
        for values in shingle_sets(texts):
            sizes.append(len(values))
            low.append(np.sum(mixed(values), dtype=np.uint64))
            high.append(np.sum(mixed(values, 0x9FB21C651E98DF25), dtype=np.uint64))
            if len(values):
                least = np.full((BANDS * ROWS, 1), np.uint64(0xFFFFFFFFFFFFFFFF))
                for at in range(0, len(values), 256):  # small enough for the processor's cache
                    np.minimum(least, (values[at:at + 256] * factors).min(axis=1, keepdims=True), out=least)
                rows, band = least.reshape(BANDS, ROWS), names.copy()
                for i in range(ROWS):
                    band = mixed(band + rows[:, i])
                bands.append(band.view(np.int64))
            else:
                bands.append(None)
        longs = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (low, high)]
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), *longs, pa.array(bands, pa.list_(pa.int64()))],
            ["shingles", "low", "high", "bands"])

    return sketches(text)


def shingle_bytes(text: Column) -> Column:
    """Each text's set of shingles, as the bytes of its sorted hashes."""
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())

    return packed(text)


def among(ids: DataFrame, doc_id: Column) -> Column:
    """False for ids that aren't in ``ids`` (one column, doc_id); true for all others and a few more.

    A bitmap of hashed ids, as large for any number of them, spares texts that
    aren't wanted the way through a shuffle.
    """
    def place(column: Column) -> tuple[Column, Column]:
        position = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
        return F.bitmap_bucket_number(position), F.bitmap_bit_position(position)

    bucket, bit = place(F.col("doc_id"))
    bitmap = np.zeros(FILTER_BITS // 8 + 4096, np.uint8)
    for number, part in ids.groupBy(bucket).agg(F.bitmap_construct_agg(bit)).collect():
        bitmap[number * len(part):(number + 1) * len(part)] = np.frombuffer(part, np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def found(buckets: pa.Array, bits: pa.Array) -> pa.Array:
        at = buckets.to_numpy(zero_copy_only=False) * 32768 + bits.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return found(*place(doc_id))


def join_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each (block, part) of ``members``.

    ``members`` has the columns block, part, side, doc and known, the number
    of the group that the document is known to be in.  Where a part has two
    sides, only documents of different sides are compared.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, docs, sides, known, found, a, b = None, [], [], [], [], [], []

        def finish() -> None:
            if len(docs) > 1:
                groups = np.unique(np.array(known), return_inverse=True)[1]
                for i, j in links([np.frombuffer(s, np.uint64) for s in found], groups, percent, np.array(sides)):
                    a.append(docs[i])
                    b.append(docs[j])
            docs.clear(), sides.clear(), known.clear(), found.clear()

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            for *at, side, doc, group, values in zip(*(c.to_pylist() for c in batch.columns)):
                if at != block:
                    finish()
                    block = at
                docs.append(doc), sides.append(side), known.append(group), found.append(values)
            yield packed()
            a, b = [], []
        finish()
        yield packed()

    return (members.join(sets, "doc").select("block", "part", "side", "doc", "known", "set")
            .repartition("block", "part").sortWithinPartitions("block", "part", "doc")
            .mapInArrow(join, "a long, b long"))


def connected(pairs: DataFrame) -> DataFrame:
    """The smallest id that links (a, b) lead to: one row (doc, first) per linked id.

    In turn every id hands the smallest of its neighbours to its larger and to
    its smaller neighbours, until each is linked with its group's first alone.
    """
    def towards_least(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = materialise(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least")
        out = both.join(least, "a")
        if larger:
            out = out.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = (out.select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(least.select("a", F.col("m").alias("b"))))
        return materialise(out.where("a <> b").distinct(), "links")

    edges = materialise(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("doc"), F.col("b").alias("first"))
        state = now
        edges = towards_least(towards_least(edges, larger=True), larger=False)


def meetings(large: DataFrame) -> DataFrame:
    """Parts in which documents of different groups of a block meet, two sides at a time.

    ``large`` has the columns block, doc and known.  Sides from 0 on hold the
    documents outside the block's largest group, those below 0 the largest.
    """
    counts = large.groupBy("block", "known").count()
    sizes = (counts.groupBy("block").agg(F.max(F.struct("count", "known")).alias("top"), F.sum("count").alias("all"),
                                         F.count("*").alias("n"))
             .where("n > 1").select("block", F.col("top.known").alias("main"),
                                    F.ceil(F.col("top.count") / BLOCK).cast("int").alias("main_sides"),
                                    F.ceil((F.col("all") - F.col("top.count")) / BLOCK).cast("int").alias("sides")))
    dealt = lambda sides: F.pmod(F.xxhash64("doc"), sides).cast("int")
    is_main = F.col("known") == F.col("main")
    last = F.col("sides") - 1
    return (large.join(sizes, "block")
            .withColumn("side", F.when(is_main, -1 - dealt(F.col("main_sides"))).otherwise(dealt(F.col("sides"))))
            .withColumn("other", F.explode(F.when(is_main, F.sequence(F.lit(0), last))
                                           .otherwise(F.sequence(-F.col("main_sides"), last))))
            .withColumn("part", F.array(F.least("side", "other"), F.greatest("side", "other")))
            .select("block", "part", "side", "doc", "known"))


def counter(values: np.ndarray) -> np.ndarray:
    """The counter of each shingle; several may share one."""
    return (values >> np.uint64(20)).astype(np.int64) & (COUNTERS - 1)


def rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as two similar sets can't both lack: columns doc, shingle.

    Of two sets with a similarity of ``percent``, at least that share of each is
    in both.  So if all shingles are put in one order, the first shared one is
    among the first of either set.  Any order gives whole results; this one, by
    rough frequency, makes few sets meet.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for values in batch.column(0):
                np.add.at(counts, counter(np.frombuffer(values.as_buffer(), np.uint64)), 1)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])

    counts = np.zeros(COUNTERS, np.int64)
    total = sets.select("set").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts[total["at"].to_numpy()] = total["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    @F.arrow_udf("array<long>")
    def first(column: pa.Array) -> pa.Array:
        out = []
        for packed in column:
            values = np.frombuffer(packed.as_buffer(), np.uint64)
            order = np.lexsort((values, shared.value[counter(values)]))
            out.append(values[order[:len(values) - -(-percent * len(values) // 100) + 1]].view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return sets.select("doc", F.explode(first("set")).alias("shingle"))


def divided(large: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``large`` (block, doc, known) with blocks of rare shingles for those that hold many unlinked documents."""
    outside = F.sum("count") - F.max("count")
    crowded = (large.groupBy("block", "known").count().groupBy("block").agg(outside.alias("outside"))
               .where(F.col("outside") > BLOCK).select("block"))
    crowd = materialise(large.join(crowded, "block", "left_semi").select("doc", "known").distinct(), "crowd")
    if crowd.isEmpty():
        return large
    rare = materialise(rarest(sets.join(crowd, "doc", "left_semi"), percent).join(crowd, "doc"), "rare-shingles")
    shared = (rare.groupBy("shingle").agg(F.min("doc").alias("block"), F.min("known").alias("low"), F.max("known").alias("high"))
              .where("low < high").select("shingle", "block"))
    return (large.join(crowded, "block", "left_anti")
            .unionByName(rare.join(shared, "shingle").select("block", "doc", "known")).distinct())


def similar_links(docs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Groups among ``distinct`` (columns doc, bands), as (doc, first)."""
    bands = distinct.select("doc", F.explode("bands").alias("band"))
    shared = materialise(bands.groupBy("band").agg(F.min("doc").alias("block"), F.count("*").alias("n"))
                         .where("n > 1").drop("n"), "shared-bands")
    members = materialise(bands.join(shared, "band").select("block", "doc").distinct(), "blocks")
    wanted = members.select(F.col("doc").alias("doc_id")).distinct()
    sets = materialise(docs.where(among(wanted, F.col("doc_id")))
                       .join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                       .select(F.col("doc_id").alias("doc"), shingle_bytes(F.col("text")).alias("set")), "shingle-sets")

    parts = materialise(members.groupBy("block").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")), "parts")
    placed = members.join(parts, "block")
    own = F.array(F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    first = placed.withColumn("part", F.explode(F.when(F.col("doc") == F.col("block"), every).otherwise(own)))
    found = materialise(join_blocks(first.withColumns({"side": F.lit(0), "known": F.col("doc")}), sets, percent), "block-links")
    groups = connected(found)

    large = materialise(placed.where("parts > 1").join(groups, "doc", "left")
                        .select("block", "doc", F.coalesce("first", "doc").alias("known")), "large-blocks")
    more = materialise(join_blocks(meetings(divided(large, sets, percent)), sets, percent), "block-links")
    return groups if more.isEmpty() else connected(found.unionByName(more))


def near_copy_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the group's smallest id)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    same = ["shingles", "low", "high"]
    sketches = materialise(docs.select("doc_id", sketch(F.col("text")).alias("s")).select("doc_id", "s.*"), "sketches")
    equal = materialise(sketches.where("shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc")), "equal-sets")
    distinct = (sketches.join(equal.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi")
                .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("doc"), "bands"))
    groups = similar_links(docs, distinct, percent)
    named = materialise(equal.join(groups, "doc", "left")
                        .select(*same, F.coalesce("first", "doc").alias("component_id")), "named-sets")
    return sketches.join(named, same, "left").select(
        "doc_id", F.col("shingles").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Keep one document of each group, that with the smallest id, with all its columns.

    Rows that repeat an id are one document; rows without an id all stay.
    """
    others = near_copy_groups(docs, percent).where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.where(F.col("doc_id").isNotNull()).join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))
