"""How the filters of a corpus work together, whatever order they are applied in.

Five filters look for documents to remove:

A  fewer than 50 words,
B  fewer than 65 distinct words in 100,
C  more than 5 capital letters A to Z in 100 characters,
D  any of the characters # $ % & * |,
E  a text that a document with a smaller id has as well.

The audit tells, for every part of the corpus, every order of the filters and
every step of it, what the filter removes there, what it would have removed
had others not come first, and what good and toxic documents go with it.

Words are counted in a sparse document-term matrix.  Documents are dealt into
shards, each in compressed-row form with its own list of words.  The lists
together make up the dictionary that numbers every word of the corpus, and the
shards' columns are renamed to these numbers.  The sum of a row is the number
of words, its nonzero entries are the distinct ones.  Flags for the other
filters join them, and counts of documents by part and failed filters are all
that the 120 orders need.

A shard's rows travel in small blocks and its words in one list for each
bucket, so that readers, writers and sorts hold a few of them and never a
task's whole text.

Null texts count as empty, a null part as the empty string.  An empty text
fails A only, and E if it repeats.  A row without an id counts as later than
all rows with one; repeated ids are documents of their own.  Documents without
a label, or with null labels, are neither good nor toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.llm.shingles import mixed
from panelspark.llm.words import runs, words
from panelspark.session import materialise

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: Text of one shard: the longer, the fewer times a word is listed.
SHARD_BYTES = 16 << 20
#: Buckets of words, each numbered in one piece: all shards list about half as much text as there is.
LEAST_BUCKETS = 512
#: Matrix entries of one block: a reader or writer may hold hundreds of blocks.
BLOCK_ENTRIES = 1 << 14
#: Bytes of shards that a Parquet reader decodes at once.
ROW_GROUP_BYTES = 16 << 20
SHARD = ("shard: long, documents: array<{row}>, row_ends: array<int>, columns: array<int>, counts: array<int>, "
         "bucket: int, words: array<string>")
MATRIX = "documents: array<{row}>, row_ends: array<int>, columns: array<long>, counts: array<int>"
#: What is counted of each text besides its words.
CHARACTERS = {"n_chars": "long", "n_capitals": "long", "n_symbols": "long"}


def fields(row: StructType) -> str:
    return ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in row.fields)


def cut(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """A column of lists: the values between each two offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list begins in the flattened values, and their end."""
    return np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]


def characters(texts: pa.Array) -> list[pa.Array]:
    """Code points, capital letters A to Z and symbols in each text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    found = [pc.utf8_length(texts).cast(pa.int64())]
    for kind in (CAPITALS, SYMBOLS):
        at = np.flatnonzero(np.isin(np.arange(256), list(kind))[raw])
        found.append(pa.array(np.diff(np.searchsorted(at, offsets - offsets[0])).astype(np.int64)))
    return found


def word_buckets(distinct: pa.Array, buckets: int) -> np.ndarray:
    """A bucket for each word, none empty, by a hash of its length, its first eight and its last eight bytes."""
    sizes = pc.binary_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)
    starts, hashes = np.cumsum(sizes) - sizes, sizes.astype(np.uint64)
    for i in range(8):
        inside = np.minimum(i, sizes - 1)
        for at in (starts + inside, starts + sizes - 1 - inside):
            hashes = hashes * np.uint64(0x100000001B3) + raw[at]
    return (mixed(hashes) % np.uint64(buckets)).astype(np.int64)


def matrix_shards(docs: DataFrame, buckets: int) -> DataFrame:
    """The document-term matrix in shards whose columns are places in the shard's words, which are dealt into buckets.

    A row is either a block of the matrix (``bucket`` is null) or the shard's
    words of one bucket.  All columns of ``docs`` but ``text`` are kept for each
    row in ``documents``, with counts of its text's characters.
    """
    kept = docs.drop("text")
    names = [*kept.columns, *CHARACTERS]
    row = f"struct<{fields(kept.schema)}, {', '.join(f'{k}: {v}' for k, v in CHARACTERS.items())}>"
    columns = ["shard", "documents", "row_ends", "columns", "counts", "bucket", "words"]

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            start = 0
            for run in runs(batch["text"], SHARD_BYTES):
                bounds, codes, distinct = words(run)
                bucket = word_buckets(distinct, buckets)
                order = np.argsort(bucket, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                width = max(1, len(distinct))
                entries, counts = np.unique(np.repeat(np.arange(len(run)), np.diff(bounds)) * width + place[codes], return_counts=True)
                ends = np.searchsorted(entries, np.arange(1, len(run) + 1) * width)
                documents = pa.StructArray.from_arrays(
                    [*(c.slice(start, len(run)) for c in batch.columns[:-1]), *characters(run)], names)
                # The documents that begin a block, and the entries that do.
                firsts = np.flatnonzero(np.diff(ends // BLOCK_ENTRIES, prepend=-1))
                begins = np.r_[0, ends][firsts]
                rows, cells = np.r_[firsts, len(run)], np.r_[begins, len(entries)]
                within = ends - np.repeat(begins, np.diff(rows))
                blocks = [cut(documents, rows), *(cut(v.astype(np.int32), at) for v, at in ((within, rows), (entries % width, cells), (counts, cells)))]
                some, begins = np.unique(bucket[order], return_index=True)
                dealt = cut(distinct.take(pa.array(order)).cast(pa.string()), np.r_[begins, len(order)])
                for parts in ([*blocks, pa.nulls(len(firsts), pa.int32()), pa.nulls(len(firsts), dealt.type)],
                              [*(pa.nulls(len(some), b.type) for b in blocks), pa.array(some, pa.int32()), dealt]):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(parts[0]), shard)), *parts], columns)
                shard += 1
                start += len(run)
            pa.default_memory_pool().release_unused()

    return docs.select(*kept.columns, "text").mapInArrow(compress, SHARD.format(row=row))


def word_numbers(shards: DataFrame, buckets: int) -> DataFrame:
    """For each shard and bucket the corpus-wide numbers of its words, in their order there (columns shard, bucket, numbers).

    Every bucket of words has a dictionary of its own, and the numbers of all
    are interleaved: they are unique, few are left out, and no task sees all words.
    """
    def number(lists: pa.Table) -> pa.Table:
        lists = lists.sort_by("shard")  # so that a task that runs again gives the same numbers
        found = lists["words"].combine_chunks()
        codes = found.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        numbers = cut(codes * buckets + lists["bucket"][0].as_py(), list_offsets(found))
        return pa.table({"shard": lists["shard"], "bucket": lists["bucket"], "numbers": numbers})

    return (shards.where("bucket is not null").select("shard", "bucket", "words")
            .groupBy("bucket").applyInArrow(number, "shard: long, bucket: int, numbers: array<long>"))


def document_term_matrix(docs: DataFrame) -> DataFrame:
    """The matrix in compressed-row blocks with corpus-wide columns.

    Columns: documents (one struct for each row, without its text), row_ends,
    columns and counts.  Row i has the entries from row_ends[i-1] to
    row_ends[i]; each is a word's number and how often the document holds it.
    """
    def rename(blocks: pa.Table, lists: pa.Table) -> pa.Table:
        numbers = lists.sort_by("bucket")["numbers"].combine_chunks().flatten()
        columns = blocks["columns"].combine_chunks()
        return pa.table({"documents": blocks["documents"], "row_ends": blocks["row_ends"],
                         "columns": cut(numbers.take(columns.flatten()), list_offsets(columns)), "counts": blocks["counts"]})

    buckets = max(LEAST_BUCKETS, 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shards = materialise(matrix_shards(docs, buckets), "matrix-shards", {"parquet.block.size": ROW_GROUP_BYTES})
    row = shards.schema["documents"].dataType.elementType.simpleString()
    blocks = shards.where("bucket is null").select("shard", "documents", "row_ends", "columns", "counts")
    return (blocks.groupBy("shard").cogroup(word_numbers(shards, buckets).groupBy("shard"))
            .applyInArrow(rename, MATRIX.format(row=row)))


def row_totals(matrix: DataFrame) -> DataFrame:
    """One row per document: its columns, the sum of its matrix row and the number of nonzero entries."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, ends, counts in zip(*batch.columns):
                ends = np.r_[0, ends.values.to_numpy(zero_copy_only=False)].astype(np.int64)
                upto = np.r_[0, np.cumsum(counts.values.to_numpy(zero_copy_only=False), dtype=np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [*documents.values.flatten(), pa.array(np.diff(upto[ends])), pa.array(np.diff(ends))],
                    [*(f.name for f in documents.values.type), "n_words", "n_distinct"])

    row = matrix.schema["documents"].dataType.elementType
    return (matrix.select("documents", "row_ends", "counts")
            .mapInArrow(total, f"{fields(row)}, n_words: long, n_distinct: long"))


def failed_filters(docs: DataFrame, part: str = "source") -> DataFrame:
    """One row per document: doc_id, part and ``fails``, the letters of the filters that it fails."""
    text = F.coalesce(F.col("text"), F.lit(""))
    flagged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                          F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    rows = materialise(row_totals(document_term_matrix(flagged)), "filter-flags")
    # The id spreads the copies of a frequent text over tasks.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "known")
    fails = {"A": F.col("n_words") < LEAST_WORDS,
             "B": 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
             "C": 100 * F.col("n_capitals") > MOST_CAPITALS_PERCENT * F.col("n_chars"), "D": F.col("n_symbols") > 0,
             "E": F.col("known").isNull()}
    return (rows.join(first, (F.col("digest") == F.col("known")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
            .select("doc_id", "part", F.concat(*(F.when(test, letter).otherwise("") for letter, test in fails.items())).alias("fails")))


def count_orders(documents: DataFrame) -> DataFrame:
    """What each filter does at each step of each order.

    ``documents`` has the columns part, fails, good and toxic (0 or 1).
    """
    counts = documents.groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letter, fails, step = F.substring("filter_order", F.col("step"), F.lit(1)), F.col("fails"), F.col("step")
    # The first step whose filter the documents fail; null if they pass all.
    gone = F.least(*(F.when(fails.contains(x), F.instr("filter_order", x)) for x in FILTERS))
    here, failing = F.coalesce(gone == step, F.lit(False)), fails.contains(letter)

    def total(condition: Column, count: str | Column = "n") -> Column:
        return F.sum(F.when(condition, F.col(count) if isinstance(count, str) else count).otherwise(0)).cast("long")

    # Of k filters that a document fails, each comes first in the same share of all orders.
    share = F.col("n") * F.lit(len(list(permutations(FILTERS)))) / F.greatest(F.length(fails), F.lit(1))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(gone.isNull() | (gone > step)).alias("kept"), total(here).alias("removed"),
        total(failing & (gone < step)).alias("redundant"), total(fails == letter).alias("unique_fails"),
        total(here, "good").alias("good_lost"), total(here, "toxic").alias("toxic_lost"),
        total(failing, F.round(share)).alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """The effect of every filter at every step of every order, for each value of ``part``.

    ``labels`` has the columns doc_id, quality and toxic; with repeated ids,
    one good or toxic label is enough.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    return count_orders(failed_filters(docs, part).join(known, "doc_id", "left").fillna(0, ["good", "toxic"]))
