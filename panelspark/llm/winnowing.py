"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and from every ``window``
consecutive hashes the smallest is chosen, the rightmost of equal ones.  Two
texts that share a passage of at least ``gram + window - 1`` characters
therefore always share a chosen hash; the positions tell where it lies.

A fingerprint is a string of 16 hexadecimal digits for each choice: 8 for the
hash, 8 for the position in code points.  An empty or null text has the empty
fingerprint.  Grams are equally long in all texts, since hashes of different
lengths never agree; only a text shorter than that is a single gram.  Texts of
less than three grams have choices among runs of two characters besides, so that
a part of them is found too.  In short texts windows are shorter, so that they
have several choices; a smaller window only adds choices to those of a larger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 12, 139
SHORT_GRAM = 2
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)
FIRST_ID = -(1 << 63)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    def up(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return up(BASE), up(pow(BASE, -1, 1 << 64))


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """32-bit hashes of all runs of ``gram`` code points, from running sums."""
    powers, inverse = _powers(1 << max(16, int(len(codes)).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers[:len(codes)], out=sums[1:])
    hashes = (sums[gram:] - sums[:-gram]) * inverse[:len(sums) - gram]
    hashes ^= hashes >> HALF
    hashes *= MIX
    return hashes >> HALF


def choose(hashes: np.ndarray, window: int) -> np.ndarray:
    """The chosen hashes with their positions, as hash * 2**32 + position, in order."""
    # With the position counted down in the low half, the smallest value is
    # the smallest hash and, of equal ones, the rightmost.
    values = (hashes << HALF) | (LOW - np.arange(len(hashes), dtype=np.uint64))
    if len(values) <= window:
        lowest = values.min(keepdims=True)
    else:
        # Minimum of any window: from a block's end back, and from the next block's start on.
        padded = np.full(-(-len(values) // window) * window, np.uint64(0xFFFFFFFFFFFFFFFF))
        padded[:len(values)] = values
        blocks = padded.reshape(-1, window)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(values) - window + 1
        lowest = np.minimum(back[:starts], ahead[window - 1:window - 1 + starts])
        lowest = lowest[np.r_[True, lowest[1:] != lowest[:-1]]]
    return (lowest & ~LOW) | (LOW - (lowest & LOW))


def choices(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """The fingerprint of one text as numbers, those of short runs last."""
    if not text:
        return np.zeros(0, np.uint64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    grams = [min(gram, len(codes))]
    if SHORT_GRAM < len(codes) < 3 * gram:
        grams.append(SHORT_GRAM)
    chosen = [choose(h, min(window, 1 + len(h) // 8)) for h in (gram_hashes(codes, g) for g in grams)]
    return chosen[0] if len(chosen) == 1 else np.concatenate(chosen)


def written(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u8").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of chosen hashes that two fingerprints have in common; 1 if both are empty."""
    a, b = np.unique(a >> HALF), np.unique(b >> HALF)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint string of a text column."""
    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([written(choices(t.as_py() or "", gram, window)) for t in texts], pa.string())

    return fingerprints(text)


def beside_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Lay documents out so that each is followed by the next one, by falling id.

    Ids are cut into ``ranges`` ranges of about equal numbers of rows.  The
    first document of each range is copied to the end of the range before it,
    that of the first range to the end of the last.  Each partition then holds
    whole ranges in order, copies marked in ``is_copy``.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), order.alias("order_id"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = np.array(docs.agg(F.percentile_approx("order_id", shares, 10 * ranges)).first()[0] or [], np.int64)

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False)).astype(np.int32))

    # One row per range: its largest id.
    firsts = sorted(docs.select("order_id").groupBy(range_of("order_id").alias("r"))
                    .agg(F.max("order_id").alias("top")).collect())
    copy_to = {a["top"]: b["r"] for a, b in zip(firsts, firsts[1:] + firsts[:1])}

    @F.arrow_udf("array<int>")
    def places(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy(zero_copy_only=False)
        own = np.searchsorted(cuts, ids) * 2
        return pa.array([[r, copy_to[i] * 2 + 1] if i in copy_to else [r]
                         for r, i in zip(own.tolist(), ids.tolist())], pa.list_(pa.int32()))

    return (docs.withColumn("place", F.explode(places("order_id")))
            .withColumns({"range": F.shiftright("place", 1), "is_copy": F.col("place") % 2 == 1})
            .repartition(F.col("range"))
            .sortWithinPartitions("range", "is_copy", F.desc("order_id"), "text")
            .select("range", "is_copy", "doc_id", "text"))


def compare_edited(docs: DataFrame, ranges: int | None = None,
                   gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprints of all documents and of the same documents half overwritten.

    In the edited text the last half of the code points gives way to the first
    as many of the next document (by falling id; the first follows the last).
    ``near_edited`` and ``near_next`` compare a document's fingerprint with
    those of its edited text and of the next document.
    """
    spark = docs.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        last = None
        for batch in batches:
            for part, is_copy, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = choices(text, gram, window)
                if last and last[0] == part and not last[1]:
                    _, _, before, old, print_ = last
                    half = len(old) // 2
                    edited = old[:len(old) - half] + text[:half]
                    new = choices(edited, gram, window)
                    yield (before, len(old), hashlib.sha256(edited.encode()).hexdigest(), written(print_),
                           written(new), likeness(print_, new), likeness(print_, own))
                last = part, is_copy, doc_id, text, own

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        names = [c.split()[0] for c in schema.split(", ")]
        ready: list[tuple] = []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready), types)], names)

        for row in rows(batches):
            ready.append(row)
            if len(ready) == 1000:
                yield packed()
                ready = []
        if ready:
            yield packed()

    return beside_next(docs, ranges).mapInArrow(compare, schema)
