"""Quality filter by importance resampling.

Two generative models of hashed words and word pairs are counted: one over
the texts to be resembled, one over all raw text.  A document's weight is the
ratio of its probabilities under the two, and a sample without replacement in
proportion to the weights is drawn by the Gumbel top-k rule: the k largest
values of log weight plus Gumbel noise.

The noise comes from a hash of seed and id, so a repeated run draws the same
sample.  Null and empty texts weigh 1 (log 0).  Words are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.words import runs, word_hashes, words
from panelspark.session import materialise

FEATURES = 10_000
#: Added to every count, so that no feature has probability 0.
SMOOTHING = 1.0
#: Texts that make the target model at most.
TARGET_ROWS = 50_000
NO_ID = -(1 << 63)


def features(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of all texts, and the text each belongs to."""
    import pyarrow.compute as pc

    bounds, codes, distinct = words(pc.utf8_lower(texts))
    hashes = word_hashes(distinct)[codes]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    same = text[1:] == text[:-1]
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:])[same]
    pairs = (pairs ^ (pairs >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    both = np.concatenate([hashes, pairs]) >> np.uint64(11)
    return (both % np.uint64(size)).astype(np.int64), np.concatenate([text, text[:-1][same] if len(text) else text])


def count_features(docs: DataFrame, targets: np.ndarray, size: int = FEATURES) -> DataFrame:
    """Counts over all texts: feature, raw, target (texts whose ids are in ``targets``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            wanted = np.isin(batch.column(0).fill_null(NO_ID).to_numpy(), targets)
            done = 0
            for run in runs(batch.column(1)):
                found, text = features(run, size)
                raw += np.bincount(found, minlength=size)
                target += np.bincount(found[wanted[done:done + len(run)][text]], minlength=size)
                done += len(run)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(raw), pa.array(target)],
                                         ["feature", "raw", "target"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count, "feature long, raw long, target long")
            .groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))


def log_ratios(counts: DataFrame, size: int = FEATURES) -> np.ndarray:
    """Log of target over raw probability of each feature; ``size`` rows reach the Spark driver."""
    table = np.zeros((size, 2))
    for feature, raw, target in counts.collect():
        table[feature] = raw, target
    table = (table + SMOOTHING) / (table + SMOOTHING).sum(axis=0)
    return np.log(table[:, 1] / table[:, 0])


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log importance weight of each text: the sum over its features."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for run in runs(texts):
            found, owner = features(run, len(ratios))
            out.append(np.bincount(owner, ratios[found], minlength=len(run)))
        return pa.array(np.concatenate(out), pa.float64())

    return weigh(text)


def largest(rows: DataFrame, by: str, count: int, pieces: int = 1 << 12) -> DataFrame:
    """Exactly the ``count`` rows with the largest ``by``, ties by doc_id, without sorting them all.

    Approximate quantiles cut the values into ``pieces``.  Whole pieces above
    the border are taken, and only the piece on the border is ranked.
    """
    cuts = rows.agg(F.percentile_approx(by, [i / pieces for i in range(1, pieces)], 4 * pieces)).first()[0] or []

    @F.arrow_udf("int")
    def piece_of(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, values.to_numpy(zero_copy_only=False)).astype(np.int32))

    placed = rows.withColumn("_piece", piece_of(by))
    above, border, left = 0, -1, 0
    for piece, size in sorted(placed.groupBy("_piece").count().collect(), reverse=True):
        if above + size > count:
            border, left = piece, count - above
            break
        above += size
    rank = F.row_number().over(Window.partitionBy("_piece").orderBy(F.desc(by), "doc_id"))
    on_border = (placed.where(F.col("_piece") == border).withColumn("_rank", rank)
                 .where(F.col("_rank") <= left).drop("_rank"))
    return placed.where(F.col("_piece") > border).unionByName(on_border).drop("_piece")


def resample(docs: DataFrame, targets: DataFrame, share: float, seed: int = 29,
             target_rows: int = TARGET_ROWS) -> DataFrame:
    """Draw ``share`` of all documents by their likeness to the target texts.

    ``targets`` has the ids of documents whose texts are to be resembled; at
    most ``target_rows`` of them, chosen by a hash, make the target model.
    Returns doc_id, log_weight and key (log weight plus noise) of those drawn.
    """
    chosen = (targets.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"))
              .orderBy(F.xxhash64("doc_id")).limit(target_rows).collect())
    ratios = log_ratios(count_features(docs, np.array([r[0] for r in chosen], np.int64)))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    weighed = materialise(
        docs.select("doc_id", log_weight(F.col("text"), ratios).alias("log_weight"))
        .withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    return largest(weighed, "key", round(weighed.count() * share))
