"""Learned scores: toxicity and importance resampling."""

import random

from pyspark.sql import functions as F

from panelspark.llm import resampling, toxicity

SCHEMA = "doc_id long, text string"


def word(rng):
    return "".join(rng.choice("abcdefghij") for _ in range(rng.choice([2, 4, 7])))


def test_toxic_words_are_recognised_in_texts_that_trained_nothing(spark):
    rng = random.Random(7)
    vocabulary = [word(rng) for _ in range(400)]
    bad = ["zounds", "scoundrel", "blackguard", "poltroon", "knave"]  # made-up insults of the test
    rows = []
    for i in range(900):
        words = [rng.choice(vocabulary) for _ in range(60)]
        if i % 5 == 0:
            for at in rng.sample(range(60), 4):
                words[at] = rng.choice(bad)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(1000, None, None), (1001, "", None), (1002, "123 !!", None)]
    docs = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 600"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect()}
    right = [(scores[i] >= 0.5) == (i % 5 == 0) for i in range(600, 900)]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= scores[i] < 0.5 for i in (1000, 1001, 1002))
    # One class only, or no labels at all: the share of toxic labels.
    for labels, share in ((docs.where("toxic = 0"), 0.0), (docs.where("false"), 0.0)):
        single = toxicity.train(docs, labels)
        assert abs(docs.select(toxicity.toxicity(F.col("text"), single)).first()[0] - share) < 1e-3


def test_resampling_prefers_texts_like_the_target(spark):
    rng = random.Random(9)
    good, junk = [[word(rng) for _ in range(200)] for _ in range(2)]
    rows = [(i, " ".join(rng.choice(junk if i % 4 == 0 else good) for _ in range(50))) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], SCHEMA)
    targets = docs.where("doc_id % 4 = 1 and doc_id < 200")
    drawn = resampling.resample(docs, targets, 0.5)
    ids = [r["doc_id"] for r in drawn.collect()]
    assert len(ids) == len(set(ids)) == 201
    assert not any(i % 4 == 0 for i in ids if i < 900)
    assert sorted(ids) == sorted(r["doc_id"] for r in resampling.resample(docs, targets, 0.5).collect())
    assert resampling.resample(docs.where("false"), targets, 0.5).count() == 0


def test_largest_takes_exactly_as_many_and_breaks_ties_by_id(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.floor(F.col("id") / 300).cast("double").alias("key"))
    for count in (0, 1, 150, 999, 1000):
        expected = sorted(range(1000), key=lambda i: (-(i // 300), i))[:count]
        assert sorted(r["doc_id"] for r in resampling.largest(rows, "key", count).collect()) == sorted(expected)
