"""Budgets are handed down the tree, and leaves are read up to them."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelspark.llm.mixing import leaf_budgets, select_mixture


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("web", "en", 10.0), ("web", "de", 1000.0), ("books", "en", 1000.0)],
                                   "domain string, lang string, supply double")
    weights = {"web": 1, "books": 1, "web/en": 1, "web/de": 1, "books/en": 1}
    out = {(r["domain"], r["lang"]): r["budget"] for r in
           leaf_budgets(leaves, ["domain", "lang"], 400.0, 1, weights, 1.0).collect()}
    # web/en has only 10 of its 100: its sibling takes the other 90.
    assert out == pytest.approx({("web", "en"): 10, ("web", "de"): 190, ("books", "en"): 200})


def test_what_a_family_cannot_use_goes_to_the_others(spark):
    leaves = spark.createDataFrame([("web", "en", 10.0), ("web", None, 20.0), ("books", "en", 1000.0)],
                                   "domain string, lang string, supply double")
    out = {(r["domain"], r["lang"]): r["budget"] for r in
           leaf_budgets(leaves, ["domain", "lang"], 400.0, 2, {"web": 1, "books": 1}, 1.0).collect()}
    assert out == pytest.approx({("web", "en"): 20, ("web", None): 40, ("books", "en"): 340})


def test_selection_meets_budgets_and_is_repeatable(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"),
        F.lit("clash").alias("leaf"), F.lit(10).alias("tokens"))
    pick = lambda: select_mixture(docs, ["source"], F.col("tokens"), 1.0, 3, {"small": 1, "large": 2}).select(
        "doc_id", "source", "tokens", "epochs").collect()
    rows = pick()
    read = {s: sum(r["tokens"] * r["epochs"] for r in rows if r["source"] == s) for s in ("small", "large")}
    assert read == {"small": 12_000, "large": 28_000}  # three epochs of 4,000; the rest goes to the other
    assert sorted(rows) == sorted(pick())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "a", 0), (3, "a", None), (3, "a", 7), (None, "a", 7)],
                                 "doc_id long, source string, n int")
    assert {r["doc_id"] for r in select_mixture(docs, ["source"], F.col("n"), 1.0).collect()} == {1, 3, None}
    assert select_mixture(docs.where("false"), ["source"], F.col("n"), 1.0).count() == 0


def test_documents_without_words_or_id_pass_the_stage(spark):
    rows = [(1, "a b"), (2, ""), (3, None), (None, "c d"), (None, None)]
    docs = spark.createDataFrame([(k, t, "en", "web") for k, t in rows], "doc_id long, text string, lang string, source string")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert [r for r in rows if r[0] != 1] == [r for r in rows if r in kept and r[0] != 1] and len(kept) == len(set(kept))
