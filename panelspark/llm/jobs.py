"""The corpus operations applied, with production settings, to a data folder.

Every job is a function of the session and the folder that holds the tables
documents, labels and pages.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import (bpe, byte_bpe, exact_dedup, filter_audit, html_text, jaccard_groups, mixing, pseudonyms, resampling, toxicity,
                            whitening, winnowing)
from panelspark.sources.tables import load_table

TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Documents of at least so many words make up the long-form domain.
LONG_FORM = 1000
LEVELS = ("domain", "lang", "source")
#: Part of the documents that quality resampling draws.
QUALITY_SHARE = 0.8


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Every fifth document by its id's checksum: its label trains nothing."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the number of words and the domain, long-form or short-form."""
    return (docs.withColumn("words", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)))
            .withColumn("domain", F.when(F.col("words") >= LONG_FORM, "long-form").otherwise("short-form")))


def find_copies(spark: SparkSession, data_dir: str, index_location: str | None = None) -> DataFrame:
    """Who holds each document's text, by an index of digests.

    With ``index_location`` the index lives on there: texts of earlier runs keep their holders.
    """
    index = exact_dedup.DigestIndex(spark, index_location) if index_location else exact_dedup.new_index(spark)
    found = exact_dedup.duplicate_groups(load_table(spark, data_dir, "documents"), index)
    index.close()
    return found


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowing fingerprints of all documents and of half-overwritten versions."""
    return winnowing.compare_edited(load_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many tokens as there are, with small sources raised, in up to four epochs."""
    docs = with_domain(load_table(spark, data_dir, "documents"))
    return mixing.select_mixture(docs, LEVELS, F.col("words"), share=1.0, max_epochs=4)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The classifier trained on the labels that aren't held out."""
    labels = load_table(spark, data_dir, "labels").where(~held_out())
    return toxicity.train(load_table(spark, data_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, data_dir))
    return (load_table(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def pseudonymise_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms for personal data.

    With the same secret ``key`` equal values get equal pseudonyms in every
    run, and its holder can undo them.  Without one, a random key serves this
    run alone.
    """
    key = key or secrets.token_hex(32)
    new = pseudonyms.pseudonymise(F.col("text"), key)
    return (load_table(spark, data_dir, "documents").select("doc_id", new.alias("new"))
            .select("doc_id", "new.text", "new.replaced"))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of each document's token ids, and of the text decoded from them."""
    path = tokenizer_path(tokenizer_dir)
    ids = bpe.token_ids(spark, F.col("text"), path)
    return (load_table(spark, data_dir, "documents").select("doc_id", ids.alias("ids"))
            .withColumn("decoded", bpe.decoded_text(spark, F.col("ids"), path))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def encode_documents_by_bytes(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of each document's byte-level token ids, and of the bytes decoded from them."""
    path = tokenizer_path(tokenizer_dir, BYTE_RANKS)
    ids = byte_bpe.token_ids(spark, F.col("text"), path)
    return (load_table(spark, data_dir, "documents").select("doc_id", ids.alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(byte_bpe.id_bytes(F.col("ids")), 256).alias("ids_sha256"),
                    F.sha2(byte_bpe.decoded_bytes(spark, F.col("ids"), path), 256).alias("decoded_sha256")))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return (load_table(spark, data_dir, "pages").select("page_id", "url", html_text.article_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def resample_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four fifths of the documents, drawn by likeness to those labelled good and not toxic."""
    good = load_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return resampling.resample(load_table(spark, data_dir, "documents"), good, QUALITY_SHARE)


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_groups.near_copy_groups(load_table(spark, data_dir, "documents"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source of documents, in every order."""
    return filter_audit.audit(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(load_table(spark, data_dir, "embeddings"))
