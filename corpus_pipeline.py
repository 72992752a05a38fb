"""From raw documents to token ids: the stages a training corpus goes through.

Each stage is a function of the session, the documents that the stage before
it kept, and the data folder.  ``run`` applies them in order and writes every
stage's result below the shared folder.

Null, empty and wordless texts aren't toxic; of those that are equal one stays.
Rows without an id stay unless their text repeats.  Rows that repeat an id are
one document from the near-copy stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import bpe, exact_dedup, jaccard_groups, jobs, mixing, toxicity
from panelspark.session import materialise
from panelspark.sources.tables import load_table

#: Part of the tokens that the mixture keeps.
MIXTURE_SHARE = 0.9


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier doesn't find toxic: a score below the middle of both classes."""
    score = toxicity.toxicity(F.col("text"), jobs.toxicity_model(spark, sf_dir))
    return docs.where(score < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_groups.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Nine tenths of the tokens, taken from the sources that have more than their share.

    Documents without words cost nothing and stay; so do rows without an id, which can't be selected.
    """
    free = F.col("doc_id").isNull() | ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    mixture = mixing.select_mixture(jobs.with_domain(docs), jobs.LEVELS, F.col("words"),
                                    share=MIXTURE_SHARE, max_epochs=1)
    chosen = docs.where(~free).join(mixture.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return chosen.unionByName(docs.where(free))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document in place of its text."""
    ids = bpe.token_ids(spark, F.col("text"), jobs.tokenizer_path())
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("source mixture", mix_sources), ("token ids", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written and read again."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
