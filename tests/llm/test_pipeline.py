"""The whole way from raw documents to token ids."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, scratch_root):
    """A data folder with made-up documents: clean and toxic ones, copies, and rows with nothing in them."""
    rng = random.Random(11)
    pool = ["".join(rng.choice("abcdefghij") for _ in range(rng.choice([3, 5, 7]))) for _ in range(500)]
    insults = ["zounds", "scoundrel", "blackguard", "poltroon", "knave"]  # made-up insults of the test
    texts = []
    for i in range(600):
        words = [rng.choice(pool) for _ in range(60)]
        if i % 6 == 0:
            for at in rng.sample(range(60), 5):
                words[at] = rng.choice(insults)
        texts.append(" ".join(words))
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(1000 + i, texts[1]) for i in range(30)]  # exact copies
    rows += [(2000 + i, texts[2] + f" extra{i}") for i in range(10)]  # near copies
    rows += [(3000, None), (3001, ""), (3002, " \t"), (None, "A text without an id."), (599, texts[599])]
    path = f"{scratch_root}/corpus"
    docs = spark.createDataFrame([(i, t, "en", "web" if (i or 0) % 3 else "books", None) for i, t in rows], SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(0, 600)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_toxic_documents_go_and_clean_ones_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert {3000, 3001, 3002, None} <= set(ids) and ids.count(599) == 2
    assert sum(i % 6 == 0 for i in range(600) if i in ids) < 5  # of 100 toxic ones
    assert sum(i % 6 != 0 for i in range(600) if i in ids) > 490  # of 500 clean ones


def test_all_stages(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
    rows = out.collect()
    ids = [r["doc_id"] for r in rows]
    assert len(ids) == len(set(ids)) and None in ids
    assert sum(i is not None and 1000 <= i < 3000 for i in ids) <= 2  # at most one of each group of copies
    assert sum(i is not None and i >= 3000 for i in ids) == 2  # the empty text once, and the blank one
    assert all(r["n_tokens"] == len(r["ids"]) for r in rows) and len(rows) > 400
