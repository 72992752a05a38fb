"""Copies are found by their digests, batch after batch."""

import hashlib

import pytest

from panelspark.llm.exact_dedup import DigestIndex, drop_copies, duplicate_groups, new_index

SCHEMA = "doc_id long, text string, digest string, keep_id string"
# Made-up texts: copies, null and empty, and a row that repeats whole.
ROWS = [(1, "a b", "x", "y"), (2, "a b", "x", "y"), (3, "a b ", "x", "y"), (4, None, "x", "y"), (5, "", None, None),
        (6, "long " * 50_000, "x", "y"), (7, "é", "x", "y"), (7, "é", "x", "y"), (None, "only here", "x", "y")]


def test_largest_id_of_each_text_stays(spark):
    out = {r["doc_id"]: r for r in duplicate_groups(spark.createDataFrame(ROWS, SCHEMA), new_index(spark)).collect()}
    assert {k: (r["keep_id"], r["group_size"], r["kept"]) for k, r in out.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True),
        7: (7, 2, True), None: (None, 1, True)}
    assert out[7]["text_sha256"] == hashlib.sha256("é".encode()).hexdigest()


def test_dropping_keeps_columns_and_one_of_repeated_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_copies(docs, new_index(spark))
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "3", "5", "6", "7", "None"]


def test_later_batches_lose_to_the_index_and_repeats_change_nothing(spark):
    index = new_index(spark)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    second = spark.createDataFrame([(8, "a"), (9, "c")], "doc_id long, text string")
    assert drop_copies(first, index).count() == 2
    assert [r["doc_id"] for r in drop_copies(second, index).collect()] == [9]
    assert [r["doc_id"] for r in drop_copies(second, index).collect()] == [9]
    assert index.table().count() == 3


def test_an_index_is_reopened_with_its_own_buckets(spark, scratch_root):
    location = f"{scratch_root}/lasting-index"
    texts = spark.range(200).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, fresh in (("8", 200), ("3", 0), ("16", 0)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            index = DigestIndex(spark, location)
            assert index.buckets == 8
            assert drop_copies(texts.selectExpr("doc_id + 1000 AS doc_id", "text") if not fresh else texts, index).count() == fresh
            assert index.table().count() == 200
            index.close()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_other_folders_are_no_index(spark, scratch_root):
    spark.range(3).write.parquet(f"{scratch_root}/some-table")
    with pytest.raises(ValueError, match="no digest index"):
        DigestIndex(spark, f"{scratch_root}/some-table")


def test_empty_table(spark):
    assert duplicate_groups(spark.createDataFrame([], SCHEMA), new_index(spark)).count() == 0
