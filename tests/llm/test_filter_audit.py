"""The audit of filters against counting by hand, and its matrix."""

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from panelspark.llm import filter_audit


def by_hand(docs, labels):
    """Apply the five filters to every document, in every order, one after the other."""
    fails, texts = [], {}
    for doc_id, text, _ in docs:
        texts.setdefault(text or "", []).append(doc_id)
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earliest = min(i for i in texts[text])
        fails.append((source or "", labels.get(doc_id, (0, 0)), {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id > earliest}))
    out, removed_ever = {}, Counter()
    for order in permutations("ABCDE"):
        left = list(range(len(fails)))
        for step, letter in enumerate(order, 1):
            gone = [i for i in left if fails[i][2][letter]]
            left = [i for i in left if not fails[i][2][letter]]
            for part in {f[0] for f in fails}:
                mine = [i for i, f in enumerate(fails) if f[0] == part]
                here = [i for i in gone if i in mine]
                removed_ever[part, letter] += len(here)
                out[part, "".join(order), step] = [
                    sum(i in mine for i in left), len(here),
                    sum(fails[i][2][letter] and i not in left and i not in gone for i in mine),
                    sum(fails[i][2][letter] and sum(fails[i][2].values()) == 1 for i in mine),
                    sum(fails[i][1][0] == 1 for i in here), sum(fails[i][1][1] == 1 for i in here)]
    return {k: (*v, removed_ever[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_equals_counting_by_hand(spark):
    rng = random.Random(3)
    pool = ["alpha", "Beta", "gamma", "DELTA", "ε", "a#b", "50%", "x", "y\xa0z", "été"]
    texts = [None, "", " \t ", "Short one.", "#"]
    for _ in range(55):
        # Made-up texts around the limits of each filter.
        size, kinds = rng.choice([10, 49, 50, 51, 80]), rng.choice([3, 40])
        few = [rng.choice(pool) if rng.random() < 0.03 else f"w{rng.randrange(kinds * 3)}" for _ in range(size)]
        texts.append(rng.choice([" ", "  ", "\n", "\x0b"]).join(few))
    docs = [(i * 3, rng.choice(texts), rng.choice(["web", "books", None])) for i in range(90)]
    labels = {i * 3: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 90, 2)}
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, part string, shard int")
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    out = filter_audit.audit(table.repartition(3), known)
    assert {tuple(r[:3]): tuple(r[3:]) for r in out.collect()} == by_hand(docs, labels)


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "same"), (None, "same"), (4, "same"), (4, "same"), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    found = sorted((r["doc_id"] or 0, r["fails"]) for r in filter_audit.failed_filters(docs).collect())
    assert found == [(0, "A"), (0, "A"), (0, "AE"), (0, "AE"), (4, "A"), (4, "A")]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(docs.where("false"), labels).count() == 0


def test_the_matrix_numbers_words_alike_in_all_shards(spark):
    texts = ["a b a", "", "b c", None, "c c c d", "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    numbers, rows = {}, 0
    for shard in filter_audit.document_term_matrix(docs).collect():
        start = 0
        for document, end in zip(shard["documents"], shard["row_ends"]):
            counted = Counter((texts[document["doc_id"]] or "").split())
            row = dict(zip(shard["columns"][start:end], shard["counts"][start:end]))
            assert sorted(row.values()) == sorted(counted.values())
            for column in row:  # every number stands for a word with this count, wherever it turns up
                numbers[column] = numbers.get(column, set(counted)) & {w for w in counted if counted[w] == row[column]}
            start, rows = end, rows + 1
    assert rows == len(texts) and len(numbers) == 4 and all(numbers.values())


def test_no_row_holds_much_of_a_shard(spark):
    words = filter_audit.BLOCK_ENTRIES // 16
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", F.transform(F.sequence(F.lit(1), F.lit(words)), lambda i: F.concat(F.lit("w"), F.col("id") % 7 + i))).alias("text"))
    shards = filter_audit.matrix_shards(docs.coalesce(1), 8)
    most = shards.agg(F.max(F.size("columns")), F.max(F.size("words")), F.sum(F.size(F.coalesce("documents", F.array())))).first()
    assert most[0] <= filter_audit.BLOCK_ENTRIES + words and most[1] < words and most[2] == 200
    totals = filter_audit.row_totals(filter_audit.document_term_matrix(docs)).collect()
    assert sorted(t["doc_id"] for t in totals) == list(range(200))
    assert {(t["n_words"], t["n_distinct"]) for t in totals} == {(words, words)}
