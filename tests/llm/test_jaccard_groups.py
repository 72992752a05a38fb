"""Groups of near copies against a comparison of all pairs."""

import random

import numpy as np

from panelspark.llm import jaccard_groups
from panelspark.llm.jaccard_groups import connected, drop_near_copies, near_copy_groups
from panelspark.llm.signature_tree import links


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and either and 100 * both >= 80 * either:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def corpus(seed=3):
    """Made-up families of texts, each member a few edits away from another."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    texts = {}
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 30, 120, 400]))]
        for _ in range(rng.choice([1, 2, 9])):
            texts[len(texts)] = " ".join(base)
            base = list(base)
            for _ in range(max(1, len(base) // rng.choice([40, 60, 100]))):
                base[rng.randrange(len(base))] = word()
    more = [None, "", "  ", "two words", "Two  WORDS", "one two three four", "one two three four five", "a b c d e f"]
    return texts | {1000 + i: t for i, t in enumerate(more)}


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    texts = corpus()
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, bands string")
    expected = brute_groups(texts)
    out = near_copy_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in out} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in out} == {k: len(shingles(t)) for k, t in texts.items()}
    # The same with blocks that are cut into parts.
    monkeypatch.setattr(jaccard_groups, "BLOCK", 3)
    assert {r["doc_id"]: r["component_id"] for r in near_copy_groups(docs).collect()} == expected


def test_blocks_of_unlinked_documents_stay_cut_up(spark, monkeypatch):
    # Made-up texts: so large a template that rare shingles can't divide its documents, and a few near copies.
    template = " ".join(f"t{i}" for i in range(60))
    texts = {k: template + "".join(f" own{k}-{i}" for i in range(12)) for k in range(150)}
    texts |= {200 + k: texts[k * 7] + " end" for k in range(20)}
    largest, join = [], jaccard_groups.join_blocks

    def watched(members, sets, percent):
        largest.append(members.groupBy("block", "part").count().agg({"count": "max"}).first()[0])
        return join(members, sets, percent)

    monkeypatch.setattr(jaccard_groups, "BLOCK", 30)
    monkeypatch.setattr(jaccard_groups, "join_blocks", watched)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert dict(near_copy_groups(docs).select("doc_id", "component_id").collect()) == brute_groups(texts)
    assert len(largest) == 2 and max(largest) <= 3 * 30  # two parts, and what chance adds


def test_documents_of_one_template_dont_all_meet(spark, monkeypatch):
    # Made-up texts: a template that makes up most of each text, words of their own, and near copies of some.
    template = " ".join(f"t{i}" for i in range(60))
    texts = {k: template + "".join(f" own{k}-{i}" for i in range(20)) for k in range(3000)}
    texts |= {5000 + k: texts[k * 7] + " end" for k in range(200)}
    copied, join = [], jaccard_groups.join_blocks

    def watched(members, sets, percent):
        copied.append(members.count())
        return join(members, sets, percent)

    monkeypatch.setattr(jaccard_groups, "BLOCK", 100)
    monkeypatch.setattr(jaccard_groups, "join_blocks", watched)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    out = dict(near_copy_groups(docs).select("doc_id", "component_id").collect())
    assert out == {k: (k - 5000) * 7 if k >= 5000 else k for k in texts}
    assert copied[1] < len(texts)


def test_similar_sets_share_one_of_their_rarest_shingles(spark):
    rng = np.random.default_rng(6)
    base = np.unique(rng.integers(0, 1 << 63, 200).astype(np.uint64))
    sets = [base[np.sort(rng.permutation(200)[:rng.integers(1, 200)])] for _ in range(60)] + [base[:4], base[:5], base[1:5]]
    rare = {}
    table = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(sets)], "doc long, set binary")
    for doc, shingle in jaccard_groups.rarest(table, 80).collect():
        rare.setdefault(doc, set()).add(shingle)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if 100 * both >= 80 * (len(a) + len(b) - both):
                assert rare[i] & rare[j]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(2, text, 1), (3, text + " end", 2), (3, text + " end", 2), (4, "other", 3), (4, "other", 3),
                                  (None, "no id", 4)], "doc_id long, text string, block int")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "4", "None"]
    assert near_copy_groups(docs.where("false")).count() == 0


def test_signature_trees_connect_what_all_pairs_connect():
    rng = np.random.default_rng(5)
    for _ in range(20):
        base = np.unique(rng.integers(0, 1 << 63, 60).astype(np.uint64))
        sets = [np.unique(np.r_[base[rng.random(len(base)) < 0.9], rng.integers(0, 1 << 63, 2).astype(np.uint64)])
                for _ in range(40)]
        reach = np.arange(len(sets))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                both = len(np.intersect1d(a, b))
                if 100 * both >= 80 * (len(a) + len(b) - both):
                    reach[reach == reach[i]] = reach[j]
        found = np.arange(len(sets))
        for i, j in links(sets, np.arange(len(sets)), 80):
            found[found == found[i]] = found[j]
        same = lambda g: g[:, None] == g[None, :]
        assert (same(found) == same(reach)).all()


def test_long_chains_are_followed(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    out = dict(connected(spark.createDataFrame(chain, "a long, b long")).collect())
    assert out == {i: 0 for i in range(1, 41)} | {101: 100}
