"""Byte-level token ids, the characters they cover, and the way back."""

import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from panelspark.llm import byte_bpe

# Made-up texts with odd white space, scripts, split characters and special tokens.
ODD = ["Hello  WORLD's 123 !!café", "a<|endoftext|>b", " ", "", None, "x\xa0 y​z　 q \x85 r\x1f s", "'S it's don't",
       "日本語 😀😀 👨‍👩‍👧", "a\r\n\tb  \n", "haha" * 50, "x" * 20_000, "one two\n" * 20_000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(path):
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("reference", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_tiktoken_and_decode_to_the_text(spark, path, reference):
    rng = random.Random(1)
    alphabet = "ab é日😀\x00\x1c\x7f\x85\xa0 　  \n\t '1.sАо"
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "n int, text string, ids int")
    ids = docs.select("n", byte_bpe.token_ids(spark, F.col("text"), path).alias("ids"))
    out = ids.select("n", "ids", byte_bpe.decoded_text(spark, F.col("ids"), path), byte_bpe.id_bytes(F.col("ids"))).collect()
    assert len(out) == len(texts)
    for n, found, text, packed in out:
        assert found == reference.encode_ordinary(texts[n] or "")
        assert text == (texts[n] or "")
        assert packed == b"".join(i.to_bytes(4, "little") for i in found)


def test_offsets_equal_those_of_the_library(spark, path):
    library = byte_bpe.read_tokenizer(path)
    docs = spark.createDataFrame(list(enumerate(ODD)), "n int, text string")
    for n, found in docs.select("n", byte_bpe.tokens(spark, F.col("text"), path)).collect():
        expected = library.encode(ODD[n] or "", add_special_tokens=False)
        assert [t["id"] for t in found] == expected.ids
        assert [(t["begin"], t["end"]) for t in found] == expected.offsets


def test_stretches_that_cut_characters_can_be_decoded(spark, path, reference):
    ids = reference.encode_ordinary("𒀀 and 𒀀")  # a character of several tokens
    assert len(reference.encode_ordinary("𒀀")) > 1
    rows = spark.createDataFrame([(ids[1:-1],), (None,), ([],)], "ids array<int>")
    found = rows.select(byte_bpe.decoded_bytes(spark, F.col("ids"), path), byte_bpe.decoded_text(spark, F.col("ids"), path)).collect()
    data = reference.decode_bytes(ids[1:-1])
    assert bytes(found[0][0]) == data and " and " in found[0][1] and "�" in found[0][1]
    assert [tuple(r) for r in found[1:]] == [(b"", "")] * 2


def test_empty_tables_and_unknown_ids(spark, path):
    none = spark.createDataFrame([], "text string, ids array<int>")
    assert none.select(byte_bpe.token_ids(spark, F.col("text"), path), byte_bpe.decoded_bytes(spark, F.col("ids"), path)).count() == 0
    with pytest.raises(Exception, match="no piece|out of bounds"):
        spark.createDataFrame([([99_999],)], "ids array<int>").select(byte_bpe.decoded_bytes(spark, F.col("ids"), path)).collect()
