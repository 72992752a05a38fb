"""Operations on single texts: token ids, fingerprints, pseudonyms, articles."""

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelspark.llm import bpe, html_text, winnowing
from panelspark.llm.pseudonyms import Permutation, Pseudonyms, luhn_digit, pseudonymise

# Made-up texts with odd white space, scripts, case rules and special tokens.
ODD = ["Hello  WORLD's 123 !!café", "a<|endoftext|>b <|ENDOFTEXT|>", " ", "", None, "ΑΣ Σ", "x\xa0y​z　q", "'S it's don't",
       "é é", "\x00a\x1cb\x85c", "aaaa aaaaa aaa", "İstanbul ǅ ﬁ ½ ²", "日本語 😀😀 👨‍👩‍👧", "x" * 30_000, "one " * 30_000]


def test_token_ids_equal_those_of_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(ODD)), "n int, text string")
    ids = docs.select("n", bpe.token_ids(spark, F.col("text"), path).alias("ids"))
    for n, found, text in ids.select("n", "ids", bpe.decoded_text(spark, F.col("ids"), path)).collect():
        expected = reference.encode(ODD[n] or "", add_special_tokens=False).ids
        assert found == expected
        assert text == reference.decode(expected, skip_special_tokens=False)


def brute_choices(text, gram, window):
    """Winnowing by its definition, over the same hashes."""
    codes = np.array([ord(c) for c in text], np.uint64)
    hashes = winnowing.gram_hashes(codes, gram).tolist()
    chosen = []
    for i in range(max(1, len(hashes) - window + 1)):
        part = hashes[i:i + window]
        at = i + max(j for j, h in enumerate(part) if h == min(part))
        if at not in chosen:
            chosen.append(at)
    return [(hashes[i] << 32) | i for i in chosen]


def test_fingerprints_follow_the_definition_and_find_shared_passages():
    rng = random.Random(1)
    for size in (40, 121, 500, 3000):
        text = "".join(rng.choice("ab ") for _ in range(size))
        hashes = winnowing.gram_hashes(np.array([ord(c) for c in text], np.uint64), 4)
        assert winnowing.choose(hashes, 9).tolist() == brute_choices(text, 4, 9)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(winnowing.GRAM + winnowing.WINDOW - 1))
    a, b = ("".join(rng.choice("stuvwxyz") for _ in range(n)) for n in (1700, 2600))
    assert winnowing.likeness(winnowing.choices(a + passage + b), winnowing.choices(b + passage + a)) > 0


def test_short_texts_of_different_lengths_are_compared():
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abcdefghijklmnop ") for _ in range(n))
    for size in range(6, 400, 7):
        text = word(size)
        for other in (text + word(6), text[:size - size // 2] + word(5), text[:size - size // 2] + word(size)):
            assert winnowing.likeness(winnowing.choices(text), winnowing.choices(other)) > 0


def test_edited_neighbours(spark):
    texts = {5: "abcdef", 4: "xy", 2: "", 1: None}
    docs = spark.createDataFrame([(k, t, "extra") for k, t in texts.items()], "doc_id long, text string, place string")
    out = {r["doc_id"]: r for r in winnowing.compare_edited(docs, ranges=3).collect()}
    digest = lambda t: __import__("hashlib").sha256(t.encode()).hexdigest()
    assert {k: r["edited_sha256"] for k, r in out.items()} == {
        5: digest("abcxy"), 4: digest("x"), 2: digest(""), 1: digest("")}
    assert out[2]["fingerprint"] == out[1]["fingerprint"] == "" and out[2]["near_next"] == 1.0
    assert winnowing.compare_edited(docs.where("false")).count() == 0


def test_permutations_are_one_to_one():
    permutation = Permutation(b"k" * 32)
    for size in (1, 2, 10, 97, 1000):
        image = [permutation.apply("x", v, size) for v in range(size)]
        assert sorted(image) == list(range(size))
        assert [permutation.apply("x", v, size, back=True) for v in image] == list(range(size))


# Made-up personal data.
PRIVATE = ("card 4111 1111 1111 1111, call +1 (017) 555-7713, from 97.51.17.173, ssn 123-45-6789, born 1999-02-28, "
           "IBAN DE89370400440532013000, mail jo.34@mail7.example.com")


def test_pseudonyms_keep_formats_link_equal_values_and_can_be_undone(spark):
    new, count = Pseudonyms("secret").replace(PRIVATE)
    assert count == 7
    for value in ("4111", "555-7713", "97.51.17", "123-45", "1999-02-28", "DE893704", "jo.34"):
        assert value not in new
    card = "".join(c for c in new[5:24] if c.isdigit())
    assert luhn_digit(card[:-1]) == card[-1]
    assert Pseudonyms("secret").replace("again 1999-02-28")[0][6:] in new
    assert Pseudonyms("secret", back=True).replace(new)[0] == PRIVATE
    # A wrong check digit, an impossible address and day, a version: not personal data.
    plain = "4111111111111112 and 300.1.2.3, 2023-02-30, version 4.0."
    assert Pseudonyms("secret").replace(plain) == (plain, 0)
    rows = spark.createDataFrame([(None,), ("",), (PRIVATE,)], "text string").select(pseudonymise(F.col("text"), "secret"))
    assert [r[0]["text"] for r in rows.collect()] == [None, "", new]


@pytest.mark.parametrize("value, after", [  # made-up personal data
    ("+1 (826) 555-4081", " 190.137.223.204"), ("+1 826 555 4081", " 25"), ("+49 30 12345678", " 4111 1111 1111 1111"),
    ("(826) 555-4081", " 12"), ("826-555-4081", " 300 m"), ("01 23 45 67 89", " 12"),
    ("4111111111111111", " 12/27"), ("4111 1111 1111 1111", " 25"), ("4111 1111 1111 1111", " 123"), ("3782 822463 10005", " 7"),
    ("190.137.223.204", " 80"), ("DE89 3704 0044 0532 0130 00", " 25"), ("BE68 5390 0754 7034", " 1234 times"),
    ("31/12/1999", " 10"), ("1999-12-31", "T10:30:00Z"), ("19991231", "T103000Z")])
def test_numbers_end_where_the_next_begins(value, after):
    names, undo = Pseudonyms("secret"), Pseudonyms("secret", back=True)
    alone, count = names.replace(value)
    if after[0] == " ":
        assert count == 1 and alone != value
    else:
        alone = names.replace(value + after)[0][:len(value)]
    for before in ("", "on ", "12 "):
        new = names.replace(before + value + after)[0]
        assert new == before + alone + names.replace(after)[0] and alone != value
        assert undo.replace(new)[0] == before + value + after


def test_forms_of_one_value_stay_linked():
    digits = lambda text: "".join(c for c in Pseudonyms("secret").replace(text)[0] if c.isdigit())
    # Made-up phone numbers and dates.
    assert digits("+1 (826) 555-4081") == digits("+18265554081") == "1" + digits("826-555-4081")
    assert digits("31/12/1999") == digits("31.12.1999") == digits("12/31/1999")[2:4] + digits("12/31/1999")[:2] + digits("12/31/1999")[4:]


def test_articles_without_their_surroundings():
    # Made-up pages.
    text = "This is a sentence of the article, long enough to weigh something. " * 4
    page = (f"<html><head><title>T</title><script>var a='<p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            f"<div class='cookie-notice'>We use cookies</div>%s<aside>More</aside><div id=comments><p>{text}</div>"
            f"<footer>&copy; me</footer></body></html>")
    body = f"<h1>Head&amp;line</h1><p><b>{text}<br><p>Short.</p><ul><li>one<li>two\n three</ul>"
    expected = f"Head&line\n\n{text.strip()}\n\nShort.\n\none\n\ntwo three"
    assert html_text.main_text(page % f"<article>{body}</article>") == expected
    assert html_text.main_text(page % f"<div class=story>{body}</div>") == expected
    header = body.replace("<h1>", "<header class=entry-header><h1>").replace("</h1>", "</h1></header>")
    for wrapped in (f"<div class='content has-sidebar'>{body}</div>", f"<article class='post comments-open'>{header}</article>",
                    f"<div class=widget-page><article>{body}</article></div>", f"<article class='story social'>{body}</article>"):
        assert html_text.main_text(page % wrapped) == expected
    assert html_text.main_text(f"<div class=sidebar-layout><p>{text}</p><div class=share>Share</div></div>") == text.strip()
    assert html_text.main_text(f"<article><p>{text}</p><p>cut of&am") == f"{text.strip()}\n\ncut of&am"
    assert [html_text.main_text(h) for h in (None, "", "<p>", "<nav>x</nav>")] == [""] * 4
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_short_pieces_around_the_text_stay_and_replies_go():
    # Made-up pages.
    text = "This is a sentence of the article, long enough to weigh something. " * 4
    story = f"<div class=story><h1>T</h1><p>By Ann</p><div class=txt><p>{text}<p>{text}</div><p>Last line of it.</p></div>"
    expected = "\n\n".join(["T", "By Ann", text.strip(), text.strip(), "Last line of it."])
    assert html_text.main_text(f"<body>{story}<div><a href=/more>More</a></div></body>") == expected
    links = "<div>" + "<a href=/x>Another story</a> " * 5 + "</div>"
    assert html_text.main_text(f"<body><article>{story}{links}</article></body>") == expected
    reply = f"<article><p>{text * 9}</p></article>"
    for name in ("replies", "comments", "user-comment"):
        assert html_text.main_text(f"<body><article><p>{text}</p></article><section class='{name}'>{reply}</section></body>") == text.strip()
    assert html_text.main_text(f"<body><div class=comments>{reply}</div></body>") == (text * 9).strip()


def test_unclosed_tags_take_linear_time():
    def seconds(page):
        start = time.process_time()
        html_text.main_text(page)
        return time.process_time() - start

    for tags in ("<b>x", "<b>x</i>", "<li><b>x</p>"):
        seconds(tags * 1000)
        assert seconds(tags * 40_000) < 20 * seconds(tags * 5_000) + 0.5


def test_tables_without_pages(spark):
    assert spark.createDataFrame([], "html string").select(html_text.article_text(F.col("html"))).count() == 0
