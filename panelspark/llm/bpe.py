"""Byte-pair encoding of whole texts in batched numpy merge rounds.

The distinct words of a batch lie in one flat array of symbols.  In every
round each word looks up the ranks of its adjacent pairs by binary search in
the sorted pair keys and merges its lowest-ranked pair wherever it occurs;
words without a known pair are finished.  Every word is encoded once however
often it occurs, and texts are put together from the words' ids.

Works with tokenizer files of the kind "BPE with word ends": NFC, lower case,
white space dropped, words split by one pattern, bytes as printable
characters.  Ids equal those of the ``tokenizers`` library without added
special tokens; special tokens written in a text keep their own ids.
Null and empty texts have no ids, and decode to the empty text.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.words import gather, runs, words

NO_PAIR = np.int64(1 << 40)
#: White space as the split pattern of these files understands it.
SPACE = r"\t-\r \x85\p{Z}"
#: A word of Latin letters whose lower case is one letter each, then ASCII punctuation.
PLAIN = (r"^(?P<letters>[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}]+)"
         r"(?P<marks>[!-/:-@\[-`{-~]*)$")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


@dataclass
class Vocabulary:
    """What encoding and decoding need from a tokenizer file, as arrays."""

    pieces: list[str]  # by id
    inner: np.ndarray  # id of each byte inside a word
    final: np.ndarray  # id of each byte at a word's end
    pair_keys: np.ndarray  # left id * number of pieces + right id, sorted
    pair_ranks: np.ndarray
    merged: np.ndarray  # by rank
    special: dict[str, int]
    pattern: str

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pieces = [""] * (max([*ids.values(), *special.values()]) + 1)
        for piece, i in {**ids, **special}.items():
            pieces[i] = piece
        chars = byte_characters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * len(pieces) + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        return cls(pieces, np.array([ids[chars[b]] for b in range(256)], np.int64),
                   np.array([ids[chars[b] + end] for b in range(256)], np.int64),
                   keys[order], order, np.array([ids[a + b] for a, b in pairs], np.int64), special,
                   split.replace(r"\s", SPACE))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * len(self.pieces) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)


def encode_words(distinct: pa.Array, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many words, none empty, in one array, and the number of ids of each word."""
    sizes = pc.binary_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    if not len(distinct):
        return sizes, sizes
    raw = np.frombuffer(distinct.buffers()[2], np.uint8, sizes.sum())
    ends = np.cumsum(sizes) - 1
    symbols = vocab.inner[raw]
    symbols[ends] = vocab.final[raw[ends]]
    word = np.repeat(np.arange(len(sizes)), sizes)
    done_symbols, done_word = [], []
    while len(symbols):
        rank = np.full(len(symbols), NO_PAIR)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = vocab.ranks(symbols[inside], symbols[inside + 1])
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        length = np.diff(np.r_[first, len(word)])
        lowest = np.repeat(np.minimum.reduceat(rank, first), length)
        open_ = lowest < NO_PAIR
        done_symbols.append(symbols[~open_])
        done_word.append(word[~open_])
        symbols, word, rank, lowest = symbols[open_], word[open_], rank[open_], lowest[open_]
        hit = rank == lowest
        # In a run of hits, such as a-a-a, every second one overlaps the one before.
        at = np.flatnonzero(hit)
        run = np.cumsum(np.r_[True, np.diff(at) != 1]) - 1 if len(at) else at
        begin = at[np.flatnonzero(np.r_[True, np.diff(at) != 1])] if len(at) else at
        at = at[(at - begin[run]) % 2 == 0] if len(at) else at
        symbols[at] = vocab.merged[rank[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, word = symbols[keep], word[keep]
    word = np.concatenate(done_word) if done_word else word
    order = np.argsort(word, kind="stable")
    return np.concatenate([*done_symbols, symbols])[order], np.bincount(word, minlength=len(sizes))


class Encoder:
    """Encodes arrays of texts with one vocabulary."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.split = regex.compile(vocab.pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocab.special)) + ")")

    def parts(self, chunk: str) -> list[str]:
        """The words, and special tokens, of a stretch of text without white space."""
        out = []
        for i, part in enumerate(self.special.split(chunk) if "<|" in chunk else [chunk]):
            if i % 2:
                out.append(part)
            else:
                # Sigma is lowered letter by letter, without regard to word ends.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out.extend(self.split.findall(part))
        return out

    def split_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Word numbers of all chunks in one array, words in each chunk, distinct words."""
        found = pc.extract_regex(chunks, PLAIN)
        plain = found.is_valid().to_numpy(zero_copy_only=False)
        letters, marks = found.filter(pa.array(plain)).flatten()
        other = [self.parts(c) for c in chunks.filter(pa.array(~plain)).to_pylist()]
        both = 1 + (pc.binary_length(marks).to_numpy(zero_copy_only=False) > 0)
        counts = np.empty(len(chunks), np.int64)
        counts[plain], counts[~plain] = both, [len(p) for p in other]
        first = np.cumsum(counts) - counts
        source = np.empty(counts.sum(), np.int64)  # where each word lies in all_words
        source[first[plain]] = np.arange(len(letters))
        source[first[plain][both == 2] + 1] = len(letters) + np.flatnonzero(both == 2)
        source[gather(first[~plain], counts[~plain])] = 2 * len(letters) + np.arange(counts[~plain].sum())
        all_words = pa.concat_arrays([pc.utf8_lower(letters), marks,
                                      pa.array([w for p in other for w in p], letters.type)])
        coded = all_words.take(pa.array(source)).dictionary_encode()
        return coded.indices.to_numpy(zero_copy_only=False), counts, coded.dictionary

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        bounds, codes, chunks = words(texts)
        flat, in_chunk, distinct = self.split_chunks(chunks)
        ids, sizes = encode_words(distinct, self.vocab)
        starts = np.cumsum(sizes) - sizes
        for token, i in self.vocab.special.items():
            at = pc.index(distinct, pa.scalar(token, distinct.type)).as_py()
            if at >= 0:  # one id, put at the end of the array
                starts[at], sizes[at], ids = len(ids), 1, np.r_[ids, i]
        # Ids of each distinct chunk, then of each text.
        chunk_ids = ids[gather(starts[flat], sizes[flat])]
        first = np.cumsum(np.r_[0, sizes[flat]])[np.cumsum(np.r_[0, in_chunk])]
        lengths = np.diff(first)[codes]
        counts = np.diff(np.cumsum(np.r_[0, lengths])[bounds])
        return chunk_ids[gather(first[:-1][codes], lengths)], counts


def token_ids(spark: SparkSession, text: Column, path: str) -> Column:
    """The ids of a text column, as an array; ``path`` is a tokenizer file the Spark driver reads."""
    shared = spark.sparkContext.broadcast(Vocabulary.read(path))  # as large as the file's vocabulary

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, out = Encoder(shared.value), []
        for run in runs(texts):
            ids, counts = encoder.encode(run)
            offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
            out.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def decoded_text(spark: SparkSession, ids: Column, path: str) -> Column:
    """The text of an array of ids: its pieces joined by spaces, special tokens included."""
    shared = spark.sparkContext.broadcast(Vocabulary.read(path).pieces)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        flat = pa.array(shared.value, pa.string()).take(lists.flatten())
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, flat), " ")

    return decode(ids)
