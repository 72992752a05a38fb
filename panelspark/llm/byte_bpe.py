"""Byte-level BPE encoding with offsets, and decoding, by the ``tokenizers`` library.

A rank file lists byte strings and their ids; a lower id merges first.  The
library works on characters, so every byte is written as a printable one, and
every way to put a piece together from two others becomes a merge of its own.
Ids then equal those of ``tiktoken`` for the same ranks and split pattern.

The pattern never joins a word with white space or punctuation after it.
Texts of an Arrow batch are cut at these places, the library encodes every
distinct piece once, and texts are put together from the pieces' ids.  Pieces
are remembered from batch to batch.  Long texts need no more memory than their
own size and ids.

Offsets count characters: a token that holds a part of a character covers the
whole of it, so tokens that share a character overlap.  Decoding gives bytes,
which any stretch of ids has; as text, characters that such a stretch cuts at
its ends become U+FFFD.

Null and empty texts have no ids.  Null ids decode to nothing, like empty
ones; an id without a piece is an error.  Strings that look like special
tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from panelspark.llm.bpe import byte_characters
from panelspark.llm.words import gather, runs

#: Where the rank files' texts are split before anything is merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids each Python process remembers.
REMEMBERED = 500_000
#: Texts and ids are worked on in runs of so many bytes and ids, which bounds a task's memory.
RUN_BYTES, RUN_IDS = 2 << 20, 1 << 20
LATIN = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
MARKS = np.array([chr(b) in string.punctuation for b in range(256)])


def read_tokenizer(path: str, pattern: str = PATTERN) -> Tokenizer:
    """The library's tokenizer for a file with a base64 piece and its rank in each line."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    chars = byte_characters()
    names = {piece: "".join(chars[b] for b in piece) for piece in ranks}
    merges = [(names[piece[:i]], names[piece[i:]]) for piece in sorted(ranks, key=ranks.get)
              for i in range(1, len(piece)) if piece[:i] in ranks and piece[i:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={names[p]: rank for p, rank in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def piece_bytes(tokenizer: Tokenizer) -> pa.Array:
    """The bytes that each id stands for; null for ids that aren't in use."""
    of = {char: byte for byte, char in byte_characters().items()}
    ids = tokenizer.get_vocab()
    pieces: list[bytes | None] = [None] * (max(ids.values(), default=-1) + 1)
    for piece, i in ids.items():
        pieces[i] = bytes(of[c] for c in piece)
    return pa.array(pieces, pa.large_binary())


def cuts(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Stretches that are encoded alone: the first of each text (with one more entry at the end), and all of them.

    A stretch begins at ASCII white space that follows anything else, and at ASCII punctuation after a Latin letter.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts = offsets - offsets[0]
    space = (raw == 32) | ((raw - np.uint8(9)) < 5)
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    # A multi-byte character before it may be white space too: U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000.
    last, middle, first = raw[at - 1], raw[at - 2], raw[np.maximum(at - 3, 0)]
    spaced = (last < 32) | ((last >= 128) & ((middle == 0xC2) | (
        (first >= 0xE1) & (first <= 0xE3) & ((middle == 0x9A) | (middle == 0x80) | (middle == 0x81)))))
    begin = np.zeros(len(raw) + 1, bool)
    begin[at[~spaced]] = begin[starts] = True
    letter = LATIN[raw[:-1]]
    letter[1:] |= (raw[:-2] == 0xC3) & (raw[1:-1] != 0x97) & (raw[1:-1] != 0xB7)  # all but the signs for times and divided
    begin[1:-1] |= letter & MARKS[raw[1:]]
    begin[-1] = False
    begins = np.flatnonzero(begin)
    pieces = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.r_[begins, len(raw)].astype(np.int64)),
                                              pa.py_buffer(raw))
    return np.searchsorted(begins, starts), pieces


class Encoder:
    """Encodes arrays of texts with one tokenizer, and remembers the pieces it has met."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.sizes = pa.array([], pa.large_string()), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def learn(self, pieces: pa.Array) -> None:
        found = self.tokenizer.encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.int32, sizes.sum())
        self.known, self.ids, self.sizes = pa.concat_arrays([self.known, pieces]), np.r_[self.ids, ids], np.r_[self.sizes, sizes]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of many texts in one array, and the number of ids of each text."""
        bounds, pieces = cuts(texts)
        coded = pieces.dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.forget()
        place = pc.index_in(coded.dictionary, self.known)
        new = place.is_null()
        known = len(self.known)
        self.learn(coded.dictionary.filter(new))
        place, new = pc.fill_null(place, 0).to_numpy(zero_copy_only=False).astype(np.int64), new.to_numpy(zero_copy_only=False)
        place[new] = known + np.arange(new.sum())
        at = place[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = self.sizes[at]
        counts = np.diff(np.r_[0, np.cumsum(lengths)][bounds])
        return self.ids[gather((np.cumsum(self.sizes) - self.sizes)[at], lengths)], counts


def spans(texts: pa.Array, ids: np.ndarray, piece_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every id of many texts: its first character and the one after its last, counted over all texts.

    Also returns the number of characters before each text.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    upto = np.cumsum(np.r_[0, (raw & 0xC0) != 0x80])  # characters that begin before each byte
    ends = np.cumsum(piece_sizes[ids])
    return upto[ends - piece_sizes[ids] + 1] - 1, upto[ends], upto[offsets[:-1] - offsets[0]]


@lru_cache(maxsize=2)
def _loaded(spec: str) -> tuple[Encoder, pa.Array]:
    """The encoder and its vocabulary's pieces, once in each Python process; Spark's tasks are the only parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(spec)
    return Encoder(tokenizer), piece_bytes(tokenizer)


def _lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), values)


def token_ids(spark: SparkSession, text: Column, path: str) -> Column:
    """The ids of a text column, as an array; ``path`` is a rank file that the Spark driver reads."""
    shared = spark.sparkContext.broadcast(read_tokenizer(path).to_str())  # as large as the rank file allows

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder, _ = _loaded(shared.value)
        out = [_lists(pa.array(ids), counts) for ids, counts in (encoder.encode(run) for run in runs(texts, RUN_BYTES))]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return encoded(text)


def tokens(spark: SparkSession, text: Column, path: str) -> Column:
    """Like ``token_ids``, with the characters that each id covers: structs of id, begin and end."""
    shared = spark.sparkContext.broadcast(read_tokenizer(path).to_str())
    kind = pa.list_(pa.struct([(name, pa.int32()) for name in ("id", "begin", "end")]))

    @F.arrow_udf("array<struct<id: int, begin: int, end: int>>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder, pieces = _loaded(shared.value)
        sizes = pc.fill_null(pc.binary_length(pieces), 0).to_numpy(zero_copy_only=False)
        out = []
        for run in runs(texts, RUN_BYTES):
            ids, counts = encoder.encode(run)
            begin, end, before = spans(run, ids, sizes)
            before = np.repeat(before, counts)
            columns = [pa.array(c.astype(np.int32)) for c in (ids, begin - before, end - before)]
            out.append(_lists(pa.StructArray.from_arrays(columns, ["id", "begin", "end"]), counts).cast(kind))
        return pa.concat_arrays(out) if out else pa.array([], kind)

    return encoded(text)


def decoded_bytes(spark: SparkSession, ids: Column, path: str) -> Column:
    """The bytes of an array of ids."""
    shared = spark.sparkContext.broadcast(read_tokenizer(path).to_str())

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        _, pieces = _loaded(shared.value)
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        out, start = [pa.array([], pa.binary())], 0
        while start < len(lists):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + RUN_IDS, side="right")))
            flat = pieces.take(lists.slice(start, stop - start).flatten())
            if flat.null_count:
                raise ValueError("an id stands for no piece of the vocabulary")
            # Pieces lie one after the other, so each text's bytes are one stretch of them.
            bounds = np.frombuffer(flat.buffers()[1], np.int64)[np.r_[0, ends[start:stop] - done]]
            out.append(pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), stop - start, [None, pa.py_buffer(bounds), flat.buffers()[2] or pa.py_buffer(b"")]).cast(pa.binary()))
            start = stop
        return pa.concat_arrays(out)

    return decoded(ids)


def decoded_text(spark: SparkSession, ids: Column, path: str) -> Column:
    """The text of an array of ids; bytes that are no whole character become U+FFFD."""
    return F.make_valid_utf8(decoded_bytes(spark, ids, path).cast("string"))


def id_bytes(ids: Column) -> Column:
    """An array of ids as token files hold them: little-endian unsigned 32-bit integers."""
    @F.arrow_udf("binary")
    def packed(lists: pa.Array) -> pa.Array:
        raw = np.ascontiguousarray(lists.flatten().to_numpy(zero_copy_only=False), "<i4")
        ends = np.cumsum(np.r_[0, pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)]) * 4
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int64)),
                                                                               pa.py_buffer(raw)]).cast(pa.binary())

    return packed(ids)
