"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary
labelled text.  A window of text that compresses better with the toxic
dictionary than with the ordinary one speaks for toxicity.  Windows are
single words: an insult is one word among many, and its bytes saved would be
lost in the noise of a longer window.  A logistic threshold, fitted on
labelled texts that trained neither dictionary, turns the shares of windows
with each difference in length into a score from 0 to 1.

The dictionaries hold the words that set their class apart most, since a
dictionary of a few kilobytes filled with what all texts share tells nothing.
Null and wordless texts get the score of a text without toxic windows.
Without labels of both classes all texts score the share of toxic labels.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.words import runs, words

#: At most so many labelled texts train the model; they are chosen by a hash of their ids.
TRAINING_ROWS = 12_000
DICTIONARY_BYTES = 8192
#: Fewer texts with a word than this don't tell its class.
LEAST_TEXTS = 3
#: A word is put into the toxic dictionary if it is this many times as frequent there.
CONTRAST = 7.0
#: zstandard finds no match in the last bytes of its input and stores short
#: inputs as they are.  Every window is followed by these bytes, which both
#: dictionaries hold, so that lengths tell how the word itself was encoded.
PRIMER = b"0123456789abcdefghijklmnopqrstuv"
#: Differences in compressed length that are counted.
STEPS = (2, 3, 4, 5, 6)
#: Words whose difference is remembered by each Python process.
REMEMBERED = 400_000


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of lower-case letters: first word of each text, word numbers, distinct words."""
    return words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " "))


class Distance:
    """Compressed length with the ordinary dictionary minus that with the toxic one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        settings = zstandard.ZstdCompressionParameters(
            window_log=16, hash_log=14, chain_log=15, search_log=6, min_match=4, target_length=64,
            strategy=zstandard.STRATEGY_GREEDY + 1, write_content_size=False, write_dict_id=False, write_checksum=False)
        self.toxic, self.ordinary = (zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(d + PRIMER, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=settings) for d in (toxic, ordinary))
        self.known: dict[str, int] = {}

    def __call__(self, word: str) -> int:
        if word not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            window = f" {word} ".encode() + PRIMER
            self.known[word] = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        return self.known[word]


def evidence(texts: pa.Array, distance: Distance) -> np.ndarray:
    """For each text the shares and numbers of windows by difference."""
    out = [np.zeros((0, 2 * len(STEPS) + 1))]
    for run in runs(texts):
        bounds, codes, distinct = letters(run)
        differences = np.array([distance(w) for w in distinct.to_pylist()], np.int64)[codes]
        text, total = np.repeat(np.arange(len(run)), np.diff(bounds)), np.diff(bounds)
        counts = np.stack([np.bincount(text[differences >= s], minlength=len(run)) for s in STEPS], axis=1)
        out.append(np.column_stack([np.sqrt(counts / np.maximum(1, total)[:, None]), np.log1p(counts), np.log1p(total)]))
    return np.concatenate(out)


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibrated threshold."""

    toxic: bytes
    ordinary: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the first is the constant

    def scores(self, texts: pa.Array, distance: Distance) -> np.ndarray:
        x = (evidence(texts, distance) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


def dictionaries(texts: pa.Array, toxic: np.ndarray) -> tuple[bytes, bytes]:
    """Contents of the toxic and the ordinary dictionary, the most telling words last."""
    counts = Counter(), Counter()
    for run, marks in zip(runs(texts), np.split(toxic, np.cumsum([len(r) for r in runs(texts)])[:-1])):
        bounds, codes, distinct = letters(run)
        names = np.array(distinct.to_pylist() or [""], object)
        for i, mark in enumerate(marks):
            counts[int(mark)].update(names[np.unique(codes[bounds[i]:bounds[i + 1]])].tolist())
    plain, bad = counts
    sizes = np.bincount(toxic, minlength=2) + 1

    def contrast(word: str) -> float:
        return np.log((bad[word] + 0.5) / sizes[1]) - np.log((plain[word] + 0.5) / sizes[0])

    def content(count: Counter, sign: int, least: float) -> bytes:
        telling = {w: sign * contrast(w) * n ** 0.5 for w, n in count.items()
                   if n >= LEAST_TEXTS and sign * contrast(w) > least}
        return f" {' '.join(sorted(telling, key=lambda w: (telling[w], w)))} ".encode()[-DICTIONARY_BYTES:]

    return content(bad, 1, np.log(CONTRAST)), content(plain, -1, 0.0)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the constant first, by Newton's method.

    Both classes count the same however many rows they have, so a score of 0.5
    stands halfway between them.
    """
    x = np.column_stack([np.ones(len(x)), x])
    share = len(y) / (2 * np.bincount(y, minlength=2)[y])
    ridge = penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (share * (p - y)) + ridge @ weights)
    return weights


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on at most ``rows`` labelled texts (labels: doc_id, toxic)."""
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    table = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", "toxic").toArrow()
    table = table.sort_by("doc_id")
    texts = pc.fill_null(table["text"].combine_chunks().cast(pa.large_string()), "")
    toxic = table["toxic"].to_numpy().astype(np.int64)
    width = 2 * len(STEPS) + 1
    # Two thirds of each class train the dictionaries, the rest the threshold.
    third = np.zeros(len(toxic), bool)
    for label in (0, 1):
        third[np.flatnonzero(toxic == label)[::3]] = True
    if len(set(toxic[third])) < 2 or len(set(toxic[~third])) < 2:
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-6, 1 - 1e-6)
        return ToxicityModel(b"", b"", np.zeros(width), np.ones(width), np.r_[np.log(share / (1 - share)), np.zeros(width)])
    bad, plain = dictionaries(texts.filter(pa.array(~third)), toxic[~third])
    x = evidence(texts.filter(pa.array(third)), Distance(bad, plain))
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    return ToxicityModel(bad, plain, mean, scale, fit_logistic((x - mean) / scale, toxic[third]))


_DISTANCES: dict[tuple[bytes, bytes], Distance] = {}


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text, 0 to 1; the model is as large as its two dictionaries."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        key = model.toxic, model.ordinary
        if key not in _DISTANCES:  # one per Python process, with the words it remembers
            _DISTANCES.clear()
            _DISTANCES[key] = Distance(*key)
        return pa.array(model.scores(texts, _DISTANCES[key]), pa.float64())

    return score(text)
