"""Words of many texts at once, as flat Arrow and numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in runs of about so many bytes, whatever Spark's batches hold.
RUN_BYTES = 8 << 20


def runs(texts: pa.Array, size: int = RUN_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into consecutive runs of bounded size; null becomes empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space.

    Returns the first word of each text (with one more entry at the end), the
    number of each word, and the distinct words that the numbers stand for.
    """
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
    # White space at either end of a text gives an empty word there.
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if not full.all():
        bounds = np.concatenate([[0], np.cumsum(full)])[bounds]
        flat = flat.filter(pa.array(full))
    coded = flat.dictionary_encode()
    return bounds.astype(np.int64), coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each distinct word, the same on every machine."""
    if not len(distinct):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.array(distinct.to_pylist(), dtype=object), categorize=False)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of consecutive stretches: starts[0], starts[0]+1, ..., starts[1], ..."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
