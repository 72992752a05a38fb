"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelspark.llm.words import runs, word_hashes, words

SIZE = 5
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def mixed(values: np.ndarray, factor: int = 0xC4CEB9FE1A85EC53) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(factor)
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted.

    A shingle is five words in a row, A to Z lower-cased; a text with fewer
    words is one shingle, one without words has none.
    """
    for run in runs(texts):
        bounds, codes, distinct = words(pc.ascii_lower(run))
        hashes = word_hashes(distinct)[codes]
        joined = np.zeros(max(0, len(hashes) - SIZE + 1), np.uint64)
        for i in range(SIZE if len(joined) else 0):
            joined += hashes[i:i + len(joined)] * FACTORS[i]
        joined = mixed(joined)
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if stop - start >= SIZE:
                ordered = np.sort(joined[start:stop - SIZE + 1])
                yield ordered[np.r_[True, ordered[1:] != ordered[:-1]]]
            elif stop > start:
                few = hashes[start:stop]
                yield mixed(np.sum(few * FACTORS[:len(few)], dtype=np.uint64, keepdims=True) + np.uint64(len(few)))
            else:
                yield hashes[:0]
