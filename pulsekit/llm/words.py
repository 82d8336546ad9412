"""Words and word shingles, the same way in every operator."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd

#: A word is a run of characters other than the ASCII white space; valid in Java and in Python.
WORD = r"[^\x20\x09-\x0D]+"

_WORD = re.compile(WORD)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[str]:
    return _WORD.findall(text) if text else []


def small_batches(batches: Iterator[pd.DataFrame], chars: int = 1_500_000) -> Iterator[pd.DataFrame]:
    """The same rows in batches of about ``chars`` characters of text, so that word lists stay small."""
    for batch in batches:
        part = (np.cumsum([len(t) if t else 0 for t in batch["text"]]) // chars) if len(batch) else np.zeros(0)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.iloc[a:b]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its runs of ``size`` words.

    A text of fewer words has one shingle, all its words; a text without
    words has none.
    """
    split = [words(t) for t in texts]
    flat = np.array([w for ws in split for w in ws], dtype=object)
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
    out, at = [], 0
    for ws in split:
        own = hashes[at:at + len(ws)]
        at += len(ws)
        width = min(size, len(ws))
        if not width:
            out.append(np.zeros(0, np.uint64))
            continue
        runs = np.full(len(ws) - width + 1, width, dtype=np.uint64)
        for k in range(width):
            runs = mixed(runs ^ own[k:k + len(runs)])
        out.append(np.unique(runs))
    return out
