"""Finding benchmark items in documents: q-gram filtering in diagonal bands, then banded alignment.

If a passage of a document differs from a benchmark item by few edits, the
two share many character q-grams, all on nearby diagonals (document position
minus item position).  Each task holds the q-grams of one block of items,
counts hits in overlapping bands of diagonals, and aligns only the regions
whose count meets the bound that the edit budget implies.  The shorter an item
is, the fewer edits leave it enough q-grams to be told from chance.  Items too
short for any edit are found as exact runs of whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.words import mixed
from pulsekit.session import checkpoint_root

#: Characters in a q-gram, and the edits allowed as a share of an item's length.
Q, EDIT_SHARE = 8, 0.08
#: Q-grams that have to be left of an item in spite of its edits.
LEAST_HITS = 3
#: Regions aligned at a time.
ALIGNED = 256
#: Characters of benchmark text that each task holds at a time.
BLOCK_CHARS = 4_000_000


#: First and last code points of scripts that put no spaces between words.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xABFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each 16-bit code point, its lower-case form, or 0 if it is neither a letter nor a digit."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalnum() else 0 for i in range(0x10000)], dtype=np.uint32)


def normalized(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits in lower case as code points, and their positions in the text."""
    codes = np.frombuffer((text or "").encode("utf-32-le"), dtype=np.uint32)
    folded = np.where(codes < 0x10000, _folded()[np.minimum(codes, 0xFFFF)], codes)
    at = np.flatnonzero(folded)
    return folded[at], at


def qgrams(codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of all runs of 8 characters."""
    h = codes.astype(np.uint64)
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        if len(h) <= step:
            return np.zeros(0, np.uint64)
        h = h[:-step] * np.uint64(factor) + (h[step:] ^ (h[step:] >> np.uint64(32)))
    return mixed(h)


def word_edges(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether a word can start or end before each character, and after the last one."""
    unspaced = np.zeros(len(codes), dtype=bool)
    for first, last in UNSPACED:
        unspaced |= (codes >= first) & (codes <= last)
    return np.r_[True, (np.diff(places) > 1) | unspaced[1:] | unspaced[:-1], True][:len(codes) + 1]


class _Runs:
    """Hashes of any runs of a text's characters, from running sums."""

    def __init__(self, codes: np.ndarray):
        powers = np.full(len(codes) + 1, _BASE, np.uint64)
        self.back = np.full(len(codes) + 1, _INVERSE, np.uint64)
        powers[0] = self.back[0] = 1
        self.back = np.cumprod(self.back, dtype=np.uint64)
        terms = mixed(codes.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers, dtype=np.uint64)[:-1]
        self.sums = np.r_[np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)]

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.back[starts]


def edit_budget(length: int) -> int:
    """Most edits allowed in an item: 8% of its characters, but so few that some of its q-grams are sure to be left."""
    return max(min(int(EDIT_SHARE * length), (length - Q + 1 - LEAST_HITS) // Q), 0)


def aligned(items: list[np.ndarray], regions: list[np.ndarray], budget: int) -> tuple[np.ndarray, np.ndarray]:
    """For each pair, the fewest edits that turn the item into any part of the region, and where that part ends.

    The edits are budget + 1 if they exceed the budget.  Pairs are dropped as
    soon as they do, all others go on together.

    A region starts up to 2 * budget characters before the passage, so the
    alignment stays within a band of 4 * budget + 1 diagonals.
    """
    width = 4 * budget + 1
    steps, lengths = np.arange(width), np.array([len(i) for i in items])
    codes = np.full((len(items), lengths.max()), -2, dtype=np.int64)
    padded = np.full((len(items), lengths.max() + width), -1, dtype=np.int64)
    for k, (item, region) in enumerate(zip(items, regions)):
        codes[k, :len(item)], padded[k, :len(region)] = item, region[:padded.shape[1]]
    edits, ends = np.full(len(items), budget + 1), np.zeros(len(items), dtype=np.int64)
    which, row = np.arange(len(items)), np.zeros((len(items), width), dtype=np.int64)
    for i in range(lengths.max()):
        new = row + (padded[:, i:i + width] != codes[:, i, None])
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(new - steps, axis=1) + steps
        least, done = row.min(axis=1), lengths == i + 1
        found = done & (least <= budget)
        edits[which[found]], ends[which[found]] = least[found], i + 1 + row[found].argmin(axis=1)
        going = ~done & (least <= budget)
        if not going.any():
            break
        if 4 * going.sum() < 3 * len(going):
            which, lengths, codes, padded, row = (a[going] for a in (which, lengths, codes, padded, row))
    return edits, ends


class _Items:
    """One block of benchmark items and the index of their q-grams."""

    def __init__(self, ids: list[int], texts: list[str]):
        found = [(i, normalized(t)[0]) for i, t in zip(ids, texts)]
        self.short: dict[int, dict[int, list[tuple[int, np.ndarray]]]] = {}
        for i, c in found:
            if len(c) and not edit_budget(len(c)):
                key = int(_Runs(c).hashes(np.zeros(1, np.int64), len(c))[0])
                self.short.setdefault(len(c), {}).setdefault(key, []).append((i, c))
        self.keys = {n: np.array(sorted(own), np.uint64) for n, own in self.short.items()}
        found = [(i, c) for i, c in found if edit_budget(len(c))]
        self.ids, self.codes = [i for i, _ in found], [c for _, c in found]
        grams = [qgrams(c) for c in self.codes]
        flat = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.item = np.repeat(np.arange(len(grams)), np.array([len(g) for g in grams], dtype=np.int64))[order]
        self.at = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])[order]
        self.budget = np.array([edit_budget(len(c)) for c in self.codes], dtype=np.int64)
        self.present = np.zeros(1 << 22, dtype=bool)
        self.present[(self.grams >> np.uint64(42)).astype(np.int64)] = True

    def hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and diagonal of every q-gram that the text shares with an item."""
        grams = qgrams(codes)
        at = np.flatnonzero(self.present[(grams >> np.uint64(42)).astype(np.int64)])
        first, last = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        n = last - first
        which = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        return self.item[which], np.repeat(at, n) - self.at[which]

    def short_matches(self, codes: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item id, start, end, 0) of the first passage for each short item found in the text."""
        if not self.short or not len(codes):
            return
        edges, runs = word_edges(codes, places), _Runs(codes)
        first = np.flatnonzero(edges)
        for n, keys in self.keys.items():
            starts = first[first + n <= len(codes)]
            starts = starts[edges[starts + n]]
            hashes, seen = runs.hashes(starts, n), set()
            near = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            for k in np.flatnonzero(keys[near] == hashes):
                at, key = int(starts[k]), int(hashes[k])
                if key in seen:
                    continue
                same = [i for i, c in self.short[n][key] if np.array_equal(c, codes[at:at + n])]
                if len(same) == len(self.short[n][key]):
                    seen.add(key)
                for i in same:
                    yield i, int(places[at]), int(places[at + n - 1]) + 1, 0

    def matches(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of the best passage for each item found in the text."""
        codes, places = normalized(text)
        yield from self.short_matches(codes, places)
        item, diagonal = self.hits(codes)
        if not len(item):
            return
        # bands as wide as two budgets start at every budget, so that any window of one budget lies in one of them
        step = self.budget[item]
        band = (diagonal + len(codes)) // step
        keys = np.r_[item * (1 << 40) + band, item * (1 << 40) + band - 1]
        keys, n = np.unique(keys, return_counts=True)
        item, band = keys >> 40, keys & ((1 << 40) - 1)
        size = np.array([len(c) for c in self.codes], dtype=np.int64)[item]
        enough = n >= size - Q + 1 - Q * self.budget[item]
        item, band = item[enough], band[enough]
        best: dict[int, tuple[int, int]] = {}
        for budget in np.unique(self.budget[item]).tolist():
            own = np.flatnonzero(self.budget[item] == budget)
            for at in range(0, len(own), ALIGNED):
                some = item[own[at:at + ALIGNED]].tolist()
                starts = (band[own[at:at + ALIGNED]] * budget - len(codes) - budget).tolist()
                items = [self.codes[i] for i in some]
                regions = [np.r_[np.zeros(max(-a, 0), np.uint32), codes[max(a, 0):max(a + len(c) + 4 * budget, 0)]]
                           for a, c in zip(starts, items)]
                for i, a, edits, end in zip(some, starts, *(x.tolist() for x in aligned(items, regions, budget))):
                    if edits < best.get(i, (budget + 1, 0))[0]:
                        best[i] = edits, a + end - len(self.codes[i])
        for i, (found, start) in best.items():
            start = min(max(start, 0), len(places) - 1)
            end = min(start + len(self.codes[i]), len(places)) - 1
            yield self.ids[i], int(places[start]), int(places[end]) + 1, found


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items found in each document, with at most 8% of their letters and digits edited.

    Case, spacing and punctuation don't count.  Output: doc_id, text_hash,
    item_id, start, end (of the passage in the text; exact without
    edits, else to within their number), edits.  Items with fewer than 18 letters
    and digits are found only unedited and as whole words, the first time that
    they occur.  Null texts and items without letters and digits match nothing;
    repeated rows are reported once.

    The benchmark is read in blocks of bounded size.  Each is compared with all
    documents, and its matches are stored before the next one is read.
    """
    checkpoint_root(docs.sparkSession)
    sized = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    blocks = 1 + (sized.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    out = None
    for block in range(blocks):
        rows = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id").collect()
        ids, items = [r["item_id"] for r in rows], [r["text"] for r in rows]

        def find(batches: Iterator[pd.DataFrame], ids=ids, items=items) -> Iterator[pd.DataFrame]:
            index = _Items(ids, items)
            for batch in batches:
                yield pd.DataFrame(
                    [(d, h, *m) for d, h, text in batch.itertuples(index=False) for m in index.matches(text)],
                    columns=["doc_id", "text_hash", "item_id", "start", "end", "edits"])

        found = texts.mapInPandas(find, "doc_id long, text_hash long, item_id long, start long, end long, edits long").checkpoint()
        out = found if out is None else out.unionByName(found)
    return out.distinct()


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, unchanged."""
    bad = contaminated(docs, benchmark).select(F.col("doc_id").alias("__its_id"), F.col("text_hash").alias("__its_hash"))
    key = F.col("doc_id").eqNullSafe(F.col("__its_id")) & (F.xxhash64("text") == F.col("__its_hash"))
    return docs.join(bad.distinct(), key, "left_anti")


def run_contaminated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in each document."""
    return contaminated(spark.read.parquet(f"{base_dir}/documents.parquet"),
                        spark.read.parquet(f"{base_dir}/benchmark.parquet"))
