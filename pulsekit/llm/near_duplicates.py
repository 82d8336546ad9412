"""Near-duplicate documents: word-shingle Jaccard similarity with Bayesian pruning of MinHash comparisons.

Every link between two texts of at least the given similarity counts, but no
pair is ever written out, so a group of thousands of near copies costs no
more rows than it has members:

1. Equal texts are folded into one; only that one is compared.
2. Texts that share a band of MinHash values meet in a bucket.  Pairs in a
   bucket are compared value by value in steps, and a pair is dropped as soon
   as the posterior probability that it reaches the threshold is too small.
   What remains links the texts into groups.
3. Each group is gathered once with its texts.  Its pairs go through the same
   pruning, and those left are verified on their whole shingle sets.

Buckets and groups of any size are cut into blocks, and each pair of blocks is
a unit of work of bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.words import mixed, shingle_sets, small_batches
from pulsekit.operators.graph import connected_components
from pulsekit.operators.skew import join_unique
from pulsekit.session import checkpoint_root, forget_checkpoint

#: 25 bands of 5 values: a pair at similarity 0.8 shares no band once in 20,000 times.
BANDS, BAND_ROWS = 25, 5
#: Values compared at a time before the posterior is looked at again.
STEP = 25
#: Members of a bucket, or shingles of a group, in one block.
BLOCK_MEMBERS, BLOCK_SHINGLES = 2000, 400_000

_SEEDS = mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a shingle set, 32 bits each."""
    best = np.full(len(_SEEDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 1024):
        part = shingles[at:at + 1024, None] * _SEEDS
        best = np.minimum(best, part.min(axis=0))
    return (mixed(best) >> np.uint64(32)).astype(np.uint32)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After each number of compared values, the fewest matches that keep a pair.

    With a uniform prior on the similarity s, after m matches in n values
    P(s >= t) is the chance of at most m successes in n + 1 trials of chance t.
    """
    out = {}
    for n in range(STEP, len(_SEEDS) + 1, STEP):
        below = 0.0
        for m in range(n + 1):
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if below >= tolerance:
                out[n] = m
                break
    return out


def likely(one: np.ndarray, others: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """Positions in ``others`` whose MinHash values keep the pair with ``one`` alive to the end."""
    alive, matches = np.arange(len(others)), np.zeros(len(others), dtype=np.int64)
    for n, m in least.items():
        matches = matches + (others[alive, n - STEP:n] == one[n - STEP:n]).sum(axis=1)
        keep = matches >= m
        alive, matches = alive[keep], matches[keep]
        if not len(alive):
            break
    return alive


def _sketch(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        salt = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in small_batches(batches):
            bands, values, lengths = [], [], []
            for shingles in shingle_sets(batch["text"].tolist(), size):
                lengths.append(len(shingles))
                if not len(shingles):
                    bands.append(None)
                    values.append(None)
                    continue
                own = minhash(shingles)
                key = salt.copy()
                for k in range(BAND_ROWS):
                    key = mixed(key ^ own[k::BAND_ROWS][:BANDS].astype(np.uint64))
                bands.append(key.view(np.int64))
                values.append(own.tobytes())
            yield pd.DataFrame({"id": batch["id"].to_numpy(), "copy": batch["copy"].to_numpy(), "shingles": lengths,
                                "bands": bands, "minhash": values})

    return run


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole groups, one after the other, from batches sorted by group and pair of blocks."""
    keys, held = ["group", "i", "j"], None
    for batch in batches:
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        if not len(batch):
            continue
        k = batch[keys].to_numpy()
        starts = np.flatnonzero(np.r_[True, (k[1:] != k[:-1]).any(axis=1)])
        for a, b in zip(starts[:-1], starts[1:]):
            yield batch.iloc[a:b]
        held = batch.iloc[starts[-1]:]
    if held is not None and len(held):
        yield held


def _pairs_of_blocks(members: DataFrame, parts: str) -> DataFrame:
    """Deal each group's members into ``parts`` blocks and send each to every pair of blocks with its own."""
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id", F.lit(7)), F.col(parts)).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), (F.col(parts) - 1).cast("int"))))
    dealt = dealt.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    return dealt.drop("other", parts).repartition("group", "i", "j").sortWithinPartitions("group", "i", "j")


def _bucket_links(least: dict[int, int]):
    """Links that join the members of each bucket as far as their MinHash values make them likely."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = [], []
        for group in _groups(batches):
            ids = group["id"].to_numpy()
            values = np.frombuffer(b"".join(group["minhash"]), np.uint32).reshape(len(ids), -1)
            left = np.arange(len(ids))
            while len(left):
                root, reached, left = left[0], [left[0]], left[1:]
                while reached and len(left):
                    near = likely(values[reached.pop()], values[left], least)
                    found = left[near]
                    a += [ids[root]] * len(found)
                    b += ids[found].tolist()
                    reached += found.tolist()
                    left = np.delete(left, near)
            if len(a) > 50_000:
                yield pd.DataFrame({"src": a, "dst": b})
                a, b = [], []
        yield pd.DataFrame({"src": a, "dst": b}, dtype="int64")

    return run


def _verified(size: int, threshold: float, least: dict[int, int]):
    """For each member, how many others reach the threshold, and links that join its class."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches):
            ids, weight, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
            sets = shingle_sets(group["text"].tolist(), size)
            values = np.stack([minhash(s) for s in sets])
            lengths = np.array([len(s) for s in sets])
            ends = np.r_[0, np.cumsum(lengths)]
            known, flat = np.unique(np.concatenate(sets), return_inverse=True)
            marked = np.zeros(len(known), dtype=bool)
            texts, docs = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
            root = np.arange(len(ids))
            within = group["i"].iloc[0] == group["j"].iloc[0]
            for x in range(len(ids) - 1):
                rest = np.arange(x + 1, len(ids))
                if not within:
                    rest = rest[block[rest] != block[x]]
                rest = rest[likely(values[x], values[rest], least)]
                if not len(rest):
                    continue
                marked[flat[ends[x]:ends[x + 1]]] = True
                shared = np.array([np.count_nonzero(marked[flat[ends[y]:ends[y + 1]]]) for y in rest])
                marked[flat[ends[x]:ends[x + 1]]] = False
                rest = rest[shared >= threshold * (lengths[x] + lengths[rest] - shared)]
                texts[x] += len(rest)
                docs[x] += weight[rest].sum()
                texts[rest] += 1
                docs[rest] += weight[x]
                joined = np.unique(root[np.r_[x, rest]])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
            yield pd.DataFrame({"id": ids, "linked": ids[root], "texts": texts, "docs": docs})

    return run


def _classified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                threshold: float = 0.8, tolerance: float = 1e-5) -> DataFrame:
    """id, copy (digest of the text), class_id, n_links, n_linked_texts and stands_for of every row that has an id.

    stands_for tells whether this text under this id is the first of its class.
    """
    checkpoint_root(docs.sparkSession)
    least = least_matches(threshold, tolerance)
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id IS NOT NULL").withColumn("copy", F.md5(F.col("text").cast("binary")))
    sketches = named.mapInPandas(
        _sketch(words), "id long, copy string, shingles long, bands array<long>, minhash binary").checkpoint()

    copies = sketches.where("shingles > 0").groupBy("copy").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("copies"))
    compared = sketches.join(copies.select("copy", F.col("first_id").alias("id"), "copies"), ["copy", "id"])
    # from here on, id numbers the different texts; ids of documents may come with several texts
    compared = compared.dropDuplicates(["copy"]).select(
        F.monotonically_increasing_id().alias("id"), F.col("id").alias("first_id"), "copy", "copies", "shingles", "bands",
        "minhash").checkpoint()

    banded = compared.select("id", F.explode("bands").alias("group"))
    buckets = banded.groupBy("group").agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64("id")).alias("x"), F.sum(F.col("id").cast("decimal(38,0)"))
        .alias("s")).where("rows > 1")
    # buckets with the same members need to be looked at once
    buckets = buckets.groupBy("rows", "x", "s").agg(F.min("group").alias("group"))
    buckets = buckets.select("group", "rows", F.ceil(F.col("rows") / BLOCK_MEMBERS).alias("parts")).checkpoint()
    met = join_unique(banded, buckets, ["group"], compared.count() * BANDS)
    links = _pairs_of_blocks(met.join(compared.select("id", "minhash"), "id"), "parts").select(
        "group", "i", "j", "id", "minhash").mapInPandas(_bucket_links(least), "src long, dst long")
    groups = connected_components(links).checkpoint()

    sized = groups.join(compared.select(F.col("id").alias("vertex"), "first_id", "copy", "copies", "shingles"), "vertex")
    sized = sized.select(F.col("vertex").alias("number"), F.col("component").alias("group"), F.col("first_id").alias("id"), "copy",
                         "copies", "shingles")
    parts = sized.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), F.sum("shingles").alias("n")).select(
        "group", "rows", F.ceil(F.col("n") / BLOCK_SHINGLES).alias("parts"))
    members = join_unique(sized, parts, ["group"], groups.count()).drop("shingles")
    texts = named.join(members, ["id", "copy"]).dropDuplicates(["number"]).select(
        F.col("number").alias("id"), "group", "parts", "copies", "text")
    found = _pairs_of_blocks(texts, "parts").select("group", "i", "j", "block", "id", "copies", "text").mapInPandas(
        _verified(words, threshold, least), "id long, linked long, texts long, docs long").checkpoint()

    classes = connected_components(found.select(F.col("id").alias("src"), F.col("linked").alias("dst")))
    classes = classes.join(compared.select(F.col("id").alias("vertex"), "first_id", "copy"), "vertex").checkpoint()
    first = classes.groupBy("component").agg(
        F.min(F.struct("first_id", "copy")).alias("first"), F.count(F.lit(1)).alias("rows"))
    classes = join_unique(classes.select("vertex", "component"), first, ["component"], classes.count())
    counts = found.groupBy("id").agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))
    counts = counts.join(classes.select(F.col("vertex").alias("id"), "first"), "id", "left")
    counts = compared.select("id", "copy").join(counts, "id").drop("id")
    per_text = copies.join(counts, "copy", "left").select(
        "copy", "rows", F.coalesce("first", F.struct("first_id", "copy")).alias("first"),
        (F.coalesce("docs", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_linked_texts"))
    result = join_unique(sketches.select("id", "copy"), per_text, ["copy"], sketches.count(), "left").select(
        "id", "copy", F.coalesce("first.first_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("n_linked_texts", F.lit(0)).cast("long").alias("n_linked_texts"),
        F.coalesce((F.col("first.first_id") == F.col("id")) & (F.col("first.copy") == F.col("copy")), F.lit(True)).alias("stands_for"))
    forget_checkpoint(groups)
    return result


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row per document with its class of near duplicates.

    Documents link if the Jaccard similarity of their sets of ``words``-word
    shingles (default 5) is at least ``threshold`` (0.8); classes are the
    connected components.  ``tolerance`` (0.00001) is the posterior probability
    below which a pair is dropped unverified.  ``text_col`` names the texts.
    Ids are integers.  Output: the id, class_id (smallest id of the class),
    n_links (other documents linked to this one, exact copies included),
    n_linked_texts (different texts among them).

    Null or wordless texts are alone in their class.  Texts shorter than
    ``words`` words have one shingle.  Equal rows count as one document; each
    different text of a repeated id is compared, and two classes can then have
    the same smallest id.  A row without id has no class and no links.
    """
    nothing = (F.lit(None).cast("long").alias(c) for c in ("class_id", "n_links", "n_linked_texts"))
    unnamed = docs.where(F.col(id_col).isNull()).select(F.col(id_col).cast("long").alias(id_col), *nothing)
    found = _classified(docs, id_col, **options)
    return found.select(F.col("id").alias(id_col), "class_id", "n_links", "n_linked_texts").unionByName(unnamed)


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates: of each class, the text with the smallest id stays.

    If one id has several texts of a class, the one with the smallest digest
    stays.  Rows without doc_id stay too, since no link can name them.
    """
    first = _classified(docs, **options).where("stands_for").select(
        F.col("id").alias("__its_id"), F.coalesce("copy", F.lit("")).alias("__its_copy")).distinct()
    digest = F.coalesce(F.md5(F.col("text").cast("binary")), F.lit(""))
    named = docs.where("doc_id IS NOT NULL").withColumn("__digest", digest)
    kept = named.join(first, (F.col("doc_id") == F.col("__its_id")) & (F.col("__digest") == F.col("__its_copy")), "left_semi")
    return kept.dropDuplicates(["doc_id", "__digest"]).select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes and link counts of all documents."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
