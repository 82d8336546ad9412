"""Mixing sources to target weights with hash thresholds instead of sorting.

Every document has a fixed pseudo-random 60-bit number.  A source contributes
all documents as often as its target holds it whole, and once more those
whose number is below a threshold.  The threshold comes from histograms: word
counts per source and leading bits of the number show the bucket in which the
budget runs out, and only that bucket is split further.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.llm.words import WORD
from pulsekit.session import checkpoint_root

#: Bits of the documents' numbers, and how many of them each histogram resolves.
BITS, LEVEL_BITS = 60, 12
#: Rows that share a source are dealt into so many parts when the source's threshold is looked up.
PARTS = 256
#: Share of all words that the mix has, and how often a source may be repeated at most.
BUDGET, REPEATS = 1.5, 2.0


def cycled_weights(sources: list[str | None]) -> list[float]:
    """Default weights: 3, 1, 2 and so on, for the sources in their order."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


def targets(sizes: dict[str | None, int], weights: list[float], budget: float = BUDGET,
            repeats: float = REPEATS) -> dict[str | None, float]:
    """Words to take from each source: shares of the budget by weight, but at most ``repeats`` times its size.

    What a capped source cannot take is shared among the others by weight,
    until no source is above its cap.
    """
    left, open_ = budget * sum(sizes.values()), dict(zip(sizes, weights))
    out = {s: 0.0 for s in sizes}
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > repeats * sizes[s]]
        for s in full or list(open_):
            out[s] = repeats * sizes[s] if full else open_[s] * unit
            left -= out[s]
            del open_[s]
        if left <= 0:
            break
    return out


def _thresholds(sized: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """For each source, the number below which its documents add up to its budget as nearly as possible.

    Each level reads one bucket per source; the driver holds one row per source.
    """
    spark = sized.sparkSession
    prefix = {s: 0 for s in budgets}
    left = dict(budgets)
    out = {s: 0 for s in budgets if budgets[s] <= 0}
    for shift in range(BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        rows = [(s, prefix[s], float(left[s])) for s in budgets if s not in out]
        if not rows:
            break
        cut = spark.createDataFrame(rows, "its_source string, prefix long, left double")
        bucket = F.shiftright("number", shift)
        per_bucket = sized.groupBy("source", bucket.alias("bucket"), F.shiftright(bucket, LEVEL_BITS).alias("prefix")) \
            if shift == BITS - LEVEL_BITS else \
            sized.join(cut.select("its_source", F.col("prefix").alias("before")), F.col("source").eqNullSafe(
                F.col("its_source")) & (F.shiftright("number", shift + LEVEL_BITS) == F.col("before"))).groupBy(
                    "source", bucket.alias("bucket"), F.col("before").alias("prefix"))
        sums = per_bucket.agg(F.sum("size").alias("size"))
        run = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("upto", F.sum("size").over(run)).join(
            cut.drop("prefix"), F.col("source").eqNullSafe(F.col("its_source")))
        edge = sums.where("upto >= left").groupBy("source").agg(
            F.min(F.struct("bucket", "upto", "size", "left")).alias("edge")).select("source", "edge.*").collect()
        reached = {r["source"]: r for r in edge}
        for s, _, _ in rows:
            if s not in reached:  # rounding: the budget is all that is there
                out[s] = (prefix[s] + 1) << (shift + LEVEL_BITS)
                continue
            r = reached[s]
            prefix[s], left[s] = r["bucket"], r["left"] - (r["upto"] - r["size"])
            if shift == 0:
                out[s] = r["bucket"] + (2 * left[s] >= r["size"])
    return out


def mixed_sources(docs: DataFrame, weights: Callable[[list[str | None]], list[float]] = cycled_weights,
                  budget: float = BUDGET, repeats: float = REPEATS) -> DataFrame:
    """One row per document with the number of its words that the mix takes.

    ``docs`` has doc_id, text and source; ``weights`` gives one weight per
    source, ordered by code point with null last.  A size is a number of
    words; null texts have size 0 and are never repeated.  Output: doc_id,
    size, source, source_size, target (both of its source), copies, taken.
    The choice depends on doc_id and text only, so reruns agree; equal rows
    are chosen together.
    """
    checkpoint_root(docs.sparkSession)
    number = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(17), "text"), 64 - BITS)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"), number.alias("number")).checkpoint()
    totals = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    totals = {s: totals[s] for s in sorted(totals, key=lambda s: (s is None, s or ""))}
    wanted = targets(totals, weights(list(totals)), budget, repeats)
    whole = {s: int(wanted[s] // n) if n else 0 for s, n in totals.items()}
    limits = _thresholds(sized, {s: wanted[s] - whole[s] * n for s, n in totals.items()})

    plan = docs.sparkSession.createDataFrame(
        [(s, totals[s], float(wanted[s]), whole[s], limits[s]) for s in totals],
        "its_source string, source_size long, target double, whole long, below long")
    plan = plan.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    rows = sized.withColumn("part", F.pmod("number", F.lit(PARTS)).cast("int"))
    out = rows.join(plan, F.col("source").eqNullSafe(F.col("its_source")) & (rows["part"] == plan["part"]))
    copies = F.when(F.col("size") > 0, F.col("whole") + (F.col("number") < F.col("below")).cast("long")).otherwise(0)
    return out.withColumn("copies", copies).select(
        "doc_id", "size", "source", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
        "number")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, with ``copy`` counting from 1.

    A column of that name in ``docs`` is replaced.
    """
    chosen = mixed_sources(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("__its_id"), F.col("number").alias("__number"), F.col("copies").alias("__copies")).distinct()
    number = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(17), "text"), 64 - BITS)
    kept = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("__its_id")) & (number == F.col("__number")))
    return kept.select(*(c for c in docs.columns if c != "copy"), F.explode(F.sequence(F.lit(1), "__copies")).alias("copy"))


def run_mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mixed_sources(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("number")
