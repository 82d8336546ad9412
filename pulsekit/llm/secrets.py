"""Finding secrets in texts, and weak candidates that only their neighbours give away.

Assignments, access identifiers and long hexadecimal strings are reported
wherever they stand.  A random-looking string, a user name or an address means
little alone.  It is reported when the parts that complete a credential stand
close by: parts meet in an interval join over short stretches of a document.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.session import checkpoint_root

#: Kinds of spans in the order in which they are listed: pattern, group that has to be long enough, its length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    "identifier": (r"""(?i:user_?name|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+_.-]+)""", 1, 3),
    "string": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}", 0, 32),
    "endpoint": (r"(?:https?|ftp|ssh|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9._:@-]+", 0, 8),
}
#: Shorter matches of this kind never count, so its runs need not be listed one by one.
_QUICK = {"hex": r"[0-9a-f]{24,}"}
BASE = ("assign", "access", "hex")
#: The part that each kind plays in a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret",
         "identifier": "identifier", "string": "secret", "endpoint": "endpoint"}
#: What has to stand close to a weak candidate.
NEEDS = {"identifier": ("secret",), "string": ("identifier",), "endpoint": ("identifier", "secret")}
_SPAN = ("start", "kind", "end", "first_byte", "last_byte", "covered")
#: Characters within which parts belong together.
SCOPE = 200


def _size(s: Column) -> Column:
    return F.struct(F.length(s).alias("chars"), F.octet_length(s).alias("bytes"))


def _found(kind: str) -> Column:
    """All matches of a kind as (gap before it, length, characters of the group that counts)."""
    pattern, group, _ = PATTERNS[kind]
    text, p = F.col("text"), F.lit(_QUICK.get(kind, pattern))
    zipped = F.arrays_zip(
        F.transform(F.split(text, _QUICK.get(kind, pattern), -1), _size).alias("gap"),
        F.transform(F.regexp_extract_all(text, p, F.lit(0)), _size).alias("length"),
        F.transform(F.regexp_extract_all(text, p, F.lit(group)), F.length).alias("counts"))
    none = F.array().cast(
        "array<struct<gap:struct<chars:int,bytes:int>,length:struct<chars:int,bytes:int>,counts:int>>")
    return F.struct(F.lit(list(PATTERNS).index(kind)).alias("kind"),
                    F.when(text.rlike(_QUICK.get(kind, pattern)), zipped).otherwise(none).alias("matches"))


def _parts(docs: DataFrame) -> DataFrame:
    """One row per match that is long enough, in each different (doc_id, text)."""
    kinds = F.explode(F.filter(F.array(*map(_found, PATTERNS)), lambda k: F.size(k["matches"]) > 0))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), kinds.alias("k"))
    rows = rows.select("doc_id", "text_hash", "k.kind", F.posexplode("k.matches").alias("n", "m")).distinct()
    before = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("n")

    def end(unit: str) -> Column:
        return F.sum(F.col(f"m.gap.{unit}") + F.coalesce(f"m.length.{unit}", F.lit(0))).over(before)

    least = reduce(lambda c, i: c.when(F.col("kind") == i[0], i[1][2]), enumerate(PATTERNS.values()), F)
    rows = rows.withColumns({"end": end("chars"), "last_byte": end("bytes")}).where(F.col("m.counts") >= least)
    return rows.select(
        "doc_id", "text_hash", "kind", (F.col("end") - F.col("m.length.chars")).alias("start"), "end",
        (F.col("last_byte") - F.col("m.length.bytes")).alias("first_byte"), "last_byte")


def _linked(parts: DataFrame) -> DataFrame:
    """The weak candidates whose complementary parts lie within the scope."""
    names = list(PATTERNS)
    role = reduce(lambda c, i: c.when(F.col("kind") == i[0], ROLES[i[1]]), enumerate(names), F)
    # a part belongs to every stretch that it touches; a stretch needs only its first and last part of each role to
    # tell whether one is near enough
    touched = F.sequence(F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE))
    stretch = parts.select("doc_id", "text_hash", role.alias("role"), F.explode(touched).alias("at"), "start", "end")
    stretch = stretch.groupBy("doc_id", "text_hash", "role", "at").agg(
        F.min("start").alias("first"), F.max("end").alias("last"))
    weak = parts.where(F.col("kind") >= len(BASE)).withColumn("at", F.explode(F.sequence(
        F.floor(F.col("start") / SCOPE) - 1, F.floor(F.col("end") / SCOPE) + 1)))
    near = (stretch["first"] <= weak["end"] + SCOPE) & (stretch["last"] >= weak["start"] - SCOPE)
    met = weak.join(stretch, (weak["doc_id"].eqNullSafe(stretch["doc_id"])) & near
                    & (weak["text_hash"] == stretch["text_hash"]) & (weak["at"] == stretch["at"]))
    roles = met.groupBy(weak["doc_id"], weak["text_hash"], "kind", "start", weak["end"], "first_byte", "last_byte").agg(
        F.collect_set("role").alias("roles"))
    enough = reduce(lambda a, b: a | b, (
        (F.col("kind") == names.index(k)) & reduce(lambda a, b: a & b, (F.array_contains("roles", r) for r in needs))
        for k, needs in NEEDS.items()))
    return roles.where(enough).drop("roles")


def secret_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and spans of every different text with secrets, in their order.

    A span has start, kind and end in code points, first_byte and last_byte in
    UTF-8, and covered, the last byte of all spans before it.
    """
    checkpoint_root(docs.sparkSession)
    parts = _parts(docs).checkpoint()
    spans = parts.where(F.col("kind") < len(BASE)).unionByName(_linked(parts))
    before = Window.partitionBy("doc_id", "text_hash").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("covered", F.coalesce(F.max("last_byte").over(before), F.lit(0)))
    return spans.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct(*_SPAN))).alias("spans"))


def _with_spans(docs: DataFrame) -> DataFrame:
    spans = secret_spans(docs).select(F.col("doc_id").alias("__its_id"), F.col("text_hash").alias("__its_hash"), F.col("spans").alias("__spans"))
    key = F.col("doc_id").eqNullSafe(F.col("__its_id")) & (F.xxhash64("text") == F.col("__its_hash"))
    none = F.array().cast(f"array<struct<{','.join(f'{c}:bigint' for c in _SPAN)}>>".replace("kind:bigint", "kind:int"))
    return docs.join(spans, key, "left").withColumn("__spans", F.coalesce("__spans", none))


def scanned(docs: DataFrame) -> DataFrame:
    """One row per document with its secrets as text: kind:start:end, comma-joined.

    Null and empty texts have none.  Output: doc_id, the number of each base
    kind, base_sha256 (digest of the base spans) and spans (all of them).
    """
    names = F.array(*map(F.lit, PATTERNS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("__spans", lambda s: s["kind"] < len(BASE))

    def number(kind: int) -> Column:
        return F.size(F.filter("__spans", lambda s: s["kind"] == kind)).cast("long")

    counts = (number(i).alias(f"n_{k}") for i, k in enumerate(BASE))
    slim = _with_spans(docs.select("doc_id", "text"))
    return slim.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                       listed(F.col("__spans")).alias("spans"))


def redacted(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; n_chars is the new length.

    Overlapping spans are replaced once.  Other texts are unchanged.
    """
    def cleaned(text: Column) -> Column:
        """The pieces between the spans; cut by bytes, since finding a character means reading all before it."""

        def piece(start: Column, end: Column) -> Column:
            return F.substring(text, start.cast("int") + 1, (end - start).cast("int")).cast("string")

        last = F.array_max(F.transform("__spans", lambda s: s["last_byte"]))
        marked = F.transform("__spans", lambda s: F.when(
            s["first_byte"] >= s["covered"], F.concat(piece(s["covered"], s["first_byte"]), F.lit(mark))).otherwise(""))
        return F.concat(F.array_join(marked, ""), piece(last, F.octet_length(text)))

    joined = _with_spans(docs)
    clean = F.transform(F.array(F.col("text").cast("binary")), cleaned)[0]
    found = F.size("__spans") > 0
    out = joined.withColumn("text", F.when(found, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(found, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(docs.columns)


def run_secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document."""
    return scanned(spark.read.parquet(f"{base_dir}/documents.parquet"))
