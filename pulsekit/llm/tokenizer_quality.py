"""Quality rules from how well a public tokenizer's vocabulary fits a text.

Prose in a language splits into pieces of a typical length.  Junk such as
symbol noise, shouting or word lists splits into shorter or more uniform
pieces, or falls back to bytes.  Three measures show it: characters per
token, share of byte-fallback tokens and entropy of the tokens.  The bands
that they have to stay in are fitted over all different texts, for each
language and length class, because the entropy of a text grows with its length.
Neighbouring classes have a say in each band, so that a class of few texts, or
one full of near copies, isn't judged by itself.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.words import small_batches, words
from pulsekit.operators.skew import join_unique
from pulsekit.session import checkpoint_root

#: Characters that are rare in prose.
SYMBOLS = re.compile(r"[#*$%&|<>]")
#: Words in a window that repeats, least number of words, and the share of repeated words that fails a text.
WINDOW, LEAST_WORDS, REPEATED_PERCENT = 8, 20, 30
#: How many median absolute deviations a measure may lie on the wrong side of its median, and least such width as a
#: share of the median.  An address or a key lowers the characters per token of a sound text, hence the wider band.
BANDS = {"chars_per_token": 10.0, "byte_share": 10.0, "token_entropy": 5.0}
LEAST_WIDTH = 0.05
#: Any text may have this share of byte tokens.
HARMLESS_BYTES = 0.1
#: Length classes for each doubling of the number of tokens.
CLASSES = 2
#: One more than the class of the longest text that a row can hold.
LENGTHS = 31 * CLASSES + 1
#: Different texts with which a language has bands of its own.  No length class weighs more than so many texts.
ENOUGH = 30
#: Languages differ in their measures, so it takes the bands of this many to judge a text in a rare one.
LEAST_LANGUAGES = 3
#: A band rests on the nearest length classes that together weigh as much as so many full ones.
NEAR_CLASSES = 5

_AFTER_WORD = re.compile(r"(?<=[^ ]) ")

_SCHEMA = ("doc_id long, text_hash long, lang string, script long, n_words long, word_chars long, n_symbols long, "
           "n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, "
           "token_entropy double")


@lru_cache(maxsize=1)
def _vocabulary(file: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=file)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def repeated_words(found: list[str]) -> int:
    """Number of words in windows of 8 words that occur at least twice in the text."""
    windows = [" ".join(found[i:i + WINDOW]) for i in range(len(found) - WINDOW + 1)]
    if len(set(windows)) == len(windows):
        return 0
    times, total, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            total += i + WINDOW - max(i, end)
            end = i + WINDOW
    return total


def repeated_lines(text: str) -> int:
    seen, n = set(), 0
    for line in text.split("\n"):
        if line in seen:
            n += 1
        elif words(line):
            seen.add(line)
    return n


def tokenized(texts: list[str], file: str) -> Iterator[np.ndarray]:
    """The token ids of each text.

    No piece continues beyond a space, so each different word of the batch is
    encoded once.  A space after a word belongs to what follows it.
    """
    model, _ = _vocabulary(file)
    split = [(_AFTER_WORD.split(t) if "  " in t else t.split(" ")) if t else [] for t in texts]
    codes, different = pd.factorize(np.array([w for ws in split for w in ws], dtype=object))
    pieces = model.encode(different.tolist())
    for i in np.flatnonzero(different == ""):
        pieces[i] = [model.piece_to_id("\u2581")]
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    flat = np.fromiter(chain.from_iterable(pieces), np.int32, lengths.sum())
    starts, at = np.cumsum(lengths) - lengths, 0
    for ws in split:
        own = codes[at:at + len(ws)]
        at += len(ws)
        n = lengths[own]
        yield flat[np.repeat(starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]


def _script(text: str) -> int:
    """Typical UTF-8 bytes of a character: 1 in Latin letters, 2 in Greek, Cyrillic or Arabic ones, 3 in most of Asia."""
    return round(len(text.encode("utf-8", "replace")) / len(text)) if text else 1


def _measure(file: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        is_byte = _vocabulary(file)[1]
        for batch in small_batches(batches):
            rows, texts = [], [t or "" for t in batch["text"]]
            for doc_id, text_hash, lang, text, tokens in zip(
                    batch["doc_id"], batch["text_hash"], batch["lang"], texts, tokenized(texts, file)):
                found, n = words(text), len(tokens)
                counts = np.unique(tokens, return_counts=True)[1]
                entropy = log2(n) - float((counts * np.log2(counts)).sum()) / n if n else 0.0
                rows.append((
                    doc_id, text_hash, lang, _script(text), len(found), sum(map(len, found)), len(SYMBOLS.findall(text)),
                    repeated_lines(text), repeated_words(found), n, len(text) / n if n else 0.0,
                    float(is_byte[tokens].mean()) if n else 0.0, entropy))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _SCHEMA.split(", ")])

    return run


def _median(column) -> F.Column:
    return F.percentile_approx(column, 0.5, 10_000)


def _middle(values: np.ndarray, weights: np.ndarray) -> float:
    """The weighted median."""
    order = np.argsort(values, kind="stable")
    reached = np.cumsum(weights[order])
    return float(values[order][np.searchsorted(reached, reached[-1] / 2)])


def along_lengths(length: np.ndarray, texts: np.ndarray, values: np.ndarray, deviations: bool = False) -> np.ndarray:
    """The value to expect in every length class, from the values of the classes that have texts.

    Measures settle as texts grow: medians lie near a line over one by the
    root of the length, and ``deviations`` are in proportion to it.  Each
    class takes the weighted median of what its nearest classes, moved along
    that trend, say about it.
    """
    weight = np.minimum(texts, ENOUGH).astype(float)
    root = 2.0 ** (-np.arange(LENGTHS) / (2 * CLASSES))
    x, slope = root[length], 0.0
    i, j = np.triu_indices(len(x), 1)
    if len(i) and not deviations:
        slope = _middle((values[j] - values[i]) / (x[j] - x[i]), weight[i] * weight[j])
    out = np.empty(LENGTHS)
    for c in range(LENGTHS):
        near = np.argsort(abs(length - c), kind="stable")
        near = near[:np.searchsorted(np.cumsum(weight[near]), NEAR_CLASSES * ENOUGH) + 1]
        moved = values[near] * root[c] / x[near] if deviations else values[near] + slope * (root[c] - x[near])
        out[c] = _middle(moved, weight[near])
    return out


def _every_length(kind: str):
    """For one language, the expected medians ("mid") or deviations ("dev") of all measures in every length class."""

    def run(classes: pd.DataFrame) -> pd.DataFrame:
        length, texts = classes["length"].to_numpy(), classes["texts"].to_numpy()
        out = {"language": classes["language"].iloc[0], "length": np.arange(LENGTHS)}
        if kind == "mid":
            out |= {"texts": texts.sum(), "script": int(_middle(classes["script"].to_numpy(), texts))}
        return pd.DataFrame(out | {f"{m}_{kind}": along_lengths(length, texts, classes[f"{m}_{kind}"].to_numpy(), kind == "dev")
                                   for m in BANDS})

    return run


def _limits(sound: DataFrame) -> DataFrame:
    """Least characters per token, least entropy and largest share of byte tokens for each language and length class."""
    like = ["language", "length"]
    different = sound.groupBy(*like, "text_hash").agg(F.first("script").alias("script"), *(F.first(m).alias(m) for m in BANDS))
    classes = different.groupBy(like).agg(
        F.count(F.lit(1)).alias("texts"), _median("script").alias("script"), *(_median(m).alias(f"{m}_mid") for m in BANDS))
    fitted = "language string, length long, " + ", ".join(f"{m}_%s double" for m in BANDS)
    middle = classes.groupBy("language").applyInPandas(
        _every_length("mid"), fitted.replace("%s", "mid") + ", texts long, script long").checkpoint()
    rows = classes.select(*like, F.col("texts").alias("rows"))
    apart = join_unique(different.drop("script"), middle.drop("texts", "script").join(rows, like), like, different.count())
    spread = apart.groupBy(like).agg(F.count(F.lit(1)).alias("texts"), *(
        _median(F.abs(F.col(m) - F.col(f"{m}_mid"))).alias(f"{m}_dev") for m in BANDS))
    spread = spread.groupBy("language").applyInPandas(_every_length("dev"), fitted.replace("%s", "dev"))

    def width(measure: str) -> F.Column:
        return F.greatest(BANDS[measure] * F.col(f"{measure}_dev"), LEAST_WIDTH * F.col(f"{measure}_mid"))

    own = middle.join(spread, like).select(
        *like, "texts", "script", *((F.col(f"{m}_mid") - width(m)).alias(m) for m in ("chars_per_token", "token_entropy")),
        F.greatest(F.col("byte_share_mid") + width("byte_share"), F.lit(HARMLESS_BYTES)).alias("byte_share")).checkpoint()
    widest = own.where(F.col("texts") >= ENOUGH).groupBy("script", "length").agg(
        F.min("chars_per_token").alias("chars_per_token_any"), F.min("token_entropy").alias("token_entropy_any"),
        F.max("byte_share").alias("byte_share_any"), F.count(F.lit(1)).alias("languages")).where(
            F.col("languages") >= LEAST_LANGUAGES)
    # the more texts a language has, the less the other languages' bands count
    trust = F.greatest(F.least(F.col("texts") / ENOUGH - 0.5, F.lit(1.0)), F.lit(0.0))
    return own.join(widest, ["script", "length"], "left").select(*like, *(
        (trust * F.col(m) + (1 - trust) * F.coalesce(f"{m}_any", m)).alias(f"{m}_limit") for m in BANDS))


def judged(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang) with its measures and whether it is kept.

    ``vocabulary`` is a sentencepiece model with byte fallback; by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names.  A text fails
    the basic rules (base_failed) with fewer than 20 words or over 30% of
    words in repeated 8-word windows; null counts as empty.  Other texts are
    rejected if a measure lies outside the band of their language and length:
    fewer characters per token, a lower token entropy or a larger share of
    byte tokens than the median of such texts that pass the basic rules,
    by more than ``BANDS`` median absolute deviations.  The other directions
    never reject.  Copies of a text count once.  Documents without a language
    have bands of their own.  A language of up to 15 different texts is held to
    the widest band among the other languages of a similar script; from there
    to 45 texts its limits move to its own band.  With fewer than three such
    languages it has only its own.  If most texts of a language are noise over
    several neighbouring length classes, they pass as typical.
    """
    checkpoint_root(docs.sparkSession)
    file = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    measured = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "lang", "text").mapInPandas(
        _measure(file), _SCHEMA).withColumn("base_failed", F.expr(
            f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {REPEATED_PERCENT} * n_words")).checkpoint()

    length = F.floor(CLASSES * F.log2(F.greatest("n_tokens", F.lit(1))))
    measured = measured.withColumn("language", F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))).withColumn("length", length)
    like = ["language", "length"]
    limits = _limits(measured.where("NOT base_failed")).join(measured.groupBy(like).agg(F.count(F.lit(1)).alias("rows")), like)
    out = join_unique(measured, limits.checkpoint(), like, measured.count(), "left")
    fits = F.coalesce((F.col("chars_per_token") >= F.col("chars_per_token_limit"))
                      & (F.col("token_entropy") >= F.col("token_entropy_limit"))
                      & (F.col("byte_share") <= F.col("byte_share_limit")), F.lit(True))
    return out.withColumn("kept", ~F.col("base_failed") & fits).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "n_tokens", "chars_per_token", "byte_share", "token_entropy", "text_hash")


def well_formed(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    good = judged(docs, **options).where("kept").select(F.col("doc_id").alias("__its_id"), F.col("text_hash").alias("__its_hash"))
    key = F.col("doc_id").eqNullSafe(F.col("__its_id")) & (F.xxhash64("text") == F.col("__its_hash"))
    return docs.join(good, key, "left_semi")


def run_tokenizer_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judged(spark.read.parquet(f"{base_dir}/documents.parquet"))
