"""Language identification: sparse logistic regression on TF-IDF character n-grams.

The model is trained with follow-the-regularised-leader and elastic-net
penalties on a bounded sample of labelled text windows.  Document frequencies
come from all labelled documents.  A temperature fitted on windows that the
training did not see makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.words import mixed

#: N-grams of 1 to 3 characters share this many features.
FEATURES, LONGEST = 1 << 15, 3
#: The sample: windows of so many characters, and so many windows for each language.
WINDOW, WINDOWS_PER_LANGUAGE = 400, 1500
#: Learning rate, its offset, L1 and L2 penalties, and passes over the sample.
ALPHA, BETA, L1, L2, PASSES = 0.5, 1.0, 0.002, 0.001, 2


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each feature occurs in the lower-case text, or None if it has no letter."""
    if not any(map(str.isalpha, text)):
        return None
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    counts, h = np.zeros(FEATURES, np.int64), np.zeros(len(codes), np.uint64)
    for n in range(1, LONGEST + 1):
        h = mixed(h[:len(codes) - n + 1] * np.uint64(31) + codes[n - 1:] + np.uint64(n))
        counts += np.bincount((h & np.uint64(FEATURES - 1)).astype(np.int64), minlength=FEATURES)
        h = h[:-1]
    return counts


def _vector(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(counts)
    x = np.log1p(counts[at]) * idf[at]
    return at, x / max(np.linalg.norm(x), 1e-12)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max())
    return e / e.sum()


def fit(samples: list[tuple[str, str]], idf: np.ndarray) -> LanguageModel:
    """Train on (language, text) pairs; every fifth pair is kept for the temperature."""
    languages = sorted({lang for lang, _ in samples})
    rows = [(languages.index(lang), *_vector(c, idf)) for lang, t in samples if (c := ngram_counts(t)) is not None]
    held, rows = rows[::5], [r for i, r in enumerate(rows) if i % 5]
    z, n = np.zeros((FEATURES, len(languages))), np.zeros((FEATURES, len(languages)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    for _ in range(PASSES):
        for label, at, x in rows:
            w = weights(z[at], n[at])
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / ALPHA * w
            n[at] = more
    w = weights(z, n)
    logits = [(label, x @ w[at]) for label, at, x in held]
    loss = {t: -sum(np.log(max(_softmax(v / t)[label], 1e-12)) for label, v in logits)
            for t in np.geomspace(0.02, 5, 60)}
    return LanguageModel(languages, idf, w, float(min(loss, key=loss.get)))


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                if text and (counts := ngram_counts(text)) is not None:
                    seen += counts > 0
                    n += 1
        yield pd.DataFrame({"feature": np.arange(FEATURES + 1), "n": np.r_[seen, n]})

    sums = docs.select("text").mapInPandas(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    out = np.zeros(FEATURES + 1)
    for feature, n in sums.collect():
        out[feature] = n
    return np.log((1 + out[-1]) / (1 + out[:-1])) + 1


def train(docs: DataFrame) -> LanguageModel | None:
    """Fit a model on the rows of ``docs`` (doc_id, text, lang) that have a language; None if there are none.

    At most about 1,500 windows of 400 characters per language are read, one
    from each document that a hash of its id selects.
    """
    labelled = docs.where("lang IS NOT NULL AND length(text) > 0")
    share = F.least(F.lit(1.0), WINDOWS_PER_LANGUAGE / F.count(F.lit(1)))
    shares = {r[0]: r[1] for r in labelled.groupBy("lang").agg(share).collect()}
    if not shares:
        return None
    chance = F.element_at(F.create_map(*(F.lit(v) for pair in shares.items() for v in pair)), F.col("lang"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) / 1e6 < chance
    start = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    sample = labelled.where(drawn).select("doc_id", "lang", F.substring(
        F.col("text"), start.cast("int"), F.lit(WINDOW)).alias("text"))
    rows = sorted(sample.collect(), key=lambda r: ((r["doc_id"] or 0) * 2654435761 % 2**32, r["text"]))
    return fit([(r["lang"], r["text"]) for r in rows], _document_frequencies(labelled))


def predicted(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` (doc_id, held_out, text) with lang_pred and score instead of the text.

    A null text, one without letters, and any text without a model are
    ``und`` with score 0.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                counts = ngram_counts(text) if text and model else None
                if counts is None:
                    found.append(("und", 0.0))
                    continue
                at, x = _vector(counts, model.idf)
                p = _softmax(x @ model.weights[at] / model.temperature)
                found.append((model.languages[int(p.argmax())], float(p.max())))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"],
                                "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select("doc_id", "held_out", "text").mapInPandas(
        run, "doc_id long, held_out boolean, lang_pred string, score double")


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, never takes part in training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def run_language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, from a model trained on four fifths of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").withColumn("held_out", held_out())
    return predicted(docs, train(docs.where("NOT held_out").select("doc_id", "text", "lang")))
