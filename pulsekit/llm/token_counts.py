"""Token counts of a unigram tokenizer without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character.  The best segmentation is then found by dynamic programming that
carries only the best score and its number of pieces.  Ties go to the piece
that starts first, as in the tokenizer itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pulsekit.llm.words import small_batches

SPACE = "▁"
#: How far the score of an unknown character lies below the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers.
REMEMBERED = 300_000


class UnigramCounter:
    """Counts tokens for pieces with scores; unknown characters become one token per UTF-8 byte."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        if any(SPACE in p.lstrip(SPACE) for p, _ in pieces):
            raise ValueError("a piece continues beyond a space; words can't be counted one by one")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.characters = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def segment(self, text: str) -> int:
        """Pieces in the best segmentation of ``text``, whose spaces are already marked."""
        low = float("-inf")
        score, count = [0.0] + [low] * len(text), [0] * (len(text) + 1)
        matches, more = self.automaton.iter(text), True
        at = 0
        pending = next(matches, None)
        while at < len(text):
            best, pieces = low, 0
            while pending is not None and pending[0] == at:  # longest first, so the first start wins a tie
                size, value = pending[1]
                value += score[at + 1 - size]
                if value > best:
                    best, pieces = value, count[at + 1 - size] + 1
                pending = next(matches, None)
            if text[at] not in self.characters and score[at] + self.unknown > best:
                best, pieces = score[at] + self.unknown, count[at] + len(text[at].encode())
            at += 1
            score[at], count[at] = best, pieces
        return count[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null and empty texts have none."""
        if not text:
            return 0
        total, spaces = 0, 0
        for i, word in enumerate(text.split(" ")):
            spaces += 1
            if not word:
                continue
            key = word if spaces == 1 else SPACE * (spaces - 1) + word
            n = self.known.get(key)
            if n is None:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                n = self.known[key] = self.segment(SPACE + key)
            total += n
            spaces = 0
        return total + (self.segment(SPACE * spaces) if spaces else 0)


def pieces_of(file: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model with their scores."""
    import sentencepiece

    m = sentencepiece.SentencePieceProcessor(model_file=file)
    return [(m.id_to_piece(i), m.get_score(i)) for i in range(m.get_piece_size())
            if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_tokens and n_chars of every row of ``docs`` (doc_id, text).

    ``vocabulary`` is a sentencepiece model whose pieces and scores are read
    as a unigram vocabulary; by default piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names.
    """
    file = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = UnigramCounter(pieces_of(file))
        for batch in small_batches(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "n_tokens": [counter.count(t) for t in batch["text"]],
                                "n_chars": [len(t) if t else 0 for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_tokens long, n_chars long")


def run_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document."""
    return token_counts(spark.read.parquet(f"{base_dir}/documents.parquet"))
