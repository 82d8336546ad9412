"""The whole pipeline on documents with planted copies, a benchmark item and a secret. All texts are made up for the test."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.test_text_operators import _prose

SECRET = "Zk39fhQ81mmXw02LpQ7t"


def test_planted_documents(spark, scratch_dir):
    clean = {i: _prose(i) for i in range(60)}
    item = _prose(1000, 40)
    planted = {
        100: clean[0], 101: clean[0],  # exact copies
        102: clean[1] + " end",  # a near copy
        103: _prose(103, 60) + " " + item + " " + _prose(104, 60),
        104: _prose(105, 60) + f" password = {SECRET} " + _prose(106, 60),
        105: None, 106: "",
    }
    rows = [(i, text, "en", "web", len(text or "")) for i, text in (clean | planted).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    out = corpus_pipeline.run(spark, scratch_dir).collect()
    texts = {r.doc_id: r.text for r in out}
    assert len(texts.keys() & {0, 100, 101}) == 1 and len(texts.keys() & {1, 102}) == 1
    assert len(texts.keys() & set(range(2, 60))) >= 55
    assert not texts.keys() & {103, 105, 106}
    assert 104 in texts and SECRET not in texts[104]
    assert all(texts[i] == clean[i] for i in texts if i in clean)
    assert len({(r.doc_id, r.copy) for r in out}) == len(out)
