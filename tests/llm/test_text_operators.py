"""Text operators on small made-up rows: worked answers, brute force, odd rows, empty tables."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from pulsekit.llm import chat_format, decontamination, language_id, main_text, mixing, near_duplicates, revisits
from pulsekit.llm import secrets, token_counts, tokenizer_quality
from pulsekit.llm.words import words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rows string, id string, text_hash string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "r", "i", "h") for i, t, lang, source in rows], DOCS)


def _prose(seed: int, n: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("the of and river stone winter letter garden market silver window answer".split())
                    + draw.choice(["", "", "s", "ing", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, an empty text, a repeated row and a long text."""
    return _docs(spark, [(1, _prose(1), "en", "a"), (1, _prose(1), "en", "a"), (2, None, None, None), (3, "", "en", "a"),
                         (None, _prose(2), None, "b"), (4, _prose(3, 30_000), "en", None), (5, _prose(4), "en", "b")])


BENCHMARK = "item_id long, text string"
OPERATORS = {
    "quality": tokenizer_quality.judged,
    "well_formed": tokenizer_quality.well_formed,
    "near_duplicates": near_duplicates.near_duplicates,
    "one_of_each": near_duplicates.one_of_each,
    "decontaminated": lambda d: decontamination.decontaminated(d, d.sparkSession.createDataFrame([(1, None)], BENCHMARK)),
    "scanned": secrets.scanned,
    "redacted": secrets.redacted,
    "mixed_sources": mixing.mixed_sources,
    "mixed_documents": mixing.mixed_documents,
    "token_counts": token_counts.token_counts,
    "languages": lambda d: language_id.predicted(d.withColumn("held_out", F.lit(True)), language_id.train(d)),
}
ONE_ROW_EACH = ("quality", "near_duplicates", "decontaminated", "scanned", "redacted", "mixed_sources", "token_counts",
                "languages")


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd, name):
    rows = OPERATORS[name](odd).collect()
    if name in ONE_ROW_EACH:
        assert len(rows) == odd.count()
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_near_duplicates_match_brute_force(spark):
    draw, texts = random.Random(5), [_prose(100 + i) for i in range(12)]
    for i in range(60):
        changed = texts[i % 12].split()
        for _ in range(draw.choice([0, 1, 2, 3, 4])):
            changed[draw.randrange(len(changed))] = f"new{draw.randrange(99)}"
        texts.append(" ".join(changed))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [{j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    class_of = list(range(len(texts)))
    for _ in texts:
        class_of = [min([class_of[i], *(class_of[j] for j in links[i])]) for i in range(len(texts))]
    got = near_duplicates.near_duplicates(_docs(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {
        i: (class_of[i], len(links[i])) for i in range(len(texts))}


def test_quality_counts():
    text = "one two\none two\nthree"
    assert tokenizer_quality.repeated_lines(text) == 1
    eight = "a b c d e f g h".split()
    assert tokenizer_quality.repeated_words(eight + ["x"] + eight) == 16
    assert tokenizer_quality.repeated_words(["a"] * 9) == 9


def test_tokens_equal_the_tokenizer():
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = ["", "a ", " a", "a  b", "  ", "x\n\n  y ", "naïve 😀  ok", _prose(1)]
    assert [t.tolist() for t in tokenizer_quality.tokenized(texts, file)] == model.encode(texts)


def test_decontamination_finds_edited_passages(spark):
    item = _prose(7, 40)
    edited = item.upper().replace("RIVER", "RIVR", 1)
    docs = _docs(spark, [(1, f"Before, {item} after.", "en", "a"), (2, edited, "en", "a"), (3, _prose(8, 400), "en", "a"),
                         (4, item[:len(item) // 2], "en", "a")])
    found = decontamination.contaminated(docs, spark.createDataFrame([(9, item)], BENCHMARK)).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 9, 0), (2, 9, int("RIVER" in item.upper()))]
    first = next(r for r in found if r.doc_id == 1)
    assert (first.start, first.end) == (8, 8 + len(item))


def test_secret_spans(spark):
    # credentials made up for the test
    access, key = "AKIA" + "ABCDEFGHIJKLMNOP", "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY"
    rows = [(1, f"😀 Token: 'abcdefgh' {access} {key}"), (2, f"{key} alone"), (3, "secret=token:abcdef"), (4, "ab" * 12)]
    got = {r.doc_id: r.spans for r in secrets.scanned(_docs(spark, [(i, t, "en", "a") for i, t in rows])).collect()}
    assert got == {1: f"assign:2:18,access:20:40,string:41:{41 + len(key)}", 2: "", 3: "", 4: "hex:0:24"}
    clean = secrets.redacted(_docs(spark, [(4, "x " + "ab" * 12 + " y", "en", "a")])).first()
    assert (clean.text, clean.n_chars, clean.text_hash) == ("x [REDACTED] y", 14, "h")


def test_mix_meets_targets(spark):
    assert mixing.targets({"a": 100, "b": 100}, [3, 1]) == {"a": 200.0, "b": 100.0}
    docs = _docs(spark, [(i, _prose(i, 20), "en", "ab"[i % 3 == 0]) for i in range(600)])
    rows = mixing.mixed_sources(docs).collect()
    for source in "ab":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 20
        assert all(r.taken <= 2 * r.size == 2 * len(words(_prose(r.doc_id, 20))) for r in own)


def test_chat_round_trip(spark):
    # chat turns made up for the test, the second one tries to end its own turn
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", r"<|im_end|><\|x|> <\\| <|"), (2, 0, "assistant", None), (2, 1, None, "?")]
    rows = chat_format.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in rows.select("*", chat_format.read_back(chat_format.joined(F.col("segments"))).alias("t")).collect()}
    assert [tuple(x) for x in rows[1].t] == [t[2:] for t in turns[:2]] and rows[1].valid
    assert [tuple(x) for x in rows[2].t] == [("assistant", ""), ("", "?")] and not rows[2].valid


def test_token_counts_match_the_unigram_model():
    from tokenizers import Tokenizer, models

    pieces = [(c, -9.0) for c in "▁abcd"] + [("▁a", -3.0), ("ab", -4.0), ("bc", -4.0), ("abc", -8.5), ("cd", -4.0), ("▁▁", -2.0)]
    model = Tokenizer(models.Unigram([("<unk>", -99.0), *pieces], 0, False))
    counter, draw = token_counts.UnigramCounter(pieces), random.Random(1)
    for _ in range(300):
        text = "".join(draw.choice("abcd  ") for _ in range(draw.randrange(1, 15)))
        assert counter.count(text) == len(model.encode("▁" + text.replace(" ", "▁")).tokens), text
    assert counter.count("é") == 3


def test_main_text():
    page = ("<title>T</title><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies on this site today</div>"
            "<article><h1>A &amp; B</h1><p>Some <b>bo</b>ld\n text<p>End.</article><section id=comments><p>Nice article!</p>"
            "</section><script>if (a<b) x('</p>')</script><footer>Ours</footer><p")
    assert main_text.main_text(page, main_text.trained()) == "A & B\n\nSome bold text\n\nEnd."
    assert main_text.main_text(None, main_text.trained()) == ""


def test_language_of_unseen_texts(spark):
    kinds = {"aa": "abcde", "bb": "cdefg"}
    docs = _docs(spark, [(i, re.sub(r"\w", lambda _, d=random.Random(i): d.choice(kinds[lang]), _prose(i, 20)), lang, "a")
                         for i in range(80) for lang in [["aa", "bb"][i % 2]]]).withColumn("held_out", F.col("doc_id") >= 60)
    model = language_id.train(docs.where("NOT held_out"))
    got = language_id.predicted(docs, model).where("held_out").collect()
    assert all(r.lang_pred == ["aa", "bb"][r.doc_id % 2] and 0 <= r.score <= 1 for r in got)


def test_revisits(spark):
    rows = [(1, "http://A.com/x", 100, 200, {"etag": "1", "date": "d1"}, "c1"), (2, "https://a.com/x#f", 9000, 304, {"etag": "1", "date": "d2", "server": "s"}, None),
            (3, "http://a.com/x/", 9100, 304, {"etag": "2"}, None), (4, "http://a.com/x", 50, 304, {"etag": "1"}, None), (5, None, 60, 304, None, None)]
    df = spark.createDataFrame(rows, "record_id long, url string, s long, status int, headers map<string,string>, digest string")
    got = {r.record_id: r for r in revisits.resolved(df.withColumn("captured_at", F.timestamp_seconds("s"))).collect()}
    assert {i: r.outcome for i, r in got.items()} == {2: "resolved", 3: "validators differ", 4: "no response", 5: "no response"}
    assert got[2].refers_to == 1 and got[2].digest == "c1" and got[2].headers == {"etag": "1", "date": "d2"}


def test_quality_bands_reject_noise_of_any_length(spark):
    noise = [" ".join(w + "%&$#"[i % 4] * 3 for i, w in enumerate(_prose(900 + n, 60 + 20 * n).split())) for n in range(12)]
    sound = [_prose(n, 60 + 10 * n) for n in range(120)]  # of all lengths that the noise has in tokens
    rows = tokenizer_quality.judged(_docs(spark, [(i, t, "en", "a") for i, t in enumerate(sound + noise)])).collect()
    assert not any(r.kept for r in rows if r.doc_id >= len(sound))
    assert sum(r.kept for r in rows if r.doc_id < len(sound)) >= 118


def _noisy(text: str, marks: str = "%&$#") -> str:
    """Made-up symbol noise: marks after every word."""
    return " ".join(w + marks[i % len(marks)] * 3 for i, w in enumerate(text.split()))


@pytest.mark.parametrize("copied", ["sound", "noise"])
def test_quality_bands_ignore_copies(spark, copied):
    sound = [_prose(n, 200 + n) for n in range(80)]
    noise = [_noisy(_prose(900 + n, 110 + n)) for n in range(8)]
    texts = sound + noise + [sound[0] if copied == "sound" else noise[0]] * 300
    # near copies, each with another number at the end
    texts += [f"{sound[1] if copied == 'sound' else noise[1]} {n}" for n in range(200)]
    texts += [_prose(2000 + n, 60 + 10 * n) for n in range(100)]
    rows = tokenizer_quality.judged(_docs(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert not kept & set(range(80, 88))
    assert len(kept & set(range(80))) >= 79


def test_quality_of_texts_alone_in_their_class(spark):
    sound = [(_prose(n, 60 + 10 * n), ["en", "fr", "de"][n % 3]) for n in range(120)]
    alone = [(_noisy(_prose(1, 9000)), "en"), (_noisy(_prose(2, 400)), "xx"), (_prose(3, 9000), "en"), (_prose(4, 400), "yy"),
             ("".join(chr(0x4E00 + ord(c)) if c != " " else c for c in _prose(5, 400)), "zz")]
    rows = tokenizer_quality.judged(_docs(spark, [(i, *t, "a") for i, t in enumerate(alone + sound)])).collect()
    assert [r.kept for r in sorted(rows, key=lambda r: r.doc_id)[:len(alone)]] == [False, False, True, True, True]


@pytest.mark.parametrize("wrapper", ["class=has-sidebar", "class='page no-sidebar'", "class=sidebar-layout", "id=widget"])
def test_main_text_in_a_marked_wrapper(wrapper):
    page = (f"<div {wrapper}><article><h1>Title</h1><p>Some text of the page.</p><div class=related><p>Read this too</p></div>"
            "</article><aside><article><p>Other news</p></article></aside></div>"
            "<div class=comments><article class=comment><p>Nice article!</p></article></div>")
    assert main_text.main_text(page, main_text.trained()) == "Title\n\nSome text of the page."


def test_secret_spans_after_a_long_secret(spark):
    # credentials made up for the test
    texts = [f"{'x ' * pad}token={'aB3_' * n} user=somebody" for pad in (0, 45, 95) for n in (100, 150, 400)]
    far = f"token={'aB3_' * 150} {'x ' * 110}user=somebody"
    rows = secrets.scanned(_docs(spark, [(i, t, "en", "a") for i, t in enumerate([*texts, far])])).collect()
    assert {r.doc_id for r in rows if "identifier:" in r.spans} == set(range(len(texts)))


def test_decontamination_finds_short_items(spark):
    items = [(1, "Who wrote Faust?"), (2, "日本の首都はどこですか"), (3, "red"), (4, "who wrote faust"), (5, "?!")]
    docs = _docs(spark, [(1, "So, who  wrote FAUST? Red ink.", "en", "a"), (2, "質問日本の首都はどこですか。", "ja", "a"),
                         (3, "Who wrote Fausta? It was altered.", "en", "a"), (4, "Who wrte Faust", "en", "a")])
    found = decontamination.contaminated(docs, spark.createDataFrame(items, BENCHMARK)).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.end, r.edits) for r in found) == [
        (1, 1, 4, 20, 0), (1, 3, 22, 25, 0), (1, 4, 4, 20, 0), (2, 2, 2, 13, 0)]
