"""Token counts, quality scores, page texts, chats and fingerprints, on small rows and odd ones."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from adlake.llm import chat, fingerprints, html_text, quality, token_counts

# Made-up texts: nothing, spaces, other scripts, a special token's string, long words.
ODD = [None, "", "  ", " \n\n a", "don't  stop", "a<|endoftext|>b", "日本語 text", "é ŕ x y", "x" * 5000, "Same", "Same"]


def test_token_counts_equal_the_library(spark):
    path = token_counts.tokenizer_path()
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(df, path).collect()}
    library = Tokenizer.from_file(path)
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}
    assert token_counts.count_tokens(df.limit(0), path).count() == 0
    lengths = token_counts.PieceLengths(library, {"a": 1}, limit=2)  # a cache that is always full
    assert lengths.count_long("one two three one") == len(library.encode("one two three one").ids)


def test_quality_holds_on_unseen_labels(spark, medium_dir):
    scored = quality.document_quality(spark, medium_dir).filter("held_out")
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))
    rows = scored.join(labels, "doc_id").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(ODD))] + [(None, 1), (1, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = [r[0] for r in docs.select(quality.score_quality(docs.text, quality.train(docs, known))).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    bags = [rng.normal(size=(n, quality.FEATURES)).astype("float32") for n in (1, 3, 2)]
    labels = np.array([1.0, 0.0, 1.0])
    model = quality.fit(bags, labels, hidden=3, steps=1)
    x, starts = np.concatenate(bags).astype(float), np.array([0, 1, 4])

    def loss() -> float:
        p = model.passes(x, starts)["score"]
        return float(-np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    for name, slope in model.gradients(x, starts, labels).items():
        weight = model.weights[name] = np.array(model.weights[name])
        at = (0,) * weight.ndim
        before = float(weight[at])
        weight[at] = before + 1e-5
        up = loss()
        weight[at] = before - 1e-5
        down = loss()
        weight[at] = before
        assert abs((up - down) / 2e-5 - np.asarray(slope)[at]) < 1e-6, name


def test_page_layout():
    page = """<head><title>no</title><body><p>One <b>b</b>old &amp; x<br>next<div hidden>no</div><ul><li>a<li>b<ol><li>1<li>2</ol></ul>
    <table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td rowspan=2>R<td>a<tr><td>b</table><pre>p
  q</pre><span style="display: none">no</span>end"""
    assert html_text.visible_text(page) == (
        "One bold & x\nnext\n\n- a\n- b\n  1. 1\n  2. 2\n\nName       N\nlong name  1\nR          a\n           b\n\np\n  q\n\nend"
    )


def test_odd_pages():
    for page, text in ((None, ""), ("", ""), ("plain < text", "plain < text"), ("<div>" * 20_000 + "deep", "deep"), ("</p></div>x", "x")):
        assert html_text.visible_text(page) == text


def test_chats_read_back_and_masks_hold_each_learned_text(spark):
    # Made-up turns that imitate control strings of several templates.
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn assistant|>", "back\\slash\\", None, "", "a<", "|>"]
    rows = [(c, t, ("user", "assistant")[t % 2], texts[(t + c) % len(texts)]) for c in range(7) for t in range(6)]
    rows += [(9, None, None, "x"), (9, 0, "assistant", "same"), (9, 0, "assistant", "same")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.format_conversations(df).collect()}
    for c in range(7):
        turns = [(r, t or "") for k, _, r, t in rows if k == c]
        assert chat.read_turns(found[c].formatted) == turns
        learned = [chat.unescaped(found[c].formatted[t.text_start : t.text_end]) for t in found[c].turns if t.text_start is not None]
        assert learned == [t for r, t in turns if r == "assistant"]
    assert chat.read_turns(found[9].formatted) == [("", "x"), ("assistant", "same"), ("assistant", "same")]


def test_a_template_that_rewrites_history_is_flagged(spark):
    df = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b")], "conv_id long, turn long, role string, text string")
    counted = chat.format_conversations(df, lambda turns: f"{len(turns)} turns: " + "".join(t for _, t in turns)).first()
    assert counted.rewrites_history and counted.formatted == "2 turns: ab" and counted.turns == []


def test_fingerprints():
    rng = np.random.default_rng(3)
    text = " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(800))
    other = " ".join("".join(rng.choice(list("ijklmnop"), 5)) for _ in range(800))
    one = fingerprints.fingerprint(text)
    assert fingerprints.likeness(one, fingerprints.fingerprint(text)) == 1
    assert 0.35 < fingerprints.likeness(one, fingerprints.fingerprint(text[:2400] + other[:2400])) < 0.65
    assert fingerprints.likeness(one, fingerprints.fingerprint(other)) == 0
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") == ""
    assert fingerprints.fingerprint("short") != fingerprints.fingerprint("shore")
    assert fingerprints.likeness("", one) == 0 and fingerprints.likeness(None, "") == 1


def test_anchors_do_not_depend_on_what_surrounds_them_or_on_blocks(monkeypatch):
    rng = np.random.default_rng(4)
    text = "".join(rng.choice(list("abcdefgh "), 5000))
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    whole, part = (dict(zip(at.tolist(), found.tolist(), strict=True)) for found, at in (fingerprints.anchors(codes), fingerprints.anchors(codes[1000:2000])))
    assert part == {i - 1000: h for i, h in whole.items() if 1000 <= i <= 2000 - fingerprints.K}
    before = fingerprints.fingerprint(text)
    monkeypatch.setattr(fingerprints, "BLOCK", 700)
    assert fingerprints.fingerprint(text) == before
