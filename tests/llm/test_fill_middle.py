"""Rearranged texts against a plain version that cuts whole strings."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from adlake.llm import fill_middle


def plain_output(doc_id: int | None, text: str, percent: int) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(p) for p in (lines[:low], lines[low:high], lines[high:]))
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("size", "percent"), [(fill_middle.FRAME_BYTES, 100), (40, 100), (7, 60)])
def test_outputs_equal_plain_cuts_and_restore_the_text(spark, size, percent):
    rng = random.Random(size)
    # Made up for the test: marks inside texts, empty and very long lines, other scripts, other line breaks.
    texts: list = [None, "", "\n", "\n\n\n", "one", "one\n", "a <P> b\nc", "<P", "S>\n<\n>", "x\r\ny z\n", "é" * 500, "日本語\n" * 50]
    texts += ["".join(rng.choice(["\n", "word ", "é", "\n\n", "a longer piece of text "]) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    rows = [*enumerate(texts), (None, texts[-1]), (3, texts[-2])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, output string")
    filled = fill_middle.fill_middle(fill_middle.framed(df, size), percent=percent)
    output, original = fill_middle.digest_columns(F.col("output"), F.col("form"))
    got = filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", fill_middle.whole_text(F.col("output")), output, original).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    wanted = [(i, *out, sha(out[-1]), sha(t or "")) for i, t in rows for out in [plain_output(i, t or "", percent)]]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, wanted))
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_only_frames_with_a_cut_are_opened():
    text = b"".join(b"line %d\n" % i for i in range(1000))
    frames, n, chars = fill_middle.frames_of(text, 100)
    document = fill_middle.Document(frames, n, chars)
    start, end = document.place(300), document.place(800)
    middle = document.between(start, end)
    assert b"".join(fill_middle.opened(middle)) == b"".join(b"line %d\n" % i for i in range(300, 800))
    assert len(document.opened) <= 2 < len(middle)


def test_an_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.fill_middle(fill_middle.framed(df)).count() == 0
