"""Fill-in-the-middle texts from documents kept as seekable compressed frames.

``framed`` stores a text as independent zstandard frames, each with the number of lines and
characters that end before it. ``fill_middle`` cuts documents between lines and puts the parts in
another order, so that a model learns to write the middle from what stands around it:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is

The counts lead to the frames that hold the two cuts. Only those are decompressed; all others go into the
output as they are. Texts are read back frame by frame.

* A line ends with its line feed; what follows the last one is a line too. A text of n lines has
  n + 1 places for a cut, and both cuts may fall on one place.
* The cuts and the form depend on the document's id alone, so a rerun gives the same output.
* Empty texts, null ones (which count as empty) and texts that hold a mark stay plain.
* Documents without an id are cut like one whose id is an empty text. Rows that share an id are cut each on
  their own. Other columns don't come along. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.tables import stored
from adlake.sources.raw import read_table

PREFIX, SUFFIX, MIDDLE = MARKS = (b"<P>", b"<S>", b"<M>")
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
FRAME_BYTES = 1 << 16
FRAME = pa.struct({"lines_before": pa.int64(), "chars_before": pa.int64(), "data": pa.binary()})
FRAMED = "doc_id long, n long, n_chars long, marked boolean, frames array<struct<lines_before: long, chars_before: long, data: binary>>"
FILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"


def characters(data: bytes) -> int:
    """Code points that start in a piece of UTF-8."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def frames_of(text: bytes, size: int = FRAME_BYTES) -> tuple[list[dict], int, int]:
    """Frames of about ``size`` bytes, after a line where one ends in time, and all lines and characters."""
    frames, start, lines, chars = [], 0, 0, 0
    pack = zstandard.ZstdCompressor().compress
    while start < len(text):
        end = start + size
        if end < len(text):
            end = text.rfind(b"\n", start, end) + 1 or end
        piece = text[start:end]
        frames.append({"lines_before": lines, "chars_before": chars, "data": pack(piece)})
        lines, chars, start = lines + piece.count(b"\n"), chars + characters(piece), end
    return frames, lines + (len(text) > 0 and not text.endswith(b"\n")), chars


def framed(docs: DataFrame, size: int = FRAME_BYTES) -> DataFrame:
    """Documents as frames; ``n`` counts lines, ``marked`` tells whether the text holds a mark."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frames, lines, chars, marked = [], [], [], []
            for value in batch["text"]:
                text = value.as_py() or b""
                for column, found in zip((frames, lines, chars), frames_of(text, size), strict=True):
                    column.append(found)
                marked.append(any(m in text for m in MARKS))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lines, pa.int64()), pa.array(chars, pa.int64()), pa.array(marked), pa.array(frames, pa.list_(FRAME))],
                ["doc_id", "n", "n_chars", "marked", "frames"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(rows, FRAMED)


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four even 32-bit numbers for a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


class Document:
    """A framed text that is opened only where it is cut."""

    def __init__(self, frames: list[dict], n: int, n_chars: int) -> None:
        self.frames, self.n, self.n_chars = frames, n, n_chars
        self.opened: dict[int, bytes] = {}

    def opened_frame(self, at: int) -> bytes:
        if at not in self.opened:
            self.opened[at] = zstandard.ZstdDecompressor().decompress(self.frames[at]["data"])
        return self.opened[at]

    def place(self, lines: int) -> tuple[int, int, int]:
        """Where the first ``lines`` lines end: frame, byte in it, and characters before."""
        if lines == 0:
            return 0, 0, 0
        if lines == self.n:
            return len(self.frames), 0, self.n_chars
        at = bisect_left(self.frames, lines, key=lambda f: f["lines_before"]) - 1
        piece = self.opened_frame(at)
        ends = np.flatnonzero(np.frombuffer(piece, np.uint8) == ord("\n"))
        end = int(ends[lines - self.frames[at]["lines_before"] - 1]) + 1
        return at, end, self.frames[at]["chars_before"] + characters(piece[:end])

    def between(self, start: tuple, end: tuple) -> list[bytes]:
        """Frames from one place to another; whole ones as they are stored."""
        (first, skipped, _), (last, kept, _) = start, end
        pack = zstandard.ZstdCompressor().compress
        if first == last:
            return [pack(self.opened_frame(first)[skipped:kept])] if skipped < kept else []
        out = [f["data"] for f in self.frames[first:last]]
        if skipped:
            rest = self.opened_frame(first)[skipped:]
            out[:1] = [pack(rest)] if rest else []
        return out + ([pack(self.opened_frame(last)[:kept])] if kept else [])


def fill_middle(store: DataFrame, seed: int = 7, percent: int = 100, percent_spm: int = 50) -> DataFrame:
    """Each framed document rearranged, its output as frames that ``whole_text`` reads.

    ``percent`` of the documents are rearranged, ``percent_spm`` of those with the suffix first. Characters of the
    prefix and the middle are null where the form is plain.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = {m: zstandard.ZstdCompressor().compress(m) for m in MARKS}
        for batch in batches:
            forms, prefixes, middles, outputs = [], [], [], []
            for doc_id, n, n_chars, marked, frames in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                one, other, chance, which = draws(doc_id, seed)
                if not frames or marked or chance % 100 >= percent:
                    forms.append("plain")
                    prefixes.append(None)
                    middles.append(None)
                    outputs.append([f["data"] for f in frames])
                    continue
                text = Document(frames, n, n_chars)
                start, end = (text.place(k) for k in sorted((one % (n + 1), other % (n + 1))))
                parts = {PREFIX: text.between((0, 0, 0), start), MIDDLE: text.between(start, end), SUFFIX: text.between(end, text.place(n))}
                forms.append("spm" if which % 100 < percent_spm else "psm")
                prefixes.append(start[2])
                middles.append(end[2] - start[2])
                outputs.append([frame for mark in ORDERS[forms[-1]] for frame in (marks[mark], *parts[mark])])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n"], pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()), pa.array(outputs, pa.list_(pa.binary()))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return store.mapInArrow(rows, FILLED)


def opened(frames: Iterable[bytes]) -> Iterator[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(f) for f in frames)


def whole_text(output: Column) -> Column:
    """The text of a column of frames."""
    return F.pandas_udf(lambda rows: pd.Series([b"".join(opened(r)).decode() for r in rows], dtype="object"), "string")(output)


def restored(output: Iterable[bytes], form: str) -> Iterator[bytes]:
    """The original text, piece by piece, from a document's output and form."""
    if form == "plain":
        yield from opened(output)
        return
    parts: dict[bytes, list[bytes]] = {}
    for frame in output:
        (piece,) = opened([frame])
        if piece in MARKS:  # no text with a mark is rearranged
            part = parts[piece] = []
        else:
            part.append(frame)
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from opened(parts[mark])


def digest(pieces: Iterable[bytes]) -> str:
    total = hashlib.sha256()
    for piece in pieces:
        total.update(piece)
    return total.hexdigest()


def digest_columns(output: Column, form: Column) -> tuple[Column, Column]:
    """SHA-256 of the output and of the text restored from it, to check a stored corpus."""

    def outputs(rows: pd.Series) -> pd.Series:
        return pd.Series([digest(opened(r)) for r in rows], dtype="object")

    def originals(rows: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([digest(restored(r, f)) for r, f in zip(rows, forms, strict=True)], dtype="object")

    return F.pandas_udf(outputs, "string")(output), F.pandas_udf(originals, "string")(output, form)


def filled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle, with digests of its output and of the text restored from it."""
    filled = fill_middle(stored(framed(read_table(spark, sf_dir, "documents")), "framed-documents"))
    output, original = digest_columns(F.col("output"), F.col("form"))
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", output.alias("output_sha256"), original.alias("restored_sha256"))
