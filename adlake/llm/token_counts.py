"""Token counts of texts under a byte-level BPE tokenizer, without a shuffle.

A byte-level BPE never merges across pre-tokens (words, numbers, runs of
punctuation or spaces), so a text's token count is the sum of its pre-tokens'
lengths. Two tiers answer almost every pre-token:

1. a compact table of frequent pre-tokens with their lengths, made on the driver
   from the tokenizer's own vocabulary (whose size bounds it) and broadcast once;
2. a cache in each Python worker, which encodes a miss once with the tokenizer.

Each text is counted in the task that scanned it. Texts with characters whose class
differs between Unicode versions, or with the string of a special token, are encoded
whole by the tokenizers library, so counts always equal the library's.

Null and empty texts have 0 tokens. Repeated rows are each counted on their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlake.sources.raw import read_table

PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Up to Cyrillic, general punctuation, currency signs: classes on which Unicode versions agree.
STABLE = [(0x0, 0x52F), (0x2000, 0x206F), (0x20A0, 0x20BF)]
OTHER_CHARACTER = regex.compile("[^" + "".join(f"{chr(a)}-{chr(b)}" for a, b in STABLE) + "]")

CACHE_ENTRIES = 1_000_000
LONG_TEXT = 1_000_000
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


class PieceLengths(dict):
    """Tokens per pre-token: the frequent table first, then each miss as it is encoded.

    ``limit`` bounds the memory: a full cache starts again from the frequent table.
    """

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int], limit: int = CACHE_ENTRIES) -> None:
        super().__init__(frequent)
        self.tokenizer, self.frequent, self.limit = tokenizer, frequent, limit + len(frequent)
        specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, pieces: set[str]) -> None:
        """Make room if the cache is full, then encode the pieces that it lacks."""
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        missing = list(pieces - self.keys())
        self.update(zip(missing, self.encoded(missing), strict=True))

    def known_split(self, text: str) -> bool:
        return bool(self.frequent) and not OTHER_CHARACTER.search(text) and not self.special.search(text)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, which together should be a few megabytes."""
        split = [PRETOKEN.findall(t) if self.known_split(t) else None for t in texts]
        self.learn(set().union(*(s for s in split if s)))
        return [self.encoded([t])[0] if s is None else sum(map(self.__getitem__, s)) for s, t in zip(split, texts, strict=True)]

    def count_long(self, text: str) -> int:
        """Tokens of one very long text, whose pieces are never held all at once."""
        if not self.known_split(text):
            return self.encoded([text])[0]
        pieces, total = (m.group() for m in PRETOKEN.finditer(text)), 0
        while block := list(islice(pieces, LONG_TEXT)):
            self.learn(set(block))
            total += sum(map(self.__getitem__, block))
        return total


def grouped(texts: Iterable[str | None], size: int = LONG_TEXT) -> Iterator[list[str]]:
    """Texts in groups of about ``size`` characters, longer ones alone; null becomes empty."""
    group: list[str] = []
    held = 0
    for text in (t or "" for t in texts):
        if group and held + len(text) > size:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def splits_like_pretoken(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer leaves texts unchanged and splits them as ``PRETOKEN`` does."""
    probe = "It's 12 o'clock,  and\n\n  we'll pay 3.50 \t"
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    spans = [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
    return spans == [m.span() for m in PRETOKEN.finditer(probe)]


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Lengths of the pre-tokens in the vocabulary, with their capitalised and upper-case forms.

    Empty for a tokenizer that splits in another way; its texts are then encoded whole.
    """
    if not splits_like_pretoken(tokenizer):
        return {}
    pieces = set(tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())]))
    pieces |= {form for p in pieces for form in (p.title(), p.upper())}
    pieces = sorted(p for p in pieces if PRETOKEN.fullmatch(p) and not OTHER_CHARACTER.search(p))
    return {p: len(e.ids) for p, e in zip(pieces, tokenizer.encode_batch(pieces, add_special_tokens=False), strict=True)}


_in_worker: dict[int, PieceLengths] = {}


def worker_lengths(key: int, shared) -> PieceLengths:
    """This worker's cache for a tokenizer, kept from task to task."""
    if key not in _in_worker:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives a task its cores
        spec, frequent = shared.value
        _in_worker.clear()
        _in_worker[key] = PieceLengths(Tokenizer.from_str(spec), frequent)
    return _in_worker[key]


def count_tokens(df: DataFrame, tokenizer_file: str, text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of ``text_col``, no special tokens added, in ``out_col``.

    The tokenizer's file is read on the driver and sent to the executors, which need no copy.
    A column that is already called ``out_col`` is replaced; all others stay as they are.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    shared = df.sparkSession.sparkContext.broadcast((spec, frequent_lengths(Tokenizer.from_str(spec))))
    key = hash(spec)

    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = worker_lengths(key, shared)
        for texts in batches:
            counts: list[int] = []
            for group in grouped(texts):
                counts += [lengths.count_long(group[0])] if len(group[0]) > LONG_TEXT else lengths.count(group)
            yield pd.Series(counts, dtype="int64")

    return df.withColumn(out_col, F.pandas_udf(tokens, "long")(F.col(text_col)))


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
