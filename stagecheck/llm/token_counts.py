"""Exact token counts under a byte-level BPE vocabulary, by merging arrays.

Pre-tokens are held as one ragged array of symbols. In every step each
pre-token applies its own lowest-ranked pair, all pre-tokens at once, until no
pair of neighbours is in the merge table; the symbols that survive are its
tokens. Counts of the text between single spaces are remembered, so a task
merges a string once, however often its texts repeat it.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.llm.bpe import MergeTable
from stagecheck.llm.common import portions, utf8

# How the vocabulary's pre-tokenizer splits text.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space between two other characters always begins a pre-token.
SINGLE_SPACES = re.compile(r"(?<=\S) (?=\S)")
# White space other than line breaks, or next to a space: bytes that plain splitting at spaces would get wrong.
UNPLAIN = (b"  ", b"\n ", b" \n", b"\t", b"\r", b"\x0b", b"\x0c", b"\x1c", b"\x1d", b"\x1e", b"\x1f", b"\xc2\x85", b"\xc2\xa0",
           b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")


class TokenCounter:
    """Counts the tokens that a byte-level BPE file of the tokenizers library gives for whole texts.

    Special tokens that the text spells out count as one token each, which is
    that library's default; none are added around the text.
    """

    def __init__(self, path: str, most: int = 600_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec["pre_tokenizer"]
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        self.merges = MergeTable(spec["model"])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.unplain = (*UNPLAIN, *(s.encode() for s in special))
        self.most = most
        self.opening: dict[bytes, int] = {}  # chunks that begin a text
        self.spaced: dict[bytes, int] = {}  # chunks after a space, which is theirs but not in the key
    def remember(self, counts: dict[bytes, int], chunks: set[bytes], space: str) -> None:
        """Add the token counts of chunks that ``counts`` lacks."""
        if len(counts) > self.most:  # before the batch at hand is looked up, so all of it is held afterwards
            counts.clear()
        new = list(chunks - counts.keys())
        for i in range(0, len(new), 50_000):
            some = new[i : i + 50_000]
            strings = [c.decode() for c in some]
            parts = [[space + c] if c.isalpha() else PRE_TOKENS.findall(space + c) for c in strings]
            chunk = np.repeat(np.arange(len(some)), list(map(len, parts)))
            raw = [p.encode() for own in parts for p in own]
            _, pre_token = self.merges.tokens(np.frombuffer(b"".join(raw), np.uint8), np.fromiter(map(len, raw), np.int64, len(raw)))
            counts.update(zip(some, np.bincount(chunk[pre_token], minlength=len(some)).tolist()))

    def chunked(self, text: bytes) -> tuple[int, list[bytes], list[bytes]]:
        """Special tokens in a text, the chunks that begin it or follow one of them, and those after a space."""
        if not text:
            return 0, [], []
        if text[0] != 32 and text[-1] != 32 and not any(s in text for s in self.unplain):
            first, *rest = text.split(b" ")
            return 0, [first], rest
        parts = self.special.split(text.decode())
        chunks = [[c.encode() for c in SINGLE_SPACES.split(p)] for p in parts if p]
        return len(parts) - 1, [c[0] for c in chunks], [c for own in chunks for c in own[1:]]

    def count(self, texts: list[bytes]) -> list[int]:
        split = [self.chunked(t) for t in texts]
        self.remember(self.opening, {c for _, first, _ in split for c in first}, "")
        self.remember(self.spaced, set().union(*(rest for _, _, rest in split)), " ")
        opening, spaced = self.opening.__getitem__, self.spaced.__getitem__
        return [n + sum(map(opening, first)) + sum(map(spaced, rest)) for n, first, rest in split]


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Tokens of a text under the vocabulary file ``tokenizer``; 0 for NULL and empty texts."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([n for some in portions(utf8(texts)) for n in counter(tokenizer).count(some)], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``n_bytes`` is the length in UTF-8 and ``over_limit`` tells whether the
    text has more than ``limit`` tokens. NULL text counts as empty; repeated
    rows each keep their own row.
    """
    counted = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
