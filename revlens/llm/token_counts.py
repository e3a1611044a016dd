"""Counting byte-pair tokens without producing them.

Every merge joins two neighbouring symbols, so a word has as many tokens as it has
bytes minus the merges that apply. A heap yields the lowest-ranked adjacent pair and a
linked list joins it, in O(n log n) for words of any length.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Distinct words a task remembers; the memory is emptied when full.
REMEMBERED_WORDS = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def newer_letters() -> str:
    """A character class of letters and digits that Unicode added after Python's own tables.

    Vocabularies' splitters see them as symbols, while ``regex`` has newer tables.
    """
    word = regex.compile(r"[\p{L}\p{N}]")
    codes = [c for c in range(128, 0x110000) if unicodedata.category(chr(c)) == "Cn" and word.match(chr(c))]
    spans: list[list[int]] = []
    for c in codes:
        if spans and spans[-1][1] == c - 1:
            spans[-1][1] = c
        else:
            spans.append([c, c])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in spans)


def split_pattern(newer: str = "") -> str:
    """The word pattern of byte-level vocabularies; ``newer`` counts as symbols."""
    letter, digit, symbol = r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]"
    if newer:
        letter, digit, symbol = rf"[\p{{L}}--[{newer}]]", rf"[\p{{N}}--[{newer}]]", rf"[[^\s\p{{L}}\p{{N}}]||[{newer}]]"
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?{symbol}+|\s+(?!\S)|\s+"


def count_merged(symbols: list[int], ranks: dict[int, int], joined: list[int]) -> int:
    """Symbols left after all merges. ``ranks`` maps left << 32 | right to the merge's rank."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r << 32) | i for i in range(n - 1) if (r := ranks.get(symbols[i] << 32 | symbols[i + 1])) is not None]
    heapq.heapify(heap)
    left = n
    while heap:
        top = heapq.heappop(heap)
        rank, i = top >> 32, top & 0xFFFFFFFF
        j = after[i]
        if symbols[i] < 0 or j >= n or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
            continue
        symbols[i], symbols[j] = joined[rank], -1
        left -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get(symbols[i] << 32 | symbols[k])) is not None:
                heapq.heappush(heap, (r << 32) | i)
        if (h := before[i]) >= 0 and (r := ranks.get(symbols[h] << 32 | symbols[i])) is not None:
            heapq.heappush(heap, (r << 32) | h)
    return left


class WordCounts(dict):
    """Token count of each word, worked out when first asked for."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        ids, merges = vocabulary["model"]["vocab"], vocabulary["model"]["merges"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [ids[a + b] for a, b in pairs]
        self.of_byte = [ids[s] for s in byte_symbols()]

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = count_merged([self.of_byte[b] for b in word.encode()], self.ranks, self.joined)
        self[word] = count
        return count


class TokenCounter:
    """Counts tokens of whole texts; special strings inside a text are one token each."""

    def __init__(self, vocabulary: bytes, newer: str):
        parsed = json.loads(vocabulary)
        self.words = WordCounts(parsed)
        special = [regex.escape(t["content"]) for t in parsed.get("added_tokens") or []]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.split = regex.compile(split_pattern())
        self.newer = regex.compile(f"[{newer}]") if newer else None
        self.careful = regex.compile(split_pattern(newer), regex.V1)

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self, parts))
        split = self.careful if self.newer and not text.isascii() and self.newer.search(text) else self.split
        return sum(map(self.words.__getitem__, split.findall(text)))


@lru_cache(maxsize=1)
def _counter(vocabulary: bytes, newer: str) -> TokenCounter:
    """The counter of this Python worker, kept with its words for the tasks that follow."""
    return TokenCounter(vocabulary, newer)


def count_tokens(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """Tokens of ``text`` in the byte-level vocabulary file, as its own library counts them.

    No begin, end or added tokens are counted. Null and empty texts have 0. The file is
    read once here and sent to the tasks, which need not see its folder.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        sent = spark.sparkContext.broadcast((file.read(), newer_letters()))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(*sent.value)
        for texts in batches:
            yield pd.Series([counter(t) for t in texts], dtype="int64")

    return counted(text)
