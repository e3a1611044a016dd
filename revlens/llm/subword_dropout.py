"""Subword encoding with seeded merge-dropout, and its exact decoding.

Symbols merge in order of piece score, taken from an agenda. Each candidate merge may be
skipped, by draws that depend on the seed, the text and the place in it, so one text can be
cut in many ways that all decode to the same text. With dropout 0 the pieces are those of
the model's library.

What a chunk of text becomes when given merges are skipped never changes, so that is
remembered; which merges are skipped is drawn anew for every chunk of every text.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from revlens.llm.shingles import BASE, mixed

SPACE = "▁"
REMEMBERED_CUTS = 400_000
# Chunks with more candidate merges are cut each time, as their cuts hardly ever recur.
FEW_MERGES = 32
# Merges stay inside a chunk where no piece of the model spans two. The first form parts letters,
# digits and signs; the second only needs pieces without line ends and with spaces in front alone.
CHUNKS = [re.compile(f" *[^\\W\\d_²]+| *\\d+| *(?:[^\\w \n{SPACE}]|[_²])+| +|[\n{SPACE}]"),
          re.compile(f" *[^ \n{SPACE}]+| +|[\n{SPACE}]")]


def read_pieces(model: str) -> tuple[tuple[str, float, bool], ...]:
    """(piece, score, stands for a byte) of each id of a byte-pair model with byte fallback."""
    p = sentencepiece.SentencePieceProcessor(model_file=model)
    pieces = tuple((p.id_to_piece(i) if not (p.is_control(i) or p.is_unknown(i)) else "", p.get_score(i), p.is_byte(i))
                   for i in range(p.piece_size()))
    if sum(byte for *_, byte in pieces) != 256:
        raise ValueError("the model needs a piece for each byte")
    return pieces


def chunk_pattern(pieces: tuple[tuple[str, float, bool], ...]) -> re.Pattern:
    """The finest way to cut texts into chunks that no piece spans."""
    whole = [s.replace(SPACE, " ") for s, _, byte in pieces if s and not byte]
    for pattern in CHUNKS:
        if all(pattern.fullmatch(s) for s in whole):
            return pattern
    raise ValueError("the model has pieces with line ends, or with spaces after other characters")


class Cuts(dict):
    """(piece ids, candidate merges) of a chunk, or of (chunk, *skips) with those candidates skipped."""

    def __init__(self, ids: dict[str, int], ranks: dict[str, int], of_byte: list[int]):
        super().__init__()
        self.ids, self.ranks, self.of_byte = ids, ranks, of_byte
        self.kind = "H" if max(of_byte + list(ids.values())) < 65536 else "I"

    def __missing__(self, key: str | tuple) -> tuple[bytes, int]:
        if len(self) >= REMEMBERED_CUTS:
            self.clear()
        self[key] = out = self.cut(key, iter(())) if isinstance(key, str) else self.cut(key[0], iter(key[1:]))
        return out

    def cut(self, chunk: str, skips: Iterator[int]) -> tuple[bytes, int]:
        """Cuts ``chunk``; ``skips`` are the rising numbers of the candidates to skip, in agenda order."""
        if chunk == SPACE:  # the sign itself, which must not decode to a space
            return array(self.kind, [self.of_byte[b] for b in chunk.encode()]).tobytes(), 0
        text, ranks = chunk.replace(" ", SPACE), self.ranks
        n, met, skip = len(text), 0, next(skips, -1)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(text[i:i + 2])) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, i, e = heapq.heappop(agenda)
            j = end[i]
            if j >= n or j < 0 or end[j] != e:
                continue
            met += 1
            if met - 1 == skip:
                skip = next(skips, -1)
                continue
            end[i], end[j] = e, -1
            if e < n:
                before[e] = i
                if (r := ranks.get(text[i:end[e]])) is not None:
                    heapq.heappush(agenda, (r, i, end[e]))
            if (h := before[i]) >= 0 and (r := ranks.get(text[h:e])) is not None:
                heapq.heappush(agenda, (r, h, e))
        out, i = [], 0
        while i < n:
            piece = text[i:end[i]]
            known = self.ids.get(piece)
            out.extend([self.of_byte[b] for b in piece.encode()] if known is None else (known,))
            i = end[i]
        return array(self.kind, out).tobytes(), met


class Encoder:
    """Encodes texts; the same text, seed and dropout always give the same pieces."""

    def __init__(self, pieces: tuple[tuple[str, float, bool], ...], dropout: float = 0.0, seed: int = 0):
        ids = {s: i for i, (s, _, byte) in enumerate(pieces) if s and not byte}
        order = {x: r for r, x in enumerate(sorted({x for _, x, _ in pieces}, reverse=True))}
        ranks = {s: order[pieces[i][1]] for s, i in ids.items() if len(s) > 1}
        of_byte = [i for i, (*_, byte) in enumerate(pieces) if byte]
        self.seed, self.pattern, self.cuts = seed & (2**64 - 1), chunk_pattern(pieces), Cuts(ids, ranks, of_byte)
        self.dropout, self.rate = dropout, math.log1p(-dropout) if dropout < 1 else -math.inf

    def __call__(self, text: str | None) -> array:
        out = array(self.cuts.kind)
        if not text:
            return out
        chunks = self.pattern.findall(" " + text)
        cut, merges = map(list, zip(*map(self.cuts.__getitem__, chunks)))
        if self.dropout:
            self.skip(cut, chunks, np.array(merges), xxh3_64_intdigest(text.encode(errors="replace"), self.seed))
        out.frombytes(b"".join(cut))
        return out

    def passed(self, key: int, place: np.ndarray, turn: int) -> np.ndarray:
        """How many candidates are merged before the next skip, for chunks at each ``place`` of a text."""
        drawn = mixed(np.uint64(key) ^ mixed(place.astype(np.uint64) * np.uint64(BASE) + np.uint64(turn + 1)))
        return np.floor(np.log1p((drawn >> np.uint64(11)) * -(2.0**-53)) / self.rate).astype(np.int64)

    def skip(self, cut: list[bytes], chunks: list[str], merges: np.ndarray, key: int) -> None:
        """Puts other cuts where merges are skipped."""
        place = np.arange(len(chunks))
        for at in np.flatnonzero(merges > FEW_MERGES).tolist():
            draws = (int(n) for turn in count() for n in self.passed(key + turn & (2**64 - 1), np.arange(at, at + 1024), at))
            cut[at], _ = self.cuts.cut(chunks[at], accumulate(draws, lambda last, n: last + 1 + n))
            merges[at] = 0
        names, last = [(c,) for c in chunks], np.full(len(chunks), -1)
        for turn in count():
            skips = last + 1 + self.passed(key, place, turn)
            hit = np.flatnonzero(skips < merges)
            if not len(hit):
                return
            place, last = place[hit], skips[hit]
            names = [(*names[h], s) for h, s in zip(hit.tolist(), last.tolist())]
            found, merges = zip(*map(self.cuts.__getitem__, names))
            merges = np.array(merges)
            for at, ids in zip(place.tolist(), found):
                cut[at] = ids


class Decoder:
    """Turns piece ids back into the exact text."""

    def __init__(self, pieces: tuple[tuple[str, float, bool], ...]):
        bytes_in_order = iter(range(256))
        self.of_id = [bytes([next(bytes_in_order)]) if byte else s.replace(SPACE, " ").encode()
                      for s, _, byte in pieces]

    def __call__(self, ids) -> str:
        return b"".join(map(self.of_id.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def _encoder(pieces: tuple, dropout: float, seed: int) -> Encoder:
    """The encoder of this Python worker, kept with its cuts for the tasks that follow."""
    return Encoder(pieces, dropout, seed)


@lru_cache(maxsize=1)
def _decoder(pieces: tuple) -> Decoder:
    return Decoder(pieces)


def _sent(spark: SparkSession, model: str | None):
    return spark.sparkContext.broadcast(
        read_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def encode_pieces(spark: SparkSession, text: Column, dropout: float = 0.1, seed: int = 0,
                  model: str | None = None) -> Column:
    """struct<ids array<int>, lossless boolean> of ``text``.

    ``seed`` picks another set of cuts, as for a new epoch; a text's cuts depend on the
    text and the seed alone. Each encoding is decoded again, and ``lossless`` tells that
    this gave exactly the text. Null and empty texts have no ids.
    """
    pieces = _sent(spark, model)

    @F.arrow_udf("struct<ids: array<int>, lossless: boolean>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, decode = _encoder(pieces.value, dropout, seed), _decoder(pieces.value)
        for texts in batches:
            values, ends, lossless = encode(None), [0], []
            for scalar in texts:
                value = scalar.as_py() or ""
                ids = encode(value)
                values.extend(ids)
                ends.append(len(values))
                lossless.append(decode(ids) == value)
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(values, np.int32)))
            yield pa.StructArray.from_arrays([ids, pa.array(lossless, pa.bool_())], ["ids", "lossless"])

    return encoded(text)


def decode_pieces(spark: SparkSession, ids: Column, model: str | None = None) -> Column:
    """The text of an array of piece ids; null and empty arrays give an empty text."""
    pieces = _sent(spark, model)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _decoder(pieces.value)
        for arrays in batches:
            yield pa.array([decode(a.as_py() or []) for a in arrays], pa.string())

    return decoded(ids)
