"""Language identification by compression.

Each language has a dictionary of passages in it. A text is compressed once with every
dictionary; it is in the language whose dictionary leaves it smallest. When the
runner-up comes close, the answer is marked as not accepted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
PASSAGE_CHARS = 200
DICTIONARY_BYTES = 120_000
# Texts are cut into pieces of this size, so that the dictionary and not the text's own
# earlier part decides how well the rest compresses.
PIECE_BYTES = 512
LEVEL = 6


def letters_only(text: str) -> bytes:
    return " ".join(WORD.findall(text.lower())).encode(errors="replace")


def fit_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                     dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Gathers a dictionary of ``dictionary_bytes`` for each language.

    The bounded sample takes one passage of PASSAGE_CHARS from each document that a hash of
    ``key`` picks, from anywhere in the text. Rows without text or language take no part.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key")).where(
        "lang is not null and text is not null")
    counts = rows.groupBy("lang").count().collect()
    if not counts:
        return {}
    wanted = 3 * dictionary_bytes // PASSAGE_CHARS
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, wanted / r["count"]))])
    draw = F.pmod(F.xxhash64("key", F.lit(17)), F.lit(1 << 30))
    start = 1 + F.pmod(F.xxhash64("key", F.lit(29)), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1)
    sample = (rows.where(draw < share[F.col("lang")] * (1 << 30))
              .select("lang", draw.alias("draw"), F.expr("text").substr(start.cast("int"), F.lit(PASSAGE_CHARS)).alias("passage"))
              .limit(2 * wanted * len(counts)).collect())
    passages = defaultdict(list)
    for r in sorted(sample, key=lambda r: (r["lang"], r["draw"], r["passage"])):
        passages[r["lang"]].append(letters_only(r["passage"]))
    found = {k: b" ".join(dict.fromkeys(v))[:dictionary_bytes] for k, v in passages.items()}
    return {k: v for k, v in found.items() if len(v) >= 8}


class Classifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.by_language = {}
        for name, content in sorted(dictionaries.items()):
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=4096, dict_size=len(content), min_match=4,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(compression_params=settings)
            self.by_language[name] = zstandard.ZstdCompressor(dict_data=shared, compression_params=settings)

    def __call__(self, text: str | None) -> tuple[str, float, float]:
        """(language, score, margin); the margin is the runner-up's excess over the best size."""
        data = letters_only(text) if text and any(map(str.isalpha, text)) else b""
        if not data or not self.by_language:
            return UNKNOWN, 0.0, 0.0
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), name) for name, c in self.by_language.items())
        best, name = sizes[0]
        if len(sizes) == 1:
            return name, 1.0, 1.0
        excess = sizes[1][0] - best
        return name, 1 / (1 + 2.0 ** -min(excess, 60)), excess / sizes[1][0]


def identify_language(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.002) -> Column:
    """struct<lang, score, margin, accepted> of the whole ``text``.

    Null texts and texts without letters are ``und`` with score 0 and not accepted. Equal
    sizes go to the first language by name and are not accepted.
    """

    @F.pandas_udf("lang string, score double, margin double, accepted boolean")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classify = Classifier(dictionaries)
        for texts in batches:
            out = pd.DataFrame([classify(t) for t in texts], columns=["lang", "score", "margin"])
            out["accepted"] = (out["margin"] >= min_margin) & (out["lang"] != UNKNOWN)
            yield out

    # Else a filter on the answer would make Spark compress every text twice.
    return identified.asNondeterministic()(text)
