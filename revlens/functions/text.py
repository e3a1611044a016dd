"""Text expressions: whitespace cleaning, stripping, tokens, n-grams, stop words.

Java's ``\\s`` and ``\\w`` are ASCII-only and ``trim`` removes spaces only, so the
patterns below spell out the Unicode classes the cleaning rules need.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode whitespace: tab..carriage return, file/group/record/unit separators,
# next line, and every separator in category Z (spaces, line, paragraph).
WS_CLASS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
WS_RUN = WS_CLASS + "+"
# A token is a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Removes leading and trailing Unicode whitespace; inner whitespace is kept."""
    return F.regexp_replace(col_(c), f"^{WS_RUN}|{WS_RUN}$", "")


def clean_text(c) -> Column:
    """Collapses every Unicode whitespace run to one space and strips both ends.

    Case, punctuation and accents are unchanged. NULL stays NULL.
    """
    return strip_ws(F.regexp_replace(col_(c), WS_RUN, " "))


def char_length(c) -> Column:
    """Length in characters (code points)."""
    return F.length(col_(c))


def tokens(c) -> Column:
    """Lowercased tokens; NULL text gives an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(col_(c), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


@lru_cache(maxsize=4)
def default_stop_words(language: str = "english") -> tuple[str, ...]:
    """Spark's built-in stop-word list (181 English words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def remove_stop_words(tok: Column, stop_words) -> Column:
    """Drops stop words from a token array, keeping order and repeats.

    The words are literals of an IN list, which Spark looks up in a hash set.
    """
    if not stop_words:
        return tok
    stops = sorted(set(stop_words))
    return F.filter(tok, lambda t: ~t.isin(stops))


def ngrams_of(tok: Column, n: int) -> Column:
    """All n-grams of consecutive tokens, joined by one space.

    ``tok`` should be a column reference: it is read several times, and an inline
    expression would be re-evaluated for each use.
    """
    if n == 1:
        return tok
    size = F.size(tok)
    shifted = [F.slice(tok, k + 1, F.greatest(size - n + 1, F.lit(0))) for k in range(n)]
    if n == 2:
        grams = F.zip_with(shifted[0], shifted[1], lambda a, b: F.concat(a, F.lit(" "), b))
    else:
        zipped = F.arrays_zip(*[s.alias(f"t{k}") for k, s in enumerate(shifted)])
        grams = F.transform(zipped, lambda z: F.concat_ws(" ", *[z[f"t{k}"] for k in range(n)]))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


def ngram_terms(tok: Column, ngram_min: int = 1, ngram_max: int = 1) -> Column:
    """Concatenated n-grams for every n in [ngram_min, ngram_max]."""
    parts = [ngrams_of(tok, n) for n in range(ngram_min, ngram_max + 1)]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def with_terms(df: DataFrame, text_col: str, out_col: str = "terms", ngram_min: int = 1,
               ngram_max: int = 1, stop_words=None) -> DataFrame:
    """Adds an n-gram term array; stop words go before n-grams form.

    The token array is bound once to a lambda variable and every n-gram size reads
    that variable, so the optimizer cannot copy the tokenizing regex into each use.
    """
    tok = tokens(text_col)
    if stop_words:
        tok = remove_stop_words(tok, stop_words)
    if ngram_min == ngram_max == 1:
        return df.withColumn(out_col, tok)
    terms = F.element_at(F.transform(F.array(tok), lambda t: ngram_terms(t, ngram_min, ngram_max)), 1)
    return df.withColumn(out_col, terms)


def explode_terms(terms_col: str) -> Column:
    """One row per term; a row without terms gives one NULL to be filtered out.

    The outer form keeps the optimizer from copying the whole term expression into
    an inferred non-empty filter below the explode.
    """
    return F.explode_outer(terms_col)
