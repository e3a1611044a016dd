"""Personal data in whole texts, plainly written or disguised.

Plain identifiers are found in the text as it is. Then a chain of rewrites undoes common
disguises (look-alike and invisible characters, digits as words, "at" and "dot"), each of
which remembers where its text came from. What is found in the rewritten text is mapped
back through the chain to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Possessive runs keep the search linear on long runs of letters or digits.
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
DOTTED = re.compile(r"[0-9]\.[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NEVER = re.compile(r"(?!)")
NO_DIGIT = re.compile(r"[^0-9]+")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("。аеорсухіјѕԁһАВЕКМНОРСТХІЈЅοαινΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", ".aeopcyxijsdhABEKMHOPCTXIJSoaivABEZHIKMNOPTYX"))
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_OF = {word: str(digit) for line in DIGIT_WORDS for digit, word in enumerate(line.split())}

INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060-\u2064\ufeff]+")
SPELLED_DIGIT = re.compile(rf"\b(?=[{''.join({w[0] for w in DIGIT_OF})}])(?:{'|'.join(DIGIT_OF)})\b", re.I)
LETTER_DIGIT = re.compile(r"([0-9])([OolI])(?=[0-9])")
PLUS = re.compile(r"\bplus {1,2}(?=[0-9])", re.I)
BRACKETED = re.compile(r"[\[({<]\s{0,2}(?:at|@|dot|\.)\s{0,2}[\])}>]", re.I)
BRACKETED_AT = re.compile(r"\s{0,2}[\[({<]\s{0,2}(?:at|@)\s{0,2}[\])}>]\s{0,2}", re.I)
BRACKETED_DOT = re.compile(r"\s{0,2}[\[({<]\s{0,2}(?:dot|\.)\s{0,2}[\])}>]\s{0,2}", re.I)
# A bare "at" counts only if the domain after it spells out a dot as well.
SPELLED_AT = re.compile(r"\s{1,2}at\s{1,2}(?=[a-z0-9-]++(?:\.[a-z0-9-]++)*+\s{1,2}dot\s{1,2}[a-z0-9])", re.I)
SPELLED_DOT = re.compile(r"(?<=[a-z0-9])\s{1,2}dot\s{1,2}(?=[a-z0-9])", re.I)


class LookAlikes(dict):
    """For ``str.translate``: the ASCII character that a character resembles, else itself."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        plain = LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char)
        digit = unicodedata.decimal(char, None)
        self[code] = ord(plain) if len(plain) == 1 and plain.isascii() else code if digit is None else ord("0") + digit
        return self[code]


LOOKS_LIKE = LookAlikes()


class Rewritten:
    """A text after replacements, which finds the source of any of its spans."""

    def __init__(self, text: str, pattern: re.Pattern, replace: Callable[[re.Match], str]):
        parts, self.starts, self.ends, self.sources, self.source_ends = [], [], [], [], []
        done = length = 0
        for match in pattern.finditer(text):
            new = replace(match)
            length += match.start() - done
            parts += [text[done:match.start()], new]
            self.starts.append(length)
            length += len(new)
            self.ends.append(length)
            self.sources.append(match.start())
            self.source_ends.append(match.end())
            done = match.end()
        self.text = "".join([*parts, text[done:]]) if parts else text

    def source(self, start: int, end: int) -> tuple[int, int]:
        """A span's source; a replacement that it touches is covered whole."""
        first, last = bisect_right(self.starts, start) - 1, bisect_left(self.starts, end) - 1
        if first >= 0:
            start = self.sources[first] if start < self.ends[first] else start - self.ends[first] + self.source_ends[first]
        if last >= 0:
            end = self.source_ends[last] if end <= self.ends[last] else end - self.ends[last] + self.source_ends[last]
        return start, end


def undisguised(text: str) -> list[Rewritten]:
    """The rewrites that changed something, in order; the last one holds the plain text."""
    chain: list[Rewritten] = []

    def follow(pattern: re.Pattern, replace: Callable[[re.Match], str]) -> None:
        made = Rewritten(chain[-1].text if chain else text, pattern, replace)
        if made.starts:
            chain.append(made)

    if not text.isascii():
        used = set(text)
        if any(LOOKS_LIKE[ord(c)] != ord(c) for c in used):
            # One character for another keeps all places.
            text = text.translate(LOOKS_LIKE)
            chain.append(Rewritten(text, NEVER, str))
        if INVISIBLE.search("".join(used)):
            follow(INVISIBLE, lambda m: "")
    lower = text.lower()
    follow(LETTER_DIGIT, lambda m: m[1] + ("0" if m[2] in "Oo" else "1"))
    if BRACKETED.search(text):
        follow(BRACKETED_AT, lambda m: "@")
        follow(BRACKETED_DOT, lambda m: ".")
    follow(SPELLED_DIGIT, lambda m: DIGIT_OF[m[0].lower()])
    if "plus" in lower:
        follow(PLUS, lambda m: "+")
    if "dot" in lower:
        follow(SPELLED_AT, lambda m: "@")
        follow(SPELLED_DOT, lambda m: ".")
    return chain


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        local = LOCAL.match(text[done:at][::-1])
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local.end(), domain.end()
        # The part before an @ can't reach back over an earlier one.
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the identifiers in a text, leftmost first and apart within a kind.

    A match whose parts, digits or check digit are wrong is dropped as a whole.
    """
    found = [(start, 0, end) for start, end in emails(text)]
    if DOTTED.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = NO_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def find_identifiers(text: str | None) -> list[tuple[int, int, int, str | None]]:
    """(start, kind, end, plain form) in order; the plain form is None where nothing was disguised."""
    if not text:
        return []
    found = [(*span, None) for span in find_plain(text)]
    taken = [[(start, end) for start, k, end, _ in found if k == kind] for kind in range(len(KINDS))]
    chain = undisguised(text)
    # After every rewrite, as a later one may join a number word to an identifier beside it.
    for done, step in enumerate(chain, 1):
        for start, kind, end in find_plain(step.text):
            value = step.text[start:end]
            for earlier in reversed(chain[:done]):
                start, end = earlier.source(start, end)
            i = bisect_left(taken[kind], (end,))
            if not i or taken[kind][i - 1][1] <= start:
                taken[kind].insert(i, (start, end))
                found.append((start, kind, end, value))
    return sorted(found, key=lambda f: f[:3])


SPAN = "array<struct<kind: string, start: int, end: int, disguised: boolean, value: string>>"


def personal_data(text: Column) -> Column:
    """The e-mail and IP addresses, card and phone numbers of the whole ``text``.

    Each has its kind, its place in code points (``end`` is exclusive), whether it was
    disguised, and its plain form. They come by start and then as KINDS lists them.
    A disguised identifier that overlaps one of its kind found before it is left out. Null
    and empty texts have none.
    """

    @F.arrow_udf(SPAN)
    def found(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[kind], "start": start, "end": end, "disguised": value is not None, "value": value or text[start:end]}
                 for start, kind, end, value in find_identifiers(text)] for text in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                                  ("disguised", pa.bool_()), ("value", pa.string())])))

    # Else several uses of the answer would make Spark search every text again.
    return found.asNondeterministic()(text)
