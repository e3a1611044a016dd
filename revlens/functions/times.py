"""Timestamp parsing for ISO-8601 strings written by other systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: a date, optionally followed by 'T' or a space and hh:mm with
# optional seconds and fraction, and an optional offset (Z or +hh:mm). Anything
# else, including words such as "now", parses to NULL.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?$"


def parse_iso_timestamp(c) -> Column:
    """Parses ISO-8601 text to a timestamp; offsets are honoured and no offset means UTC."""
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    # a bare date gets midnight; a time without offset gets Z
    full = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2})((?:Z|[+-]\d{2}:\d{2})?)$", "$1T00:00$2")
    full = F.regexp_replace(full, r"^(.*[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)$", "$1Z")
    parsed = F.try_to_timestamp(full, F.lit("yyyy-MM-dd['T'][' ']HH:mm[:ss][.SSSSSS]XXX"))
    return F.when(s.rlike(ISO_PATTERN), parsed)


def first_present(*cols) -> Column:
    """First value that is neither NULL nor empty; a bad first value does not fall through."""
    parts = [F.when(F.col(c) != "", F.col(c)) if isinstance(c, str) else F.when(c != "", c) for c in cols]
    return F.coalesce(*parts)
