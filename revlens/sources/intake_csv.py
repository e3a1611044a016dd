"""RFC 4180 parsing of CSV files held as text, one file per row, inside the JVM.

Each file is cut into records by a regular expression that treats a quoted field
(with doubled quotes, possibly spanning lines) as one token, so line breaks inside
quotes do not end a record. Fields bind by header name, never by position. All
expressions are built-in Spark functions: a file is parsed in the task that holds
its row, and files spread over tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.rows import settle

REVIEW_FIELDS = ("review_id", "review_text", "rating", "sentiment", "source", "ingested_at")
REQUIRED_FIELDS = ("review_text",)

# One record: quoted fields, runs of other characters, or a stray quote, then a line end.
# Possessive quantifiers keep the Java regex engine from recursing on long fields.
RECORD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^"\r\n]++|")*+(?:\r\n|\n|\r)'
LINE_END = r"(?:\r\n|\n|\r)$"
# One field, read after a leading comma: a quoted field or anything up to the next comma.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
BOM = "﻿"


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_records(content: Column) -> Column:
    """Non-blank records of a CSV text, line ends removed; a leading byte-order mark is ignored."""
    text = F.regexp_replace(content, "^" + BOM, "")
    text = F.when(text.rlike(r"[\r\n]$"), text).otherwise(F.concat(text, F.lit("\n")))
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    records = F.transform(records, lambda r: F.regexp_replace(r, LINE_END, ""))
    return F.filter(records, lambda r: r != "")


def split_fields(record: Column) -> Column:
    """Unquoted field values of one record."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(fields, _unquote)


def parse_csv_files(files: DataFrame, id_col: str = "file_id", content_col: str = "content",
                    fields=REVIEW_FIELDS, keep: list[str] | None = None) -> DataFrame:
    """One row per data record: id, record_no (from 1), the wanted fields as raw strings
    (NULL when the header lacks the column), ``has_<field>`` flags, and
    ``missing_required``. A file with only a header yields no rows.
    """
    keep = keep or []
    recs = files.select(id_col, *keep, split_records(F.col(content_col)).alias("__recs"))
    # header and data records are taken apart before the explode, so each exploded
    # record carries the small header array, not the whole file's record array
    recs = recs.select(id_col, *keep,
                       F.transform(split_fields(F.element_at("__recs", 1)), lambda h: F.trim(h)).alias("__header"),
                       F.slice("__recs", 2, F.greatest(F.size("__recs") - 1, F.lit(0))).alias("__body"))
    # the outer form keeps the optimizer from copying the record split into an
    # inferred non-empty filter; header-only files are dropped here
    recs = recs.select(id_col, *keep, "__header", F.posexplode_outer("__body").alias("__pos", "__rec"))
    recs = recs.where(F.col("__pos").isNotNull())
    recs = recs.withColumn("__fields", split_fields(F.col("__rec")))
    cols = [F.col(id_col), *[F.col(k) for k in keep], (F.col("__pos") + 1).cast("long").alias("record_no")]
    for name in fields:
        idx = F.array_position("__header", F.lit(name))
        cols.append(F.when(idx > 0, F.try_element_at("__fields", idx.cast("int"))).alias(name))
    for name in fields:
        cols.append(F.array_contains("__header", F.lit(name)).alias(f"has_{name}"))
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | ~F.array_contains("__header", F.lit(name))
    cols.append(missing.alias("missing_required"))
    return settle(recs.select(*cols))


def read_intake_csv(files: DataFrame) -> DataFrame:
    """The contract view of parsed intake files: raw string fields and missing_required."""
    parsed = parse_csv_files(files)
    return parsed.select("file_id", "record_no", *REVIEW_FIELDS, "missing_required")
