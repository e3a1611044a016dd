"""Review tables as CSV files with a header, for exchange with other tools.

Fields are quoted, with quotes doubled, so texts keep their line breaks, padding and
backslashes. A missing value is an empty field, and an empty field is a missing value.
Times are UTC to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.tables import REVIEW_COLUMNS

TYPES = {"row_no": "bigint", "rating": "int", "ingested_at": "timestamp"}
FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False, "emptyValue": "", "nullValue": ""}


class MissingColumns(ValueError):
    """A file lacks required columns; ``columns`` names them all."""

    def __init__(self, path: str, columns: list[str]):
        super().__init__(f"{path} lacks the columns {', '.join(columns)}")
        self.columns = columns


def write_review_csv(rows: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Writes the rows as a folder of CSV files, replacing what an earlier run left there.

    A reader takes a file with line breaks in its texts as a whole, so files are kept small.
    """
    times = {c: F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
             for c, kind in rows.dtypes if kind == "timestamp"}
    rows.withColumns(times).write.mode("overwrite").options(**FORMAT, quoteAll=True, maxRecordsPerFile=rows_per_file).csv(path)


def read_review_csv(spark: SparkSession, path: str, required: list[str] = REVIEW_COLUMNS, optional: tuple[str, ...] = ("row_no",)) -> DataFrame:
    """Reads the required and, where present, the optional columns, by header name and typed.

    Columns may come in any order, and others are ignored; all files of a folder must have
    the same header. Raises ``MissingColumns`` if the header lacks required ones. Numbers
    and times that can't be read are missing values.
    """
    raw = spark.read.options(**FORMAT, multiLine=True, enforceSchema=False).csv(path)
    missing = [c for c in required if c not in raw.columns]
    if missing:
        raise MissingColumns(path, missing)
    kept = [c for c in optional if c in raw.columns] + list(required)
    return raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).try_cast(TYPES.get(c, "string")).alias(c) for c in kept])
