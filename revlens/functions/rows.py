"""Building long-form rows from a few aggregate columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_rows(names: list[str], rows: list[tuple]) -> Column:
    """An array of structs with the given field names, one per tuple of columns or values.

    Explode it to turn one wide aggregate row into several (name, value) rows.
    """
    def lit_or_col(v):
        return v if isinstance(v, Column) else F.lit(v)

    return F.array(*[F.struct(*[lit_or_col(v).alias(n) for n, v in zip(names, row)]) for row in rows])


def settle(df):
    """Returns ``df`` with every column computed once, before later filters.

    Catalyst pushes a filter on a derived column below the projection that derives
    it, inlining the expression into the filter, where it is evaluated again without
    common-subexpression elimination. Passing the rows through a one-row generator
    keeps filters on these columns above it, so costly parsing runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
