"""Helpers to compare result tables regardless of row order."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits=6):
    out = []
    for rec in records:
        out.append(tuple(_norm(rec[c], digits) for c in columns))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, digits=6):
    return rows_of([r.asDict(recursive=False) for r in df.collect()], df.columns, digits)


def pandas_rows(pdf, columns, digits=6):
    return rows_of(pdf.to_dict("records"), columns, digits)


def assert_same(got, want, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows vs {len(want)} expected"
    for a, b in zip(got, want):
        assert a == b, f"{label}: {a} != {b}"
