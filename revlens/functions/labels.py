"""Label and rating expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three sentiment labels, in their fixed order (index 0, 1, 2).
LABELS = ("negative", "neutral", "positive")
# Star rating given to a label when a review is made from a label alone.
LABEL_RATING = {"negative": 1, "neutral": 3, "positive": 5}


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_from_rating(rating) -> Column:
    """rating <= 2 is negative, 3 is neutral, anything else positive; NULL stays NULL."""
    r = col_(rating)
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r <= 2, "negative").when(r == 3, "neutral").otherwise("positive"))


def is_label(c) -> Column:
    """True when the value is exactly one of the three labels."""
    return col_(c).isin(*LABELS)


def label_index(c) -> Column:
    return (F.when(col_(c) == LABELS[0], 0).when(col_(c) == LABELS[1], 1)
            .when(col_(c) == LABELS[2], 2))


def rating_from_label(c) -> Column:
    """1 for negative, 3 for neutral, 5 for positive, else 3."""
    v = col_(c)
    return (F.when(v == "negative", 1).when(v == "neutral", 3).when(v == "positive", 5)
            .otherwise(3))
