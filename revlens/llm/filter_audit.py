"""How quality filters interact: what each one removes in every order of applying them.

A row's failures form a mask, and rows with the same mask behave alike in every order. So
the table shrinks to a count per part and mask, and only these cells are folded over the
orders, which are a constant array in the plan.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails")


def text_failures(text: Column) -> dict[str, Column]:
    """Four tests of a text, true where it fails; null counts as empty.

    A: fewer than 50 words. B: fewer than 65 percent of the words are distinct. C: more
    than 5 percent of the characters are A-Z. D: a sign that markup and code use.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def first_of_equal_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(first_id, first_digest): the smallest ``key`` of each different text, null as empty."""
    return (docs.select(F.col(key).alias("id"), text_digest(F.col(text)).alias("first_digest"))
            .groupBy("first_digest").agg(F.min("id").alias("first_id")))


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_filters`` of the four text tests and of E, a copy of a text with a smaller id.

    ``docs`` has doc_id, text and source, the part; ``labels`` has doc_id, quality and
    toxic. A null source is the empty part. A document has a label if any of its label rows
    does. Rows with a null id have no label and are no copies, and repeated ids count by
    row. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").alias("id"), F.coalesce("source", F.lit("")).alias("part"),
                       text_digest(F.col("text")).alias("digest"),
                       *[F.coalesce(fails, F.lit(False)).alias(name) for name, fails in text_failures(F.col("text")).items()])
    marks = labels.groupBy(F.col("doc_id").alias("label_id")).agg(
        F.max(F.col("quality").eqNullSafe(1)).alias("good"), F.max(F.col("toxic").eqNullSafe(1)).alias("toxic"))
    firsts = first_of_equal_texts(docs, "doc_id", "text")
    # Joined by id and not by text, so that a text with very many copies is no hot key.
    joined = (rows.join(firsts, (F.col("id") == F.col("first_id")) & (F.col("digest") == F.col("first_digest")), "left")
              .join(marks, F.col("id") == F.col("label_id"), "left")
              .withColumn("E", F.col("id").isNotNull() & F.col("first_id").isNull()))
    return audit_filters(joined, "part", list("ABCDE"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def audit_filters(rows: DataFrame, part: str, filters: list[str], losses: dict[str, Column]) -> DataFrame:
    """One row per value of ``part``, order of the filters and step, zeros included.

    ``filters`` names boolean columns, true where a row fails, with one letter each; all
    their orders are covered, so more than six would be too many. Each of ``losses`` is a
    condition whose rows are counted where they are removed. The counts are of rows:

    - kept: left after this step; removed: taken out by it
    - redundant: fail this filter but were removed earlier
    - unique_fails: fail this filter alone
    - shapley: removed by this filter, summed over all orders
    """
    if len(filters) > 6:
        raise ValueError(f"{len(filters)} filters have {factorial(len(filters))} orders; at most six can be audited")
    mask = sum(((F.when(F.col(name), 1 << i).otherwise(0)) for i, name in enumerate(filters)), F.lit(0))
    lost = [F.coalesce(F.sum(F.when(condition, 1).otherwise(0)), F.lit(0)).alias(name) for name, condition in losses.items()]
    cells = rows.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(F.count("*").alias("n"), *lost)
    # At most 2 ** len(filters) cells for each part.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", *losses)).alias("cells"))

    orders = list(permutations(range(len(filters))))
    order_array = F.lit([[1 << i for i in o] for o in orders])
    counts = [*COUNTS, *losses]

    def step(cell: Column, alive: Column, bit: Column) -> Column:
        """What one filter does to a cell, weighted by the cell's rows."""
        fails = cell["mask"].bitwiseAND(bit) != 0

        def weighted(condition: Column, weight: str = "n") -> Column:
            return F.when(condition, cell[weight]).otherwise(F.lit(0).cast("long"))

        return F.struct(weighted(alive & ~fails).alias("kept"), weighted(alive & fails).alias("removed"),
                        weighted(~alive & fails).alias("redundant"),
                        weighted(cell["mask"] == bit).alias("unique_fails"),
                        *[weighted(alive & fails, name).alias(name) for name in losses])

    zero = F.struct(*[F.lit(0).cast("long").alias(c) for c in counts])

    def folded(cell: Column) -> Column:
        """The cell's steps in all orders, one after another."""
        start = F.struct(F.lit(True).alias("alive"), F.array_repeat(zero, 0).alias("steps"))

        def follow(state: Column, bit: Column) -> Column:
            return F.struct((state["alive"] & (cell["mask"].bitwiseAND(bit) == 0)).alias("alive"),
                            F.concat(state["steps"], F.array(step(cell, state["alive"], bit))).alias("steps"))

        return F.flatten(F.transform(order_array, lambda order: F.aggregate(order, start, follow, lambda state: state["steps"])))

    def add(a: Column, b: Column) -> Column:
        return F.struct(*[(a[c] + b[c]).alias(c) for c in counts])

    total = F.aggregate("cells", F.array_repeat(zero, len(orders) * len(filters)), lambda acc, cell: F.zip_with(acc, folded(cell), add))
    places = F.lit([f"{''.join(filters[i] for i in o)}{k + 1}" for o in orders for k in range(len(o))])
    steps = parts.select("part", F.explode_outer(F.arrays_zip(places.alias("place"), total.alias("counts"))).alias("s")).select(
        "part", F.col("s.place").substr(1, len(filters)).alias("filter_order"),
        F.col("s.place").substr(len(filters) + 1, 1).cast("int").alias("step"), "s.counts.*")
    by_filter = Window.partitionBy("part", F.expr("substr(filter_order, step, 1)"))
    return steps.withColumn("shapley", F.sum("removed").over(by_filter))
