"""How text filters interact: what each of them removes, in every order they could be applied in.

Every document becomes one cell of a mask: the set of filters it fails. Documents of one part of
the corpus with equal masks behave alike in every order, so a part is at most 32 counted cells.
Each cell is folded across all 120 orders of the five filters, and the cells' results are added
element by element. All of it is DataFrame functions; texts are read once and never shuffled.

Filters: A, few words; B, few different words; C, many capital letters; D, markup symbols; E, the
text of an earlier document. The document with the smallest id keeps its text, whatever the
filters say of it; a missing id comes last, and a repeated row is a copy. A null text counts as
empty and a missing source as the empty one. A document with several labels has the larger ones.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.shared import text_key, written

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
BIT = {name: 1 << k for k, name in enumerate(FILTERS)}


def failed_by_text(text: Column) -> Column:
    """The filters A to D that a text fails, as a sum of their bits."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
             "C": 100 * capitals.cast("long") > 5 * F.length(text).cast("long"), "D": text.rlike(r"[#$%&*|]")}
    return sum(F.when(failed, BIT[name]).otherwise(0) for name, failed in fails.items())


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counted masks: ``part``, ``mask``, and how many documents have it (``n``), how many of them
    are labelled good (``good``) and toxic (``toxic``).

    All documents are first counted as copies of an earlier text. Then the first document of
    every text, found by a minimum per text, moves to the cell without that failure, so the
    documents of a text are never gathered, however many there are.
    """
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        *(F.max(F.when(F.col(label) == 1, 1).otherwise(0)).alias(name) for name, label in (("good", "quality"), ("toxic", "toxic"))))
    read = docs.select(F.col("doc_id").alias("id"), F.coalesce("source", F.lit("")).alias("part"), text_key().alias("text_key"),
                       failed_by_text(F.col("text")).alias("mask"))
    rows = written(read.join(marks.where("good + toxic > 0"), F.col("id") == F.col("labelled"), "left").select(
        "text_key", F.col("id").isNull().alias("unnamed"), "id", "part", "mask",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("good", "toxic"))), "filter-masks")
    first = rows.groupBy("text_key").agg(F.min(F.struct("unnamed", "id", "part", "mask", "good", "toxic")).alias("f")).select("f.*")

    def cells(frame: DataFrame, mask: Column, sign: int) -> DataFrame:
        return frame.groupBy("part", mask.alias("mask")).agg(
            *((sign * F.sum(value)).alias(name) for name, value in (("n", F.lit(1)), ("good", F.col("good")), ("toxic", F.col("toxic")))))

    copy = F.col("mask") + BIT["E"]
    moved = cells(rows, copy, 1).union(cells(first, copy, -1)).union(cells(first, F.col("mask"), 1))
    return moved.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))


def _counts(**values: Column) -> Column:
    return F.struct(*(F.coalesce(values[name].cast("long"), F.lit(0).cast("long")).alias(name) for name in COUNTS))


def fold_cell(mask: Column, n: Column, good: Column, toxic: Column) -> Column:
    """What each step of each order does to the documents of a cell: 600 structs of ``COUNTS``."""
    def step(state: Column, bit: Column) -> Column:
        here = mask.bitwiseAND(bit) != 0
        gone, now = state["gone"], here & ~state["gone"]
        counted = _counts(kept=F.when(~gone & ~here, n), removed=F.when(now, n), redundant=F.when(gone & here, n),
                          unique_fails=F.when(mask == bit, n), good_lost=F.when(now, good), toxic_lost=F.when(now, toxic))
        return F.struct((gone | here).alias("gone"), F.concat(state["steps"], F.array(counted)).alias("steps"))

    none = F.slice(F.array(_counts(**{name: F.lit(0) for name in COUNTS})), 1, 0)
    start = F.struct(F.lit(False).alias("gone"), none.alias("steps"))
    orders = F.array(*(F.array(*(F.lit(BIT[name]) for name in order)) for order in ORDERS))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, with the ``COUNTS`` of documents and ``shapley``,
    what the step's filter removes in all orders together.

    ``docs`` has ``doc_id``, ``text`` and ``source``, ``labels`` has ``doc_id``, ``quality`` and ``toxic``.
    """
    folded = mask_cells(docs, labels).select("part", fold_cell(*map(F.col, ("mask", "n", "good", "toxic"))).alias("steps"))
    # A part has at most 32 masks, so its list is short.
    parts = folded.groupBy("part").agg(F.collect_list("steps").alias("cells"))

    def add(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: _counts(**{name: x[name] + y[name] for name in COUNTS}))

    merged = F.aggregate(F.slice("cells", 2, 2 ** len(FILTERS)), F.get("cells", 0), add)
    rows = parts.select("part", F.posexplode(merged).alias("at", "counts"))
    order = F.element_at(F.array(*map(F.lit, ORDERS)), (F.floor(F.col("at") / len(FILTERS)) + 1).cast("int"))
    rows = rows.select("part", order.alias("filter_order"), (F.col("at") % len(FILTERS) + 1).alias("step"), "counts.*")
    same_filter = Window.partitionBy("part", F.substr("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(same_filter))
