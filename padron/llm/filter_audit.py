"""Audit of how text filters interact, whatever the order in which they run.

Five filters judge each document.  What a sequence of filters removes at each step depends only on
which filters ran before, so the number removed by every set of filters (a coalition) tells the
outcome of all orders: differences between coalitions are the steps.  A filter's fair share of
the removals is its Shapley value.  It solves a least-squares problem: additive shares that fit all
coalitions as well as possible, weighted by the Shapley kernel and bound to add up to the whole.
Its normal equations are solved once in rationals; the solution is linear in the coalition
counts, so Spark applies it as whole numbers, without rounding.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.storage import stored

FILTERS = "ABCDE"
SPACE = "\\x20\\x09-\\x0D"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_UPPER_PERCENT = 5
SYMBOLS = "[#$%&*|]"
_COPY = 1 << FILTERS.index("E")


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """The X with matrix X = right, by elimination in rationals."""
    n = len(matrix)
    rows = [list(a) + list(b) for a, b in zip(matrix, right)]
    for i in range(n):
        pivot = next(k for k in range(i, n) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(n):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[n:] for row in rows]


def shapley_coefficients(n: int = len(FILTERS)) -> list[list[Fraction]]:
    """For each of n players, the factor of every coalition's value in the player's Shapley value.

    Minimises the sum over coalitions S of kernel(S) * (value(S) - sum of shares in S) ** 2 under the
    condition that all shares add up to the whole coalition's value (that of the empty one is zero).
    The last unknown is the condition's multiplier; the empty and the whole coalition have no kernel.
    """
    whole = (1 << n) - 1
    matrix = [[Fraction(0)] * (n + 1) for _ in range(n + 1)]
    right = [[Fraction(0)] * (whole + 1) for _ in range(n + 1)]
    for s in range(1, whole):
        size = s.bit_count()
        kernel = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if s >> i & 1]
        for i in members:
            right[i][s] += kernel
            for j in members:
                matrix[i][j] += kernel
    for i in range(n):
        matrix[i][n] = matrix[n][i] = Fraction(1)
    right[n][whole] = Fraction(1)
    return solve(matrix, right)[:n]


def failed_filters(text: Column) -> Column:
    """The filters A to D that a text fails, as bits 0 to 3."""
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    counts = F.get(F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct"))), 0)
    upper = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))

    def of(n: Column) -> Column:
        return (
            F.when(n["all"] < LEAST_WORDS, 1).otherwise(0)
            + F.when(100 * n["distinct"].cast("long") < LEAST_DISTINCT_PERCENT * n["all"].cast("long"), 2).otherwise(0)
        )

    return (
        F.get(F.transform(F.array(counts), of), 0)
        + F.when(100 * upper.cast("long") > MOST_UPPER_PERCENT * F.char_length(text).cast("long"), 4).otherwise(0)
        + F.when(text.rlike(SYMBOLS), 8).otherwise(0)
    )


def judged(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its part, the filters it fails as bits, and whether it is labelled good or toxic.

    A document fails the copy filter if a document with a smaller id has an identical text.  Only
    ids, hashes and bits are moved, and copies of one text meet as partial minima, not as a group.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), failed_filters(text).alias("failed"),
    ))
    leads = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("leads", F.lit(True))
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    rows = rows.join(leads, ["id", "digest"], "left").join(marks, "id", "left")
    copy = F.col("leads").isNull() & F.col("id").isNotNull()
    return rows.select(
        "part", (F.col("failed") + F.when(copy, _COPY).otherwise(0)).alias("failed"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each part, order of the filters and step: what is kept and removed, and the step's filter at large.

    ``removed`` counts documents that this step removes, ``redundant`` those that fail its filter but
    went earlier, ``unique_fails`` those that fail no other filter, ``good_lost`` and ``toxic_lost``
    removed documents with that label.  ``shapley`` is the filter's Shapley value times the number
    of orders: what it removes in all orders together.  Parts are the values of ``part_col``, null
    counting as the empty text.  Null texts count as empty.  Repeated rows count each; only a
    smaller id makes a document a copy, so rows without an id never are.  No documents, no rows.
    """
    n, orders = len(FILTERS), list(permutations(range(len(FILTERS))))
    cells = judged(docs, labels, part_col, id_col, text_col).groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("all"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def removed_by_coalition(count: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(count)).otherwise(0)) for s in range(1 << n)])

    parts = cells.groupBy("part").agg(
        F.sum("all").alias("total"), *[removed_by_coalition(c).alias(c) for c in ("all", "good", "toxic")]
    )
    shares = [[int(x * factorial(n)) for x in row] for row in shapley_coefficients(n)]
    parts = parts.withColumn("shares", F.array(*[sum(F.col("all")[s] * x for s, x in enumerate(row) if x) for row in shares]))
    steps = [
        {"filter_order": "".join(FILTERS[i] for i in order), "step": k + 1, "before": sum(1 << i for i in order[:k]), "filter": order[k]}
        for order in orders for k in range(n)
    ]
    rows = parts.select("*", F.inline(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,before:int,filter:int>>")))
    bit, whole = F.expr("shiftleft(1, filter)"), F.lit((1 << n) - 1)
    after = F.col("before") + bit

    def lost(count: str) -> Column:
        return F.get(count, after) - F.get(count, F.col("before"))

    return rows.select(
        "part", "filter_order", "step",
        (F.col("total") - F.get("all", after)).alias("kept"), lost("all").alias("removed"),
        (F.get("all", bit) - lost("all")).alias("redundant"),
        (F.get("all", whole) - F.get("all", whole - bit)).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), F.get("shares", F.col("filter")).alias("shapley"),
    )
