"""Grouped statistics of grades and ordered collection of child records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.functions.numbers import tenths

PASS_MARK = 3.0
STRETCH = 1_000_000
# Most rows of one key that a task collects and sorts.
SORTED_AT_ONCE = 250_000
KEY_BINS = 1 << 16
# Per column, an aggregate of rows and the function that combines those of several stretches.
Totals = dict[str, tuple[Column, Callable[[str], Column]]]


def grade_stats(
    df: DataFrame, key: str | list[str], value: str = "nota", mark: float = PASS_MARK
) -> DataFrame:
    """Per-group counts and extremes of a grade column, skipping missing grades.

    Returns the key columns plus ``filas`` (all rows), ``n`` (non-missing
    grades), ``suma_decimas`` (exact sum in tenths), ``minima``, ``maxima``,
    ``aprobadas`` (grade >= mark) and ``reprobadas`` (grade < mark).  Every
    aggregate is algebraic, so Spark combines it on the map side first.
    """
    v = F.col(value)
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("filas"),
        F.count(v).alias("n"),
        F.sum(tenths(v)).alias("suma_decimas"),
        F.min(v).alias("minima"),
        F.max(v).alias("maxima"),
        F.count_if(v >= F.lit(mark)).alias("aprobadas"),
        F.count_if(v < F.lit(mark)).alias("reprobadas"),
    )


def in_crowded_bin(df: DataFrame, key: str, least: int) -> Column:
    """True for keys that may have more than ``least`` rows in ``df``.

    Rows are counted by a hash of their key, which shuffles a bounded number of counts.  A key with more
    than ``least`` rows is always among the crowded ones; a few others share their bins.
    """
    hashed = F.pmod(F.hash(key), F.lit(KEY_BINS))
    counts = df.groupBy(hashed.alias("_bin")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > least)
    return F.array_contains(counts.agg(F.collect_set("_bin")).scalar(), hashed)


def sorted_stretches(
    df: DataFrame, key: str, order: str, fields: list[str], name: str, keep_order: bool = False,
    stretch: int = SORTED_AT_ONCE, totals: Totals | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Arrays of ``fields`` structs sorted by ``order``: whole ones per key, and those of crowded keys in stretches.

    The second frame has one row per key and stretch, numbered by ``_tramo``.  ``totals`` are further aggregates
    of the rows of each array.
    """
    kept = [order, *fields] if keep_order else fields
    in_order = F.array_sort(F.collect_list(F.struct(order, *fields)))
    packed = in_order if keep_order else F.transform(in_order, lambda s: F.struct(*[s[f].alias(f) for f in kept]))
    firsts = [packed.alias(name), *[first.alias(c) for c, (first, _) in (totals or {}).items()]]
    crowded = in_crowded_bin(df, key, stretch)
    # Rows are hash-partitioned before grouping: arrays collected on the map side would shuffle the same data plus a sort.
    whole = df.where(~crowded).repartition(key).groupBy(key).agg(*firsts)
    parts = df.where(crowded).withColumn("_tramo", F.floor(F.col(order) / stretch)).repartition(key, "_tramo").groupBy(key, "_tramo").agg(*firsts)
    return whole, parts


def stretches_in_order(name: str) -> Column:
    """Aggregate that collects the stretches of one key, as structs of ``_tramo`` and ``name``."""
    return F.array_sort(F.collect_list(F.when(F.col("_tramo").isNotNull(), F.struct("_tramo", name))))


def joined_stretches(name: str) -> Column:
    """Aggregate that puts the stretches of one key together; their structs are not built again."""
    return F.flatten(F.transform(stretches_in_order(name), lambda t: t[name]))


def collect_in_order(
    df: DataFrame, key: str, order: str, fields: list[str], name: str, keep_order: bool = False,
    stretch: int = SORTED_AT_ONCE, totals: Totals | None = None,
) -> DataFrame:
    """Per key, the array of ``fields`` structs sorted by ``order`` ascending.

    Repeated rows each appear.  With ``keep_order`` the order column stays as the
    first struct field.  Most keys are collected and sorted at once.  A key that may have more than
    ``stretch`` rows is sorted in stretches of ``order`` (a unique number) by several tasks, and its array
    is then put together from the finished stretches.  ``totals`` are
    further columns: an aggregate of rows, and the function that combines those of several stretches.
    """
    whole, parts = sorted_stretches(df, key, order, fields, name, keep_order, stretch, totals)
    joined = parts.groupBy(key).agg(joined_stretches(name).alias(name), *[rest(c).alias(c) for c, (_, rest) in (totals or {}).items()])
    return whole.unionByName(joined)


def pages_in_order(
    df: DataFrame, key: str, order: str, fields: list[str], name: str, rows_per_page: int, stretch: int = SORTED_AT_ONCE
) -> DataFrame:
    """Per key and page, at most ``rows_per_page`` ``fields`` structs in ``order``: key, pagina, paginas and ``name``.

    Every page but a key's last one is full.  Most keys are sorted at once and cut into pages, so their rows
    are shuffled a single time.  A key that may have more than ``stretch`` rows is never held by one task: a row's
    place is its place within a stretch of ``order`` plus the rows of earlier stretches.
    """
    crowded = in_crowded_bin(df, key, stretch)
    packed = F.array_sort(F.collect_list(F.struct(order, *fields)))

    def without_order(rows: Column) -> Column:
        return F.transform(rows, lambda s: F.struct(*[s[f].alias(f) for f in fields]))

    whole = df.where(~crowded).repartition(key).groupBy(key).agg(without_order(packed).alias("_todas"))
    pages = F.ceil(F.size("_todas") / rows_per_page)
    whole = whole.select(key, "_todas", pages.alias("paginas"), F.explode(F.sequence(F.lit(1).cast("long"), pages)).alias("pagina")).select(
        key, "pagina", "paginas", F.slice("_todas", ((F.col("pagina") - 1) * rows_per_page + 1).cast("int"), F.lit(rows_per_page)).alias(name)
    )

    rows = df.where(crowded).select(key, order, *fields, F.floor(F.col(order) / stretch).alias("_tramo"))
    by_stretch = Window.partitionBy(key).orderBy("_tramo")
    starts = rows.groupBy(key, "_tramo").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(key).alias("_clave"), F.col("_tramo").alias("_t"),
        (F.sum("_n").over(by_stretch) - F.col("_n")).alias("_antes"), F.sum("_n").over(Window.partitionBy(key)).alias("_total"),
    )
    place = F.row_number().over(Window.partitionBy(key, "_tramo").orderBy(order)) - F.lit(1)
    rows = rows.withColumn("_lugar", place).join(starts, F.col(key).eqNullSafe(F.col("_clave")) & (F.col("_tramo") == F.col("_t")))
    page = F.floor((F.col("_antes") + F.col("_lugar")) / rows_per_page) + F.lit(1)
    rows = rows.withColumn("pagina", page).withColumn("paginas", F.ceil(F.col("_total") / rows_per_page))
    parts = rows.repartition(key, "pagina").groupBy(key, "pagina").agg(F.first("paginas").alias("paginas"), without_order(packed).alias(name))
    return whole.unionByName(parts)
