"""First row per key, and the rows that keeping the first one sets aside.

The first row is found with an aggregate (the minimum of a struct led by the
order column) rather than a window: the aggregate is computed partially on
every map task before the shuffle, so a key holding a large share of the rows
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the smallest ``order`` (unique per row)."""
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(key).agg(packed).select(
        F.col("_first." + order).alias(order),
        F.col(key),
        *[F.col("_first." + c).alias(c) for c in others],
    ).select(*df.columns)


def last_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the largest ``order`` (unique per row)."""
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_last")
    return df.groupBy(key).agg(packed).select(
        F.col("_last." + order).alias(order),
        F.col(key),
        *[F.col("_last." + c).alias(c) for c in others],
    ).select(*df.columns)


def dropped_duplicates(
    df: DataFrame, key: str, order: str, compare: list[str], kept_name: str = "kept_" + "src_pos"
) -> DataFrame:
    """Rows that are not the first of their key, with the order value of the kept row.

    ``identical`` is true when the dropped row equals the kept one on every
    column in ``compare`` (NULL equal to NULL).
    """
    kept = first_per_key(df.select(key, order, *compare), key, order).select(
        F.col(key), F.col(order).alias(kept_name), *[F.col(c).alias("_k_" + c) for c in compare]
    )
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col("_k_" + c))
    return (
        df.select(key, order, *compare)
        .join(kept, key, "inner")
        .where(F.col(order) != F.col(kept_name))
        .select(order, key, kept_name, same.alias("identical"))
    )
