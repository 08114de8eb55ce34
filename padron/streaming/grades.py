"""Streaming per-key grade partials that stay valid under either rescale outcome.

Whether grades are rescaled from percentages depends on the whole input, which
a stream has not seen yet.  Each grade is therefore cleaned both ways and the
per-key partial sums are kept for both; the global facts that decide the
rescale are kept as sums too, and the choice is made when the state is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.functions.numbers import clip_range, parse_number, round_half_even, tenths
from padron.functions.text import trim_text
from padron.plans.cleaning import PERCENT_DIVISOR, SCALE_MAX
from padron.operators.aggregates import PASS_MARK

MODES = ("r", "n")  # rescaled from percentages, not rescaled


def cleaned_rows(raw: DataFrame) -> DataFrame:
    """Row-wise cleaning of streamed grade records; the rescale is left open."""
    asig = F.coalesce(F.col("asignatura"), F.col("materia")) if "materia" in raw.columns else F.col("asignatura")
    valor = parse_number(F.col("nota"))
    df = raw.select(
        trim_text(F.coalesce(F.col("id_alumno"), F.lit(""))).alias("id_alumno"),
        trim_text(F.coalesce(asig, F.lit(""))).alias("asignatura"),
        valor.alias("valor"),
    )

    def clean(v: Column) -> Column:
        return round_half_even(clip_range(v, 0.0, SCALE_MAX), 1)

    return df.select(
        "id_alumno",
        "asignatura",
        "valor",
        clean(round_half_even(F.col("valor") / F.lit(PERCENT_DIVISOR), 2)).alias("nota_r"),
        clean(F.col("valor")).alias("nota_n"),
    )


def partial_aggregates(mark: float = PASS_MARK) -> list[Column]:
    """Mergeable aggregates per group for both rescale outcomes, plus the rescale facts."""
    aggs = [F.count(F.lit(1)).alias("filas")]
    for m in MODES:
        v = F.col(f"nota_{m}")
        aggs += [
            F.count(v).alias(f"n_{m}"),
            F.sum(tenths(v)).alias(f"t_{m}"),
            F.min(v).alias(f"min_{m}"),
            F.max(v).alias(f"max_{m}"),
            F.count_if(v >= F.lit(mark)).alias(f"p_{m}"),
            F.count_if(v < F.lit(mark)).alias(f"f_{m}"),
        ]
    v = F.col("valor")
    aggs += [
        F.count_if(v > F.lit(SCALE_MAX)).alias("mayores"),
        F.count_if(v.isNull() | (v > F.lit(100.0))).alias("bloquean"),
    ]
    return aggs


def rescale_from_partials(partials: DataFrame) -> Column:
    """Scalar subquery: the whole-input rescale decision from the summed facts."""
    return partials.agg(
        (F.coalesce(F.sum("mayores"), F.lit(0)) > F.lit(0)) & (F.coalesce(F.sum("bloquean"), F.lit(0)) == F.lit(0))
    ).scalar()


def resolved(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: n, suma_decimas, minima, maxima, aprobadas, reprobadas and filas for the chosen outcome."""
    flag = rescale_from_partials(partials)

    def pick(name: str) -> Column:
        return F.when(flag, F.col(f"{name}_r")).otherwise(F.col(f"{name}_n"))

    return partials.select(
        *keys,
        "filas",
        pick("n").alias("n"),
        pick("t").alias("suma_decimas"),
        pick("min").alias("minima"),
        pick("max").alias("maxima"),
        pick("p").alias("aprobadas"),
        pick("f").alias("reprobadas"),
    )
