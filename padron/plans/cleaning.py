"""Cleaning of the three raw sources into the clean student, grade and enrolment tables."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.functions.dates import iso_date_text, parse_date_lenient
from padron.functions.numbers import clip_range, parse_number, round_half_even
from padron.functions.text import MISSING_TOKENS, is_missing_token, normalize_key, trim_text
from padron.operators.columns import (
    coalesce_alias,
    fill_missing_text,
    require_columns,
    transform_if_present,
)
from padron.operators.dedup import first_per_key

KEY = "id_alumno"
ORDER = "src_pos"
SCALE_MAX = 5.0
PERCENT_DIVISOR = 20.0
STUDENT_COLUMNS = ["src_pos", "id_alumno", "nombre", "apellido", "grado", "correo", "fecha_nacimiento", "sede"]
GRADE_COLUMNS = ["src_pos", "id_alumno", "asignatura", "periodo", "nota"]
ENROLMENT_FIELDS = ["id_alumno", "anio", "estado", "jornada"]

Rescale = Literal["auto", "always", "never"]


# ---------------------------------------------------------------- students

def student_keys(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Raw student rows with every missing value blank and the key normalised."""
    require_columns(raw, [KEY], "alumnos_csv")
    filled = fill_missing_text(raw, tokens)
    return filled.withColumn(KEY, normalize_key(KEY))


def birth_date(raw_value: Column) -> Column:
    """ISO text of a leniently parsed birth date (after blanking missing tokens)."""
    return iso_date_text(parse_date_lenient(raw_value))


def birth_date_error(raw_value: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """A date that was written (not missing, not blank) but does not parse."""
    return (
        ~is_missing_token(raw_value, tokens)
        & (trim_text(raw_value) != F.lit(""))
        & parse_date_lenient(raw_value).isNull()
    )


def clean_students(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """One row per normalised student key, taken whole from its first raw row.

    Missing values become "", the key is trimmed (case kept), the first row by
    ``src_pos`` wins, then names and e-mail are trimmed and the birth date is
    parsed into ISO text (NULL when it is not a real date).  Other columns,
    such as the school year and campus, pass through as written.
    """
    keyed = student_keys(raw, tokens).drop("src_file")
    first = first_per_key(keyed, KEY, ORDER)
    out = transform_if_present(first, ["nombre", "apellido", "correo"], trim_text)
    if "fecha_nacimiento" in out.columns:
        out = out.withColumn("fecha_nacimiento", birth_date(F.col("fecha_nacimiento")))
    return out


# ------------------------------------------------------------------ grades

def merge_subject_alias(raw: DataFrame, origin: str | None = None) -> DataFrame:
    """One subject column: asignatura when present, otherwise materia."""
    return coalesce_alias(raw, "asignatura", "materia", origin)


def grade_values(raw: DataFrame) -> Column:
    """The parsed grade token of a raw grade row (no rescale, no clipping)."""
    return parse_number(F.col("nota"))


def rescale_fires(parsed: DataFrame, value: str = "valor", scale_max: float = SCALE_MAX) -> Column:
    """Scalar subquery: some value exceeds the scale and every value is present and <= 100.

    Evaluated once over the whole input and broadcast to every task as a
    constant, so no join is needed to apply it.
    """
    v = F.col(value)
    return parsed.agg(
        F.coalesce(F.max(v) > F.lit(scale_max), F.lit(False))
        & (F.count_if(v.isNull() | (v > F.lit(100.0))) == F.lit(0))
    ).scalar()


def rescale_flag(parsed: DataFrame, mode: Rescale, value: str = "valor") -> Column:
    if mode == "always":
        return F.lit(True)
    if mode == "never":
        return F.lit(False)
    return rescale_fires(parsed, value)


def rescaled(value: Column, flag: Column, divisor: float = PERCENT_DIVISOR) -> Column:
    """Percentages to the 0-5 scale, two decimals halves to even, when ``flag`` holds."""
    return F.when(flag, round_half_even(value / F.lit(divisor), 2)).otherwise(value)


def parsed_grades(raw: DataFrame) -> DataFrame:
    """Raw grade rows with ``valor``, the parsed grade token."""
    require_columns(raw, ["nota"], "calificaciones_json")
    return raw.withColumn("valor", grade_values(raw))


def clean_grades(
    raw: DataFrame,
    rescale: Rescale = "auto",
    scale_max: float = SCALE_MAX,
    divisor: float = PERCENT_DIVISOR,
) -> DataFrame:
    """Every raw grade record cleaned; no row is dropped and repeats are kept.

    The subject alias is merged, key, subject and term are blanked when NULL and
    trimmed, the grade token is parsed leniently, rescaled from percentages when
    the whole column looks like percentages (``rescale="auto"``), clipped to
    [0, scale_max] and rounded to one decimal.
    """
    require_columns(raw, {"id_alumno": (), "nota": (), "asignatura": ("materia",)}, "calificaciones_json")
    df = merge_subject_alias(raw)
    for c in ("id_alumno", "asignatura", "periodo"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(""))
        df = df.withColumn(c, trim_text(F.coalesce(F.col(c).cast("string"), F.lit(""))))
    df = df.withColumn("valor", grade_values(df))
    flag = rescale_flag(df.select("valor"), rescale)
    df = df.withColumn("_escalada", rescaled(F.col("valor"), flag, divisor))
    nota = round_half_even(clip_range(F.col("_escalada"), 0.0, scale_max), 1)
    return df.withColumn("nota", nota).select(*GRADE_COLUMNS)


# -------------------------------------------------------------- enrolments

def clean_enrolments(raw: DataFrame) -> DataFrame:
    """Every enrolment record with its four fields trimmed; nothing dropped or validated."""
    return raw.select(
        F.col(ORDER),
        *[trim_text(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in ENROLMENT_FIELDS],
    )
