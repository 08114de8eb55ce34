"""Single cleaning steps exposed on their own, for inspection and data-quality checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.dates import iso_date_text, parse_date_lenient
from padron.functions.text import MISSING_TOKENS, blank_missing, normalize_key, trim_text
from padron.operators.columns import (
    coalesce_alias,
    fill_missing_text,
    transform_if_present,
)
from padron.operators.dedup import dropped_duplicates, first_per_key
from padron.plans.cleaning import (
    ENROLMENT_FIELDS,
    birth_date_error,
    parsed_grades,
    rescale_flag,
    rescaled,
)
from padron.functions.numbers import clip_range, round_half_even

KEY = "id_alumno"
RAW_STUDENT_FIELDS = ["id_alumno", "nombre", "apellido", "grado", "correo", "fecha_nacimiento", "sede"]
FULL_MATCH_KEY = r"\A[A-Za-z0-9]+\z"
FULL_MATCH_YEAR = r"\A\p{Nd}{4}\z"


def fill_missing(raw_students: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Every text column with NULL and missing-value tokens turned into ""."""
    return fill_missing_text(raw_students, tokens)


def trim_present_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Trim the listed columns that exist; other columns and absent names are ignored."""
    return transform_if_present(df, names, trim_text)


def subject_with_origin(raw_grades: DataFrame) -> DataFrame:
    """The merged subject column and which of its two names supplied it."""
    return coalesce_alias(raw_grades, "asignatura", "materia", "origen").select("src_pos", "asignatura", "origen")


def normalised_student_key(tokens: tuple[str, ...] = MISSING_TOKENS) -> F.Column:
    return normalize_key(blank_missing(F.col(KEY), tokens))


def dedup_keep_first(raw_students: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """The first raw row (smallest src_pos) per normalised key, raw columns as written."""
    keyed = raw_students.withColumn(KEY, normalised_student_key(tokens))
    return first_per_key(keyed, KEY, "src_pos")


def duplicate_students(raw_students: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Raw student rows that deduplication drops, with the source position of the kept row.

    ``identical`` compares the raw fields as written (key included).
    """
    raw_fields = [c for c in RAW_STUDENT_FIELDS if c in raw_students.columns]
    keyed = raw_students.select(
        "src_pos", normalised_student_key(tokens).alias("_clave"), *raw_fields
    )
    out = dropped_duplicates(keyed, "_clave", "src_pos", raw_fields, "kept_src_pos")
    return out.select("src_pos", F.col("_clave").alias(KEY), "kept_src_pos", "identical")


def normalize_keys(raw_grades: DataFrame) -> DataFrame:
    """The raw grade key next to its normalised form (trimmed, case kept, NULL kept)."""
    return raw_grades.select("src_pos", F.col(KEY).alias("id_alumno_raw"), normalize_key(KEY).alias(KEY))


def trim_enrolment_fields(raw_enrolments: DataFrame) -> DataFrame:
    """The four enrolment fields trimmed of Unicode white space."""
    return raw_enrolments.select("src_pos", *[trim_text(c).alias(c) for c in ENROLMENT_FIELDS])


def parse_birth_dates(raw_students: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Raw birth dates parsed leniently, with a flag for written dates that do not parse."""
    raw = F.col("fecha_nacimiento")
    fecha = parse_date_lenient(raw)
    return raw_students.select(
        "src_pos",
        raw.alias("fecha_raw"),
        fecha.alias("fecha"),
        iso_date_text(fecha).alias("fecha_iso"),
        birth_date_error(raw, tokens).alias("error"),
    )


def parse_grade_tokens(raw_grades: DataFrame, scale_max: float = 5.0) -> DataFrame:
    """Raw grade tokens parsed into numbers, with error and out-of-range flags."""
    df = parsed_grades(raw_grades)
    v = F.col("valor")
    token = trim_text(F.col("nota"))
    return df.select(
        "src_pos",
        F.col("nota").alias("nota_raw"),
        v,
        (token.isNotNull() & (token != F.lit("")) & v.isNull()).alias("error"),
        F.when(v.isNotNull(), (v < F.lit(0.0)) | (v > F.lit(scale_max))).alias("fuera_de_rango"),
    )


def rescale_grades_auto(raw_grades: DataFrame, mode: str = "auto") -> DataFrame:
    """Parsed grades with the whole-column percentage rescale applied when it fires."""
    df = parsed_grades(raw_grades).select("src_pos", "valor")
    flag = rescale_flag(df, mode)
    return df.withColumn("reescalado", flag).withColumn("nota", rescaled(F.col("valor"), F.col("reescalado"))).select(
        "src_pos", "valor", "nota", "reescalado"
    )


def clip_grades(rescaled_grades: DataFrame, low: float = 0.0, high: float = 5.0) -> DataFrame:
    """Grades clamped into [low, high], with a flag for values that changed."""
    v = F.col("nota")
    clipped = clip_range(v, low, high)
    return rescaled_grades.select("src_pos", v, clipped.alias("nota_clip"), F.when(v.isNotNull(), clipped != v).alias("recortado"))


def round_half_even_grades(clipped: DataFrame) -> DataFrame:
    """Clipped grades rounded to one decimal, scaled binary value with halves to even."""
    return clipped.select("src_pos", "nota_clip", round_half_even(F.col("nota_clip"), 1).alias("nota"))


def rescale_check(raw_grades: DataFrame, scale_max: float = 5.0) -> DataFrame:
    """One row: whether the automatic rescale fires over the whole column, and why."""
    v = F.col("valor")
    facts = parsed_grades(raw_grades).agg(
        F.coalesce(F.max(v) > F.lit(scale_max), F.lit(False)).alias("alguno_mayor"),
        (F.count_if(v.isNull() | (v > F.lit(100.0))) == F.lit(0)).alias("todos_hasta_100"),
        F.count_if(v > F.lit(scale_max)).alias("filas_mayor_escala"),
        F.count_if(v.isNull()).alias("filas_nulas"),
        F.count_if(v > F.lit(100.0)).alias("filas_mayor_100"),
    )
    return facts.select(
        "alguno_mayor",
        "todos_hasta_100",
        (F.col("alguno_mayor") & F.col("todos_hasta_100")).alias("reescala"),
        "filas_mayor_escala",
        "filas_nulas",
        "filas_mayor_100",
    )


def enrolment_full_match(enrolments: DataFrame) -> DataFrame:
    """Whether key and year meet the full-match rules of the text format."""
    valid = F.col(KEY).rlike(FULL_MATCH_KEY) & F.col("anio").rlike(FULL_MATCH_YEAR)
    return enrolments.select("src_pos", KEY, "anio", valid.alias("valido"))


def records_of_key(grades: DataFrame, key: str) -> DataFrame:
    """All rows of one student key, matched exactly."""
    return grades.where(F.col(KEY) == F.lit(key))
