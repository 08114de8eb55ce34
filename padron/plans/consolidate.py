"""The consolidated per-student table and the joins it is made of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.bands import classify_bands
from padron.functions.numbers import mean_hundredths_half_even
from padron.operators.aggregates import PASS_MARK, STRETCH, grade_stats

KEY = "id_alumno"
SUMMARY_STATS = [
    "promedio_general",
    "nota_minima",
    "nota_maxima",
    "asignaturas_cursadas",
    "aprobadas",
    "reprobadas",
]
SUMMARY_COLUMNS = [
    "id_alumno",
    "nombre",
    "apellido",
    "grado",
    "correo",
    "fecha_nacimiento",
    "sede",
    "src_pos_matricula",
    "anio",
    "estado",
    "jornada",
    *SUMMARY_STATS,
    "clasificacion_rendimiento",
]


def enrolment_rows(enrolments: DataFrame) -> DataFrame:
    """Clean enrolments keyed for joining, with their source position renamed."""
    return enrolments.select(
        KEY, F.col("src_pos").alias("src_pos_matricula"), "anio", "estado", "jornada"
    )


def student_enrolment_fanout(students: DataFrame, enrolments: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per (student, enrolment) match; one NULL row for a student without any.

    A frequent enrolment key, such as the blank one, would put all its matches into one task.  Each
    student is therefore first matched with the stretches of source positions in which it has
    enrolments, and then with the enrolments themselves by key and stretch.
    """
    rows = enrolment_rows(enrolments).withColumn("_tramo", F.floor(F.col("src_pos_matricula") / stretch))
    stretches = rows.select(KEY, "_tramo").distinct()
    return students.join(stretches, KEY, "left").join(rows, [KEY, "_tramo"], "left").drop("_tramo")


def per_student_stats(grades: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """The six statistics of the consolidated table per grade key.

    The mean is exact: the sum of tenths over the count, rounded to hundredths
    with halves to even.
    """
    s = grade_stats(grades, KEY, "nota", mark)
    return s.select(
        KEY,
        mean_hundredths_half_even(F.col("suma_decimas"), F.col("n")).alias("promedio_general"),
        F.col("minima").alias("nota_minima"),
        F.col("maxima").alias("nota_maxima"),
        F.col("filas").alias("asignaturas_cursadas"),
        F.col("aprobadas"),
        F.col("reprobadas"),
    )


def student_grade_stats_join(students: DataFrame, grades: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """Every student with its statistics; all NULL (counts included) without grades."""
    return students.join(per_student_stats(grades, mark), KEY, "left")


def student_summary(
    students: DataFrame, enrolments: DataFrame, grades: DataFrame, mark: float = PASS_MARK
) -> DataFrame:
    """Each student with each enrolment, six grade statistics and a performance band.

    Grades are aggregated per key before joining (map-side partial
    aggregation) and joined on the student key; the enrolments multiply the rows last.
    """
    out = student_enrolment_fanout(student_grade_stats_join(students, grades, mark), enrolments)
    out = out.withColumn("clasificacion_rendimiento", classify_bands(F.col("promedio_general")))
    return out.select(*SUMMARY_COLUMNS)
