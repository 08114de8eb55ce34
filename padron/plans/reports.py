"""Reports over the clean tables: per student, per subject, per band, and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.bands import classify_bands
from padron.functions.numbers import (
    mean_hundredths_half_even,
    mean_hundredths_half_up,
    percent_one_decimal_half_up,
)
from padron.operators.aggregates import PASS_MARK, collect_in_order, grade_stats
from padron.operators.joins import first_child_array, nest_children

KEY = "id_alumno"
GRADE_FIELDS = ["asignatura", "periodo", "nota"]
ENROLMENT_FIELDS = ["anio", "estado", "jornada"]


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def _at_least_one(c: str) -> F.Column:
    return F.greatest(_zero(c), F.lit(1))


def enrolment_counts(enrolments: DataFrame) -> DataFrame:
    """Per key, the number of enrolment rows ``k``."""
    return enrolments.groupBy(KEY).agg(F.count(F.lit(1)).alias("k"))


def student_report(
    students: DataFrame,
    enrolments: DataFrame,
    grades: DataFrame,
    mark: float = PASS_MARK,
    count_once: bool = False,
) -> DataFrame:
    """One row per student as the published per-student view defines it.

    Status and shift come from the first enrolment by source position.  The
    mean is rounded half up to hundredths.  Pass and fail counts are those of
    the view's double left join, i.e. multiplied by max(k, 1) for a student
    with k enrolments, unless ``count_once`` is set.  Each child table is
    aggregated per key before joining, so no row pairs are materialised.
    """
    per_key = enrolments.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("k"), F.min(F.struct("src_pos", "estado", "jornada")).alias("_primera")
    )
    stats = grade_stats(grades, KEY, "nota", mark)
    mult = F.lit(1) if count_once else _at_least_one("k")
    out = students.join(per_key, KEY, "left").join(stats, KEY, "left")
    return out.select(
        KEY,
        "nombre",
        "apellido",
        "correo",
        F.col("_primera.estado").alias("estado_matricula"),
        F.col("_primera.jornada").alias("jornada"),
        mean_hundredths_half_up(F.col("suma_decimas"), F.col("n")).alias("promedio_general"),
        F.col("minima").alias("nota_minima"),
        F.col("maxima").alias("nota_maxima"),
        (_zero("aprobadas") * mult).alias("asignaturas_aprobadas"),
        (_zero("reprobadas") * mult).alias("asignaturas_reprobadas"),
    )


def distinct_students_per_subject(grades: DataFrame, name: str = "estudiantes") -> DataFrame:
    """Exact distinct student keys per subject.

    Written as two aggregations (subject x key, then subject) so that a subject
    holding a large share of the rows is spread over the key groups first.
    """
    pairs = grades.select("asignatura", KEY).distinct()
    return pairs.groupBy("asignatura").agg(F.count(F.lit(1)).alias(name))


def approx_distinct_students_per_subject(grades: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct keys per subject from a mergeable HLL sketch, with the exact row count.

    The DataSketches HLL sketch keeps exact coupons while a group is small and
    switches to the estimator as it grows (relative error about 0.8% with
    ``lg_config_k`` 14), so small subjects are counted exactly.  The sketch
    ignores empty strings, so keys are fed with a one-character prefix and the
    blank key counts as one student like any other.
    """
    fed = F.concat(F.lit("k"), F.col(KEY))
    return grades.groupBy("asignatura").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(fed, lg_config_k)).cast("long").alias("estudiantes_aprox"),
        F.count(F.lit(1)).alias("filas"),
    )


def subject_report(grades: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """One row per subject as the published per-subject view defines it.

    Grades of keys without a student are included; repeated records count again.
    The statistics (combined on the map side into one row per subject and
    task) and the distinct students (subject x key pairs, then per subject)
    are two column-pruned aggregations that run as concurrent stages; both
    shuffle narrow rows, and the subject tables they produce are joined.
    """
    stats = grade_stats(grades, "asignatura", "nota", mark)
    distinct = distinct_students_per_subject(grades, "total_estudiantes")
    out = stats.join(distinct, "asignatura", "inner")
    return out.select(
        "asignatura",
        "total_estudiantes",
        mean_hundredths_half_up(F.col("suma_decimas"), F.col("n")).alias("promedio_asignatura"),
        F.col("minima").alias("nota_minima"),
        F.col("maxima").alias("nota_maxima"),
        F.col("aprobadas").alias("aprobados"),
        F.col("reprobadas").alias("reprobados"),
        percent_one_decimal_half_up(F.col("aprobadas"), F.col("filas")).alias("porcentaje_aprobacion"),
    )


def subject_report_per_campus(grades: DataFrame, students: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """The per-subject report split by the campus (``sede``) of each grade's student.

    Grades are first aggregated per (student key, subject), which also makes
    each remaining row one distinct student of its subject; only those partial
    rows are joined to the campus (one row per student) and summed per
    (campus, subject).  Grades of keys without a student form the NULL campus.
    """
    pairs = grade_stats(grades, [KEY, "asignatura"], "nota", mark)
    joined = pairs.join(students.select(KEY, "sede"), KEY, "left")
    s = joined.groupBy("sede", "asignatura").agg(
        F.count(F.lit(1)).alias("total_estudiantes"),
        F.sum("filas").alias("filas"),
        F.sum("n").alias("n"),
        F.sum("suma_decimas").alias("suma_decimas"),
        F.min("minima").alias("nota_minima"),
        F.max("maxima").alias("nota_maxima"),
        F.sum("aprobadas").cast("long").alias("aprobados"),
        F.sum("reprobadas").cast("long").alias("reprobados"),
    )
    return s.select(
        "sede",
        "asignatura",
        "total_estudiantes",
        mean_hundredths_half_up(F.col("suma_decimas"), F.col("n")).alias("promedio_asignatura"),
        "nota_minima",
        "nota_maxima",
        "aprobados",
        "reprobados",
        percent_one_decimal_half_up(F.col("aprobados"), F.col("filas")).alias("porcentaje_aprobacion"),
    )


def pass_rate_per_subject(grades: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """Passing rows as a percentage of all rows per subject, one decimal, halves up."""
    s = grades.groupBy("asignatura").agg(
        F.count(F.lit(1)).alias("filas"), F.count_if(F.col("nota") >= F.lit(mark)).alias("aprobados")
    )
    return s.withColumn("porcentaje", percent_one_decimal_half_up(F.col("aprobados"), F.col("filas")))


def band_distribution(summary: DataFrame) -> DataFrame:
    """Consolidated rows and distinct students per performance band."""
    band = "clasificacion_rendimiento"
    per_student = summary.groupBy(band, KEY).agg(F.count(F.lit(1)).alias("filas"))
    return per_student.groupBy(band).agg(
        F.sum("filas").cast("long").alias("filas"), F.count(F.lit(1)).alias("estudiantes")
    )


def orphan_grades(grades: DataFrame, students: DataFrame) -> DataFrame:
    """Clean grade rows whose key matches no clean student."""
    return grades.join(students.select(KEY), KEY, "left_anti").select(
        "src_pos", KEY, "asignatura", "periodo", "nota"
    )


def students_without_grades(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Clean students that have no grade row at all."""
    return students.join(grades.select(KEY).distinct(), KEY, "left_anti").select(KEY, "nombre", "apellido", "correo")


def student_enrolment_grade_join(
    students: DataFrame, enrolments: DataFrame, grades: DataFrame, mark: float = PASS_MARK
) -> DataFrame:
    """Row counts of the per-student view's double left join, computed without building it.

    For a student with k enrolments and g grades the join yields
    max(k, 1) * max(g, 1) rows, and every pass and fail is repeated max(k, 1) times.
    """
    k = enrolment_counts(enrolments)
    g = grades.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("g"),
        F.count_if(F.col("nota") >= F.lit(mark)).alias("p"),
        F.count_if(F.col("nota") < F.lit(mark)).alias("f"),
    )
    out = students.select(KEY).join(k, KEY, "left").join(g, KEY, "left")
    return out.select(
        KEY,
        _zero("k").alias("k"),
        _zero("g").alias("g"),
        (_at_least_one("k") * _at_least_one("g")).alias("filas"),
        (_at_least_one("k") * _zero("p")).alias("aprobadas_multiplicadas"),
        (_at_least_one("k") * _zero("f")).alias("reprobadas_multiplicadas"),
    )


def nest_grades_per_student(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Every student with the array of all its grades in source order ([] when none)."""
    return nest_children(students.select(KEY), grades, KEY, "src_pos", GRADE_FIELDS, "calificaciones")


def first_enrolment_per_student(students: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Every student with its first enrolment by source position, as a 0/1-element array."""
    out = first_child_array(students.select(KEY), enrolments, KEY, "src_pos", ENROLMENT_FIELDS, "matriculas")
    return out.select(KEY, F.col("src_pos").alias("src_pos_matricula"), "matriculas")


def grade_mean_min_max(grades: DataFrame) -> DataFrame:
    """Unrounded mean, minimum and maximum grade per key, skipping missing grades."""
    v = F.col("nota")
    return grades.groupBy(KEY).agg(F.avg(v).alias("media"), F.min(v).alias("minima"), F.max(v).alias("maxima"))


def pass_fail_counts(grades: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """Grades taken, passed (>= mark) and failed (< mark) per key."""
    s = grade_stats(grades, KEY, "nota", mark)
    return s.select(KEY, F.col("filas").alias("cursadas"), "aprobadas", "reprobadas")


def collect_grades_ordered(grades: DataFrame) -> DataFrame:
    """Per key, every grade record in source order with the source position kept."""
    fields = GRADE_FIELDS
    out = collect_in_order(grades, KEY, "src_pos", fields, "registros", keep_order=True, totals={"n": (F.count(F.lit(1)), F.sum)})
    return out.select(KEY, "n", "registros")


def round_half_up_means(grades: DataFrame) -> DataFrame:
    """Per key, the mean to hundredths rounded both ways: halves to even and halves up."""
    s = grade_stats(grades, KEY, "nota")
    return s.select(
        KEY,
        "n",
        mean_hundredths_half_even(F.col("suma_decimas"), F.col("n")).alias("media_par"),
        mean_hundredths_half_up(F.col("suma_decimas"), F.col("n")).alias("media_arriba"),
    )


def classify_students(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Every student's rounded mean (halves to even) and its performance band."""
    means = round_half_up_means(grades).select(KEY, F.col("media_par").alias("promedio"))
    out = students.select(KEY).join(means, KEY, "left")
    return out.withColumn("banda", classify_bands(F.col("promedio")))
