"""Edge cases of cleaning, consolidation, reports and documents, on rows built here (all made up)."""

import json

import pytest
from pyspark.sql import functions as F

from padron.plans import cleaning, consolidate, reports
from padron.plans.steps import parse_birth_dates
from rows import ENROLMENT_SCHEMA, enrolments, grades, students


def clean_notes(spark, values, rescale="auto"):
    g = grades(spark, [("A1", "M", v) for v in values])
    out = cleaning.clean_grades(g, rescale).orderBy("src_pos").collect()
    return [r.nota for r in out]


def test_required_columns_are_checked(spark):
    s = spark.createDataFrame([(0, "x")], "src_pos bigint, nombre string")
    with pytest.raises(ValueError, match="id_alumno"):
        cleaning.clean_students(s)
    g = spark.createDataFrame([(0, "A1", "M")], "src_pos bigint, id_alumno string, asignatura string")
    with pytest.raises(ValueError, match="nota"):
        cleaning.clean_grades(g)


def test_keys_are_trimmed_case_kept_and_first_row_wins(spark):
    s = students(spark, [(" B1\t", "Primero"), ("B1", "Segundo"), ("b1", "Otro")])
    out = {r.id_alumno: r.nombre for r in cleaning.clean_students(s).collect()}
    assert out == {"B1": "Primero", "b1": "Otro"}


def test_blank_and_missing_keys_form_one_student(spark):
    s = students(spark, [("", "Uno"), (None, "Dos"), ("NA", "Tres")])
    out = cleaning.clean_students(s).collect()
    assert [(r.id_alumno, r.nombre) for r in out] == [("", "Uno")]


@pytest.mark.parametrize(
    "values, expected",
    [
        (["80", "100"], [4.0, 5.0]),
        (["80", "101"], [5.0, 5.0]),
        (["80", "n/d"], [5.0, None]),
        (["85", "59", "58.9"], [4.2, 3.0, 2.9]),
        ([" 4.5 ", "4,5", "NaN", "", "-0.2", "5.1", "4."], [4.5, None, None, None, 0.0, 5.0, 4.0]),
    ],
)
def test_rescale_clip_and_round(spark, values, expected):
    assert clean_notes(spark, values) == expected


def test_rescale_can_be_forced_either_way(spark):
    assert clean_notes(spark, ["80", "4.5"], "never") == [5.0, 4.5]
    assert clean_notes(spark, ["80", "4.5"], "always") == [4.0, 0.2]


def test_exact_means_round_differently_in_table_and_view(spark):
    s = students(spark, [("A1", "Ana")])
    g = grades(spark, [("A1", "M", "3.0"), ("A1", "C", "3.0"), ("A1", "L", "3.0"), ("A1", "M", "3.5")])
    e = spark.createDataFrame([], ENROLMENT_SCHEMA)
    summary = consolidate.student_summary(cleaning.clean_students(s), cleaning.clean_enrolments(e), cleaning.clean_grades(g))
    report = reports.student_report(cleaning.clean_students(s), cleaning.clean_enrolments(e), cleaning.clean_grades(g))
    assert summary.first().promedio_general == 3.12
    assert report.first().promedio_general == 3.13


def test_counts_rates_and_missing_grade(spark):
    g = cleaning.clean_grades(grades(spark, [("A1", "M", "4.0"), ("A1", "M", "2.0"), ("A1", "M", None)]))
    stats = consolidate.per_student_stats(g).first()
    assert (stats.asignaturas_cursadas, stats.aprobadas, stats.reprobadas, stats.promedio_general) == (3, 1, 1, 3.0)
    assert reports.pass_rate_per_subject(g).first().porcentaje == 33.3
    assert reports.subject_report(g).first().porcentaje_aprobacion == 33.3


def test_every_band_is_reached(spark):
    from padron.functions.bands import classify_bands

    df = spark.createDataFrame([(2.99,), (3.0,), (3.5,), (4.0,), (4.5,), (None,)], "m double")
    got = [r.b for r in df.select(classify_bands(F.col("m")).alias("b")).collect()]
    assert got == ["En Riesgo", "Regular", "Bueno", "Muy Bueno", "Destacado", "Sin Calificaciones"]


def _three(spark, student_rows, grade_rows, enrolment_rows):
    s = cleaning.clean_students(students(spark, student_rows))
    g = cleaning.clean_grades(grades(spark, grade_rows))
    e = cleaning.clean_enrolments(
        enrolments(spark, enrolment_rows) if enrolment_rows else spark.createDataFrame([], ENROLMENT_SCHEMA)
    )
    return s, e, g


def test_unknown_student_grade_counts_only_per_subject(spark):
    s, e, g = _three(spark, [("A1", "Ana")], [("A1", "M", "4.0"), ("Z9", "M", "1.0")], [("A1", "2024", "Activa", "M")])
    assert [r.id_alumno for r in consolidate.student_summary(s, e, g).collect()] == ["A1"]
    assert reports.subject_report(g).first().total_estudiantes == 2
    assert [r.id_alumno for r in reports.orphan_grades(g, s).collect()] == ["Z9"]


def test_birth_dates(spark):
    s = students(spark, [("A1", "x", "y", "7", "", v) for v in ["2012-3-4", "2012-02-30", "2012", "", " 2012-03-04", "04/03/2012"]])
    got = [r.fecha_iso for r in parse_birth_dates(s).orderBy("src_pos").collect()]
    assert got == ["2012-03-04", None, None, None, None, None]
    errors = [r.error for r in parse_birth_dates(s).orderBy("src_pos").collect()]
    assert errors == [False, True, True, False, True, True]


def test_results_do_not_depend_on_partitioning(spark):
    from conftest import data_dir
    from padron.sources.tables import read_table

    d = data_dir("odd")
    raw = [read_table(spark, d, n) for n in ("alumnos_csv", "calificaciones_json", "matriculas_xml")]
    shuffled = [t.repartition(7, F.rand(3)) for t in raw]

    def run(tables):
        s, g, e = tables
        return sorted(
            tuple(r)
            for r in consolidate.student_summary(
                cleaning.clean_students(s), cleaning.clean_enrolments(e), cleaning.clean_grades(g)
            ).collect()
        )

    assert run(raw) == run(shuffled)
