"""Three made-up students worked out by hand, with the rescale on (auto) and off.

One grade of 5.6 makes the automatic rule read the whole column as percentages.
"""

import pytest

from padron.plans import cleaning, consolidate, reports
from rows import enrolments, grades, students

GRADES = [
    ("K3", "Arte", "3.2"), ("K1", "Historia", "3.4"), ("K1", "Arte", "2.6"),
    ("K2", "Historia", "1.4"), ("K3", "Fisica", "5.6"), ("K1", "Fisica", "4.8"),
]


@pytest.fixture()
def school(spark):
    s = students(spark, [(k, "Nombre", "Apellido", "7", "") for k in ("K1", "K2", "K3")])
    e = enrolments(spark, [(k, "2023", "Activa", "M") for k in ("K1", "K2", "K3")])
    return cleaning.clean_students(s), cleaning.clean_enrolments(e), grades(spark, GRADES)


def per_student(s, e, g):
    return {
        r.id_alumno: (r.promedio_general, r.aprobadas, r.reprobadas, r.clasificacion_rendimiento)
        for r in consolidate.student_summary(s, e, g).collect()
    }


def test_students(school):
    s, e, raw = school
    assert per_student(s, e, cleaning.clean_grades(raw, "never")) == {
        "K1": (3.6, 2, 1, "Bueno"), "K2": (1.4, 0, 1, "En Riesgo"), "K3": (4.1, 2, 0, "Muy Bueno"),
    }
    assert per_student(s, e, cleaning.clean_grades(raw)) == {
        "K1": (0.17, 0, 3, "En Riesgo"), "K2": (0.1, 0, 1, "En Riesgo"), "K3": (0.25, 0, 2, "En Riesgo"),
    }


def test_subjects(school):
    _, _, raw = school
    got = {
        r.asignatura: (r.total_estudiantes, r.promedio_asignatura, r.nota_minima, r.nota_maxima, r.aprobados, r.reprobados, r.porcentaje_aprobacion)
        for r in reports.subject_report(cleaning.clean_grades(raw, "never")).collect()
    }
    assert got == {
        "Historia": (2, 2.4, 1.4, 3.4, 1, 1, 50.0), "Arte": (2, 2.9, 2.6, 3.2, 1, 1, 50.0), "Fisica": (2, 4.9, 4.8, 5.0, 2, 0, 100.0),
    }
    auto = {r.asignatura: r.promedio_asignatura for r in reports.subject_report(cleaning.clean_grades(raw)).collect()}
    assert auto == {"Historia": 0.15, "Arte": 0.15, "Fisica": 0.25}
