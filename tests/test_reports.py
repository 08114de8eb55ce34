"""Reports without cross-check SQL: estimates and nested per-student arrays against brute force."""

from collections import defaultdict

from conftest import data_dir
from padron import jobs


def test_approximate_distinct_students_within_tolerance(spark):
    d = data_dir("sf0.01")
    exact = {r.asignatura: r.estudiantes for r in jobs.distinct_students_per_subject(spark, d).collect()}
    approx = {r.asignatura: (r.estudiantes_aprox, r.filas) for r in jobs.approx_distinct_students_per_subject(spark, d).collect()}
    assert set(approx) == set(exact)
    for subject, n in exact.items():
        est = approx[subject][0]
        assert est == n if n < 10 else abs(est - n) <= 0.05 * n


def test_nested_grades_follow_source_order(spark):
    d = data_dir("odd")
    grades = jobs.clean_grades(spark, d).collect()
    by_key = defaultdict(list)
    for r in sorted(grades, key=lambda r: r.src_pos):
        by_key[r.id_alumno].append((r.asignatura, r.periodo, r.nota))
    students = {r.id_alumno for r in jobs.clean_students(spark, d).collect()}
    nested = {r.id_alumno: [tuple(x) for x in r.calificaciones] for r in jobs.nest_grades_per_student(spark, d).collect()}
    assert set(nested) == students
    assert all(nested[k] == by_key.get(k, []) for k in students)
    collected = {r.id_alumno: (r.n, [x.src_pos for x in r.registros]) for r in jobs.collect_grades_ordered(spark, d).collect()}
    assert all(n == len(p) and p == sorted(p) for n, p in collected.values())


def test_first_enrolment_is_smallest_source_position(spark):
    d = data_dir("odd")
    firsts = {}
    for r in sorted(jobs.clean_enrolments(spark, d).collect(), key=lambda r: r.src_pos):
        firsts.setdefault(r.id_alumno, r)
    got = {r.id_alumno: r for r in jobs.first_enrolment_per_student(spark, d).collect()}
    for key, row in got.items():
        if key in firsts:
            f = firsts[key]
            assert row.src_pos_matricula == f.src_pos and [tuple(m) for m in row.matriculas] == [(f.anio, f.estado, f.jornada)]
        else:
            assert row.src_pos_matricula is None and row.matriculas == []


def test_documents_agree_with_summary(spark):
    d = data_dir("odd")
    summary = {r.id_alumno: r for r in jobs.student_summary(spark, d).collect()}
    docs = jobs.student_documents(spark, d).collect()
    assert len(docs) == len({r._id for r in docs}) == len(summary)
    for doc in docs:
        s = summary[doc._id]
        r = doc.resumen_academico
        assert r.promedio_general == s.promedio_general and r.clasificacion == s.clasificacion_rendimiento
        assert r.asignaturas_cursadas == (s.asignaturas_cursadas or 0)
        assert r.asignaturas_cursadas == len(doc.calificaciones)
