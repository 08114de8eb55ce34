"""Records found in free text, and invariants of clean grades.  The texts are made up for the tests."""

from pyspark.sql import functions as F

from conftest import data_dir
from padron.plans import cleaning, consolidate
from padron.sources.tables import read_table

TEXTS = [
    ("", []),
    ("K1\n2024\nOn", []),
    ("K1\n2024\nOn\nT", [("K1", "2024", "On", "T")]),
    ("K1\nK2\n2024\nOn\nT\n", [("K2", "2024", "On", "T")]),
    ("K1\r\n\r\n 2024 \r\nK2\r\n2023\r\nOn\r\nT", [("K1", "2024", "K2", "2023")]),
    ("x y\n2024\n2025\n2026\n2027\n", [("2024", "2025", "2026", "2027")]),
    ("K1\n24\n2024\n1999\nA\nB", [("24", "2024", "1999", "A")]),
]


def test_clean_grades_stay_on_the_scale(spark):
    g = cleaning.clean_grades(read_table(spark, data_dir("odd"), "calificaciones_json"))
    bad = g.where(F.col("nota").isNotNull() & ((F.col("nota") < 0) | (F.col("nota") > 5) | (F.rint(F.col("nota") * 10) != F.col("nota") * 10)))
    assert bad.count() == 0


def test_passed_plus_failed_never_exceed_taken(spark):
    d = data_dir("odd")
    s = cleaning.clean_students(read_table(spark, d, "alumnos_csv"))
    g = cleaning.clean_grades(read_table(spark, d, "calificaciones_json"))
    stats = consolidate.per_student_stats(g)
    assert stats.where(F.col("aprobadas") + F.col("reprobadas") > F.col("asignaturas_cursadas")).count() == 0
    assert stats.where((F.col("promedio_general") < F.col("nota_minima") - 0.005) | (F.col("promedio_general") > F.col("nota_maxima") + 0.005)).count() == 0
    assert s.count() == s.select("id_alumno").distinct().count()
