"""Small DataFrames of raw records built by the tests (all values are made up)."""

STUDENT_SCHEMA = (
    "src_pos bigint, src_file string, id_alumno string, nombre string, apellido string, grado string, "
    "correo string, fecha_nacimiento string, sede string"
)
GRADE_SCHEMA = "src_pos bigint, src_file string, id_alumno string, asignatura string, materia string, periodo string, nota string"
ENROLMENT_SCHEMA = "src_pos bigint, src_file string, id_alumno string, anio string, estado string, jornada string"


def students(spark, rows):
    full = [(i, "f.csv", *r) + (None,) * (7 - len(r)) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, STUDENT_SCHEMA)


def grades(spark, rows):
    """rows: (id_alumno, asignatura, nota) or (id_alumno, asignatura, materia, periodo, nota)."""
    full = []
    for i, r in enumerate(rows):
        if len(r) == 3:
            r = (r[0], r[1], None, "1", r[2])
        full.append((i, "g.json", *r))
    return spark.createDataFrame(full, GRADE_SCHEMA)


def enrolments(spark, rows):
    return spark.createDataFrame([(i, "m.xml", *r) for i, r in enumerate(rows)], ENROLMENT_SCHEMA)
