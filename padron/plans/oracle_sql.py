"""DuckDB SQL stating what the jobs return, over the raw tables registered as views.

These are independent restatements used by the tests (and by anyone who
wants to cross-check a run): first rows come from a window, the rescale flag
from a one-row aggregate, means from exact integer arithmetic.  They are not
used by the jobs themselves.
"""

from __future__ import annotations

from padron.functions.text import MISSING_TOKENS, UNICODE_WHITESPACE


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


WS = _quote(UNICODE_WHITESPACE)
TOKENS = ", ".join(_quote(t) for t in MISSING_TOKENS)


def _blank(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ({TOKENS}) THEN '' ELSE {c} END"


def _trim(c: str) -> str:
    return f"trim({c}, {WS})"


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def _name(c: str) -> str:
    return f"nfc_normalize(lower(regexp_replace({c}, '\\s+', ' ', 'g')))"


def _half_even(num: str, den: str) -> str:
    q = f"(({num}) // ({den}))"
    r = f"(({num}) % ({den}))"
    return (
        f"CASE WHEN ({den}) > 0 THEN {q} + CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) "
        f"THEN 1 ELSE 0 END END"
    )


def _half_up(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) > 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) END"


NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

STUDENTS_CTE = f"""
s_filled AS (
  SELECT src_pos, src_file,
         {_blank('id_alumno')} AS id_raw, {_blank('nombre')} AS nombre, {_blank('apellido')} AS apellido,
         {_blank('grado')} AS grado, {_blank('correo')} AS correo, {_blank('fecha_nacimiento')} AS fecha,
         {_blank('sede')} AS sede
  FROM alumnos_csv
),
s_ranked AS (
  SELECT *, {_trim('id_raw')} AS id_alumno,
         row_number() OVER (PARTITION BY {_trim('id_raw')} ORDER BY src_pos) AS rn
  FROM s_filled
),
students AS (
  SELECT src_pos, id_alumno, {_trim('nombre')} AS nombre, {_trim('apellido')} AS apellido, grado,
         {_trim('correo')} AS correo, strftime({_date('fecha')}, '%Y-%m-%d') AS fecha_nacimiento, sede
  FROM s_ranked WHERE rn = 1
)"""

PARSED_GRADES_CTE = f"""
g_base AS (
  SELECT src_pos, src_file, id_alumno AS id_raw, asignatura AS asig_raw, materia AS mat_raw, nota AS nota_raw,
         {_trim("coalesce(id_alumno, '')")} AS id_alumno,
         {_trim("coalesce(coalesce(asignatura, materia), '')")} AS asignatura,
         {_trim("coalesce(periodo, '')")} AS periodo,
         {_trim('nota')} AS tok
  FROM calificaciones_json
),
g_parsed AS (
  SELECT *, CASE WHEN regexp_full_match(tok, '{NUMBER}') AND isfinite(TRY_CAST(tok AS DOUBLE))
                 THEN TRY_CAST(tok AS DOUBLE) END AS valor
  FROM g_base
),
g_flag AS (
  SELECT coalesce(max(valor) > 5.0, false) AND count_if(valor IS NULL OR valor > 100) = 0 AS reescala
  FROM g_parsed
),
g_scaled AS (
  SELECT g_parsed.*, g_flag.reescala,
         CASE WHEN g_flag.reescala THEN round_even(valor / 20 * 100, 0) / 100 ELSE valor END AS escalada
  FROM g_parsed, g_flag
)"""

GRADES_CTE = PARSED_GRADES_CTE + f""",
grades AS (
  SELECT src_pos, id_alumno, asignatura, periodo,
         round_even((CASE WHEN escalada < 0 THEN 0.0 WHEN escalada > 5 THEN 5.0 ELSE escalada END) * 10, 0) / 10 AS nota
  FROM g_scaled
)"""

ENROLMENTS_CTE = f"""
enrolments AS (
  SELECT src_pos, {_trim("coalesce(id_alumno, '')")} AS id_alumno, {_trim("coalesce(anio, '')")} AS anio,
         {_trim("coalesce(estado, '')")} AS estado, {_trim("coalesce(jornada, '')")} AS jornada
  FROM matriculas_xml
)"""

STATS_CTE = f"""
g_stats AS (
  SELECT id_alumno, CAST(count(*) AS BIGINT) AS cursadas, CAST(count(nota) AS BIGINT) AS n,
         CAST(sum(CAST(round_even(nota * 10, 0) AS BIGINT)) AS BIGINT) AS t,
         min(nota) AS nota_minima, max(nota) AS nota_maxima,
         CAST(coalesce(count_if(nota >= 3.0), 0) AS BIGINT) AS aprobadas,
         CAST(coalesce(count_if(nota < 3.0), 0) AS BIGINT) AS reprobadas
  FROM grades GROUP BY id_alumno
)"""

BAND = """CASE WHEN {m} IS NULL THEN 'Sin Calificaciones' WHEN {m} >= 4.5 THEN 'Destacado'
  WHEN {m} >= 4.0 THEN 'Muy Bueno' WHEN {m} >= 3.5 THEN 'Bueno' WHEN {m} >= 3.0 THEN 'Regular'
  ELSE 'En Riesgo' END"""

MEAN_EVEN = f"CAST({_half_even('10 * t', 'n')} AS DOUBLE) / 100"
MEAN_UP = f"CAST({_half_up('10 * t', 'n')} AS DOUBLE) / 100"

SUMMARY_CTE = f"""
summary AS (
  SELECT s.id_alumno, s.nombre, s.apellido, s.grado, s.correo, s.fecha_nacimiento, s.sede,
         e.src_pos AS src_pos_matricula, e.anio, e.estado, e.jornada,
         {MEAN_EVEN} AS promedio_general, st.nota_minima, st.nota_maxima,
         st.cursadas AS asignaturas_cursadas, st.aprobadas, st.reprobadas,
         {BAND.format(m=MEAN_EVEN)} AS clasificacion_rendimiento
  FROM students s
  LEFT JOIN enrolments e ON s.id_alumno = e.id_alumno
  LEFT JOIN g_stats st ON s.id_alumno = st.id_alumno
)"""

ALL_CTES = "WITH " + ",".join([STUDENTS_CTE, GRADES_CTE, ENROLMENTS_CTE, STATS_CTE, SUMMARY_CTE])

CLEAN_STUDENTS = ALL_CTES + "\nSELECT * FROM students"
CLEAN_GRADES = ALL_CTES + "\nSELECT * FROM grades"
CLEAN_ENROLMENTS = ALL_CTES + "\nSELECT * FROM enrolments"
STUDENT_SUMMARY = ALL_CTES + "\nSELECT * FROM summary"

STUDENT_REPORT = ALL_CTES + f""",
first_e AS (
  SELECT id_alumno, estado, jornada FROM (
    SELECT *, row_number() OVER (PARTITION BY id_alumno ORDER BY src_pos) AS rn FROM enrolments) WHERE rn = 1
),
k AS (SELECT id_alumno, count(*) AS k FROM enrolments GROUP BY id_alumno)
SELECT s.id_alumno, s.nombre, s.apellido, s.correo, f.estado AS estado_matricula, f.jornada,
       {MEAN_UP} AS promedio_general, st.nota_minima, st.nota_maxima,
       CAST(coalesce(st.aprobadas, 0) * greatest(coalesce(k.k, 0), 1) AS BIGINT) AS asignaturas_aprobadas,
       CAST(coalesce(st.reprobadas, 0) * greatest(coalesce(k.k, 0), 1) AS BIGINT) AS asignaturas_reprobadas
FROM students s LEFT JOIN first_e f ON s.id_alumno = f.id_alumno
LEFT JOIN k ON s.id_alumno = k.id_alumno LEFT JOIN g_stats st ON s.id_alumno = st.id_alumno"""

SUBJECT_REPORT = ALL_CTES + f"""
SELECT asignatura, CAST(count(DISTINCT id_alumno) AS BIGINT) AS total_estudiantes,
       CAST({_half_up('10 * sum(CAST(round_even(nota * 10, 0) AS BIGINT))', 'count(nota)')} AS DOUBLE) / 100 AS promedio_asignatura,
       min(nota) AS nota_minima, max(nota) AS nota_maxima,
       CAST(coalesce(count_if(nota >= 3.0), 0) AS BIGINT) AS aprobados,
       CAST(coalesce(count_if(nota < 3.0), 0) AS BIGINT) AS reprobados,
       CAST({_half_up('1000 * coalesce(count_if(nota >= 3.0), 0)', 'count(*)')} AS DOUBLE) / 10 AS porcentaje_aprobacion
FROM grades GROUP BY asignatura"""

BAND_DISTRIBUTION = ALL_CTES + """
SELECT clasificacion_rendimiento, CAST(count(*) AS BIGINT) AS filas, CAST(count(DISTINCT id_alumno) AS BIGINT) AS estudiantes
FROM summary GROUP BY clasificacion_rendimiento"""

ORPHAN_GRADES = ALL_CTES + """
SELECT g.* FROM grades g WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.id_alumno = g.id_alumno)"""

STUDENTS_WITHOUT_GRADES = ALL_CTES + """
SELECT s.id_alumno, s.nombre, s.apellido, s.correo FROM students s
WHERE NOT EXISTS (SELECT 1 FROM grades g WHERE g.id_alumno = s.id_alumno)"""

STUDENT_ENROLMENT_FANOUT = ALL_CTES + """
SELECT s.id_alumno, e.src_pos AS src_pos_matricula, e.anio, e.estado, e.jornada
FROM students s LEFT JOIN enrolments e ON s.id_alumno = e.id_alumno"""

STUDENT_GRADE_STATS_JOIN = ALL_CTES + f"""
SELECT s.id_alumno, {MEAN_EVEN} AS promedio_general, st.nota_minima, st.nota_maxima,
       st.cursadas AS asignaturas_cursadas, st.aprobadas, st.reprobadas
FROM students s LEFT JOIN g_stats st ON s.id_alumno = st.id_alumno"""

STUDENT_ENROLMENT_GRADE_JOIN = ALL_CTES + """,
k AS (SELECT id_alumno, count(*) AS k FROM enrolments GROUP BY id_alumno)
SELECT s.id_alumno, CAST(coalesce(k.k, 0) AS BIGINT) AS k, CAST(coalesce(st.cursadas, 0) AS BIGINT) AS g,
       CAST(greatest(coalesce(k.k, 0), 1) * greatest(coalesce(st.cursadas, 0), 1) AS BIGINT) AS filas,
       CAST(greatest(coalesce(k.k, 0), 1) * coalesce(st.aprobadas, 0) AS BIGINT) AS aprobadas_multiplicadas,
       CAST(greatest(coalesce(k.k, 0), 1) * coalesce(st.reprobadas, 0) AS BIGINT) AS reprobadas_multiplicadas
FROM students s LEFT JOIN k ON s.id_alumno = k.id_alumno LEFT JOIN g_stats st ON s.id_alumno = st.id_alumno"""

GRADE_MEAN_MIN_MAX = ALL_CTES + """
SELECT id_alumno, avg(nota) AS media, min(nota) AS minima, max(nota) AS maxima FROM grades GROUP BY id_alumno"""

PASS_FAIL_COUNTS = ALL_CTES + """
SELECT id_alumno, cursadas, aprobadas, reprobadas FROM g_stats"""

DISTINCT_STUDENTS_PER_SUBJECT = ALL_CTES + """
SELECT asignatura, CAST(count(DISTINCT id_alumno) AS BIGINT) AS estudiantes FROM grades GROUP BY asignatura"""

PASS_RATE_PER_SUBJECT = ALL_CTES + f"""
SELECT asignatura, CAST(count(*) AS BIGINT) AS filas, CAST(coalesce(count_if(nota >= 3.0), 0) AS BIGINT) AS aprobados,
       CAST({_half_up('1000 * coalesce(count_if(nota >= 3.0), 0)', 'count(*)')} AS DOUBLE) / 10 AS porcentaje
FROM grades GROUP BY asignatura"""

ROUND_HALF_UP_MEANS = ALL_CTES + f"""
SELECT id_alumno, n, {MEAN_EVEN} AS media_par, {MEAN_UP} AS media_arriba FROM g_stats"""

CLASSIFY_BANDS = ALL_CTES + f"""
SELECT s.id_alumno, {MEAN_EVEN} AS promedio, {BAND.format(m=MEAN_EVEN)} AS banda
FROM students s LEFT JOIN g_stats st ON s.id_alumno = st.id_alumno"""

GRADES_OF_STUDENT = ALL_CTES + "\nSELECT * FROM grades WHERE id_alumno = 'A0000000000'"

FILL_MISSING_TEXT = f"""
SELECT src_pos, {_blank('src_file')} AS src_file, {_blank('id_alumno')} AS id_alumno, {_blank('nombre')} AS nombre,
       {_blank('apellido')} AS apellido, {_blank('grado')} AS grado, {_blank('correo')} AS correo,
       {_blank('fecha_nacimiento')} AS fecha_nacimiento, {_blank('sede')} AS sede
FROM alumnos_csv"""

TRIM_PRESENT_COLUMNS = f"""
SELECT src_pos, src_file, id_alumno, {_trim('nombre')} AS nombre, {_trim('apellido')} AS apellido, grado,
       {_trim('correo')} AS correo, fecha_nacimiento, sede
FROM alumnos_csv"""

COALESCE_SUBJECT_ALIAS = """
SELECT src_pos, coalesce(asignatura, materia) AS asignatura,
       CASE WHEN asignatura IS NOT NULL THEN 'asignatura' WHEN materia IS NOT NULL THEN 'materia' END AS origen
FROM calificaciones_json"""

DEDUP_KEEP_FIRST = f"""
SELECT src_pos, src_file, id_alumno, nombre, apellido, grado, correo, fecha_nacimiento, sede FROM (
  SELECT src_pos, src_file, {_trim(_blank('id_alumno'))} AS id_alumno, nombre, apellido, grado, correo,
         fecha_nacimiento, sede,
         row_number() OVER (PARTITION BY {_trim(_blank('id_alumno'))} ORDER BY src_pos) AS rn
  FROM alumnos_csv) WHERE rn = 1"""

NORMALIZE_KEYS = f"SELECT src_pos, id_alumno AS id_alumno_raw, {_trim('id_alumno')} AS id_alumno FROM calificaciones_json"

TRIM_TEXT = f"""
SELECT src_pos, {_trim('id_alumno')} AS id_alumno, {_trim('anio')} AS anio, {_trim('estado')} AS estado,
       {_trim('jornada')} AS jornada
FROM matriculas_xml"""

PARSE_BIRTH_DATES = f"""
SELECT src_pos, fecha_nacimiento AS fecha_raw, {_date('fecha_nacimiento')} AS fecha,
       strftime({_date('fecha_nacimiento')}, '%Y-%m-%d') AS fecha_iso,
       coalesce(fecha_nacimiento NOT IN ({TOKENS}) AND {_trim('fecha_nacimiento')} <> ''
                AND {_date('fecha_nacimiento')} IS NULL, false) AS error
FROM alumnos_csv"""

PARSE_GRADE_TOKENS = "WITH " + PARSED_GRADES_CTE + """
SELECT src_pos, nota_raw, valor, coalesce(tok <> '' AND valor IS NULL, false) AS error,
       CASE WHEN valor IS NOT NULL THEN valor < 0 OR valor > 5 END AS fuera_de_rango
FROM g_parsed"""

RESCALE_GRADES_AUTO = "WITH " + PARSED_GRADES_CTE + """
SELECT src_pos, valor, escalada AS nota, reescala AS reescalado FROM g_scaled"""

CLIP_GRADES = "WITH " + PARSED_GRADES_CTE + """
SELECT src_pos, escalada AS nota,
       CASE WHEN escalada < 0 THEN 0.0 WHEN escalada > 5 THEN 5.0 ELSE escalada END AS nota_clip,
       CASE WHEN escalada IS NOT NULL THEN escalada < 0 OR escalada > 5 END AS recortado
FROM g_scaled"""

ROUND_HALF_EVEN_GRADES = "WITH " + PARSED_GRADES_CTE + """
SELECT src_pos, c AS nota_clip, round_even(c * 10, 0) / 10 AS nota FROM (
  SELECT src_pos, CASE WHEN escalada < 0 THEN 0.0 WHEN escalada > 5 THEN 5.0 ELSE escalada END AS c FROM g_scaled)"""

RESCALE_CHECK = "WITH " + PARSED_GRADES_CTE + """
SELECT coalesce(max(valor) > 5.0, false) AS alguno_mayor,
       count_if(valor IS NULL OR valor > 100) = 0 AS todos_hasta_100,
       coalesce(max(valor) > 5.0, false) AND count_if(valor IS NULL OR valor > 100) = 0 AS reescala,
       CAST(count_if(valor > 5.0) AS BIGINT) AS filas_mayor_escala,
       CAST(count_if(valor IS NULL) AS BIGINT) AS filas_nulas,
       CAST(count_if(valor > 100) AS BIGINT) AS filas_mayor_100
FROM g_parsed"""

ENROLMENT_FULL_MATCH = "WITH " + ENROLMENTS_CTE + """
SELECT src_pos, id_alumno, anio,
       regexp_full_match(id_alumno, '[A-Za-z0-9]+') AND regexp_full_match(anio, '[0-9]{4}') AS valido
FROM enrolments"""

QUARANTINE_DUPLICATE_STUDENTS = f"""
WITH k AS (
  SELECT *, {_trim(_blank('id_alumno'))} AS clave,
         first_value(src_pos) OVER (PARTITION BY {_trim(_blank('id_alumno'))} ORDER BY src_pos) AS kept_src_pos
  FROM alumnos_csv
)
SELECT d.src_pos, d.clave AS id_alumno, d.kept_src_pos,
       d.id_alumno IS NOT DISTINCT FROM f.id_alumno AND d.nombre IS NOT DISTINCT FROM f.nombre
       AND d.apellido IS NOT DISTINCT FROM f.apellido AND d.grado IS NOT DISTINCT FROM f.grado
       AND d.correo IS NOT DISTINCT FROM f.correo AND d.fecha_nacimiento IS NOT DISTINCT FROM f.fecha_nacimiento
       AND d.sede IS NOT DISTINCT FROM f.sede AS identical
FROM k d JOIN alumnos_csv f ON f.src_pos = d.kept_src_pos
WHERE d.src_pos <> d.kept_src_pos"""

SOURCE_ROW_COUNTS = ALL_CTES + """
SELECT 'alumnos_csv' AS conjunto, CAST(count(*) AS BIGINT) AS filas FROM alumnos_csv
UNION ALL SELECT 'calificaciones_json', count(*) FROM calificaciones_json
UNION ALL SELECT 'matriculas_xml', count(*) FROM matriculas_xml
UNION ALL SELECT 'clean_students', count(*) FROM students
UNION ALL SELECT 'clean_grades', count(*) FROM grades
UNION ALL SELECT 'clean_enrolments', count(*) FROM enrolments
UNION ALL SELECT 'student_summary', count(*) FROM summary
UNION ALL SELECT 'student_documents', count(*) FROM students"""

GRADE_QUALITY_COUNTS = "WITH " + PARSED_GRADES_CTE + f"""
SELECT src_file, CAST(count(*) AS BIGINT) AS filas,
       CAST(count_if(id_raw IS NULL OR {_trim('id_raw')} = '') AS BIGINT) AS sin_clave,
       CAST(count_if(nota_raw IS NULL OR tok = '') AS BIGINT) AS nota_nula,
       CAST(count_if(tok <> '' AND valor IS NULL) AS BIGINT) AS nota_error,
       CAST(count_if(valor < 0 OR valor > 5) AS BIGINT) AS fuera_de_rango,
       CAST(count_if(asig_raw IS NULL AND mat_raw IS NOT NULL) AS BIGINT) AS usa_materia,
       CAST(count_if(asig_raw IS NULL AND mat_raw IS NULL) AS BIGINT) AS sin_asignatura
FROM g_parsed GROUP BY src_file"""

STUDENT_QUALITY_COUNTS = f"""
WITH k AS (
  SELECT *, {_trim(_blank('id_alumno'))} AS clave,
         min(src_pos) OVER (PARTITION BY {_trim(_blank('id_alumno'))}) AS primera
  FROM alumnos_csv
)
SELECT src_file, CAST(count(*) AS BIGINT) AS filas, CAST(count_if(clave = '') AS BIGINT) AS clave_vacia,
       CAST(count_if(src_pos <> primera) AS BIGINT) AS duplicados,
       CAST(count_if(fecha_nacimiento IS NOT NULL AND fecha_nacimiento NOT IN ({TOKENS})
                     AND {_trim('fecha_nacimiento')} <> '' AND {_date('fecha_nacimiento')} IS NULL) AS BIGINT) AS fecha_error,
       CAST(count_if({_trim(_blank('correo'))} = '') AS BIGINT) AS correo_vacio
FROM k GROUP BY src_file"""

ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def _seconds(start: str, end: str) -> str:
    def ts(c: str) -> str:
        return f"CASE WHEN regexp_full_match({c}, '{ISO}') THEN TRY_CAST({c} AS TIMESTAMP) END"

    return f"CAST(date_diff('microsecond', {ts(start)}, {ts(end)}) AS DOUBLE) / 1e6"


NOW_TS = "'2025-01-01T00:00:12.000000'"

LEDGER_DURATIONS = f"""
SELECT update_seq, run_id, coalesce(end_ts, {NOW_TS}) AS end_usado,
       CASE WHEN start_ts IS NOT NULL AND (duration_s IS NULL OR duration_s = 0)
            THEN {_seconds('start_ts', f'coalesce(end_ts, {NOW_TS})')} ELSE duration_s END AS duracion
FROM etl_monitor_updates"""

RUN_LEDGER_UPSERT = f"""
SELECT run_id, start_ts, coalesce(end_ts, {NOW_TS}) AS end_ts,
       CASE WHEN start_ts IS NOT NULL AND (duration_s IS NULL OR duration_s = 0)
            THEN {_seconds('start_ts', f'coalesce(end_ts, {NOW_TS})')} ELSE duration_s END AS duration_s,
       status, source_csv_rows, source_json_rows, source_xml_rows, clean_rows_alumnos, clean_rows_califs,
       clean_rows_matriculas, final_rows, errors_count, warns_count, notes_out_of_range, mongo_docs_prepared, log_path
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY update_seq DESC) AS rn FROM etl_monitor_updates)
WHERE rn = 1"""

VALID_LINES_CTE = """
valid AS (
  SELECT line_no, linea FROM etl_log_lines WHERE json_valid(linea) AND json_type(linea) = 'OBJECT'
)"""


def _j(field: str, rel: str = "linea") -> str:
    return f"json_extract_string({rel}, '$.{field}')"


PARSED_LOG_LINES = "WITH " + VALID_LINES_CTE + f"""
SELECT l.line_no, v.line_no IS NOT NULL AS valida,
       CASE WHEN v.line_no IS NOT NULL THEN
            CASE WHEN {_j('event', 'v.linea')} = 'export_done' THEN 'export' ELSE 'run' END END AS tipo,
       {_j('run_id', 'v.linea')} AS run_id, {_j('status', 'v.linea')} AS status, {_j('level', 'v.linea')} AS level,
       coalesce({_j('msg', 'v.linea')}, {_j('message', 'v.linea')}) AS mensaje,
       TRY_CAST(coalesce({_j('final_rows', 'v.linea')}, {_j('output_rows', 'v.linea')}, {_j('csv_rows', 'v.linea')}) AS BIGINT)
         AS final_rows,
       {_j('ts', 'v.linea')} AS ts
FROM etl_log_lines l LEFT JOIN valid v ON l.line_no = v.line_no"""

DEFAULT_LOG_TIMESTAMP = "WITH " + VALID_LINES_CTE + f"""
SELECT line_no, {_j('run_id')} AS run_id, coalesce({_j('ts')}, {NOW_TS}) AS ts, {_j('ts')} IS NOT NULL AS tiene_ts
FROM valid"""

RUN_HISTORY_FROM_LOG = "WITH " + VALID_LINES_CTE + f""",
runs AS (
  SELECT *, row_number() OVER (PARTITION BY {_j('run_id')} ORDER BY line_no DESC) AS rn
  FROM valid
  WHERE list_contains(json_keys(linea), 'run_id') AND list_contains(json_keys(linea), 'status')
    AND NOT list_contains(json_keys(linea), 'event') AND {_j('run_id')} IS NOT NULL
),
exported AS (SELECT DISTINCT {_j('run_id')} AS run_id FROM valid WHERE {_j('event')} = 'export_done')
SELECT {_j('run_id', 'r.linea')} AS run_id, {_j('status', 'r.linea')} AS status, {_j('start_ts', 'r.linea')} AS start_ts,
       {_j('end_ts', 'r.linea')} AS end_ts, TRY_CAST({_j('duration_s', 'r.linea')} AS DOUBLE) AS duration_s,
       TRY_CAST(coalesce({_j('final_rows', 'r.linea')}, {_j('output_rows', 'r.linea')}) AS BIGINT) AS final_rows,
       coalesce({_j('msg', 'r.linea')}, {_j('message', 'r.linea')}) AS mensaje, {_j('ts', 'r.linea')} AS ts,
       e.run_id IS NOT NULL AS exported
FROM runs r LEFT JOIN exported e ON {_j('run_id', 'r.linea')} = e.run_id
WHERE r.rn = 1"""

EXTRACT_STAGE = ALL_CTES + """
SELECT 'csv' AS fuente, (SELECT CAST(count(*) AS BIGINT) FROM alumnos_csv) AS filas_origen,
       (SELECT CAST(count(*) AS BIGINT) FROM students) AS filas
UNION ALL SELECT 'json', (SELECT count(*) FROM calificaciones_json), (SELECT count(*) FROM grades)
UNION ALL SELECT 'xml', (SELECT count(*) FROM matriculas_xml), (SELECT count(*) FROM enrolments)"""

REPLACE_TABLES = ALL_CTES + """
SELECT 'alumnos' AS tabla, CAST(count(*) AS BIGINT) AS filas FROM students
UNION ALL SELECT 'calificaciones', count(*) FROM grades
UNION ALL SELECT 'matriculas', count(*) FROM enrolments
UNION ALL SELECT 'dataset_final', count(*) FROM summary"""

PUBLISH_VIEWS = ALL_CTES + """
SELECT 'vista_rendimiento_alumno' AS vista, CAST(count(*) AS BIGINT) AS filas FROM students
UNION ALL SELECT 'vista_rendimiento_asignatura', count(DISTINCT asignatura) FROM grades"""

LATE_FILES = r"""
WITH f AS (
  SELECT NULLIF(regexp_extract(ruta, '^entrada/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/', 2), '') AS tipo,
         date_diff('day', TRY_CAST(regexp_extract(ruta, '^entrada/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/', 1) AS DATE),
                   CAST(recibido_ts AS DATE)) AS retraso
  FROM archivos_fuente
)
SELECT tipo, CAST(count(*) AS BIGINT) AS archivos, CAST(coalesce(count_if(retraso > 0), 0) AS BIGINT) AS tardios,
       CAST(max(retraso) AS INTEGER) AS retraso_maximo_dias
FROM f GROUP BY tipo"""

GRADE_BANDS_PER_TERM = ALL_CTES + f"""
SELECT asignatura, periodo, {BAND.format(m='nota')} AS banda, CAST(count(*) AS BIGINT) AS notas
FROM grades GROUP BY asignatura, periodo, {BAND.format(m='nota')}"""

SUBJECT_REPORT_PER_CAMPUS = ALL_CTES + f""",
g AS (SELECT grades.*, students.sede FROM grades LEFT JOIN students ON grades.id_alumno = students.id_alumno)
SELECT sede, asignatura, CAST(count(DISTINCT id_alumno) AS BIGINT) AS total_estudiantes,
       CAST({_half_up('10 * sum(CAST(round_even(nota * 10, 0) AS BIGINT))', 'count(nota)')} AS DOUBLE) / 100 AS promedio_asignatura,
       min(nota) AS nota_minima, max(nota) AS nota_maxima,
       CAST(coalesce(count_if(nota >= 3.0), 0) AS BIGINT) AS aprobados,
       CAST(coalesce(count_if(nota < 3.0), 0) AS BIGINT) AS reprobados,
       CAST({_half_up('1000 * coalesce(count_if(nota >= 3.0), 0)', 'count(*)')} AS DOUBLE) / 10 AS porcentaje_aprobacion
FROM g GROUP BY sede, asignatura"""

DAILY_RUN_MONITOR = f"""
WITH latest AS (
  SELECT *, CASE WHEN regexp_full_match(start_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
                 THEN TRY_CAST(start_ts AS TIMESTAMP) END AS inicio,
         CASE WHEN end_ts IS NULL THEN NULL WHEN start_ts IS NOT NULL AND (duration_s IS NULL OR duration_s = 0)
              THEN {_seconds('start_ts', 'end_ts')} ELSE duration_s END AS dura
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY update_seq DESC) AS rn FROM etl_monitor_updates) WHERE rn = 1
), last_ok AS (
  SELECT CAST(inicio AS DATE) AS dia, final_rows,
         row_number() OVER (PARTITION BY CAST(inicio AS DATE) ORDER BY inicio DESC NULLS LAST, run_id DESC) AS rn
  FROM latest WHERE status = 'OK'
)
SELECT d.dia, d.corridas, d.exitosas, d.fallidas, d.duracion_media, d.duracion_maxima, o.final_rows AS filas_finales
FROM (SELECT CAST(inicio AS DATE) AS dia, count(*) AS corridas, CAST(coalesce(count_if(status = 'OK'), 0) AS BIGINT) AS exitosas,
             CAST(coalesce(count_if(status = 'FAILED'), 0) AS BIGINT) AS fallidas, avg(dura) AS duracion_media, max(dura) AS duracion_maxima
      FROM latest GROUP BY 1) d
LEFT JOIN last_ok o ON o.dia IS NOT DISTINCT FROM d.dia AND o.rn = 1"""

STUDENT_IDENTITIES = ALL_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + f""",
keys AS (
  SELECT src_pos, lower(id_alumno) AS k FROM students WHERE id_alumno <> ''
  UNION ALL
  SELECT src_pos, concat_ws('|', {_name('nombre')}, {_name('apellido')}, fecha_nacimiento) FROM students
  WHERE nombre <> '' AND apellido <> '' AND fecha_nacimiento IS NOT NULL
), links AS (SELECT DISTINCT a.src_pos AS a, b.src_pos AS b FROM keys a JOIN keys b ON a.k = b.k),
reach AS (SELECT src_pos AS a, src_pos AS b FROM students UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT s.src_pos, s.id_alumno, min(r.b) AS persona_id, count(*) AS registros
FROM students s JOIN reach r ON r.a = s.src_pos GROUP BY 1, 2"""

BAND_CHANGES_BETWEEN_RUNS = ALL_CTES + """,
now_ AS (SELECT DISTINCT id_alumno, clasificacion_rendimiento AS b FROM summary),
before_ AS (SELECT id_alumno, arg_min(clasificacion_rendimiento, fila_id) AS b FROM dataset_final_previo GROUP BY 1)
SELECT coalesce(n.id_alumno, p.id_alumno) AS id_alumno, p.b AS banda_anterior, n.b AS banda_actual, coalesce(p.b <> n.b, false) AS cambio
FROM now_ n FULL JOIN before_ p ON n.id_alumno = p.id_alumno"""

MIS_SCALED_GRADE_IMPACT = ALL_CTES + f""",
files AS (SELECT src_file, count_if(valor > 5) * 2 > count(valor) AS cien FROM g_parsed GROUP BY 1),
fixed AS (
  SELECT g.id_alumno, f.cien AND g.valor IS NOT NULL AS afectada,
         round_even(least(greatest(CASE WHEN f.cien THEN round_even(g.valor / 20 * 100, 0) / 100 ELSE g.valor END, 0.0), 5.0) * 10, 0) AS d
  FROM g_parsed g JOIN files f USING (src_file)
), sums AS (
  SELECT id_alumno, count_if(afectada) AS afectadas, CAST(sum(CAST(CASE WHEN d IS NOT NULL THEN d END AS BIGINT)) AS BIGINT) AS t, count(d) AS n
  FROM fixed GROUP BY 1
), out AS (
  SELECT s.id_alumno, CAST(f.afectadas AS BIGINT) AS notas_afectadas, s.m AS publicado, {MEAN_EVEN} AS corregido
  FROM (SELECT DISTINCT id_alumno, promedio_general AS m FROM summary) s JOIN sums f USING (id_alumno) WHERE f.afectadas > 0
)
SELECT id_alumno, notas_afectadas, publicado AS promedio_publicado, {BAND.format(m='publicado')} AS banda_publicada,
       corregido AS promedio_corregido, {BAND.format(m='corregido')} AS banda_corregida FROM out"""

COHORT_RETENTION = "WITH " + ENROLMENTS_CTE + f""",
years AS (
  SELECT id_alumno, CAST(anio AS INTEGER) AS anio, bool_or(lower(estado) = 'retirada') AS retirada,
         min(CAST(anio AS INTEGER)) OVER (PARTITION BY id_alumno) AS cohorte
  FROM enrolments WHERE regexp_full_match(id_alumno, '[A-Za-z0-9]+') AND regexp_full_match(anio, '[0-9]{{4}}') GROUP BY id_alumno, CAST(anio AS INTEGER)
), sizes AS (SELECT cohorte, count(DISTINCT id_alumno) AS alumnos FROM years GROUP BY 1)
SELECT cohorte, anio - cohorte AS anios_despues, any_value(alumnos) AS alumnos, count(*) AS matriculados,
       CAST(count_if(retirada) AS BIGINT) AS retirados, CAST({_half_up('1000 * count(*)', 'any_value(alumnos)')} AS DOUBLE) / 10 AS retencion
FROM years JOIN sizes USING (cohorte) GROUP BY cohorte, anio"""


def _term_mean(condition: str) -> str:
    t = f"CAST(coalesce(sum(CAST(round_even(nota * 10, 0) AS BIGINT)) FILTER ({condition} AND nota IS NOT NULL), 0) AS BIGINT)"
    n = f"count(nota) FILTER ({condition})"
    return f"CAST({_half_up(f'10 * {t}', n)} AS DOUBLE) / 100"


REPORT_CARDS = ALL_CTES + f"""
SELECT id_alumno, nombre, apellido, asignatura, {', '.join(f"{_term_mean(f'TRY_CAST(periodo AS DOUBLE) = {k}')} AS p{k}" for k in (1, 2, 3, 4))},
       {_term_mean('true')} AS promedio_final, {_term_mean('true')} >= 3.0 AS aprobada
FROM students JOIN (SELECT id_alumno, asignatura, periodo, nota FROM grades) USING (id_alumno) GROUP BY ALL"""


ORACLES = {
    "clean_students": CLEAN_STUDENTS,
    "clean_grades": CLEAN_GRADES,
    "clean_enrolments": CLEAN_ENROLMENTS,
    "student_summary": STUDENT_SUMMARY,
    "student_report": STUDENT_REPORT,
    "subject_report": SUBJECT_REPORT,
    "band_distribution": BAND_DISTRIBUTION,
    "orphan_grades": ORPHAN_GRADES,
    "students_without_grades": STUDENTS_WITHOUT_GRADES,
    "student_enrolment_fanout": STUDENT_ENROLMENT_FANOUT,
    "student_grade_stats_join": STUDENT_GRADE_STATS_JOIN,
    "student_enrolment_grade_join": STUDENT_ENROLMENT_GRADE_JOIN,
    "grade_mean_min_max": GRADE_MEAN_MIN_MAX,
    "pass_fail_counts": PASS_FAIL_COUNTS,
    "distinct_students_per_subject": DISTINCT_STUDENTS_PER_SUBJECT,
    "pass_rate_per_subject": PASS_RATE_PER_SUBJECT,
    "round_half_up_means": ROUND_HALF_UP_MEANS,
    "classify_bands": CLASSIFY_BANDS,
    "grades_of_student": GRADES_OF_STUDENT,
    "fill_missing_text": FILL_MISSING_TEXT,
    "trim_present_columns": TRIM_PRESENT_COLUMNS,
    "coalesce_subject_alias": COALESCE_SUBJECT_ALIAS,
    "dedup_keep_first": DEDUP_KEEP_FIRST,
    "normalize_keys": NORMALIZE_KEYS,
    "trim_text": TRIM_TEXT,
    "parse_birth_dates": PARSE_BIRTH_DATES,
    "parse_grade_tokens": PARSE_GRADE_TOKENS,
    "rescale_grades_auto": RESCALE_GRADES_AUTO,
    "clip_grades": CLIP_GRADES,
    "round_half_even_grades": ROUND_HALF_EVEN_GRADES,
    "rescale_check": RESCALE_CHECK,
    "enrolment_full_match": ENROLMENT_FULL_MATCH,
    "quarantine_duplicate_students": QUARANTINE_DUPLICATE_STUDENTS,
    "source_row_counts": SOURCE_ROW_COUNTS,
    "grade_quality_counts": GRADE_QUALITY_COUNTS,
    "student_quality_counts": STUDENT_QUALITY_COUNTS,
    "ledger_durations": LEDGER_DURATIONS,
    "run_ledger_upsert": RUN_LEDGER_UPSERT,
    "stream_student_summary": STUDENT_SUMMARY,
    "stream_subject_report": SUBJECT_REPORT,
    "stream_run_ledger": RUN_LEDGER_UPSERT,
    "parsed_log_lines": PARSED_LOG_LINES,
    "default_log_timestamp": DEFAULT_LOG_TIMESTAMP,
    "run_history_from_log": RUN_HISTORY_FROM_LOG,
    "stream_run_history": RUN_HISTORY_FROM_LOG,
    "extract_stage": EXTRACT_STAGE,
    "replace_tables": REPLACE_TABLES,
    "late_files": LATE_FILES,
    "grade_bands_per_term": GRADE_BANDS_PER_TERM,
    "subject_report_per_campus": SUBJECT_REPORT_PER_CAMPUS,
    "daily_run_monitor": DAILY_RUN_MONITOR,
    "student_identities": STUDENT_IDENTITIES,
    "band_changes_between_runs": BAND_CHANGES_BETWEEN_RUNS,
    "mis_scaled_grade_impact": MIS_SCALED_GRADE_IMPACT,
    "cohort_retention": COHORT_RETENTION,
    "report_cards": REPORT_CARDS,
}
