"""Raw-file readers against plain sequential Python readings of the same files.

All file contents below are made up for the tests, including the deliberately
broken XML, the invalid UTF-8 bytes and the junk lines.
"""

import csv
import io
import json

FILES = [
    (1, "csv", "id_alumno,nombre,apellido,grado,correo,fecha_nacimiento\r\n007,Ana,\"Ruiz, Paz\",7,,NA\r\n"
               "A2,\"Dice \"\"hola\"\"\",\"Dos\nLíneas\",8,a@b,2012-3-4\r\n\r\nA3,Solo\n".encode()),
    (2, "csv", "﻿id_alumno,sede,nombre\nB1,Sede 1,Berta\nB2,,null\n,Sede 2,Sin Clave\n,,\n".encode()),
    (3, "csv", b"id_alumno,nombre\nC1,\xff\n"),
    (4, "json", json.dumps([{"id_alumno": "A1", "asignatura": "M", "periodo": 1, "nota": 4.5},
                            {"id_alumno": "A2", "materia": "C", "nota": "n/d"}, 5]).encode()),
    (5, "json", json.dumps({"calificaciones": [{"id_alumno": " A3", "materia": "L", "asignatura": "M", "nota": 85}]}).encode()),
    (6, "json", b'[{"id_alumno": "A1", "nota": 4.0}'),
    (7, "json", b'{"otra": []}'),
    (8, "xml", '<?xml version="1.0" encoding="UTF-8"?>\n<matriculas><grupo><matricula><id_alumno> A1 </id_alumno>'
               '<anio>2024</anio><anio>2025</anio><estado>Activa</estado></matricula></grupo></matriculas>'.encode()),
    (9, "xml", b'<matriculas><matricula><id_alumno>A1</id_alumno><anio>2024</anio></matricula><matricula><id_alumno>A2</anio></matriculas>'),
    (10, "xml", b'<matricula xmlns="urn:x"><id_alumno>A5</id_alumno><anio>2023</anio><estado>Activa</estado><jornada>M</jornada></matricula>'),
    (11, "xml", b'<matriculas><matricula><id_alumno>A6</id_alumno><jornada>T\xffX</jornada></matricula>\n'),
    (12, "xml", b'## export\nK1\n2024\nOn\nT\n'),
    (13, "txt", "## export\n\nK1\n2024\n2025\n2026\n  \nK2\n2024\nOn\nT\nK3\n2024\nOn\n".encode()),
    (14, "txt", "a\xffb\r\nX9\r\n٢٠٢٤\r\nActiva M\n".encode("utf-8", "surrogatepass").replace(b"\xc3\xbf", b"\xff")),
]

def files_df(spark):
    from datetime import datetime

    rows = [(i, f"entrada/2025-01-01/x/f{i}.{f}", f, bytearray(b), datetime(2025, 1, 1)) for i, f, b in FILES]
    return spark.createDataFrame(rows, "file_id bigint, ruta string, formato string, contenido binary, recibido_ts timestamp")


def json_files(spark, texts):
    return spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(texts)], "file_id bigint, contenido binary")


def test_log_lines_with_trailing_text_are_set_aside(spark):
    from padron.plans import eventlog

    lines = ['{"run_id": "r1"}', '{"run_id": "r2"} junk', "{'run_id': 'r3'}", "", "[1]"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no int, linea string")
    assert [r.line_no for r in eventlog.invalid_lines(df).orderBy("line_no").collect()] == [1, 2, 3, 4]
