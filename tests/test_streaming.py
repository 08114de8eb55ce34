"""Streaming jobs end where the batch jobs are, whatever the arrival order and batching."""

import os

from pyspark.sql import functions as F

from compare import normalise
from conftest import data_dir
from padron.plans import cleaning, consolidate, reports
from padron.sources.tables import read_table
from padron.streaming import jobs as streaming


def split_into_files(spark, df, path, parts, seed):
    """Write ``df`` as ``parts`` files in a random order of rows, one file per micro-batch."""
    df.withColumn("_p", (F.rand(seed) * parts).cast("int")).repartition(parts, "_p").drop("_p").write.parquet(path)
    return path


def test_student_summary_stream_equals_batch_and_survives_restart(spark, scratch):
    d = data_dir("odd")
    raw = {n: read_table(spark, d, n) for n in ("alumnos_csv", "calificaciones_json", "matriculas_xml")}
    paths = {n: split_into_files(spark, df, os.path.join(scratch, n), 4, 11) for n, df in raw.items()}
    where = os.path.join(scratch, "state")
    args = (spark, paths["alumnos_csv"], paths["calificaciones_json"], paths["matriculas_xml"], where)
    first = normalise(streaming.stream_student_summary(*args, max_files=1).collect())
    again = normalise(streaming.stream_student_summary(*args, max_files=1).collect())
    batch = consolidate.student_summary(
        cleaning.clean_students(raw["alumnos_csv"]),
        cleaning.clean_enrolments(raw["matriculas_xml"]),
        cleaning.clean_grades(raw["calificaciones_json"]),
    )
    assert first == normalise(batch.collect())
    assert again == first


def test_subject_report_stream_equals_batch(spark, scratch):
    d = data_dir("odd")
    g = read_table(spark, d, "calificaciones_json")
    path = split_into_files(spark, g, os.path.join(scratch, "g"), 5, 3)
    got = streaming.stream_subject_report(spark, path, os.path.join(scratch, "state"), max_files=2)
    want = reports.subject_report(cleaning.clean_grades(g))
    assert normalise(got.collect()) == normalise(want.collect())


def test_run_history_stream_equals_batch(spark, scratch):
    from padron.plans import eventlog

    d = data_dir("odd")
    lines = read_table(spark, d, "etl_log_lines")
    path = split_into_files(spark, lines, os.path.join(scratch, "l"), 3, 9)
    got = streaming.stream_run_history(spark, path, os.path.join(scratch, "state"), max_files=1)
    assert normalise(got.collect()) == normalise(eventlog.run_history(lines).collect())
