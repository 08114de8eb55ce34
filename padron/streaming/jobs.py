"""Streaming consolidation jobs: each keeps its result current as records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from padron.functions.bands import classify_bands
from padron.functions.numbers import mean_hundredths_half_even, mean_hundredths_half_up, percent_one_decimal_half_up
from padron.operators.columns import transform_if_present
from padron.functions.text import trim_text
from padron.plans import cleaning, consolidate, eventlog, ledger
from padron.plans.quality import LEDGER_COLUMNS, LEDGER_NAMES
from padron.sources import files as raw_files
from padron.streaming import grades as sgrades
from padron.streaming.runner import (
    append_batches_into,
    drain,
    read_stream,
    read_table_or_empty,
    start,
    overwrite_into,
)

KEY = "id_alumno"


# ------------------------------------------------------------ subject report

def maintain_subject_pairs(spark: SparkSession, grades_path: str, where: str, max_files: int | None = None) -> None:
    """Keep per (subject, student key) grade partials for both rescale outcomes."""
    rows = sgrades.cleaned_rows(read_stream(spark, grades_path, max_files))
    pairs = rows.groupBy("asignatura", KEY).agg(*sgrades.partial_aggregates())
    drain(start(pairs, f"{where}/checkpoints/pairs", overwrite_into(f"{where}/pairs"), "complete"))


def subject_report_from_state(spark: SparkSession, where: str) -> DataFrame:
    """The per-subject report over the maintained pair partials."""
    pairs = spark.read.parquet(f"{where}/pairs")
    r = sgrades.resolved(pairs, ["asignatura", KEY])
    s = r.groupBy("asignatura").agg(
        F.count(F.lit(1)).alias("total_estudiantes"),
        F.sum("filas").alias("filas"),
        F.sum("n").alias("n"),
        F.sum("suma_decimas").alias("suma_decimas"),
        F.min("minima").alias("nota_minima"),
        F.max("maxima").alias("nota_maxima"),
        F.sum("aprobadas").alias("aprobados"),
        F.sum("reprobadas").alias("reprobados"),
    )
    return s.select(
        "asignatura",
        "total_estudiantes",
        mean_hundredths_half_up(F.col("suma_decimas"), F.col("n")).alias("promedio_asignatura"),
        "nota_minima",
        "nota_maxima",
        F.col("aprobados").cast("long").alias("aprobados"),
        F.col("reprobados").cast("long").alias("reprobados"),
        percent_one_decimal_half_up(F.col("aprobados"), F.col("filas")).alias("porcentaje_aprobacion"),
    )


def stream_subject_report(spark: SparkSession, grades_path: str, where: str, max_files: int | None = None) -> DataFrame:
    maintain_subject_pairs(spark, grades_path, where, max_files)
    return subject_report_from_state(spark, where)


# ----------------------------------------------------------- student summary

def maintain_students(spark: SparkSession, students_path: str, where: str, max_files: int | None = None) -> StreamingQuery:
    """Keep, per normalised key, the raw row with the smallest src_pos seen so far."""
    keyed = cleaning.student_keys(read_stream(spark, students_path, max_files)).drop("src_file")
    others = [c for c in keyed.columns if c not in (KEY, "src_pos")]
    first = keyed.groupBy(KEY).agg(F.min(F.struct("src_pos", *others)).alias("primera"))
    return start(first, f"{where}/checkpoints/students", overwrite_into(f"{where}/students"), "complete")


def maintain_enrolments(spark: SparkSession, enrolments_path: str, where: str, max_files: int | None = None) -> StreamingQuery:
    """Append every cleaned enrolment record, one folder per micro-batch."""
    rows = cleaning.clean_enrolments(read_stream(spark, enrolments_path, max_files))
    return start(rows, f"{where}/checkpoints/enrolments", append_batches_into(f"{where}/enrolments"))


def maintain_grade_partials(spark: SparkSession, grades_path: str, where: str, max_files: int | None = None) -> StreamingQuery:
    """Keep per-key grade partials for both rescale outcomes."""
    rows = sgrades.cleaned_rows(read_stream(spark, grades_path, max_files))
    partials = rows.groupBy(KEY).agg(*sgrades.partial_aggregates())
    return start(partials, f"{where}/checkpoints/grades", overwrite_into(f"{where}/grades"), "complete")


def summary_from_state(spark: SparkSession, where: str) -> DataFrame:
    """The consolidated table over the maintained student, enrolment and grade state."""
    first = spark.read.parquet(f"{where}/students")
    fields = [f.name for f in first.schema["primera"].dataType.fields]
    students = first.select(KEY, *[F.col("primera")[f].alias(f) for f in fields])
    students = transform_if_present(students, ["nombre", "apellido", "correo"], trim_text)
    if "fecha_nacimiento" in students.columns:
        students = students.withColumn("fecha_nacimiento", cleaning.birth_date(F.col("fecha_nacimiento")))
    enrolments = spark.read.parquet(f"{where}/enrolments")
    stats = sgrades.resolved(spark.read.parquet(f"{where}/grades"), [KEY]).select(
        KEY,
        mean_hundredths_half_even(F.col("suma_decimas"), F.col("n")).alias("promedio_general"),
        F.col("minima").alias("nota_minima"),
        F.col("maxima").alias("nota_maxima"),
        F.col("filas").alias("asignaturas_cursadas"),
        "aprobadas",
        "reprobadas",
    )
    out = consolidate.student_enrolment_fanout(students, enrolments).join(stats, KEY, "left")
    out = out.withColumn("clasificacion_rendimiento", classify_bands(F.col("promedio_general")))
    return out.select(*consolidate.SUMMARY_COLUMNS)


def stream_student_summary(
    spark: SparkSession, students_path: str, grades_path: str, enrolments_path: str, where: str, max_files: int | None = None
) -> DataFrame:
    """Bring the three streams up to date (they run concurrently), then rewrite the consolidated table."""
    queries = [
        maintain_students(spark, students_path, where, max_files),
        maintain_enrolments(spark, enrolments_path, where, max_files),
        maintain_grade_partials(spark, grades_path, where, max_files),
    ]
    for q in queries:
        drain(q)
    summary_from_state(spark, where).write.mode("overwrite").parquet(f"{where}/dataset_final")
    return spark.read.parquet(f"{where}/dataset_final")


# ---------------------------------------------------------------- run ledger

def stream_run_ledger(spark: SparkSession, updates_path: str, where: str, now_ts: str, max_files: int | None = None) -> DataFrame:
    """Keep, per run, its ledger write with the largest update_seq; upsert it into the ledger."""
    updates = read_stream(spark, updates_path, max_files)
    cols = [c for c in LEDGER_NAMES if c != "run_id" and c in updates.columns]
    latest = updates.groupBy("run_id").agg(F.max(F.struct("update_seq", *cols)).alias("ultima"))
    drain(start(latest, f"{where}/checkpoints/ledger", overwrite_into(f"{where}/ledger_state"), "complete"))
    state = spark.read.parquet(f"{where}/ledger_state")
    rows = state.select("run_id", *[F.col("ultima")[c].alias(c) for c in cols])
    for name, dtype in LEDGER_COLUMNS:
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast(dtype))
    filled = ledger.fill_duration(rows, now_ts).select(*[F.col(n).cast(t).alias(n) for n, t in LEDGER_COLUMNS])
    filled.write.mode("overwrite").parquet(f"{where}/etl_monitor")
    return spark.read.parquet(f"{where}/etl_monitor")


# --------------------------------------------------------------- run history

def stream_run_history(spark: SparkSession, lines_path: str, where: str, max_files: int | None = None) -> DataFrame:
    """Keep per run its latest run line by line_no and whether an export line was seen."""
    lines = eventlog.with_parsed(read_stream(spark, lines_path, max_files))
    invalid = lines.where(F.col("_keys").isNull()).select("line_no", "linea")
    q_bad = start(invalid, f"{where}/checkpoints/invalid", append_batches_into(f"{where}/quarantine"))
    keys, j = F.col("_keys"), F.col("_j")
    valid = lines.where(keys.isNotNull() & j["run_id"].isNotNull())
    is_run = F.array_contains(keys, "run_id") & F.array_contains(keys, "status") & ~F.array_contains(keys, "event")
    run_line = F.struct(
        F.col("line_no"),
        j["status"].alias("status"),
        j["start_ts"].alias("start_ts"),
        j["end_ts"].alias("end_ts"),
        j["duration_s"].try_cast("double").alias("duration_s"),
        F.coalesce(j["final_rows"], j["output_rows"]).try_cast("bigint").alias("final_rows"),
        F.coalesce(j["msg"], j["message"]).alias("mensaje"),
        j["ts"].alias("ts"),
    )
    per_run = valid.groupBy(j["run_id"].alias("run_id")).agg(
        F.max(F.when(is_run, run_line)).alias("ultima"),
        F.max(j["event"] == F.lit("export_done")).alias("exported"),
    )
    q = start(per_run, f"{where}/checkpoints/history", overwrite_into(f"{where}/history_state"), "complete")
    drain(q)
    drain(q_bad)
    state = spark.read.parquet(f"{where}/history_state").where(F.col("ultima").isNotNull())
    fields = ["status", "start_ts", "end_ts", "duration_s", "final_rows", "mensaje", "ts"]
    return state.select(
        "run_id", *[F.col("ultima")[f].alias(f) for f in fields], F.coalesce(F.col("exported"), F.lit(False)).alias("exported")
    )


# ------------------------------------------------------------- landing files

def stream_grade_files(spark: SparkSession, files_path: str, where: str, max_files: int | None = None) -> DataFrame:
    """Parse JSON grade files as they land and append their records."""
    files = raw_files.of_format(read_stream(spark, files_path, max_files), "json")
    drain(start(raw_files.json_records(files), f"{where}/checkpoints/grades", append_batches_into(f"{where}/records")))
    return read_table_or_empty(spark, f"{where}/records", _schema(spark, "json")).drop("batch")


def _parse_enrolment_batch(where: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        records = raw_files.xml_or_text(batch).checkpoint(eager=True)
        records.write.mode("overwrite").parquet(f"{where}/records/batch={batch_id}")
        empty = raw_files.of_format(batch, "xml", "txt").select("file_id", "ruta").join(
            records.select("file_id").distinct(), "file_id", "left_anti"
        )
        empty.write.mode("overwrite").parquet(f"{where}/quarantine/batch={batch_id}")

    return handle


def stream_enrolment_files(spark: SparkSession, files_path: str, where: str, max_files: int | None = None) -> DataFrame:
    """Parse enrolment files as they land (XML first, text blocks otherwise); files with no rows are quarantined."""
    files = raw_files.of_format(read_stream(spark, files_path, max_files), "xml", "txt")
    drain(start(files, f"{where}/checkpoints/enrolments", _parse_enrolment_batch(where)))
    return read_table_or_empty(spark, f"{where}/records", _schema(spark, "xml")).drop("batch")


def _schema(spark: SparkSession, kind: str):
    from pyspark.sql.types import StructType

    cols = (
        ["file_id bigint", "record_no bigint"]
        + (["via string"] if kind == "xml" else [])
        + [f"{c} string" for c in (raw_files.ENROLMENT_FIELDS if kind == "xml" else raw_files.GRADE_FIELDS)]
    )
    return StructType.fromDDL(", ".join(cols))
