"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Every job reads the raw Parquet tables of that folder (``alumnos_csv``,
``calificaciones_json``, ``matriculas_xml``, ``archivos_fuente``,
``etl_monitor_updates``, ``etl_log_lines``), runs one step of the
consolidation over the whole tables and returns the resulting DataFrame.
Jobs that publish or export something write below the output folder given
by :func:`padron.session.output_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.plans import cleaning, consolidate, documents, reports, steps
from padron.sources.tables import ENROLMENT_ROWS, GRADE_ROWS, STUDENT_ROWS, read_table

PLACEHOLDER_STUDENT = "A0000000000"


def _students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_students(read_table(spark, tables_dir, STUDENT_ROWS))


def _grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_grades(read_table(spark, tables_dir, GRADE_ROWS))


def _enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_enrolments(read_table(spark, tables_dir, ENROLMENT_ROWS))


def clean_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per normalised student key."""
    return _students(spark, tables_dir)


def clean_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grade record cleaned, rescaled when the column is in percentages."""
    return _grades(spark, tables_dir)


def clean_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enrolment record with trimmed fields."""
    return _enrolments(spark, tables_dir)


def student_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated table: students x enrolments with grade statistics and band."""
    return consolidate.student_summary(
        _students(spark, tables_dir), _enrolments(spark, tables_dir), _grades(spark, tables_dir)
    )


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------ cleaning steps

def fill_missing_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw student rows with every missing value turned into ""."""
    return steps.fill_missing(_raw(spark, tables_dir, STUDENT_ROWS))


def trim_present_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw student rows with names, e-mail and phone trimmed where those columns exist."""
    return steps.trim_present_columns(_raw(spark, tables_dir, STUDENT_ROWS), ["nombre", "apellido", "correo", "telefono"])


def coalesce_subject_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subject of every raw grade row, merged from its two column names."""
    return steps.subject_with_origin(_raw(spark, tables_dir, GRADE_ROWS))


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first raw student row per normalised key."""
    return steps.dedup_keep_first(_raw(spark, tables_dir, STUDENT_ROWS))


def grades_of_student(spark: SparkSession, tables_dir: str, key: str = PLACEHOLDER_STUDENT) -> DataFrame:
    """All clean grade rows of one student key (by default the placeholder student)."""
    return steps.records_of_key(_grades(spark, tables_dir), key)


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised key of every raw grade record."""
    return steps.normalize_keys(_raw(spark, tables_dir, GRADE_ROWS))


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four enrolment fields of every raw enrolment record, trimmed."""
    return steps.trim_enrolment_fields(_raw(spark, tables_dir, ENROLMENT_ROWS))


def parse_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw birth dates parsed leniently into ISO dates."""
    return steps.parse_birth_dates(_raw(spark, tables_dir, STUDENT_ROWS))


def parse_grade_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw grade tokens parsed into numbers with error and range flags."""
    return steps.parse_grade_tokens(_raw(spark, tables_dir, GRADE_ROWS))


def rescale_grades_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed grades with the automatic percentage rescale applied when it fires."""
    return steps.rescale_grades_auto(_raw(spark, tables_dir, GRADE_ROWS))


def clip_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescaled grades clamped into the 0..5 scale."""
    return steps.clip_grades(steps.rescale_grades_auto(_raw(spark, tables_dir, GRADE_ROWS)))


def round_half_even_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clipped grades rounded to one decimal with halves to even."""
    clipped = steps.clip_grades(steps.rescale_grades_auto(_raw(spark, tables_dir, GRADE_ROWS)))
    return steps.round_half_even_grades(clipped)


def rescale_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the automatic rescale fires over the whole grade column, with its facts."""
    return steps.rescale_check(_raw(spark, tables_dir, GRADE_ROWS))


def enrolment_full_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean enrolments flagged by the text format's full-match rules."""
    return steps.enrolment_full_match(_enrolments(spark, tables_dir))


# ------------------------------------------------------------------ reports

def student_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-student performance report of the published view."""
    return reports.student_report(_students(spark, tables_dir), _enrolments(spark, tables_dir), _grades(spark, tables_dir))


def subject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-subject performance report of the published view."""
    return reports.subject_report(_grades(spark, tables_dir))


def band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated rows and distinct students per performance band."""
    return reports.band_distribution(student_summary(spark, tables_dir))


def orphan_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean grade rows whose key has no clean student."""
    return reports.orphan_grades(_grades(spark, tables_dir), _students(spark, tables_dir))


def students_without_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean students without any grade record."""
    return reports.students_without_grades(_students(spark, tables_dir), _grades(spark, tables_dir))


def student_enrolment_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean students left-joined to their clean enrolments."""
    out = consolidate.student_enrolment_fanout(_students(spark, tables_dir), _enrolments(spark, tables_dir))
    return out.select("id_alumno", "src_pos_matricula", "anio", "estado", "jornada")


def student_grade_stats_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean student with its six grade statistics."""
    out = consolidate.student_grade_stats_join(_students(spark, tables_dir), _grades(spark, tables_dir))
    return out.select("id_alumno", *consolidate.SUMMARY_STATS)


def student_enrolment_grade_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the per-student view's double left join, per student."""
    return reports.student_enrolment_grade_join(
        _students(spark, tables_dir), _enrolments(spark, tables_dir), _grades(spark, tables_dir)
    )


def nest_grades_per_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean student with its grades as an ordered array."""
    return reports.nest_grades_per_student(_students(spark, tables_dir), _grades(spark, tables_dir))


def first_enrolment_per_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean student with its first enrolment as a 0/1-element array."""
    return reports.first_enrolment_per_student(_students(spark, tables_dir), _enrolments(spark, tables_dir))


def grade_mean_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, minimum and maximum clean grade per key."""
    return reports.grade_mean_min_max(_grades(spark, tables_dir))


def pass_fail_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades taken, passed and failed per key."""
    return reports.pass_fail_counts(_grades(spark, tables_dir))


def distinct_students_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct student keys per subject."""
    return reports.distinct_students_per_subject(_grades(spark, tables_dir))


def approx_distinct_students_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct student keys per subject."""
    return reports.approx_distinct_students_per_subject(_grades(spark, tables_dir))


def pass_rate_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rate per subject to one decimal."""
    return reports.pass_rate_per_subject(_grades(spark, tables_dir))


def collect_grades_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key's grade records in source order."""
    return reports.collect_grades_ordered(_grades(spark, tables_dir))


def round_half_up_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key means rounded halves to even and halves up."""
    return reports.round_half_up_means(_grades(spark, tables_dir))


def classify_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean student's rounded mean and performance band."""
    return reports.classify_students(_students(spark, tables_dir), _grades(spark, tables_dir))


def quarantine_duplicate_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw student rows dropped by deduplication, written to a quarantine table."""
    from padron.plans import publish

    dropped = steps.duplicate_students(_raw(spark, tables_dir, STUDENT_ROWS))
    return publish.quarantine(spark, dropped, "alumnos_duplicados")


# ---------------------------------------------------------------- documents

def student_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested document per clean student."""
    return documents.student_documents(_students(spark, tables_dir), _enrolments(spark, tables_dir), _grades(spark, tables_dir))


def documents_as_json_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student document as one JSON text."""
    usual, long = documents.documents_in_parts(_students(spark, tables_dir), _enrolments(spark, tables_dir), _grades(spark, tables_dir))
    return documents.documents_as_json_text(usual, long)


# --------------------------------------------------------- quality and runs

RUN_ID = "20250101000000-000000"
START_TS = "2025-01-01T00:00:00.000000"
END_TS = "2025-01-01T00:00:11.549000"
NOW_TS = "2025-01-01T00:00:12.000000"


def _locations(spark: SparkSession, root: str | None = None, job: str | None = None):
    """Where a job publishes: ``root`` when given, else its own folder below the output folder."""
    from padron.plans.publish import Locations
    from padron.session import output_dir

    return Locations.of(spark, root or (f"{output_dir(spark)}/{job}" if job else None))


def source_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of each raw table, clean table and output."""
    from padron.plans import quality

    students, grades, enrolments = _students(spark, tables_dir), _grades(spark, tables_dir), _enrolments(spark, tables_dir)
    return quality.source_row_counts(
        [
            (STUDENT_ROWS, _raw(spark, tables_dir, STUDENT_ROWS)),
            (GRADE_ROWS, _raw(spark, tables_dir, GRADE_ROWS)),
            (ENROLMENT_ROWS, _raw(spark, tables_dir, ENROLMENT_ROWS)),
            ("clean_students", students),
            ("clean_grades", grades),
            ("clean_enrolments", enrolments),
            ("student_summary", consolidate.student_summary(students, enrolments, grades)),
            ("student_documents", documents.student_documents(students, enrolments, grades)),
        ]
    )


def grade_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counters per grade file."""
    from padron.plans import quality

    return quality.grade_quality_counts(_raw(spark, tables_dir, GRADE_ROWS))


def student_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counters per student file."""
    from padron.plans import quality

    return quality.student_quality_counts(_raw(spark, tables_dir, STUDENT_ROWS))


def run_metrics(
    spark: SparkSession,
    tables_dir: str,
    run_id: str = RUN_ID,
    start_ts: str = START_TS,
    end_ts: str = END_TS,
    log_path: str | None = None,
) -> DataFrame:
    """The run-ledger row for one run over the raw tables."""
    from padron.plans import quality

    students, grades, enrolments = _students(spark, tables_dir), _grades(spark, tables_dir), _enrolments(spark, tables_dir)
    return quality.run_metrics(
        spark,
        _raw(spark, tables_dir, STUDENT_ROWS),
        _raw(spark, tables_dir, GRADE_ROWS),
        _raw(spark, tables_dir, ENROLMENT_ROWS),
        students,
        grades,
        enrolments,
        consolidate.student_summary(students, enrolments, grades),
        run_id,
        start_ts,
        end_ts,
        log_path or _locations(spark, None, "run_metrics").events,
    )


def ledger_durations(spark: SparkSession, tables_dir: str, now_ts: str = NOW_TS) -> DataFrame:
    """Every ledger write with its end time and filled duration."""
    from padron.plans import ledger

    return ledger.ledger_durations(_raw(spark, tables_dir, "etl_monitor_updates"), now_ts)


def run_ledger_upsert(
    spark: SparkSession, tables_dir: str, now_ts: str = NOW_TS, ledger_path: str | None = None
) -> DataFrame:
    """Fold every ledger write into the stored run ledger, one row per run."""
    from padron.plans import ledger

    import hashlib

    rows = ledger.fold_ledger_writes(_raw(spark, tables_dir, "etl_monitor_updates"), now_ts).checkpoint(eager=True)
    tag = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    path = ledger_path or _locations(spark, None, "run_ledger_upsert").root + f"/state/etl_monitor_folded/{tag}"
    stored = ledger.store_ledger_rows(spark, rows, path)
    return stored.join(rows.select("run_id"), "run_id", "left_semi")


def parsed_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run-log line typed, with invalid lines written to quarantine."""
    from padron.plans import eventlog
    from padron.plans.publish import quarantine

    lines = _raw(spark, tables_dir, "etl_log_lines")
    quarantine(spark, eventlog.invalid_lines(lines), "etl_log_invalid")
    return eventlog.parsed_log_lines(lines)


def default_log_timestamp(spark: SparkSession, tables_dir: str, now_ts: str = NOW_TS) -> DataFrame:
    """Every JSON-object log line with a timestamp, stamped with ``now_ts`` when it has none."""
    from padron.plans import eventlog

    return eventlog.default_log_timestamp(_raw(spark, tables_dir, "etl_log_lines"), now_ts)


def run_history_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run history rebuilt from the append-only log."""
    from padron.plans import eventlog

    return eventlog.run_history(_raw(spark, tables_dir, "etl_log_lines"))


def append_run_events(
    spark: SparkSession,
    tables_dir: str,
    now_ts: str = NOW_TS,
    level: str = "INFO",
    msg: str = "ETL run OK",
    log_path: str | None = None,
) -> DataFrame:
    """Append one run event per ledger write to the event dataset and read the append back."""
    import uuid

    from padron.plans import eventlog
    from padron.plans.publish import append_log

    events = eventlog.run_events(_raw(spark, tables_dir, "etl_monitor_updates"), now_ts, level, msg)
    back = append_log(spark, events, log_path or _locations(spark, None, "append_run_events").events, uuid.uuid4().hex)
    return back.select("update_seq", "run_id", "status", "duration_s", "final_rows", "level", "msg", "ts")


# --------------------------------------------------------------- publishing

def _raw_sources(spark: SparkSession, tables_dir: str):
    from padron.plans.refresh import RawSources

    return RawSources(
        _raw(spark, tables_dir, STUDENT_ROWS), _raw(spark, tables_dir, GRADE_ROWS), _raw(spark, tables_dir, ENROLMENT_ROWS)
    )


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each source has the columns cleaning needs; fails naming the missing one."""
    from padron.operators.columns import column_presence

    checks = [
        (STUDENT_ROWS, {"id_alumno": ()}),
        (GRADE_ROWS, {"id_alumno": (), "nota": (), "asignatura": ("materia",)}),
    ]
    rows = []
    for table, required in checks:
        columns = _raw(spark, tables_dir, table).columns
        for name, present in column_presence(columns, required):
            if not present:
                raise ValueError(f"{table} must include column '{name}'")
            rows.append((table, name, present))
    return spark.createDataFrame(rows, "tabla string, columna string, presente boolean")


def stage_parquet_roundtrip(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stage the clean grades as Parquet (replacing any earlier copy) and read them back."""
    from padron.sinks.tables import stage_parquet

    return stage_parquet(_grades(spark, tables_dir), _locations(spark, root, "stage_parquet_roundtrip").staging("calificaciones_roundtrip"))


def replace_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the four published tables; one row per table with its row count."""
    from padron.plans import publish

    s, e, g = _students(spark, tables_dir), _enrolments(spark, tables_dir), _grades(spark, tables_dir)
    loc = _locations(spark, root, "replace_tables")
    out = publish.replace_tables(
        loc,
        {"alumnos": s, "calificaciones": g, "matriculas": e, "dataset_final": consolidate.student_summary(s, e, g)},
    )
    return spark.createDataFrame(out.collect(), out.schema)


def publish_views(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the tables, then create both reporting views if absent; one row per view."""
    from padron.plans import publish

    replace_tables(spark, tables_dir, root)
    out = publish.publish_views(spark, _locations(spark, root, "publish_views"))
    return spark.createDataFrame(out.collect(), out.schema)


def export_csv(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the consolidated table as headed CSV in source order and read it back as text."""
    from padron.plans import publish

    s, e, g = _students(spark, tables_dir), _enrolments(spark, tables_dir), _grades(spark, tables_dir)
    loc = _locations(spark, root, "export_csv")
    publish.export_csv(publish.summary_in_source_order(s, e, g), loc.csv)
    return publish.read_csv_text(spark, loc.csv)


def export_json_documents(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the student documents as JSON lines and read them back."""
    from padron.plans import publish

    docs = student_documents(spark, tables_dir)
    loc = _locations(spark, root, "export_json_documents")
    publish.export_documents(docs, loc.documents)
    return publish.read_documents(spark, loc.documents, docs.schema)


def extract_stage(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Clean and stage the three sources; raw and clean row counts per source."""
    from padron.plans import refresh

    counts, _ = refresh.extract_stage(spark, _raw_sources(spark, tables_dir), _locations(spark, root, "extract_stage"))
    return counts


def load_and_monitor(
    spark: SparkSession,
    tables_dir: str,
    run_id: str = RUN_ID,
    start_ts: str | None = None,
    end_ts: str | None = None,
    log_path: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Extract, then load: tables, views, ledger upsert and run line; the stored ledger row.

    The run starts now unless ``start_ts`` is given, and ends when the load is done.
    """
    from padron.plans import refresh

    start_ts = start_ts or refresh.utc_now_text()
    raw = _raw_sources(spark, tables_dir)
    loc = _locations(spark, root, "load_and_monitor")
    _, tables = refresh.extract_stage(spark, raw, loc)
    return refresh.load_and_monitor(spark, raw, tables, loc, run_id, start_ts, end_ts, log_path)


def export_artifacts(spark: SparkSession, tables_dir: str, run_id: str = RUN_ID, root: str | None = None) -> DataFrame:
    """Extract, then export CSV and JSON documents and log the export event."""
    from padron.plans import refresh

    raw = _raw_sources(spark, tables_dir)
    loc = _locations(spark, root, "export_artifacts")
    _, tables = refresh.extract_stage(spark, raw, loc)
    return refresh.export_artifacts(spark, tables, loc, run_id)


def full_refresh(
    spark: SparkSession,
    tables_dir: str,
    run_id: str = RUN_ID,
    start_ts: str | None = None,
    end_ts: str | None = None,
    log_path: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """The whole daily run over the raw tables; returns this run's ledger row.

    The run starts now and ends when its last step is done, unless the times are given.
    """
    from padron.plans import refresh

    return refresh.full_refresh(
        spark, _raw_sources(spark, tables_dir), _locations(spark, root, "full_refresh"), run_id, start_ts, end_ts, log_path
    )


# ---------------------------------------------------------------- raw files

def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "archivos_fuente")


def decode_utf8_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw file decoded as UTF-8 with invalid bytes removed."""
    from padron.sources import files

    return files.decoded(_files(spark, tables_dir))


def nonblank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trimmed non-blank lines of the text enrolment files."""
    from padron.sources import files

    return files.nonblank_lines(files.of_format(_files(spark, tables_dir), "txt"))


def scan_text_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-line enrolment records recovered from text and XML files."""
    from padron.sources import files

    return files.text_blocks(files.of_format(_files(spark, tables_dir), "txt", "xml"))


def scan_xml_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment records of the well-formed XML files."""
    from padron.sources import files

    return files.xml_records(files.of_format(_files(spark, tables_dir), "xml"))


def scan_xml_or_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment records per file, read as XML when that yields records, else as text blocks."""
    from padron.sources import files

    return files.xml_or_text(_files(spark, tables_dir))


def scan_csv_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student records of every headed CSV file, as text."""
    from padron.sources import files

    return files.csv_records(files.of_format(_files(spark, tables_dir), "csv"))


def scan_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade records of every readable JSON file, values as JSON text."""
    from padron.sources import files

    return files.json_records(files.of_format(_files(spark, tables_dir), "json"))


def scan_json_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and record count of every JSON file."""
    from padron.sources import files

    return files.json_envelopes(files.of_format(_files(spark, tables_dir), "json"))


def source_file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every raw file was read; rejected files are written to quarantine."""
    from padron.plans import from_files
    from padron.plans.publish import quarantine

    verdicts = from_files.source_file_verdicts(_files(spark, tables_dir))
    staged = quarantine(spark, verdicts, "archivos_veredicto")
    quarantine(spark, staged.where(F.col("lectura") == "rechazado"), "archivos_rechazados")
    return staged


def full_refresh_from_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The consolidated table built from the raw files instead of the raw tables."""
    from padron.plans import from_files

    return from_files.full_refresh_from_files(spark, _files(spark, tables_dir), _locations(spark, root, "full_refresh_from_files"))


# ---------------------------------------------------------------- streaming

def _stream_dir(spark: SparkSession, job: str, tables_dir: str, root: str | None = None) -> str:
    from padron.streaming.runner import state_dir

    return state_dir(spark, job, tables_dir, root)


def stream_student_summary(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The consolidated table maintained from the three record streams."""
    from padron.sources.tables import table_path
    from padron.streaming import jobs as streaming

    return streaming.stream_student_summary(
        spark,
        table_path(tables_dir, STUDENT_ROWS),
        table_path(tables_dir, GRADE_ROWS),
        table_path(tables_dir, ENROLMENT_ROWS),
        _stream_dir(spark, "stream_student_summary", tables_dir, root),
    )


def stream_subject_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The per-subject report maintained from the grade stream."""
    from padron.sources.tables import table_path
    from padron.streaming import jobs as streaming

    return streaming.stream_subject_report(
        spark, table_path(tables_dir, GRADE_ROWS), _stream_dir(spark, "stream_subject_report", tables_dir, root)
    )


def stream_run_ledger(spark: SparkSession, tables_dir: str, now_ts: str = NOW_TS, root: str | None = None) -> DataFrame:
    """The run ledger maintained from the stream of ledger writes."""
    from padron.sources.tables import table_path
    from padron.streaming import jobs as streaming

    return streaming.stream_run_ledger(
        spark, table_path(tables_dir, "etl_monitor_updates"), _stream_dir(spark, "stream_run_ledger", tables_dir, root), now_ts
    )


def stream_run_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The run history maintained from the stream of log lines."""
    from padron.sources.tables import table_path
    from padron.streaming import jobs as streaming

    return streaming.stream_run_history(
        spark, table_path(tables_dir, "etl_log_lines"), _stream_dir(spark, "stream_run_history", tables_dir, root)
    )


def stream_enrolment_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Enrolment records appended as enrolment files land."""
    from padron.sources.tables import table_path
    from padron.streaming import jobs as streaming

    return streaming.stream_enrolment_files(
        spark, table_path(tables_dir, "archivos_fuente"), _stream_dir(spark, "stream_enrolment_files", tables_dir, root)
    )


def stream_grade_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Grade records appended as JSON grade files land."""
    from padron.sources.tables import table_path
    from padron.streaming import jobs as streaming

    return streaming.stream_grade_files(
        spark, table_path(tables_dir, "archivos_fuente"), _stream_dir(spark, "stream_grade_files", tables_dir, root)
    )


def live_refresh_from_files(
    spark: SparkSession, tables_dir: str, root: str | None = None, keep_running: bool | str = False, interval: str = "1 minute"
) -> DataFrame:
    """The published tables and views kept current as raw files land; gives the consolidated table.

    By default it catches up with the files present and ends.  With ``keep_running=true`` it waits for new
    files and refreshes every ``interval`` until it is stopped.
    """
    from padron.sources.tables import table_path
    from padron.streaming import live
    from padron.streaming.runner import drain

    loc = _locations(spark, root, "live_refresh_from_files")
    where = _stream_dir(spark, "live_refresh_from_files", tables_dir, root)
    on = str(keep_running).lower() == "true"
    drain(live.start_live_refresh(spark, table_path(tables_dir, "archivos_fuente"), where, loc, on, interval))
    return live.consolidated_by_file(spark, loc)


# ---------------------------------------------------------------- monitoring

def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source kind, files that arrived after the date in their path."""
    from padron.plans import monitoring

    return monitoring.late_files(_files(spark, tables_dir))


def grade_bands_per_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and term, clean grades counted by performance band."""
    from padron.plans import monitoring

    return monitoring.grade_bands_per_term(_grades(spark, tables_dir))


def subject_report_per_campus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-subject report split by the students' campus."""
    return reports.subject_report_per_campus(_grades(spark, tables_dir), _students(spark, tables_dir))


def daily_run_monitor(spark: SparkSession, tables_dir: str, now_ts: str = NOW_TS, root: str | None = None) -> DataFrame:
    """Publish the run ledger as table etl_monitor and report each day's runs."""
    from padron.plans import ledger

    updates = _raw(spark, tables_dir, "etl_monitor_updates")
    ledger.publish_ledger(ledger.fold_ledger_writes(updates, now_ts), _locations(spark, root, "daily_run_monitor").table("etl_monitor"))
    return ledger.daily_runs(updates, now_ts)


def backfill_daily_runs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The counts of a full refresh on the evening of each day with arrivals, written to the run ledger."""
    from padron.plans import backfill, ledger

    loc = _locations(spark, root, "backfill_daily_runs")
    days = backfill.daily_runs_to_date(spark, _files(spark, tables_dir), loc).checkpoint()
    ledger.store_ledger_rows(spark, backfill.ledger_rows(days), loc.ledger)
    return days


# ---------------------------------------------------------------- follow-up

GRADES_PER_PAGE = 1000


def grade_pages_per_student(spark: SparkSession, tables_dir: str, per_page: int = GRADES_PER_PAGE) -> DataFrame:
    """Every key's grades in source order, in pages of bounded length."""
    from padron.operators.aggregates import pages_in_order

    return pages_in_order(_grades(spark, tables_dir), "id_alumno", "src_pos", reports.GRADE_FIELDS, "calificaciones", per_page)


def student_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean student with the person it belongs to."""
    from padron.plans import identities

    return identities.student_identities(_students(spark, tables_dir))


def band_changes_between_runs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per student, the band in the previous and the current refresh; the current ones are kept for the next."""
    from padron.plans import follow_up
    from padron.sinks.tables import stage_parquet

    current = follow_up.current_bands(_students(spark, tables_dir), _grades(spark, tables_dir))
    current = stage_parquet(current, _locations(spark, root, "band_changes_between_runs").staging("bandas"))
    return follow_up.band_changes(_raw(spark, tables_dir, "dataset_final_previo"), current)


def mis_scaled_grade_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How grade files on the 0-100 scale distort their students' means and bands."""
    from padron.plans import follow_up

    return follow_up.mis_scaled_grade_impact(_students(spark, tables_dir), _raw(spark, tables_dir, GRADE_ROWS))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students of each intake year who are enrolled again in later years."""
    from padron.plans import follow_up

    return follow_up.cohort_retention(_enrolments(spark, tables_dir))


def report_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and subject, term means, final mean and whether it is passed."""
    from padron.plans import follow_up

    return follow_up.report_cards(_students(spark, tables_dir), _grades(spark, tables_dir))


def failure_risk_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's risk of failing the fourth term, from the first three."""
    from padron.plans import follow_up

    return follow_up.failure_risk(_students(spark, tables_dir), _grades(spark, tables_dir))
