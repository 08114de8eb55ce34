"""Publishing: staged tables, catalog tables and views, exports, ledger and event log."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.plans import consolidate, documents
from padron.session import output_dir
from padron.sinks.exports import append_events, write_csv_in_order, write_json_lines
from padron.sinks.tables import create_view_if_absent, point_table, stage_parquet, write_version

TABLES = ("alumnos", "calificaciones", "matriculas", "dataset_final")
STUDENT_VIEW = "vista_rendimiento_alumno"
SUBJECT_VIEW = "vista_rendimiento_asignatura"
CSV_COLUMNS = [c for c in consolidate.SUMMARY_COLUMNS if c != "src_pos_matricula"]


@dataclass
class Locations:
    """Where one deployment publishes; everything hangs below ``root``."""

    root: str
    database: str | None = None

    @classmethod
    def of(cls, spark: SparkSession, root: str | None = None, database: str | None = None) -> "Locations":
        return cls((root or output_dir(spark)).rstrip("/"), database)

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def staging(self, name: str) -> str:
        return f"{self.root}/staging/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    @property
    def csv(self) -> str:
        return f"{self.root}/exports/dataset_final_csv"

    @property
    def documents(self) -> str:
        return f"{self.root}/exports/estudiantes_json"

    @property
    def ledger(self) -> str:
        return f"{self.root}/state/run_ledger"

    @property
    def events(self) -> str:
        return f"{self.root}/state/etl_log"


def view_sql(name: str, database: str | None = None) -> str:
    """The SELECT of a reporting view, over the published tables of ``database``."""
    text = resources.files("padron.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    prefix = f"`{database}`." if database else ""
    return text.replace("{db}", prefix)


def quarantine(spark: SparkSession, rows: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write set-aside rows to the quarantine table ``name`` (replacing it) and read them back."""
    return stage_parquet(rows, Locations.of(spark, root).quarantine(name))


def stage_tables(
    spark: SparkSession, loc: Locations, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Stage each DataFrame as Parquet (replacing earlier copies) and return the staged copies.

    The writes are independent, so they run as concurrent Spark jobs.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(stage_parquet, df, loc.staging(name)) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def replace_tables(loc: Locations, tables: dict[str, DataFrame]) -> DataFrame:
    """Replace the published tables; one row per table with the row count read back.

    All tables are written first, side by side, and switched afterwards: a write that fails
    leaves every table as it was.
    """
    spark = next(iter(tables.values())).sparkSession
    if loc.database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{loc.database}`")
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(write_version, df, loc.table(name)) for name, df in tables.items()}
        paths = {name: f.result() for name, f in futures.items()}
    counts = []
    for name, path in paths.items():
        written = point_table(spark, name, path, loc.database)
        counts.append(written.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_views(spark: SparkSession, loc: Locations) -> DataFrame:
    """Create both reporting views if absent; one row per view with its current row count."""
    parts = []
    for name in (STUDENT_VIEW, SUBJECT_VIEW):
        create_view_if_absent(spark, name, view_sql(name, loc.database), loc.database)
        full = f"`{loc.database}`.`{name}`" if loc.database else f"`{name}`"
        parts.append(spark.table(full).agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("vista"), "filas"))
    return parts[0].unionByName(parts[1])


def summary_in_source_order(students: DataFrame, enrolments: DataFrame, grades: DataFrame) -> DataFrame:
    """The consolidated rows with the student's source position, for ordered exports."""
    s = students.select("id_alumno", F.col("src_pos").alias("_orden_alumno"))
    return consolidate.student_summary(students, enrolments, grades).join(s, "id_alumno", "inner")


def export_csv(ordered_summary: DataFrame, path: str) -> None:
    """Write the consolidated table as headed CSV in source order."""
    write_csv_in_order(ordered_summary, path, CSV_COLUMNS, ["_orden_alumno", "src_pos_matricula"])


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """An exported CSV read back as text: one row per data record in order, empty fields as "".

    Part files follow one another by name, and the first one starts with the header.  Rows are numbered
    through the files' row counts, so no task reads more than its own files.
    """
    df = (
        spark.read.option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(", ".join(f"`{c}` string" for c in CSV_COLUMNS))
        .csv(path)
    )
    rows = df.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_at"))
    files = rows.groupBy("_file").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = rows.join(files, "_file").withColumn("line_no", F.col("_before") + F.col("_at") - F.col("_first"))
    return numbered.where("line_no > 0").select("line_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CSV_COLUMNS])


def export_documents(docs: DataFrame, path: str) -> None:
    """Write the student documents as JSON lines, replacing an earlier export."""
    write_json_lines(docs, path)


def read_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def append_log(spark: SparkSession, events: DataFrame, log_path: str, append_id: str) -> DataFrame:
    """Append events under their own sub-folder of the event dataset and read this append back."""
    target = f"{log_path.rstrip('/')}/append={append_id}"
    append_events(events, target)
    return spark.read.schema(events.schema).json(target)


__all__ = ["Locations", "documents"]
