"""Reading the raw record tables kept as Parquet, one dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STUDENT_ROWS = "alumnos_csv"
GRADE_ROWS = "calificaciones_json"
ENROLMENT_ROWS = "matriculas_xml"
SOURCE_FILES = "archivos_fuente"
LEDGER_WRITES = "etl_monitor_updates"
LOG_LINES = "etl_log_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table; filters and projections push down into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
