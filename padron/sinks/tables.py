"""Staging to Parquet and publishing catalog tables and views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MAX_ROWS_PER_FILE = 5_000_000


def stage_parquet(df: DataFrame, path: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Overwrite a staged Parquet copy of ``df`` and return the copy read back.

    Reading the copy back cuts the lineage: later steps start from the staged
    files instead of recomputing the plan.
    """
    df.write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file).parquet(path)
    return df.sparkSession.read.parquet(path)


def qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def write_version(df: DataFrame, location: str) -> str:
    """Write ``df`` to a new folder below ``location`` and return that folder."""
    path = f"{location.rstrip('/')}/version-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def point_table(spark: SparkSession, name: str, path: str, database: str | None = None) -> DataFrame:
    """Make catalog table ``name`` read the finished Parquet files at ``path``.

    With unchanged columns this is one change in the catalog, so readers see the old rows or the new ones.
    Only a table whose columns changed, or a view of that name, is dropped and made anew; its files stay.
    """
    full, plain = qualified(name, database), f"{database}.{name}" if database else name
    location = path.replace("'", "\\'")
    if spark.catalog.tableExists(plain):
        is_view = "VIEW" in spark.catalog.getTable(plain).tableType
        if not is_view and spark.table(full).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
            spark.catalog.refreshTable(plain)
            return spark.table(full)
        spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} IF EXISTS {full}")
    spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{location}'")
    return spark.table(full)


def replace_table(df: DataFrame, name: str, location: str, database: str | None = None) -> DataFrame:
    """Replace schema and data of catalog table ``name``, stored as Parquet below ``location``.

    The new rows are written in full before the table switches to them.  If the write stops midway,
    the table still shows its earlier rows.  Files of earlier versions stay, so queries that still
    read them finish; storage rules may remove folders that no table points to.
    """
    return point_table(df.sparkSession, name, write_version(df, location), database)


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the store it names."""
    store, target = _file_system(spark, path)
    return store.exists(target)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote in the same run, in whatever store it lies."""
    store, target = _file_system(spark, path)
    store.delete(target, True)


def create_view_if_absent(spark: SparkSession, name: str, select_sql: str, database: str | None = None) -> None:
    """Create view ``name`` from ``select_sql`` unless it exists; it always reads current tables."""
    spark.sql(f"CREATE VIEW IF NOT EXISTS {qualified(name, database)} AS {select_sql}")
