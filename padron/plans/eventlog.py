"""The append-only JSON-lines run log: parsing, timestamps and the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.json_text import is_one_json_value
from padron.operators.dedup import last_per_key

LOG_FIELDS = [
    "event", "run_id", "status", "level", "msg", "message", "final_rows", "output_rows",
    "csv_rows", "docs", "ts", "start_ts", "end_ts", "duration_s",
]
LOG_SCHEMA = "struct<" + ",".join(f"{f}:string" for f in LOG_FIELDS) + ">"


def with_parsed(lines: DataFrame, text: str = "linea") -> DataFrame:
    """Lines with ``_keys`` (the object's keys, NULL unless the line is a JSON object) and ``_j``."""
    keys = F.when(is_one_json_value(F.col(text), "string"), F.json_object_keys(F.col(text)))
    return lines.withColumn("_keys", keys).withColumn(
        "_j", F.when(F.col("_keys").isNotNull(), F.from_json(F.col(text), LOG_SCHEMA))
    )


def parsed_log_lines(lines: DataFrame) -> DataFrame:
    """Every log line typed: run or export record, with invalid and empty lines marked."""
    df = with_parsed(lines)
    j = F.col("_j")
    valid = F.col("_keys").isNotNull()

    def when_valid(c: F.Column) -> F.Column:
        return F.when(valid, c)

    return df.select(
        "line_no",
        valid.alias("valida"),
        when_valid(F.when(j["event"] == F.lit("export_done"), F.lit("export")).otherwise(F.lit("run"))).alias("tipo"),
        when_valid(j["run_id"]).alias("run_id"),
        when_valid(j["status"]).alias("status"),
        when_valid(j["level"]).alias("level"),
        when_valid(F.coalesce(j["msg"], j["message"])).alias("mensaje"),
        when_valid(F.coalesce(j["final_rows"], j["output_rows"], j["csv_rows"]).try_cast("bigint")).alias("final_rows"),
        when_valid(j["ts"]).alias("ts"),
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Log lines that are empty or not a JSON object, set aside for quarantine."""
    return with_parsed(lines).where(F.col("_keys").isNull()).select("line_no", "linea")


def default_log_timestamp(lines: DataFrame, now_ts: str) -> DataFrame:
    """Every JSON-object line with its own ts, or ``now_ts`` when it has none."""
    df = with_parsed(lines).where(F.col("_keys").isNotNull())
    own = F.col("_j")["ts"]
    return df.select(
        "line_no",
        F.col("_j")["run_id"].alias("run_id"),
        F.coalesce(own, F.lit(now_ts)).alias("ts"),
        own.isNotNull().alias("tiene_ts"),
    )


def run_history(lines: DataFrame) -> DataFrame:
    """One row per logged run: its latest run line by line_no, and whether an export was logged."""
    df = with_parsed(lines).where(F.col("_keys").isNotNull())
    keys = F.col("_keys")
    j = F.col("_j")
    is_run = F.array_contains(keys, "run_id") & F.array_contains(keys, "status") & ~F.array_contains(keys, "event")
    runs = df.where(is_run & j["run_id"].isNotNull()).select(
        "line_no",
        j["run_id"].alias("run_id"),
        j["status"].alias("status"),
        j["start_ts"].alias("start_ts"),
        j["end_ts"].alias("end_ts"),
        j["duration_s"].try_cast("double").alias("duration_s"),
        F.coalesce(j["final_rows"], j["output_rows"]).try_cast("bigint").alias("final_rows"),
        F.coalesce(j["msg"], j["message"]).alias("mensaje"),
        j["ts"].alias("ts"),
    )
    latest = last_per_key(runs, "run_id", "line_no")
    exports = (
        df.where(j["event"] == F.lit("export_done"))
        .select(j["run_id"].alias("run_id"))
        .where(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(F.lit(True).alias("exported"))
    )
    out = latest.join(exports, "run_id", "left")
    return out.select(
        "run_id", "status", "start_ts", "end_ts", "duration_s", "final_rows", "mensaje", "ts",
        F.coalesce(F.col("exported"), F.lit(False)).alias("exported"),
    )


def run_events(updates: DataFrame, now_ts: str, level: str = "INFO", msg: str = "ETL run OK") -> DataFrame:
    """Ledger writes as run events: their fields plus level, message and the run's time."""
    return updates.withColumns({"level": F.lit(level), "msg": F.lit(msg), "ts": F.lit(now_ts)})
