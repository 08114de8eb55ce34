"""Monitoring of deliveries and results: late source files, grade bands per term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.bands import classify_bands

# Received files are stored as entrada/<yyyy-MM-dd>/<kind>/<name>.<ext>.
PATH_PATTERN = r"\Aentrada/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/"


def late_files(files: DataFrame) -> DataFrame:
    """Per source kind: files received, files received after the date in their path, worst delay.

    The delay is whole days between the date in the path and the arrival date.
    Files whose path does not follow the layout are counted under kind NULL.
    """
    fecha = F.try_to_date(F.regexp_extract("ruta", PATH_PATTERN, 1), "yyyy-MM-dd")
    tipo = F.nullif(F.regexp_extract("ruta", PATH_PATTERN, 2), F.lit(""))
    retraso = F.datediff(F.to_date("recibido_ts"), fecha)
    df = files.select(tipo.alias("tipo"), retraso.alias("retraso"))
    return df.groupBy("tipo").agg(
        F.count(F.lit(1)).alias("archivos"),
        F.count_if(F.col("retraso") > F.lit(0)).alias("tardios"),
        F.max("retraso").alias("retraso_maximo_dias"),
    )


def grade_bands_per_term(grades: DataFrame) -> DataFrame:
    """Per subject and term, the number of grades in each performance band (missing grades apart)."""
    banda = classify_bands(F.col("nota"))
    return grades.groupBy("asignatura", "periodo", banda.alias("banda")).agg(F.count(F.lit(1)).alias("notas"))
