"""People registered as several students."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.functions.text import UNICODE_WHITESPACE, is_blank, trim_text
from padron.operators.components import connected_groups

KEY = "id_alumno"


def comparable_name(name: Column) -> Column:
    """A name in lower case, composed Unicode form and with single spaces; accents stay."""

    def composed(names: pd.Series) -> pd.Series:
        return names.map(lambda n: unicodedata.normalize("NFC", n), na_action="ignore")

    spaced = F.regexp_replace(trim_text(name), f"[{UNICODE_WHITESPACE}]+", " ")
    return F.lower(F.pandas_udf(composed, "string")(spaced))


def student_identities(students: DataFrame) -> DataFrame:
    """Every clean student row with the person it belongs to and how many rows that person has.

    Rows are linked by the same key, whatever its case, or by the same names and birth date; blank values
    link nothing.  A person is a chain of linked rows of any length, named by its smallest ``src_pos``.
    """
    fields = students.select(
        F.col("src_pos").alias("node"), F.lower(KEY).alias("k"), comparable_name(F.col("nombre")).alias("n"),
        comparable_name(F.col("apellido")).alias("a"), F.col("fecha_nacimiento").alias("f"),
    )
    named = ~is_blank("n") & ~is_blank("a") & ~is_blank("f")
    keys = F.array(
        F.when(F.col("k") != F.lit(""), F.to_json(F.array("k"))), F.when(named, F.to_json(F.array("n", "a", "f")))
    )
    people = connected_groups(fields.select("node", F.explode(keys).alias("key"))).select(
        F.col("node").alias("src_pos"), F.col("group").alias("_grupo")
    )
    rows = students.select("src_pos", KEY).join(people, "src_pos", "left").withColumn("persona_id", F.coalesce("_grupo", "src_pos"))
    sizes = rows.groupBy("persona_id").agg(F.count(F.lit(1)).alias("registros"))
    return rows.join(sizes, "persona_id").select("src_pos", KEY, "persona_id", "registros")
