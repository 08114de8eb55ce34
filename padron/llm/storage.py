"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from padron.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder, and read from there.

    Unlike a checkpoint it carries over nothing of the plan, so loops keep planning at a
    constant cost.  The files stay, as checkpoints do unless Spark is set to clean them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
