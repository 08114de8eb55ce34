"""Exact deduplication by sorting document contents.

Documents are dealt to partitions by ranges of their text (Spark samples the range
limits, for which the first characters and a hash of the whole will do), each partition is
sorted externally, and neighbours that are equal in full form one group.  A text that holds more than a small share of all rows would overload
its range, so such texts are totalled on the map side instead and never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUNS_PER_PARTITION = 4
LEADING_CHARS = 32


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; null counts as empty.  The largest id of a group
    stays.  Repeated rows count as members of their group, and all rows with the kept id are
    marked kept.  An empty table gives an empty result; other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("h", F.xxhash64("text"))

    # At most RUNS_PER_PARTITION * parts hashes can each hold this share of the rows.
    frequent = (
        rows.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") * (RUNS_PER_PARTITION * parts) > rows.agg(F.count(F.lit(1))).scalar())
        .select("h", F.lit(True).alias("frequent"))
    )
    rows = rows.join(F.broadcast(frequent), "h", "left")

    common = rows.where("frequent").select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    totals = common.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    common = common.join(F.broadcast(totals), "text_sha256")

    equal = Window.partitionBy("lead", "h", "text")
    rest = rows.where("frequent is null").select("doc_id", F.substring("text", 1, LEADING_CHARS).alias("lead"), "h", "text")
    rest = rest.repartitionByRange("lead", "h").select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.max("doc_id").over(equal).alias("keep_id"),
        F.count(F.lit(1)).over(equal).alias("group_size"),
    )
    return rest.unionByName(common).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
