"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every end of ``links`` (a, b): ``root`` is the smallest id it is connected to.

    Each round takes the smallest root among neighbours and then the root's own root, so chains
    shrink quickly.  Rounds go through files that all executors share.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    both = links.union(links.select("b", "a"))
    roots = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
    roots = stored(roots.select("id", F.least("id", "m").alias("root")))
    while True:
        near = both.join(roots.select(F.col("id").alias("b"), "root"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        step = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("mid"))
        upper = roots.select(F.col("id").alias("mid"), F.col("root").alias("top"))
        step = stored(step.join(upper, "mid", "left").select("id", "old", F.least("mid", "top").alias("root")))
        if step.where("root <> old").isEmpty():
            return roots
        roots = step.select("id", "root")
