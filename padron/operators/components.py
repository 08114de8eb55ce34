"""Groups of rows that belong together through chains of shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.session import checkpoint_dir


def connected_groups(memberships: DataFrame) -> DataFrame:
    """For rows (node, key) of nodes and the keys they hold: each node with the smallest node of its group.

    Nodes that share a key are in one group, as are nodes joined by a chain of such keys.  Every
    round gives each key the smallest group among its nodes, each node the smallest among its
    keys, and then follows that group to its own, so that long chains shrink quickly.  Minima are combined
    before they are shuffled, so a key that very many nodes share is no burden.
    """
    checkpoint_dir(memberships.sparkSession)
    memberships = memberships.where("key IS NOT NULL").select("node", "key").distinct().checkpoint()
    groups = memberships.select("node", F.col("node").alias("group")).distinct().checkpoint()
    while True:
        held = memberships.join(groups, "node")
        least = held.groupBy("key").agg(F.min("group").alias("group"))
        step = memberships.join(least, "key").groupBy("node").agg(F.min("group").alias("next"))
        onward = groups.select(F.col("node").alias("next"), F.col("group").alias("beyond"))
        step = groups.join(step, "node").join(onward, "next", "left")
        step = step.select("node", F.col("group").alias("before"), F.least("group", "next", "beyond").alias("group")).checkpoint()
        if step.where(F.col("group") != F.col("before")).isEmpty():
            return groups
        groups = step.select("node", "group")
