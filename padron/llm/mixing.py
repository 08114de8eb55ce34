"""Interleaving sources to target weights by proportionate-fair scheduling.

Each source's text is cut into blocks of equal size.  If all sources flowed at once, each at its
exact weight, a block would flow during some interval; it is released at the slot in which that
interval begins and due by the slot in which it ends.  Serving the released block with the earliest
deadline, one a slot, keeps every source within one block of its flow at every slot.  When a source
runs out, the flow of the others speeds up in their proportions, and the same bound holds.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 256 * 1024
MOST_SLOTS = 1 << 20
MOST_SOURCES = 10_000
ROWS_PER_STRETCH = 65_536
OTHER = "\u0000other"


def flow_times(levels: np.ndarray, blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The time, in slots, at which sources that all flow at once reach each of ``levels``.

    At level v every source has given weight * v blocks, or all it has; the time is their sum.
    """
    ends = blocks / weights
    order = np.argsort(ends, kind="stable")
    done = np.searchsorted(ends[order], levels, side="left")
    given = np.concatenate([[0], np.cumsum(blocks[order])])
    # Summed from the end, so that nothing is left over once all sources are done.
    flowing = np.concatenate([np.cumsum(weights[order][::-1])[::-1], [0.0]])
    return given[done] + flowing[done] * levels


def schedule(blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The source served in each slot: earliest deadline first among released blocks."""
    rounding = 1e-6
    slots = int(blocks.sum())
    source = np.repeat(np.arange(len(blocks)), blocks)
    turn = np.arange(slots) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    release = np.floor(flow_times(turn / weights[source], blocks, weights) + rounding).astype(np.int64)
    due = np.ceil(flow_times((turn + 1) / weights[source], blocks, weights) - rounding).astype(np.int64)
    # Blocks of one source follow one another in both orders, so a block is known by its source.
    order = np.argsort(release, kind="stable")
    coming = zip(release[order].tolist(), due[order].tolist(), source[order].tolist())
    upcoming = next(coming, None)
    ready: list[tuple[int, int]] = []
    served = np.empty(slots, np.int64)
    for slot in range(slots):
        while upcoming is not None and (upcoming[0] <= slot or not ready):
            heapq.heappush(ready, upcoming[1:])
            upcoming = next(coming, None)
        served[slot] = heapq.heappop(ready)[1]
    return served


def tempered_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5,
                     max_named: int = MOST_SOURCES) -> dict[str, float]:
    """Target weights in proportion to each source's row count to the given power.

    The ``max_named`` largest sources get a weight each; all further ones share one weight,
    so the result stays small however many sources there are.
    """
    counts = docs.groupBy(F.coalesce(F.col(source_col), F.lit("")).alias("s")).count()
    top = counts.orderBy(F.desc("count"), "s").limit(max_named).collect()
    weights = {r["s"]: r["count"] ** power for r in top}
    if len(top) == max_named:
        every = counts.agg(F.sum("count")).first()[0]
        if left := every - sum(r["count"] for r in top):
            weights[OTHER] = left**power
    return weights


def mix_sources(docs: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", block_bytes: int = BLOCK_BYTES, most_slots: int = MOST_SLOTS) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with pool, block, slot and offset in the mixed order.

    Reading rows by (slot, offset) gives each source its exact share of the text to within one
    block, until a source runs out; the others then go on in their proportions.  No row is
    dropped or repeated.  Blocks hold ``block_bytes``, or more where the table would fill over
    ``most_slots`` of them, which bounds the schedule.  Sources without a weight form one pool (weight of
    ``OTHER``, else the smallest weight given).  Null sources count as the empty name, null texts as empty; a
    text longer than a block takes the following blocks too.  Repeated rows are placed one after another.
    """
    if any(not 0 < w < math.inf for w in weights.values()):
        raise ValueError("weights must be positive and finite")
    spark = docs.sparkSession
    weights = {OTHER: min(weights.values(), default=1.0)} | weights
    pools = spark.createDataFrame([(s, s) for s in weights], "source string, pool string")
    text, row_id = F.coalesce(F.col(text_col), F.lit("")), F.col(id_col).cast("string")
    rows = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
        F.when(row_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(row_id)).alias("h"), F.octet_length(text).cast("long").alias("bytes"),
    )
    rows = rows.join(F.broadcast(pools), "source", "left").withColumn("pool", F.coalesce("pool", F.lit(OTHER)))

    sizes = rows.groupBy("pool").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")).orderBy("pool").collect()
    block_bytes = max(block_bytes, -(-sum(r["bytes"] for r in sizes) // most_slots))
    # A last row without text may begin where the last full block ends.
    blocks = np.array([r["bytes"] // block_bytes + 1 for r in sizes], np.int64)
    served = schedule(blocks, np.array([weights[r["pool"]] for r in sizes], float))
    by_pool = np.split(np.argsort(served, kind="stable"), np.cumsum(blocks)[:-1])
    slots = spark.createDataFrame(
        [(r["pool"], at.tolist()) for r, at in zip(sizes, by_pool)], "pool string, slots array<long>"
    ).select("pool", F.posexplode("slots").alias("block", "slot"))

    # Running totals in two steps: within stretches of bounded size, then over the stretches' sums.
    bits = max(0, math.ceil(math.log2(max(1, sum(r["rows"] for r in sizes) / ROWS_PER_STRETCH)))) + 3
    rows = rows.withColumn("stretch", F.shiftrightunsigned("h", 64 - bits))
    before = Window.partitionBy("pool").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("pool", "stretch").agg(F.sum("bytes").alias("sum")).select(
        "pool", "stretch", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("pool", "stretch").orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("offset", F.coalesce(F.sum("bytes").over(within), F.lit(0)))
    rows = rows.join(starts, ["pool", "stretch"]).withColumn("offset", F.col("offset") + F.col("start"))
    rows = rows.withColumn("block", F.floor(F.col("offset") / block_bytes))
    return rows.join(F.broadcast(slots), ["pool", "block"]).select("row", "pool", "block", "slot", "offset")


def in_mixed_order(docs: DataFrame, weights: dict[str, float], **options) -> DataFrame:
    """The rows of ``docs`` with their own columns, slot and offset, partitioned and sorted in mixed order.

    Columns of ``docs`` that are called slot or offset give way to the new ones.
    """
    mixed = mix_sources(docs, weights, **options).repartitionByRange("slot", "offset").sortWithinPartitions("slot", "offset")
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("slot", "offset")]
    return mixed.select(*own, "slot", "offset")
