"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

Trees are grown on a bounded sample to a fixed depth: every node halves its vectors along the
line through two of them.  All rows are then filed under one leaf in each tree.  A query walks all
trees with one priority queue, always taking the branch nearest to it, until the leaves reached
hold enough rows.  Queries and rows meet leaf by leaf, in blocks of bounded
size, and candidates are ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.storage import stored

SAMPLE_ROWS = 50_000
DEPTH = 6
TREES = 8
SHARE = 1.4
BLOCK_ROWS = 20_000


class Tree:
    """Planes of one tree; children are node numbers, or ~leaf for leaves."""

    def __init__(self, points: np.ndarray, depth: int, rng: np.random.Generator):
        self.planes: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.children: list[list[int]] = []
        self.weights: list[float] = []
        self.root = self._grow(points, np.arange(len(points)), depth, rng)
        self.total = max(1, len(points))

    def _grow(self, points: np.ndarray, rows: np.ndarray, depth: int, rng: np.random.Generator) -> int:
        if depth and len(rows) > 1:
            for _ in range(4):
                a, b = points[rng.choice(rows, 2, replace=False)]
                side = points[rows] @ (a - b)
                offset = float(np.median(side))
                right = side > offset
                if 0 < right.sum() < len(rows):
                    node = len(self.planes)
                    self.planes.append(a - b)
                    self.offsets.append(offset)
                    self.children.append([0, 0])
                    self.children[node] = [self._grow(points, rows[half], depth - 1, rng) for half in (~right, right)]
                    return node
        self.weights.append(len(rows))
        return ~(len(self.weights) - 1)

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row of ``x``."""
        at = np.full(len(x), self.root)
        while (inner := np.flatnonzero(at >= 0)).size:
            for node in np.unique(at[inner]):
                rows = inner[at[inner] == node]
                right = x[rows] @ self.planes[node] > self.offsets[node]
                at[rows] = np.where(right, self.children[node][1], self.children[node][0])
        return ~at


def search(trees: list[Tree], q: np.ndarray, share: float) -> list[tuple[int, int]]:
    """(tree, leaf) pairs for ``q``, nearest first, until they hold ``share`` times as many rows as the table."""
    margins = [(np.array(t.planes) @ q - np.array(t.offsets)) if t.planes else np.zeros(0) for t in trees]
    queue = [(-np.inf, i, t.root) for i, t in enumerate(trees)]
    heapq.heapify(queue)
    found, covered = [], 0.0
    while queue and covered < share:
        far, i, node = heapq.heappop(queue)
        tree = trees[i]
        if node < 0:
            found.append((i, ~node))
            covered += tree.weights[~node] / tree.total
            continue
        margin = margins[i][node]
        left, right = tree.children[node]
        heapq.heappush(queue, (max(far, -margin), i, right))
        heapq.heappush(queue, (max(far, margin), i, left))
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = TREES, share: float = SHARE, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest found for each query: query_id, rank, vec_id, score.

    Nearness is the cosine in double precision, ties go to the smaller id, and a row is never its
    own neighbour.  Rows whose vector is null, empty, zero, or holds a null or non-finite number, or whose
    length differs from most, take no part on either side.  A repeated id counts once.  ``share`` is
    the number of rows in the leaves searched per query, over all trees, relative to the table.  Vectors without any structure, as
    random ones, need about 1; clustered ones need far less.
    """
    vectors, queries = (_usable(d, id_col, vector_col) for d in (vectors, queries))
    size = vectors.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (d.where(F.size("v") == size["n"]) for d in (vectors, queries))

    # Of equal vectors only the k + 1 smallest ids can be among a query's nearest.
    same = Window.partitionBy("h", "v").orderBy("id")
    rows = vectors.withColumn("h", F.xxhash64("v")).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    rows = stored(rows.select("id", "v"))

    every = max(1, rows.count())
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * sample_rows / every)
    points = _unit(np.array([r["v"] for r in picked.select("v").limit(2 * sample_rows).collect()] or [[1.0] * size["n"]], float))
    rng = np.random.default_rng(0)
    forest = rows.sparkSession.sparkContext.broadcast([Tree(points, DEPTH, rng) for _ in range(trees)])

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = _unit(np.stack(b["v"].to_numpy()))
                for i, tree in enumerate(forest.value):
                    yield pd.DataFrame({"tree": i, "leaf": tree.leaves(x), "id": b["id"], "v": b["v"]})

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for i, v in zip(b["id"], b["v"]):
                found = search(forest.value, _unit(np.asarray(v, float)[None])[0], share)
                yield pd.DataFrame({"tree": [t for t, _ in found], "leaf": [f for _, f in found], "id": i, "v": [v] * len(found)})

    schema = "tree int, leaf int, id long, v array<double>"
    filed = rows.mapInPandas(file, schema)
    # A leaf with more rows than a block is dealt over several.
    blocks = rows.count() // (BLOCK_ROWS * max(1, min(len(t.weights) for t in forest.value))) + 1
    filed = filed.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = queries.dropDuplicates(["id"]).mapInPandas(probe, schema)
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(int(blocks - 1)))))

    def rank(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        asked, near, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(a) and len(b):
            b = b.sort_values("id")
            x, ids = _unit(np.stack(b["v"].to_numpy())), b["id"].to_numpy()
            for start in range(0, len(a), 256):
                part = a.iloc[start : start + 256]
                score = _unit(np.stack(part["v"].to_numpy())) @ x.T
                score[part["id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
                for q, s in zip(part["id"], score):
                    # Rows within rounding of the k-th stay, so that ties are settled by the exact score.
                    least = np.partition(s, -k)[-k] - 1e-9 if len(s) > k else -np.inf
                    top = np.flatnonzero((s >= least) & (s > -np.inf))
                    asked.append(np.full(len(top), q))
                    near.append(ids[top])
                    scores.append(s[top])
        return pd.DataFrame({"query_id": np.concatenate(asked), "vec_id": np.concatenate(near), "near": np.concatenate(scores)})

    key = ["tree", "leaf", "block"]
    found = asked.groupBy(*key).cogroup(filed.groupBy(*key)).applyInPandas(rank, "query_id long, vec_id long, near double")
    order = Window.partitionBy("query_id").orderBy(F.desc("near"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("near").alias("near")).withColumn("n", F.row_number().over(order))
    least = F.min(F.when(F.col("n") <= k, F.col("near"))).over(Window.partitionBy("query_id"))
    found = found.withColumn("least", least).where(F.col("near") >= F.col("least") - 1e-9).select("query_id", "vec_id")
    found = found.join(queries.dropDuplicates(["id"]).select(F.col("id").alias("query_id"), F.col("v").alias("q")), "query_id")
    found = found.join(rows.select(F.col("id").alias("vec_id"), "v"), "vec_id")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    score = dot("q", "v") / (F.sqrt(dot("q", "q")) * F.sqrt(dot("v", "v")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.select("query_id", "vec_id", score.alias("score")).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(
        F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    )


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
