"""Removal of recurring lines by a fixed-depth template tree.

A line's path through the tree is its number of words and its first words; words with digits
count as variable fields.  Below that, a template may leave one quarter of the remaining words
open, so lines that differ in a name or title still meet.  A template found in several documents
is boilerplate, and its lines are dropped.  Every step works on hashes of templates, which are
counted with partial sums, so no branch of the tree is ever gathered in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.storage import stored

LEADING_WORDS = 2
LEAST_DOCS = 5
OWN_SHARE = 0.2
QUARTERS = 4


def template_hashes(line: Column, leading: int = LEADING_WORDS) -> Column:
    """Hashes of the templates a line belongs to: the line itself, and one for each open quarter."""
    words = F.split(F.trim(line), r"\s+")
    masked = F.transform(words, lambda w: F.when(w.rlike("[0-9]"), "<*>").otherwise(w))
    # Most lines hold no digit, and one search of the whole line tells.
    masked = F.when(line.rlike("[0-9]"), masked).otherwise(words)

    def of(words: Column) -> Column:
        n = F.size(words)
        rest = n - leading
        cut = [leading + F.floor(rest * q / QUARTERS).cast("int") for q in range(QUARTERS + 1)]
        parts = F.array(
            F.xxhash64(F.slice(words, 1, leading)),
            *[F.xxhash64(F.slice(words, cut[q] + 1, cut[q + 1] - cut[q])) for q in range(QUARTERS)],
        )
        # Each word is hashed once; templates combine the hashes of their parts.
        combined = F.transform(F.array(parts), lambda h: F.array(
            F.xxhash64(n, h), *[F.xxhash64(n, F.lit(q), *[h[i] for i in range(QUARTERS + 1) if i != q + 1]) for q in range(QUARTERS)]
        ))
        return F.when(rest >= 2 * QUARTERS, F.get(combined, 0)).otherwise(F.array(F.xxhash64(n, words)))

    return F.get(F.transform(F.array(masked), of), 0)


def boilerplate_lines(lengths: np.ndarray, lines: np.ndarray, counts: np.ndarray, least: int, own_share: float) -> np.ndarray:
    """Indices of the lines that recur ``least`` times as often as the document's own content.

    ``counts`` says in how many documents templates of ``lines`` occur.  How often the own content occurs is
    read where the rarest lines reach ``own_share`` of the characters: once in most documents, and as often as there
    are copies in copies.
    """
    occurs = np.ones(len(lengths), np.int64)
    np.maximum.at(occurs, lines, counts)
    order = np.argsort(occurs, kind="stable")
    upto = np.cumsum(lengths[order])
    own = occurs[order[np.searchsorted(upto, own_share * upto[-1], side="right").clip(max=len(order) - 1)]]
    return np.flatnonzero((occurs >= least * own) & (lengths > 0))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         least_docs: int = LEAST_DOCS, own_share: float = OWN_SHARE) -> DataFrame:
    """``docs`` as struct ``row``, with ``text`` as left, and ``n_lines`` and ``n_removed``.

    A line goes when one of its templates occurs in at least ``least_docs`` documents for each one that holds
    the document's own content.  So copies lose their boilerplate, but not the text they share with each other, which is
    left to document-level steps.  Blank lines never count.  Null texts stay null.  Repeated rows are
    treated alike, and an id given twice counts as two documents.
    """
    lines = F.split(F.col(text_col), "\n")
    keys = stored(docs.where(F.col(text_col).isNotNull()).select(
        F.xxhash64(F.col(id_col).cast("string"), F.col(text_col)).alias("doc"),
        F.transform(lines, lambda s: F.when(F.trim(s) != "", template_hashes(s)).otherwise(F.array().cast("array<bigint>"))).alias("keys"),
    ))
    # Templates in fewer documents than this can't tell copies from single texts.
    recurring = (
        keys.select(F.explode(F.array_distinct(F.flatten("keys"))).alias("key"))
        .groupBy("key").count().where(F.col("count") >= least_docs // 2 + 1)
    )
    found = keys.select("doc", F.posexplode("keys").alias("line", "keys"))
    found = found.select("doc", "line", F.explode("keys").alias("key")).join(recurring, "key")
    found = found.groupBy("doc").agg(F.collect_set(F.struct("line", "count")).alias("found"))

    @F.pandas_udf("array<int>")
    def boilerplate(lengths: pd.Series, lines: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([
            None if at is None else boilerplate_lines(np.asarray(n, np.int64), np.asarray(at), np.asarray(c), least_docs, own_share)
            for n, at, c in zip(lengths, lines, counts)
        ])

    rows = docs.select(
        F.struct("*").alias("row"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col).cast("string"), F.col(text_col)).alias("doc")
    ).join(found, "doc", "left")
    lines = F.split(F.col("text"), "\n")
    lengths = F.transform(lines, lambda s: F.char_length(F.trim(s)))
    rows = rows.withColumn("drop", boilerplate(F.when(F.col("found").isNotNull(), lengths), F.col("found.line"), F.col("found.count")))
    kept = F.array_join(F.filter(lines, lambda s, i: ~F.array_contains("drop", i)), "\n")
    return rows.select(
        "row", F.when(F.size("drop") > 0, kept).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size("drop"), F.lit(0)).alias("n_removed"),
    )
