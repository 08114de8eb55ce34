"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A shingle is five words in a row; it weighs its number of occurrences times the mean inverse
document frequency of its words.  Improved consistent weighted sampling picks shingles so that
two documents pick the same one with a probability near their weighted Jaccard similarity.
Shingles are dealt into bins and each bin gives one sample, so a text is hashed a few times in
all, not once per sample.  Samples are banded, eight to a band, so that texts that only share a
passage seldom meet.  Documents that share a band are compared in full with members of the band
chosen by hash, first with one, then with a few; this settles groups of copies of any size.
All texts of the bands that are still divided are then joined without loss: each is filed under its
rarest shingles, as many as it takes for every near copy to share one.  Two texts that meet there
are compared only if the weight from that shingle on leaves room for enough similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.components import components
from padron.llm.storage import stored

WORDS = 5
SIMILARITY = 0.8
BUCKETS = 1 << 18
ROUNDS, BINS, ROWS = 8, 32, 8
PIVOTS = 4
PART = 1 << 15

_EMPTY = np.uint64(0)
_STEPS = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % 2**64 for i in range(16)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(text: str) -> tuple[list[bytes], np.ndarray]:
    words = text.lower().encode().split()
    return words, np.fromiter(map(crc32, words), np.uint64, len(words))


def shingles(codes: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in order, and their weights.  Texts under five words are one shingle."""
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(0)
    n = min(WORDS, len(codes))
    weight = idf[(codes & np.uint64(BUCKETS - 1)).astype(np.int64)]
    last = len(codes) - n + 1
    h, w = np.zeros(last, np.uint64), np.zeros(last)
    for i in range(n):
        h = (h + codes[i : last + i]) * _STEPS[1]
        w += weight[i : last + i]
    h, at, count = np.unique(mix(h), return_index=True, return_counts=True)
    return h, count * w[at] / n


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return float(both / max(a[1].sum() + b[1].sum() - both, 1e-12))


def samples(h: np.ndarray, w: np.ndarray) -> np.ndarray:
    """ROUNDS x BINS consistent weighted samples; a bin without shingles gives 0."""
    best = np.full(ROUNDS * BINS, np.inf)
    chosen = np.zeros(ROUNDS * BINS, np.uint64)
    low, unit = np.uint64(0xFFFFFFFF), 2.0**-32
    first = np.arange(ROUNDS, dtype=np.uint64)[:, None] * np.uint64(BINS)
    for start in range(0, len(h), PART):
        part, log_w = h[start : start + PART], np.log(w[start : start + PART])
        x = mix(part[None, :] + _STEPS[:ROUNDS, None])
        y = mix(x + _STEPS[9])
        z = mix(y + _STEPS[10])
        r = -np.log(((x >> np.uint64(32)) + 0.5) * ((x & low) + 0.5) * unit**2)
        log_c = np.log(-np.log(((y >> np.uint64(32)) + 0.5) * ((y & low) + 0.5) * unit**2))
        beta = (z >> np.uint64(32)) * unit
        t = np.floor(log_w / r + beta)
        value = (log_c - r * (t - beta + 1)).ravel()
        # Entries sorted by round and bin; the least value of each run is its sample.
        bins = ((z & np.uint64(BINS - 1)) + first).astype(np.uint16).ravel()
        order = np.argsort(bins, kind="stable")
        count = np.bincount(bins, minlength=ROUNDS * BINS)
        filled = np.flatnonzero(count)
        runs = value[order]
        least = np.minimum.reduceat(runs, (np.cumsum(count) - count)[filled])
        at = order[runs == np.repeat(least, count[filled])]
        at = at[value[at] < best[bins[at]]]
        best[bins[at]] = value[at]
        chosen[bins[at]] = mix(part[at % len(part)] + t.ravel()[at].astype(np.int64).view(np.uint64) * _STEPS[11]) | np.uint64(1)
    return chosen.reshape(ROUNDS, BINS)


def bands(chosen: np.ndarray) -> list[int]:
    """Keys of the bands that hold a sample."""
    rows = chosen.reshape(-1, ROWS)
    keys = np.arange(len(rows)).astype(np.uint64)
    for i in range(ROWS):
        keys = mix(keys * _STEPS[12] + rows[:, i])
    return keys[(rows != _EMPTY).any(axis=1)].view(np.int64).tolist()


def inverse_frequencies(rows: DataFrame) -> np.ndarray:
    """Weight, from 1 to 2, of each of ``BUCKETS`` hashed words by its document frequency in ``rows``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                docs[np.unique(word_codes(text.as_py())[1] & np.uint64(BUCKETS - 1)).astype(np.int64)] += 1
        seen = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(docs[seen])], ["bucket", "n"])

    counts = rows.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    docs = np.ones(BUCKETS)
    docs[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    rarity = np.log(max(docs.max(), 2) / docs)
    return 1 + rarity / max(rarity.max(), 1e-9)


def shingle_counts(rows: DataFrame, idf: np.ndarray) -> np.ndarray:
    """In how many texts of ``rows`` the shingles of each of ``BUCKETS`` hashed groups occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                texts[np.unique(shingles(word_codes(text.as_py())[1], idf)[0] & np.uint64(BUCKETS - 1)).astype(np.int64)] += 1
        seen = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(texts[seen])], ["bucket", "n"])

    counts = rows.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return out


def rare_shingles(h: np.ndarray, w: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of a text, just heavy enough that every near copy must share one of its own.

    Each comes with the weight of itself and all that are less rare.

    Shingles are put in one order for all texts.  Texts as similar as ``similarity`` share at least that part of
    either one's weight, so the first shingle they share comes before the last part of that weight in both.
    """
    order = np.lexsort((h, counts[(h & np.uint64(BUCKETS - 1)).astype(np.int64)]))
    before = np.cumsum(w[order]) - w[order]
    n = np.searchsorted(before, (1 - similarity) * (1 + 1e-9) * w.sum(), side="right")
    return h[order[:n]], w.sum() - before[:n]


def _linked_texts(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Rows as (id, t, same) and texts as (same, root).

    ``t`` hashes the text as it is and ``same`` its words; texts with one ``root`` are near copies.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("t", F.xxhash64("text"))
    idf = docs.sparkSession.sparkContext.broadcast(inverse_frequencies(rows))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, weights, keys = [], [], []
            for text in batch.column("text"):
                words, codes = word_codes(text.as_py())
                same.append(int.from_bytes(hashlib.blake2b(b" ".join(words), digest_size=8).digest(), "little", signed=True))
                h, w = shingles(codes, idf.value)
                weights.append(float(w.sum()))
                keys.append(bands(samples(h, w)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("t"), pa.array(same, pa.int64()), pa.array(weights, pa.float64()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "t", "same", "weight", "keys"],
            )

    signed = stored(rows.mapInArrow(sign, "id long, t long, same long, weight double, keys array<bigint>"))
    texts = stored(signed.groupBy("same").agg(F.min(F.struct("id", "t")).alias("row"), F.min("weight").alias("weight"), F.min("keys").alias("keys")))
    buckets = texts.select(F.col("same").alias("id"), "weight", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    buckets = stored(buckets.join(shared, "key"))
    # Only texts that share a band are compared; they are set aside once.
    met = texts.join(buckets.select(F.col("id").alias("same")).distinct(), "same").select("same", F.col("row.id").alias("i"), F.col("row.t").alias("u"))
    candidates = rows.join(met, F.col("id").eqNullSafe(F.col("i")) & (F.col("t") == F.col("u")))
    candidates = stored(candidates.select(F.col("same").alias("id"), "text").dropDuplicates(["id"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def of(i: int, text: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
            if i not in known:
                if len(known) >= 64:
                    known.pop(next(iter(known)))
                known[i] = shingles(word_codes(text.as_py())[1], idf.value)
            return known[i]

        for batch in batches:
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            near = [
                weighted_jaccard(of(i, s), of(j, t)) >= similarity
                for i, j, s, t in zip(a, b, batch.column("s"), batch.column("t"))
            ]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    # The lighter text's weight over the heavier one's is the most that their similarity can be.
    alike = F.least("weight", "p.weight") >= F.greatest("weight", "p.weight") * (similarity * (1 - 1e-9))
    member = F.struct("id", "root", "weight")
    links, roots = None, None

    def with_roots(rows: DataFrame) -> DataFrame:
        if roots is None:
            return rows.withColumn("root", F.col("id"))
        return rows.join(roots.select("id", F.col("root").alias("r")), "id", "left").withColumn("root", F.coalesce("r", "id")).drop("r")

    def compared(rows: DataFrame, pivots: DataFrame, may_be: Column = F.lit(True)) -> DataFrame:
        """Links between members of a key and the ones to compare them with, both given with their roots."""
        pairs = rows.join(pivots, "key").where((F.col("root") != F.col("p.root")) & alike & may_be)
        pairs = pairs.select(F.least("id", "p.id").alias("a"), F.greatest("id", "p.id").alias("b")).distinct()
        pairs = pairs.join(candidates.select(F.col("id").alias("a"), F.col("text").alias("s")), "a")
        pairs = pairs.join(candidates.select(F.col("id").alias("b"), F.col("text").alias("t")), "b").select("a", "b", "s", "t")
        return stored(pairs.mapInArrow(compare, "a long, b long"))

    for pivots in (1, PIVOTS):
        rows = with_roots(buckets)
        picks = [F.min_by(member, F.xxhash64("id", F.lit(pivots + i))) for i in range(pivots)]
        # Bands whose members are all linked already need nothing more.
        chosen = rows.groupBy("key").agg(F.array_distinct(F.array(*picks)).alias("pivots"), F.min("root").alias("x"), F.max("root").alias("y"))
        found = compared(rows, chosen.where("x <> y").select("key", F.explode("pivots").alias("p")))
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            roots = components(links)

    # What is left in bands that are still divided is filed under rare shingles and compared in full.
    divided = with_roots(buckets).groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("key")
    left = stored(candidates.join(buckets.join(divided, "key").groupBy("id").agg(F.first("weight").alias("weight")), "id"))
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(left, idf.value))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few texts at a time, because each gives many rows.
        for batch in (b.slice(i, 128) for b in batches for i in range(0, b.num_rows, 128)):
            keys, onward = zip(*(rare_shingles(*shingles(word_codes(t.as_py())[1], idf.value), counts.value, similarity) for t in batch.column("text")))
            row = pa.array(np.repeat(np.arange(batch.num_rows), [len(k) for k in keys]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), batch.column("weight").take(row), pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(onward))],
                ["id", "weight", "key", "onward"],
            )

    filed = stored(with_roots(left.mapInArrow(file, "id long, weight double, key long, onward double")))
    # Of two texts with different roots, one at least is outside the key's most common root.
    common = filed.groupBy("key", "root").count().groupBy("key").agg(F.max(F.struct("count", "root")).alias("most"), F.sum("count").alias("n"))
    common = common.where("n > most.count").select("key", F.col("most.root").alias("common"))
    outside = filed.join(common, "key").where("root <> common").select("key", F.struct("id", "root", "weight", "onward").alias("p"))
    # At the first shingle that two texts share, no more than the lighter of both remainders can be common.
    enough = F.least("onward", "p.onward") * (1 + similarity) >= (F.col("weight") + F.col("p.weight")) * (similarity * (1 - 1e-9))
    found = compared(filed, outside, enough)
    if not found.isEmpty():
        roots = components(found if links is None else links.union(found))

    texts = texts.select("same")
    if roots is None:
        return signed.select("id", "t", "same"), texts.withColumn("root", F.col("same"))
    roots = roots.select(F.col("id").alias("same"), "root")
    return signed.select("id", "t", "same"), texts.join(roots, "same", "left").select("same", F.coalesce("root", "same").alias("root"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per distinct id: doc_id, group_id (smallest id of its group), group_size and kept.

    Documents are linked when the weighted Jaccard similarity of their shingles reaches
    ``similarity``, and groups are chains of links.  Case and the kind of white space don't matter.
    Texts without words (null, empty) form one group.  An id given twice counts once, with the
    first of its texts by hash.
    """
    rows, texts = _linked_texts(docs, id_col, text_col, similarity)
    first = rows.groupBy("id").agg(F.min("same").alias("same"))
    sizes = first.groupBy("same").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least")).join(texts, "same")
    sizes = sizes.groupBy("root").agg(F.sum("n").alias("group_size"), F.min("least").alias("group_id"))
    return first.join(texts.join(sizes, "root"), "same").select(
        F.col("id").alias("doc_id"), "group_id", "group_size", F.col("id").eqNullSafe(F.col("group_id")).alias("kept")
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row of each group of near copies, with all its columns: the one with the smallest id.

    Rows are told apart by id and text, so different texts with one id or none all stay.  Null ids come last.
    """
    rows, texts = _linked_texts(docs, id_col, text_col, similarity)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "t"))
    kept = rows.groupBy("same").agg(first.alias("row")).join(texts, "same").groupBy("root").agg(F.min("row").alias("row"))
    kept = kept.select(F.col("row.id").alias("i"), F.col("row.t").alias("u"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("t"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("i")) & (F.col("t") == F.col("u")), "left_semi")
    return rows.dropDuplicates(["id", "t"]).select("row.*")
