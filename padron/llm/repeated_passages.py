"""Removal of passages that occur more than once, to the byte.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts somewhere else in the
corpus.  Sorting every suffix of a large corpus would move each byte hundreds of times, so only
chosen suffixes are compared.  Each start of a ``LENGTH``-byte string is filed under the shorter
gram inside the string that hashes lowest; equal strings are filed alike, wherever they are.
Neighbouring starts share their gram, and form a stretch of text.

Stretches that are equal as a whole are found by counting.  The remaining distinct stretches of a
gram are compared start by start: prefix polynomial hashes give the hash of any substring in
constant time, the starts are merge-sorted by it, and equal neighbours are verified byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.storage import stored

LENGTH = 400
GRAM = 128
PIECE = 1 << 18
_BITS = np.uint64((1 << 20) - 1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


BASE = 0x9E3779B97F4A7C15
POWERS = _powers(BASE, PIECE + 2 * LENGTH)
INVERSES = _powers(pow(BASE, -1, 2**64), PIECE + 2 * LENGTH)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of at most PIECE + 2 * LENGTH bytes, modulo 2**64."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * POWERS[: len(data)], out=out[1:])
    return out


def substring_hashes(prefixes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    x = (prefixes[starts + length] - prefixes[starts]) * INVERSES[starts]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sliding_minimum(v: np.ndarray, width: int) -> np.ndarray:
    pad = np.full(-len(v) % width, np.iinfo(np.uint64).max, np.uint64)
    rows = np.concatenate([v, pad]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(v) - width + 1], ahead[width - 1 : len(v)])


def stretches(data: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram hash, first start and number of starts for each run of starts filed under one gram."""
    grams, firsts, counts = [], [], []
    whole = np.frombuffer(data, np.uint8)
    for at in range(0, len(data) - length + 1, PIECE):
        part = whole[at : at + PIECE + length - 1]
        h = substring_hashes(prefix_hashes(part), np.arange(len(part) - gram + 1), gram)
        # The position settles ties for the leftmost gram.
        least = sliding_minimum((h & ~_BITS) | np.arange(len(h)).astype(np.uint64), length - gram + 1) & _BITS
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        grams.append(h[least[first].astype(np.int64)])
        firsts.append(first + at)
        counts.append(np.diff(np.append(first, len(least))))
    if not grams:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(grams), np.concatenate(firsts), np.concatenate(counts)


def repeated_starts(texts: list[bytes], groups: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its ``length``-byte substrings occur again in a text of the same group."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    keys, places, base = [], [], 0
    for i, text in enumerate(texts):
        own = np.arange(len(text) - length + 1)
        keys.append(substring_hashes(prefix_hashes(data[base : base + len(text)]), own, length) ^ groups[i])
        places.append(own + base)
        base += len(text)
    sizes = [len(k) for k in keys]
    key, place, row = np.concatenate(keys), np.concatenate(places), np.repeat(np.arange(len(texts)), sizes)
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    after = np.full(len(key) + 1, -9)
    after[order[:-1][same]] = order[1:][same]
    a = np.flatnonzero(after[:-1] >= 0)
    b = after[a]
    # Right after a pair that matches, only the last byte of the next pair is new.
    follows = (after[a - 1] == b - 1) & (row[a - 1] == row[a]) & (row[b - 1] == row[b])
    equal = data[place[a] + length - 1] == data[place[b] + length - 1]
    equal[~follows] = equal_bytes(data, place[a[~follows]], place[b[~follows]], length)
    run = np.cumsum(~follows)
    doubtful = np.isin(run, run[~equal])
    equal[doubtful] = equal_bytes(data, place[a[doubtful]], place[b[doubtful]], length)
    found = np.zeros(len(key), bool)
    found[a[equal]] = found[b[equal]] = True
    return np.split(found, np.cumsum(sizes)[:-1])


def equal_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(len(a), bool)
    span = np.arange(length)
    for i in range(0, len(a), 4096):
        out[i : i + 4096] = (data[a[i : i + 4096, None] + span] == data[b[i : i + 4096, None] + span]).all(axis=1)
    return out


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                             gram: int = GRAM) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes).

    Texts are taken as UTF-8, null as empty, and matches never cross documents.  Every occurrence
    goes, the first one too; strings are judged on the input, not on what is left.  Of repeated rows nothing
    of ``length`` bytes or more is unique.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("t", F.hash("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, grams, same, at, n = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                data = text.as_py().encode()
                g, first, count = stretches(data, length, gram)
                row.append(np.full(len(g), i))
                grams.append(g)
                at.append(first)
                n.append(count)
                same.extend(xxhash.xxh3_64_intdigest(data[a : a + c + length - 1]) for a, c in zip(first.tolist(), count.tolist()))
            if row:
                row = pa.array(np.concatenate(row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row), batch.column("t").take(row), pa.array(np.concatenate(grams).view(np.int64)),
                     pa.array(np.array(same, np.uint64).view(np.int64)), pa.array(np.concatenate(at), pa.int64()), pa.array(np.concatenate(n), pa.int32())],
                    ["doc_id", "t", "gram", "same", "at", "n"],
                )

    filed = rows.mapInArrow(file, f"doc_id {kind}, t int, gram long, same long, at long, n int")
    # Most grams occur once; reading the texts twice takes less room than keeping all of them.
    again = filed.groupBy("gram").count().where("count > 1").select("gram")
    filed = stored(filed.join(again, "gram").select(filed.columns))
    kinds = filed.groupBy("gram", "same").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "t", "at", "n")).alias("one"))
    several = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("gram")
    whole = filed.join(kinds.where("copies > 1").select("gram", "same"), ["gram", "same"]).select(
        "doc_id", "t", F.col("at").alias("start"), (F.col("at") + F.col("n") + (length - 1)).alias("stop")
    )

    texts = rows.repartition("doc_id", "t")
    wanted = kinds.join(several, "gram").select("gram", "copies", "one.*").groupBy("doc_id", "t").agg(
        F.collect_list(F.struct("gram", "at", "n", "copies")).alias("parts")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, out = [], []
            for i, (text, parts) in enumerate(zip(batch.column("text"), batch.column("parts").to_pylist())):
                data = text.as_py().encode()
                for p in parts:
                    row.append(i)
                    out.append((p["gram"], p["at"], p["copies"], data[p["at"] : p["at"] + p["n"] + length - 1]))
            row, columns = pa.array(row, pa.int64()), list(zip(*out)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), batch.column("t").take(row)]
                + [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "t", "gram", "at", "copies", "part"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(table: pa.Table) -> pa.RecordBatch:
            groups = substring_salt(table.column("gram").to_numpy())
            row, start, stop = [], [], []
            at = table.column("at").to_pylist()
            for i, found in enumerate(repeated_starts(table.column("part").to_pylist(), groups, length)):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
                for a, b in edges.reshape(-1, 2).tolist():
                    row.append(i)
                    start.append(at[i] + a)
                    stop.append(at[i] + b - 1 + length)
            row = pa.array(row, pa.int64())
            keys = table.select(["doc_id", "t"]).take(row).combine_chunks()
            return pa.RecordBatch.from_arrays(
                [*(keys.column(c).combine_chunks() for c in ("doc_id", "t")), pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
                ["doc_id", "t", "start", "stop"],
            )

        held: list[pa.RecordBatch] = []  # rows of a gram whose end is yet to come
        for batch in batches:
            grams = batch.column("gram").to_numpy()
            if not len(grams):
                continue
            last = int(np.flatnonzero(grams != grams[-1])[-1]) + 1 if grams[0] != grams[-1] else 0
            if held and grams[0] != held[0].column("gram")[-1].as_py() or last:
                yield spans(pa.Table.from_batches(held + [batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield spans(pa.Table.from_batches(held))

    parts = texts.join(wanted, ["doc_id", "t"]).select("doc_id", "t", "text", "parts").mapInArrow(
        cut, f"doc_id {kind}, t int, gram long, at long, copies long, part binary"
    )
    parts = parts.repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, f"doc_id {kind}, t int, start long, stop long")
    gone = whole.union(parts).groupBy("doc_id", "t").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("gone"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("gone").to_pylist()):
                data, kept, n_spans, at = text.as_py().encode(), [], 0, 0
                for s in spans or ():
                    if s["start"] > at or not n_spans:
                        kept.append(data[at : s["start"]])
                        n_spans += 1
                    at = max(at, s["stop"])
                left = b"".join(kept) + data[at:]
                out.append((len(data), len(data) - len(left), n_spans, hashlib.sha256(left).hexdigest(), left))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", *names])

    return texts.join(gone, ["doc_id", "t"], "left").select("doc_id", "text", "gone").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def substring_salt(grams: np.ndarray) -> np.ndarray:
    """Group hashes that keep equal substrings of different grams apart."""
    return grams.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
