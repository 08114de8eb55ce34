"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end.

A text is cut between units: a word with the white space before it, or white space at the end.
Each byte of the UTF-8 text belongs to a class: white space right after a word, other white space,
a later byte of a character, or any other first byte.  A wavelet matrix over these classes tells how
many bytes of a class come before a position (rank).  The end of the k-th unit is found by
bisection on the rank of the first class; the ranks of three classes add up to the number of
characters before a cut.  Neighbouring texts share one matrix, so short texts cost little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
FIM_PERCENT = 50
SPM_PERCENT = 80
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
STRETCH_BYTES = 1 << 22

AFTER_WORD, WHITE, LATER, FIRST = range(4)
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LATER = np.arange(256) >> 6 == 0b10


class WaveletMatrix:
    """Rank over a sequence of small numbers, in one packed row of bits per binary digit."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.rows = []
        for digit in reversed(range(digits)):
            bits = (symbols >> digit & 1).astype(bool)
            packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
            packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
            words = packed.view(np.uint64)
            before = np.zeros(len(words), np.int64)
            np.cumsum(np.bitwise_count(words[:-1]), out=before[1:])
            self.rows.append((digit, words, before, len(bits) - int(np.count_nonzero(bits))))
            # The next row holds the symbols with an unset bit first, then the others.
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of the positions ``ends``."""
        at = np.concatenate([[0], ends])
        for digit, words, before, zeros in self.rows:
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[at >> 6] + np.bitwise_count(words[at >> 6] & below)
            at = zeros + ones if symbol >> digit & 1 else at - ones
        return at[1:] - at[0]

    def end_of(self, symbol: int, count: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first position within [low, high] before which ``symbol`` occurs ``count`` times."""
        low, high = low.copy(), high.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.rank(symbol, middle) >= count
            high = np.where(enough, middle, high)
            low = np.where(enough | (low == high), low, middle + 1)
        return low


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte of texts that begin at ``starts``."""
    white = _WHITE[data]
    after = np.zeros(len(data), bool)
    after[1:] = white[1:] & ~white[:-1]
    after[starts[starts < len(data)]] = False
    return np.where(after, AFTER_WORD, np.where(white, WHITE, np.where(_LATER[data], LATER, FIRST))).astype(np.uint8)


def cut_texts(texts: list[bytes], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and for both cuts their byte and character positions, as (2, texts) arrays.

    Row i of ``draws`` holds two random numbers; each modulo the units plus one gives a cut.
    """
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    matrix = WaveletMatrix(byte_classes(np.frombuffer(b"".join(texts), np.uint8), starts), 2)
    done = matrix.rank(AFTER_WORD, starts)
    units = np.where(ends > starts, matrix.rank(AFTER_WORD, ends) - done + 1, 0)
    cuts = np.sort(draws.T % (units + 1), axis=0)
    at = np.empty_like(cuts)
    for i, k in enumerate(cuts):
        # The byte after a unit is the last one counted; only the final unit has none.
        found = matrix.end_of(AFTER_WORD, done + k, starts, ends) - 1
        at[i] = np.where(k == 0, starts, np.where(k == units, ends, found))

    def characters(position: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, position) for c in (AFTER_WORD, WHITE, FIRST))

    return units, at - starts, np.stack([characters(p) - characters(starts) for p in at])


def _stretches(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of bounded total size; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > STRETCH_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   fim_percent: int = FIM_PERCENT, spm_percent: int = SPM_PERCENT) -> DataFrame:
    """One row per row of ``docs``: id, n units, form, prefix_chars, middle_chars and the ``output`` text.

    Of all texts, ``fim_percent`` are cut, and of these ``spm_percent`` put the suffix first (form
    spm), the others the prefix (psm).  Empty and null texts, and those that hold a marker already,
    stay plain; their character counts are null.  All choices follow from the seed and the id, so
    repeated rows give equal results.  A null id counts as the empty text.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, all_texts = batch.column("key").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()
            for first, last in _stretches(all_texts):
                texts = all_texts[first:last]
                digests = b"".join(hashlib.sha256(f"{seed}:{i}".encode()).digest()[:16] for i in ids[first:last])
                h = np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)
                units, at, chars = cut_texts(texts, h[:, :2])
                forms, outputs = [], []
                for text, (_, _, h3, h4), a, b in zip(texts, h.tolist(), *at.tolist()):
                    if not text or h3 % 100 >= fim_percent or PREFIX in text or SUFFIX in text or MIDDLE in text:
                        form, output = "plain", text
                    elif h4 % 100 < spm_percent:
                        form, output = "spm", b"".join([SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b]])
                    else:
                        form, output = "psm", b"".join([PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b]])
                    forms.append(form)
                    outputs.append(output)
                plain = np.array(forms) == "plain"
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[first:last], pa.array(units), pa.array(forms), pa.array(chars[0], mask=plain),
                        pa.array(chars[1] - chars[0], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string()),
                    ],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(transform, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return out.withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made of.  A cut text holds none of the markers itself."""
    parts = F.split(output, "<[PSM]>")
    one, two, middle = F.get(parts, 1), F.get(parts, 2), F.get(parts, 3)
    return F.when(form == "psm", F.concat(one, middle, two)).when(form == "spm", F.concat(two, middle, one)).otherwise(output)
