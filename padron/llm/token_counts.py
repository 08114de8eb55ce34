"""Exact SentencePiece token counts of every prefix of a text.

No piece of the vocabulary has a space after another character, so no merge crosses the
start of a run of spaces: the count of a text is the sum over its words, each taken with the
spaces before it.  ``PrefixCounts`` adds these up once; the count of any prefix is then the
total before its last word plus the count of that word's part, and a budget is looked up in
the same table.  Words repeat, so each worker keeps the counts of recent ones.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile("[ ▁]+[^ ▁]*")
KEPT_WORDS = 400_000


class WordCounter:
    """Token counts of words that start with a space, as the model gives them inside a text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("this model has pieces that span words")
        self.known: dict[str, int] = {" ": 1, "▁": 1}

    def counts(self, words: list[str]) -> np.ndarray:
        known = self.known
        if len(known) > KEPT_WORDS:
            known.clear()
            known.update({" ": 1, "▁": 1})
        if new := list({w for w in words if w not in known}):
            # The model puts one space before whatever it encodes.
            known.update(zip(new, map(len, self.model.encode([w[1:] for w in new], num_threads=1))))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


    def covered(self, word: str, tokens: int) -> int:
        """Whole characters of ``word`` that its first ``tokens`` tokens cover."""
        done = part = 0
        for i in self.model.encode(word[1:])[:tokens] if len(word) > 1 else [0] * tokens:
            if self.model.is_byte(i):  # characters without a piece are written byte by byte
                part += 1
                if part == len(word[done].encode()):
                    done, part = done + 1, 0
            else:
                done += len(self.model.id_to_piece(i)) if len(word) > 1 else 1
        return done


class PrefixCounts:
    """Token counts of the prefixes of one text."""

    def __init__(self, text: str, counter: WordCounter):
        self.text, self.counter = text, counter
        self.words = WORDS.findall(" " + text) if text else []
        self.ends = np.cumsum(np.fromiter(map(len, self.words), np.int64, len(self.words))) - 1
        self.totals = np.cumsum(counter.counts(self.words))

    def total(self) -> int:
        return int(self.totals[-1]) if self.words else 0

    def tokens(self, chars: int) -> int:
        """Tokens of the first ``chars`` characters."""
        if chars <= 0 or not self.words:
            return 0
        i = int(np.searchsorted(self.ends, min(chars, len(self.text))))
        done, start = (int(self.totals[i - 1]), int(self.ends[i - 1])) if i else (0, -1)
        return done + int(self.counter.counts([self.words[i][: min(chars, len(self.text)) - start]])[0])

    def fits(self, budget: int) -> int:
        """Whole characters that the first ``budget`` tokens cover."""
        i = int(np.searchsorted(self.totals, budget, side="right"))
        if i == len(self.words):
            return len(self.text)
        left, start = (budget - int(self.totals[i - 1]), int(self.ends[i - 1])) if i else (budget, -1)
        return max(0, start + self.counter.covered(self.words[i], left))


@functools.lru_cache(maxsize=2)
def word_counter(model: bytes) -> WordCounter:
    return WordCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_tokens, over_limit and chars_in_limit.

    ``model`` is the content of a SentencePiece model file.  Counts are those of the whole text
    without begin or end tokens; ``chars_in_limit`` is the number of whole characters that the first
    ``limit`` tokens cover.  Null counts as empty and has no tokens.  Repeated rows are counted each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_counter(model)
        for batch in batches:
            n_tokens, fits = [], []
            for text in batch.column("text"):
                prefixes = PrefixCounts(text.as_py(), counter)
                n_tokens.append(prefixes.total())
                fits.append(len(prefixes.text) if n_tokens[-1] <= limit else prefixes.fits(limit))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n_tokens, pa.int64()), pa.array(fits, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "chars_in_limit"],
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    out = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, chars_in_limit long")
    return out.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "chars_in_limit")
