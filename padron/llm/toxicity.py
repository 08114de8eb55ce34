"""Toxic passages as maximum-scoring segments of token log-odds.

Training counts, for each word, the labelled documents of either class that hold it.  The
word's score is its log-odds between the classes, smoothed with a Dirichlet prior shaped like
the overall word distribution, so rare words stay near neutral.  Word beginnings are scored the
same way, which covers inflected forms never seen in training.  Words that speak for toxicity
score above zero, all others pull the running sum down.  One pass over a text then finds all
maximal segments (Ruzzo and Tompa), and the best segment is judged against the extreme-value
distribution of such maxima in clean text of the same length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_WORD = r"[^\p{L}\p{N}]+"
STEMS = (4, 5, 6, 7)
TRAIN_ROWS = 20_000
TOXIC_WORDS = 20_000
PRIOR_DOCS = 10.0
LEAST_Z = 5.0
LEAST_SHARE = 0.25


@dataclass
class SegmentModel:
    scores: dict[str, float] = field(default_factory=dict)
    other: float = -1.0
    decay: float = 1.0
    size: float = 1.0
    middle: float = 0.0
    slope: float = 1.0

    def excess(self, best: float, words: int) -> float:
        """How far a best segment lies above what clean text of that length would show."""
        return self.decay * best - math.log(self.size * max(words, 1))

    def probability(self, best: float, words: int) -> float:
        if best <= 0:
            return 0.0
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * (self.excess(best, words) - self.middle)))))


def word_list(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def maximal_segments(hits: list[tuple[int, float]], other: float) -> list[tuple[float, int, int]]:
    """All maximal scoring segments as (score, first, last + 1).

    ``hits`` lists the positions with a positive score in order; every other position
    scores ``other``.  Only hits start or end a segment, so the time is linear in them.
    """
    found: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, end
    total, at = 0.0, 0
    for i, score in hits:
        total += other * (i - at)
        left, right, first, at = total, total + score, i, i + 1
        total = right
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= left:
                j -= 1
            if j < 0 or found[j][1] >= right:
                break
            left, first = found[j][0], found[j][2]
            del found[j:]
        found.append((left, right, first, at))
    return [(b - a, first, end) for a, b, first, end in found]


class WordScores(dict):
    """Score of a word: the highest among the word and its beginnings, or 0; kept once worked out."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, word: str) -> float:
        parts = [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]
        score = max((self.scores[p] for p in parts if p in self.scores), default=0.0)
        if len(self) >= 500_000:
            self.clear()
        self[word] = score
        return score


def scan(text: str, model: SegmentModel, known: WordScores) -> tuple[int, list[tuple[float, int, int]]]:
    """Number of words and the maximal segments of ``text``.

    A repeated word scores again once the words since it last scored have cost as much as it gave.
    Nearer repeats add nothing, so a passage can't grow on one word alone.
    """
    words = word_list(text)
    telling = {w: s for w in set(words) if (s := known[w])}
    hits, again = [], dict.fromkeys(telling, 0.0)
    if telling:
        for i, w in enumerate(words):
            if w in telling and i >= again[w]:
                hits.append((i, telling[w]))
                again[w] = i + 1 + telling[w] / -model.other
    return len(words), maximal_segments(hits, model.other)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", train_rows: int = TRAIN_ROWS) -> SegmentModel:
    """Learn word scores and calibration from the labelled rows of ``docs``.

    At most ``train_rows`` labelled rows are used, chosen by a hash of the id; rows with a null
    label take no part.  Without examples of both classes the model finds nothing toxic.
    """
    marked = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("toxic")
    ).groupBy("id").agg(F.max("toxic").alias("toxic"))
    marked = marked.orderBy(F.xxhash64("id"), "id").limit(train_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.join(F.broadcast(marked), "id").dropDuplicates(["toxic", "text"])

    words = F.array_distinct(F.split(F.lower("text"), NO_WORD))
    stems = [
        F.array_distinct(F.transform(F.filter("ws", lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))))
        for n in STEMS
    ]
    per_word = rows.select("toxic", words.alias("ws")).select("toxic", F.explode(F.concat("ws", *stems)).alias("w")).where("w != ''").groupBy("w").agg(
        F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")
    )
    toxic, every = rows.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    clean = (every or 0) - (toxic or 0)
    if not toxic or not clean:
        return SegmentModel()
    # Expected counts under the prior follow the word's overall share.
    share = F.col("n") / float(every)
    odds = lambda k, of: F.log((k + share * PRIOR_DOCS + 0.5) / (of + PRIOR_DOCS - k - share * PRIOR_DOCS + 0.5))
    in_clean = F.col("n") - F.col("t")
    delta = odds(F.col("t"), float(toxic)) - odds(in_clean, float(clean))
    # Toxic documents with the word, against those that chance would give it.
    rate = toxic / every
    surplus = (F.col("t") - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate)))
    scored = per_word.where("t > 1").withColumn("score", delta).withColumn("z", surplus).where("score > 0")
    chosen = scored.where(F.col("z") > LEAST_Z).orderBy(F.desc("z"), "w").limit(TOXIC_WORDS).collect()
    # Words of a few near copies look telling by chance; real ones stay near the strongest.
    chosen = [r for r in chosen if r["z"] >= LEAST_SHARE * chosen[0]["z"]]
    scores = {r["w"]: r["score"] for r in chosen}
    if not scores:
        return SegmentModel()

    # Words of clean text: how often a scoring word turns up sets what the others cost.
    model = SegmentModel(scores=scores)
    best = _best_segments(rows, model, ("toxic int",)).select("toxic", "words", "hits", "gain").toPandas()
    calm = best[best.toxic == 0]
    rate = (calm.hits.sum() + 1) / (calm.words.sum() + 1)
    gain = float(np.mean(list(scores.values())))
    model.other = -gain * max(rate * 3, 1 / 200)
    # Karlin and Altschul: E[exp(decay * score)] = 1 for the scores of clean text.
    low, high = 1e-6, 50.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if rate * math.exp(mid * gain) + (1 - rate) * math.exp(mid * model.other) < 1 else (low, mid)
    model.decay, model.size = low, rate

    best = _best_segments(rows, model, ("toxic int",)).select("toxic", "words", "best").toPandas()
    x = np.array([model.excess(b, n) for b, n in zip(best.best, best.words)])
    y = best.toxic.to_numpy()
    seen = (best.best > 0).to_numpy()
    model.middle, model.slope = _calibrate(x[seen], y[seen])
    return model


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Threshold with the fewest errors on the training rows, and a slope from the spread around it."""
    order = np.argsort(x, kind="stable")
    x, y = x[order], y[order]
    errors = np.concatenate([[np.sum(y == 0)], np.sum(y == 0) - np.cumsum(y == 0) + np.cumsum(y == 1)])
    cut = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]]) if len(x) else np.array([0.0])
    return float(edges[cut[len(cut) // 2]]), float(2 / (np.std(x) + 1e-6)) if len(x) else 1.0


def _best_segments(rows: DataFrame, model: SegmentModel, keep: tuple[str, ...]) -> DataFrame:
    """For rows with ``text``: the columns ``keep``, words, hits, gain, best score and segments."""
    names = [k.split()[0] for k in keep]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model.scores)
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("words", "hits", "gain", "best", "segments", "score")}
            for text in batch.column("text"):
                words, found = scan(text.as_py(), model, known)
                best = max((s for s, _, _ in found), default=0.0)
                out["words"].append(words)
                out["hits"].append(len(found))
                out["gain"].append(sum(s for s, _, _ in found))
                out["best"].append(best)
                out["segments"].append([{"score": s, "first": a, "last": b - 1} for s, a, b in found if model.probability(s, words) >= 0.5])
                out["score"].append(model.probability(best, words))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), SEGMENTS, pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in names] + [pa.array(v, t) for v, t in zip(out.values(), kinds)], names + list(out)
            )

    schema = ", ".join(keep) + ", words long, hits long, gain double, best double, " \
        "segments array<struct<score: double, first: long, last: long>>, score double"
    return rows.select(*names, "text").mapInArrow(score, schema)


SEGMENTS = pa.list_(pa.struct([("score", pa.float64()), ("first", pa.int64()), ("last", pa.int64())]))


def score_toxicity(docs: DataFrame, model: SegmentModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, score (0 to 1), predicted (score >= 0.5) and toxic segments.

    Segments give their score and their first and last word.  Null and empty texts score 0.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = _best_segments(rows, model, (f"doc_id {kind}",))
    return found.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "segments")


def drop_toxic(docs: DataFrame, model: SegmentModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is not predicted toxic."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model.scores)
        for batch in batches:
            keep = []
            for text in batch.column(text_col):
                words, found = scan(text.as_py() or "", model, known)
                keep.append(model.probability(max((s for s, _, _ in found), default=0.0), words) < 0.5)
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(judge, docs.schema)
