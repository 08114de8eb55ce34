"""Distinct random segmentations of a text into SentencePiece pieces, without replacement.

Every text has a lattice of segmentations.  A piece's probability falls with its rank in the
vocabulary (Zipf), and a segmentation's is the product over its pieces.  Adding Gumbel noise to
the log-probabilities and taking the k largest draws k distinct segmentations without
replacement.  The search never lists the lattice: like A*, it keeps a queue of regions, each
bounded by a noise value drawn for its best member, opens the region with the highest bound,
and splits what is left at each word where a segmentation can first differ.

Pieces span neither words nor the border between letters and signs, so the lattice of a text is
a chain of small ones.  The ``LISTED`` most probable segmentations of each word are worked out for
many words of the same length at once and kept while the words recur.  All others share one more
column.  When it is drawn, forward sums over the word's lattice give one of them at its exact chance.
"""

from __future__ import annotations

import bisect
import functools
import heapq
import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES = 2
LISTED = 4
KEPT_WORDS = 400_000
KEPT_SETS = 20_000
LONG_WORD = 32
SMALL_REST = 1e-9
WORDS = re.compile(r"▁*(?:[^\W_]+|(?:_|[^\w▁])+)|▁+")

_BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class WordLattices:
    """The segmentations of words: the most probable ones in flat arrays for recent words, the others on demand."""

    def __init__(self, model: bytes, choices: int = LISTED):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        self.choices = choices
        self.bytes = {}
        self.pieces: dict[str, tuple[int, float]] = {}
        for i in range(size):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
            elif not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)) and WORDS.fullmatch(piece):
                self.pieces[piece] = (i, -np.log(i + 1.0))
        self.longest = max(map(len, self.pieces))
        # Characters that each piece moves on; of a character written as bytes, the first byte counts.
        self.widths = np.zeros(size, np.int64)
        for piece, (i, _) in self.pieces.items():
            self.widths[i] = len(piece)
        for byte, i in self.bytes.items():
            self.widths[i] = not 0x80 <= byte < 0xC0
        self.letters = {c for p in self.pieces for c in p if c in self.pieces}
        # A hash table from substrings to pieces, which whole arrays can be looked up in.
        hashes = np.zeros(len(self.pieces), np.uint64)
        for n in {len(p) for p in self.pieces}:
            same = np.array([r for r, p in enumerate(self.pieces) if len(p) == n])
            codes = _codes([p for p in self.pieces if len(p) == n], n)
            for i in range(n):
                hashes[same] = hashes[same] * _BASE + codes[:, i]
        order = np.argsort(hashes * _SPREAD)
        self.hashes, values = (hashes * _SPREAD)[order], list(self.pieces.values())
        self.ids_by_hash = np.array([values[r][0] for r in order], np.int32)
        self.scores_by_hash = np.array([values[r][1] for r in order])
        self.chances_by_hash = np.exp(self.scores_by_hash)
        starts = np.searchsorted(self.hashes, np.arange(1 << 18).astype(np.uint64) << np.uint64(46))
        self.slots = starts.astype(np.int32)
        self.depth = int(np.diff(np.append(starts, len(order))).max())
        self.rare = -np.log(size + 1.0)
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.words: list[str] = []
        self.sums: dict[str, list[float]] = {}
        self.sets: dict[int, tuple[list[float], list[tuple]]] = {}
        self.log_p = self.upto = self.rest = np.zeros((0, self.choices + 1))
        self.first = self.count = np.zeros((0, self.choices + 1), np.int64)
        self.ids = np.zeros(0, np.int32)

    def lookup(self, h: np.ndarray) -> np.ndarray:
        """Place of each substring hash among the pieces, or -1."""
        h = h * _SPREAD
        slot = self.slots[(h >> np.uint64(46)).astype(np.int64)]
        out = np.full(h.shape, -1)
        for i in range(self.depth):
            at = np.minimum(slot + i, len(self.hashes) - 1)
            out[self.hashes[at] == h] = at[self.hashes[at] == h]
        return out

    def best(self, words: list[str], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The most probable segmentations of words of ``n`` characters that are all pieces.

        Gives scores and piece counts (words x choices), all ids in a row, and for each word the
        log of the sum over all its segmentations and whether there are more than those listed.
        """
        m, k, codes = len(words), self.choices, _codes(words, n)
        score = np.full((n + 1, m, k), -np.inf)
        score[0, :, 0] = 0
        back = np.zeros((n + 1, m, k), np.int64)  # start * choices + choice taken there
        piece = np.zeros((n + 1, m, k), np.int32)
        h = np.zeros((n, m), np.uint64)
        mass, ways = np.zeros((n + 1, m)), np.zeros((n + 1, m))
        mass[0] = ways[0] = 1
        lines = np.arange(m)[:, None]
        for end in range(1, n + 1):
            low = max(0, end - self.longest)
            h[low:end] = h[low:end] * _BASE + codes[:, end - 1]
            at = self.lookup(h[low:end])
            gain = np.where(at >= 0, self.scores_by_hash[at], -np.inf)
            mass[end] = (mass[low:end] * np.where(at >= 0, self.chances_by_hash[at], 0)).sum(axis=0)
            ways[end] = (ways[low:end] * (at >= 0)).sum(axis=0)
            total = (score[low:end] + gain[:, :, None]).transpose(1, 0, 2).reshape(m, -1)
            top = np.argpartition(-total, k - 1, axis=1)[:, :k] if total.shape[1] > k else np.broadcast_to(np.arange(total.shape[1]), (m, total.shape[1]))
            width = top.shape[1]
            score[end, :, :width] = total[lines, top]
            back[end, :, :width] = top + low * k
            piece[end, :, :width] = self.ids_by_hash[at[top // k, lines]]
        order = np.argsort(-score[n], axis=1, kind="stable")
        log_p = score[n][lines, order]
        ids, used = np.zeros((m, k, n), np.int32), np.zeros((m, k, n), bool)
        end, choice = np.full((m, k), n), order
        for i in range(n - 1, -1, -1):
            live = (end > 0) & (log_p > -np.inf)
            if not live.any():
                break
            ids[:, :, i], used[:, :, i] = piece[end, lines, choice], live
            step = back[end, lines, choice]
            end, choice = np.where(live, step // k, 0), np.where(live, step % k, 0)
        return log_p, used.sum(axis=2), ids[used], np.log(mass[n]), ways[n] > k

    def best_of_one(self, word: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As ``best``, for a long word or one with characters that are written as their bytes."""
        heads: list[list] = [[(0.0, None)]]
        more = [False]
        for end in range(1, len(word) + 1):
            found, cut = [], False
            for start in range(max(0, end - self.longest), end):
                if (known := self.pieces.get(word[start:end])) is not None:
                    found += [(q + known[1], (known[0], tail)) for q, tail in heads[start]]
                    cut |= more[start]
            if not found:
                for q, tail in heads[end - 1]:
                    for b in word[end - 1].encode():
                        q, tail = q + self.rare, (self.bytes[b], tail)
                    found.append((q, tail))
                cut = more[end - 1]
            more.append(cut or len(found) > self.choices)
            heads.append(sorted(found, key=_probability, reverse=True)[: self.choices])
        log_p, count, ids = np.full((1, self.choices), -np.inf), np.zeros((1, self.choices), np.int64), []
        for c, (p, tail) in enumerate(heads[-1]):
            path = []
            while tail is not None:
                path.append(tail[0])
                tail = tail[1]
            log_p[0, c], count[0, c] = p, len(path)
            ids += path[::-1]
        return log_p, count, np.array(ids, np.int32), np.array([self.forward(word)[-1]]), np.array(more[-1:])

    def steps(self, word: str, end: int) -> list[tuple[int, float]]:
        """Where a piece that ends at ``end`` can start, and its log-probability."""
        found = [(s, known[1]) for s in range(max(0, end - self.longest), end) if (known := self.pieces.get(word[s:end])) is not None]
        return found or [(end - 1, self.rare * len(word[end - 1].encode()))]

    def forward(self, word: str) -> list[float]:
        """For each place in the word, the log of the sum over all segmentations up to there."""
        if (sums := self.sums.get(word)) is None:
            sums = [0.0]
            for end in range(1, len(word) + 1):
                terms = [sums[s] + gain for s, gain in self.steps(word, end)]
                top = max(terms)
                sums.append(top + math.log(sum(math.exp(t - top) for t in terms)))
            self.sums[word] = sums
        return sums

    def unlisted(self, row: int, shut: tuple[tuple[int, ...], ...] = ()) -> Iterator[tuple[float, float, tuple[int, ...], int, int]]:
        """All segmentations of a word but those listed and ``shut``, as disjoint sets.

        A segmentation is given by the starts of its pieces, last piece first.  Each set holds those that
        share ``depth`` starts with a path left out and then go on to another ``start``: its probability,
        the score of the shared part, that path, the depth and the start.
        """
        word = self.words[row]
        sums, out = self.forward(word), list(shut)
        for c in np.flatnonzero(self.log_p[row, : self.choices] > -np.inf):
            width = self.widths[self.ids[self.first[row, c] : self.first[row, c] + self.count[row, c]]]
            out.append(tuple((np.cumsum(width) - width)[width > 0][::-1].tolist()))
        open_ = [(0.0, len(word), 0, out)]
        while open_:
            score, end, depth, same = open_.pop()
            if end == 0:
                continue
            by_start: dict[int, list[tuple[int, ...]]] = {}
            for path in same:
                by_start.setdefault(path[depth], []).append(path)
            for start, gain in self.steps(word, end):
                if start in by_start:
                    open_.append((score + gain, start, depth + 1, by_start[start]))
                else:
                    yield math.exp(score + gain + sums[start] - sums[-1]), score + gain, same[0], depth, start

    def draw_unlisted(self, row: int, shut: tuple[tuple[int, ...], ...], rng: np.random.Generator) -> tuple[tuple[int, ...], float]:
        """One of the segmentations that ``unlisted`` describes, at its chance among them, and its log-probability."""
        if shut or len(self.words[row]) > LONG_WORD:
            total, taken = 0.0, None
            for found in self.unlisted(row, shut):
                total += found[0]
                if rng.random() * total < found[0]:
                    taken = found
        else:
            if row not in self.sets:
                sets = list(self.unlisted(row))
                self.sets[row] = list(itertools.accumulate(found[0] for found in sets)), sets
            upto, sets = self.sets[row]
            taken = sets[min(bisect.bisect(upto, rng.random() * upto[-1]), len(sets) - 1)]
        _, score, path, depth, end = taken
        word, starts = self.words[row], [*path[:depth], end]
        sums = self.forward(word)
        while end:
            steps = self.steps(word, end)
            left = rng.random() * sum(math.exp(gain + sums[s] - sums[end]) for s, gain in steps)
            for start, gain in steps:
                left -= math.exp(gain + sums[start] - sums[end])
                if left < 0:
                    break
            end, score = start, score + gain
            starts.append(end)
        return tuple(starts), score - sums[-1]

    def spell(self, row: int, starts: tuple[int, ...]) -> list[int]:
        """The piece ids of a segmentation given by the starts of its pieces, last piece first."""
        word, ids = self.words[row], []
        for start, end in zip(starts[::-1], (*starts[-2::-1], len(word))):
            known = self.pieces.get(word[start:end])
            ids += [known[0]] if known else [self.bytes[b] for b in word[start:end].encode()]
        return ids

    def open_mass(self, row: int, shut: tuple[int | tuple[int, ...], ...]) -> np.ndarray:
        """The probability left in each column of a word without the segmentations ``shut``."""
        mass = np.exp(self.log_p[row])
        mass[[c for c in shut if isinstance(c, int)]] = 0
        if others := tuple(c for c in shut if not isinstance(c, int)):
            mass[-1] = sum(found[0] for found in self.unlisted(row, others))
        return mass

    def rows(self, words: list[str]) -> np.ndarray:
        """The row of each word in the arrays."""
        if len(self.index) > KEPT_WORDS or len(self.ids) > 64 * KEPT_WORDS:
            self.clear()
        # Sums over short words are kept while they recur; those of long ones serve one call only.
        self.sums = {w: sums for w, sums in self.sums.items() if len(w) <= LONG_WORD} if len(self.sums) < KEPT_SETS else {}
        if len(self.sets) > KEPT_SETS:
            self.sets.clear()
        by_length: dict[int, list[str]] = {}
        for w in set(words).difference(self.index):
            plain = len(w) <= LONG_WORD and self.letters.issuperset(w)
            by_length.setdefault(len(w) if plain else 0, []).append(w)
        log_p, count, ids, known = [self.log_p], [self.count], [self.ids], len(self.index)
        for n, new in sorted(by_length.items()):
            for start in range(0, len(new), 4096):
                part = new[start : start + 4096]
                self.index.update(zip(part, range(len(self.index), len(self.index) + len(part))))
                self.words += part
                for p, c, i, mass, others in [self.best(part, n)] if n else map(self.best_of_one, part):
                    p = p - mass[:, None]
                    left = np.where(others, np.maximum(1 - np.exp(p).sum(axis=1), 1e-300), 0)
                    with np.errstate(divide="ignore"):
                        log_p.append(np.column_stack([p, np.log(left)]))
                    count.append(np.column_stack([c, np.zeros(len(c), np.int64)]))
                    ids.append(i)
        if by_length:
            self.log_p, self.count, self.ids = map(np.concatenate, (log_p, count, ids))
            new = self.count[known:]
            self.first = np.concatenate([self.first, len(self.ids) - new.sum() + np.cumsum(new.ravel()).reshape(new.shape) - new])
            # A small remainder is mostly rounding error, so it is summed up from its members.
            last = self.log_p[known:, -1]
            for row in known + np.flatnonzero((last > -np.inf) & (last < math.log(SMALL_REST))):
                self.log_p[row, -1] = math.log(sum(found[0] for found in self.unlisted(row)))
            self.upto = np.concatenate([self.upto, cumulative(self.log_p[known:])])
            self.rest = np.concatenate([self.rest, np.exp(self.log_p[known:]) @ (1 - np.eye(self.choices + 1))])
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def join(self, rows: np.ndarray, choice: np.ndarray, others: dict[int, tuple[tuple[int, ...], float]]) -> np.ndarray:
        """The piece ids of the words' chosen segmentations, one after another; ``others`` has the unlisted ones."""
        if not len(rows):
            return self.ids[:0]
        first, count = self.first[rows, choice], self.count[rows, choice]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(first - ends + count, count) + np.arange(ends[-1])]
        if others:
            spelt = {w: self.spell(rows[w], others[w][0]) for w in sorted(others)}
            places = np.repeat(ends[list(spelt)], [len(i) for i in spelt.values()])
            ids = np.insert(ids, places, list(itertools.chain.from_iterable(spelt.values())))
        return ids


def _codes(words: list[str], n: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, n).astype(np.uint64) + np.uint64(1)


def _probability(found: tuple[float, tuple | None]) -> float:
    return found[0]


def _bounded_gumbel(rng: np.random.Generator, log_mass: np.ndarray, most: float) -> np.ndarray:
    """The largest of Gumbel-perturbed values with a total mass, given that it is at most ``most``."""
    with np.errstate(divide="ignore"):
        u = -np.log(rng.random(len(log_mass)))
        return -np.logaddexp(-most, np.log(u) - log_mass)


def cumulative(log_p: np.ndarray) -> np.ndarray:
    """Cumulative probabilities of each row's columns; impossible columns stay out of reach."""
    out = np.cumsum(np.exp(log_p), axis=1)
    out[:, -1] = 2
    out[:, :-1][log_p[:, 1:] == -np.inf] = 2
    return out


Drawn = tuple[np.ndarray, dict[int, tuple[tuple[int, ...], float]], float, float]


def draw(words: WordLattices, rows: np.ndarray, samples: int, rng: np.random.Generator) -> tuple[list[Drawn], float]:
    """Up to ``samples`` distinct segmentations of the words in ``rows``, and the next bound.

    Each comes as one column per word and the unlisted segmentations by place, with its log-probability
    and its perturbed value, in falling order of the latter.  The bound is the value of the best
    segmentation left out, minus infinity if none is left.
    """
    n, upto, unlisted = len(rows), words.upto[rows], words.choices
    # A region: segmentations equal to a found one before word ``at``, where those in ``shut`` are excluded.
    queue: list[tuple[float, int, int, Drawn | None, tuple]] = [(-rng.gumbel(), 0, 0, None, ())]
    found: list[Drawn] = []
    serial = 0
    while queue:
        bound, _, at, parent, shut = heapq.heappop(queue)
        if len(found) == samples:
            return found, -bound
        # The region's best member is distributed as a plain draw from the region.
        choice, others = (upto < rng.random(n)[:, None]).sum(axis=1), {}
        if parent is not None:
            choice[:at] = parent[0][:at]
            others = {w: other for w, other in parent[1].items() if w < at}
            open_ = words.open_mass(rows[at], shut)
            choice[at] = rng.choice(len(open_), p=open_ / open_.sum())
        chosen, left = words.log_p[rows, choice], words.rest[rows, choice]
        for w in np.flatnonzero(choice == unlisted).tolist():
            if w >= at:
                excluded = tuple(c for c in shut if not isinstance(c, int)) if w == at else ()
                others[w] = words.draw_unlisted(rows[w], excluded, rng)
            chosen[w] = others[w][1]
            left[w] = -math.expm1(chosen[w])
        total = np.cumsum(chosen)
        found.append((choice, others, float(total[-1]) if n else 0.0, -bound))
        # Split the rest of the region at each word by what it leaves open there.
        taken = lambda w: others[w][0] if w in others else int(choice[w])
        if parent is not None:
            left[at] = words.open_mass(rows[at], (*shut, taken(at))).sum()
        places = at + np.flatnonzero(left[at:] > 0)
        values = _bounded_gumbel(rng, total[places] - chosen[places] + np.log(left[places]), -bound)
        # Only as many regions can matter as samples are still wanted, and one for the bound.
        wanted = samples - len(found) + 1
        for i in np.argpartition(-values, wanted - 1)[:wanted] if len(values) > wanted else range(len(values)):
            serial += 1
            w = int(places[i])
            heapq.heappush(queue, (-float(values[i]), serial, w, found[-1], (*(shut if w == at else ()), taken(w))))
    return found, -np.inf


@functools.lru_cache(maxsize=2)
def word_lattices(model: bytes) -> WordLattices:
    return WordLattices(model)


def sample_pieces(docs: DataFrame, model: bytes, samples: int = SAMPLES, seed: int = 0, id_col: str = "doc_id",
                  text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``samples`` rows per input row: doc_id, the columns ``keep``, sample (from 1), log_prob, log_inclusion, n_tokens, pieces.

    The segmentations of a row are distinct and cover its whole text; a text with fewer possible
    ones gives those.  Null and empty texts give one row without pieces.  ``log_inclusion`` is the log of the
    chance that the draw includes the segmentation, given the noise of the best one left out; dividing by that
    chance makes averages over samples unbiased.  Noise depends on the seed and the id only, so
    reruns and repeated rows agree.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = word_lattices(model)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                row, out, ids = [], [], []
                texts = part.column("text").to_pylist()
                words = [WORDS.findall("▁" + t.replace(" ", "▁")) if t else [] for t in texts]
                of_text = np.split(lattices.rows(list(itertools.chain.from_iterable(words))), np.cumsum([len(w) for w in words])[:-1])
                for i, (key, rows) in enumerate(zip(part.column("key"), of_text)):
                    rng = np.random.Generator(np.random.SFC64(xxhash.xxh3_64_intdigest(key.as_py(), seed)))
                    found, bound = draw(lattices, rows, samples, rng)
                    for k, (choice, others, log_p, _) in enumerate(found, 1):
                        pieces = lattices.join(rows, choice, others)
                        x = log_p - bound
                        # log(1 - exp(-exp(x))), which is x itself for small chances
                        inclusion = x if x < -30 else 0.0 if x > 4 else float(np.log(-np.expm1(-np.exp(x))))
                        row.append(i)
                        ids.append(pieces)
                        out.append((k, log_p, inclusion, len(pieces)))
                columns = list(zip(*out)) or [()] * 4
                ends = np.concatenate([[0], np.cumsum(columns[3])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c).take(pa.array(row, pa.int64())) for c in ("doc_id", *keep)]
                    + [pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.float64(), pa.float64(), pa.int32()))]
                    + [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else [], pa.int32()))],
                    ["doc_id", *keep, "sample", "log_prob", "log_inclusion", "n_tokens", "pieces"],
                )

    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), *keep,
    )
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("doc_id", *keep))
    return rows.mapInArrow(
        sample, f"{kinds}, sample int, log_prob double, log_inclusion double, n_tokens int, pieces array<int>"
    )


def decode_pieces(encoded: DataFrame, model: bytes, pieces_col: str = "pieces") -> DataFrame:
    """``encoded`` with column ``text``: the text its pieces spell.  Null pieces give null."""

    @F.pandas_udf("string")
    def decode(pieces):
        processor = word_lattices(model).model
        return pieces.map(lambda ids: None if ids is None else processor.decode([int(i) for i in ids]))

    return encoded.withColumn("text", decode(F.col(pieces_col)))
