"""Sampled segmentations against a list of all segmentations of short made-up texts."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from padron.llm import sampled_pieces
from padron.llm.queries import tokenizer_model


@pytest.fixture(scope="module")
def lattices():
    return sampled_pieces.WordLattices(tokenizer_model())


def all_segmentations(lattices, word):
    """Every way to write a word in pieces, with its probability, by plain recursion."""
    def ways(rest):
        if not rest:
            return [((), 0.0)]
        return [
            ((lattices.pieces[rest[:i]][0], *ids), score + lattices.pieces[rest[:i]][1])
            for i in range(1, len(rest) + 1) if rest[:i] in lattices.pieces for ids, score in ways(rest[i:])
        ]

    found = ways(word)
    total = sum(math.exp(score) for _, score in found)
    return {ids: math.exp(score) / total for ids, score in found}


def drawn(lattices, words, samples, rng):
    rows = lattices.rows(words)
    found, bound = sampled_pieces.draw(lattices, rows, samples, rng)
    return [(tuple(lattices.join(rows, choice, others).tolist()), log_p) for choice, others, log_p, _ in found], bound


@pytest.mark.parametrize("words", [["▁the"], ["▁later", "!"], ["▁to", "▁sea"], ["▁wonder"]])
def test_asking_for_all_gives_every_segmentation_once(lattices, words):
    expected = {
        sum((ids for ids, _ in parts), ()): math.prod(p for _, p in parts)
        for parts in itertools.product(*(all_segmentations(lattices, w).items() for w in words))
    }
    found, bound = drawn(lattices, words, len(expected) + 5, np.random.default_rng(1))
    assert bound == -np.inf and len(found) == len(expected)
    assert {ids: math.exp(log_p) for ids, log_p in found} == pytest.approx(expected, rel=1e-6, abs=0)


def test_unlisted_segmentations_come_at_their_chance(lattices):
    # With one listed segmentation a word, most draws of this rare word come from the forward sums.
    few = sampled_pieces.WordLattices(tokenizer_model(), choices=1)
    word, rng, n = "▁zorvelan", np.random.default_rng(2), 20_000
    expected = all_segmentations(few, word)
    pairs = [drawn(few, [word], 2, rng)[0] for _ in range(n)]
    assert all(a != b for (a, _), (b, _) in pairs)
    first, second = Counter(a for (a, _), _ in pairs), Counter(b for _, (b, _) in pairs)
    for ids, p in sorted(expected.items(), key=lambda item: -item[1])[:6]:
        # Second without replacement: after each other first one, in proportion to what is left.
        later = sum(q * p / (1 - q) for other, q in expected.items() if other != ids)
        assert first[ids] / n == pytest.approx(p, abs=5 * math.sqrt(p / n))
        assert second[ids] / n == pytest.approx(later, abs=5 * math.sqrt(later / n))


def test_pieces_decode_to_the_text(spark):
    texts = ["Rain fell on the old harbour.", "x", "snake_case  and\ttabs\n", "ñandú 東京 🦉 ok", "a" * 300, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = sampled_pieces.sample_pieces(docs, tokenizer_model(), samples=3)
    rows = sampled_pieces.decode_pieces(encoded, tokenizer_model()).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
