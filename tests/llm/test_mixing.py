"""Mixing of sources, against the share that each exact weight gives; all rows are made up."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from padron.llm import mixing


def flows(slots: int, blocks: list[int], weights: list[Fraction]) -> list[Fraction]:
    """Blocks that each source has given after ``slots`` slots, sharing what the ones that ran out leave free."""
    given = [Fraction(0)] * len(blocks)
    left = Fraction(slots)
    while left:
        open_ = [i for i, b in enumerate(blocks) if given[i] < b]
        total = sum(weights[i] for i in open_)
        step = min([left / total] + [(blocks[i] - given[i]) / weights[i] for i in open_])
        for i in open_:
            given[i] += step * weights[i]
        left -= step * total
    return given


@pytest.mark.parametrize("weights, blocks", [
    ([Fraction(1, 3)] + [Fraction(2, 57)] * 19, [900] + [100] * 19),
    ([Fraction(1, 2)] + [Fraction(1, 498)] * 249, [1200] + [5] * 249),
    ([Fraction(5), Fraction(3), Fraction(1, 10)], [10, 400, 7]),
])
def test_every_source_stays_within_one_block_of_its_exact_share(weights, blocks):
    served = mixing.schedule(np.array(blocks), np.array(weights, float))
    counts = [0] * len(blocks)
    for slot, source in enumerate(served, 1):
        counts[source] += 1
        if slot % 7 == 0 or slot < 50:
            assert max(abs(c - f) for c, f in zip(counts, flows(slot, blocks, weights))) < 1
    assert counts == blocks


def test_rows_are_mixed_by_weight_and_none_is_lost(spark):
    rows = [(i, "x" * 100, "big") for i in range(600)] + [(1000 + i, "y" * 100, "small") for i in range(200)]
    rows += [(None, None, None), (None, "", None), (7, "x" * 950, "big"), (7, "x" * 950, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 2.0}, block_bytes=500).collect()
    assert Counter(tuple(r.row) for r in mixed) == Counter(rows)
    early = Counter(r.pool for r in mixed if r.slot < 30)
    # Ten blocks of one source and twenty of the other, five rows a block, fewer where a long text fills several.
    assert 95 <= early["small"] <= 105 and early["big"] <= 55
    slots = {}
    for r in mixed:
        assert slots.setdefault(r.slot, (r.pool, r.block)) == (r.pool, r.block)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.in_mixed_order(docs, mixing.tempered_weights(docs)).collect() == []
