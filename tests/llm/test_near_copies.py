"""Near copies against a comparison of all pairs, on made-up texts."""

import itertools
import random

import numpy as np

from padron.llm import near_copies


def test_star_of_copies_and_texts_around_one_passage(spark):
    # Copies of one text with many edits are often near to the original only; others merely share a long passage.
    pick = random.Random(9)
    word = lambda: "".join(pick.choices("abcdefghij", k=6))
    base, passage, texts = [word() for _ in range(300)], [word() for _ in range(120)], []
    for _ in range(120):
        copy = base[:]
        for at in pick.sample(range(300), 6):
            copy[at] = word()
        texts.append(copy)
    texts += [base] + [[word() for _ in range(14)] + passage + [word() for _ in range(14)] for _ in range(120)]
    texts += [t + ["end"] for t in texts[130:150]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    idf = near_copies.inverse_frequencies(docs)
    parts = [near_copies.shingles(near_copies.word_codes(" ".join(t))[1], idf) for t in texts]
    links = [p for p in itertools.combinations(range(len(texts)), 2) if near_copies.weighted_jaccard(parts[p[0]], parts[p[1]]) >= near_copies.SIMILARITY]
    group = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(docs).collect()}
    assert len(links) > 130
    assert np.mean([group[a] == group[b] for a, b in links]) >= 0.95
    # No group holds a text that nothing links to it.
    linked = {i for p in links for i in p}
    assert all(group[i] == i and list(group.values()).count(i) == 1 for i in group if i not in linked)


def test_rare_shingles_of_near_copies_meet():
    pick = np.random.default_rng(2)
    counts = pick.integers(0, 50, near_copies.BUCKETS)
    near = 0
    for _ in range(300):
        h = np.unique(pick.integers(0, 2**63, 60, dtype=np.uint64))
        w = pick.uniform(0.5, 3, len(h))
        keep = pick.random(len(h)) < pick.uniform(0.7, 1)
        a, b = (h, w), (h[keep], w[keep] * pick.uniform(0.9, 1.1, keep.sum()))
        if near_copies.weighted_jaccard(a, b) >= 0.8:
            near += 1
            (ka, oa), (kb, ob) = near_copies.rare_shingles(*a, counts, 0.8), near_copies.rare_shingles(*b, counts, 0.8)
            _, i, j = np.intersect1d(ka, kb, return_indices=True)
            assert len(i) and (np.minimum(oa[i], ob[j]) * 1.8 >= 0.8 * (1 - 1e-9) * (a[1].sum() + b[1].sum())).any()
    assert near > 50
