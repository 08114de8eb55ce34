"""Toxic passages; texts and labels are made up for the tests, with harmless words in the place of toxic ones."""

import numpy as np

from padron.llm import toxicity


def segments_by_definition(scores: list[float], start: int = 0) -> list[tuple[float, int, int]]:
    """The best segment, and the same to its left and right: the definition of all maximal segments."""
    spans = [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    score, _, i, j = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return segments_by_definition(scores[:i], start) + [(score, start + i, start + j)] + segments_by_definition(scores[j:], start + j)


def test_maximal_segments_match_their_definition():
    rng = np.random.default_rng(2)
    for _ in range(200):
        # Odd fractions keep sums of different segments apart.
        hits = [(i, float(rng.random() * 4)) for i in range(25) if rng.random() < 0.3]
        scores = [dict(hits).get(i, -0.7) for i in range(25)]
        got = toxicity.maximal_segments(hits, -0.7)
        want = segments_by_definition(scores)
        assert [g[1:] for g in got] == [w[1:] for w in want]
        assert np.allclose([g[0] for g in got], [w[0] for w in want])


def test_a_passage_that_returns_later_is_found_again():
    model = toxicity.SegmentModel(scores={"bad": 2.0, "evil": 2.0}, other=-0.5)
    words, found = toxicity.scan("bad evil " + "calm " * 20 + "bad evil", model, toxicity.WordScores(model.scores))
    assert words == 24 and found == [(4.0, 0, 2), (4.0, 22, 24)]
    # One word over and over counts no more than once.
    assert max(s for s, _, _ in toxicity.scan("bad " * 50, model, toxicity.WordScores(model.scores))[1]) == 2.0


def test_unseen_texts_are_told_apart(spark):
    rng = np.random.default_rng(4)
    plain, telling = [f"plain{i}" for i in range(300)], ["grumble", "snarl", "hiss", "growl"]

    def text(toxic: bool) -> str:
        words = rng.choice(plain, 60).tolist()
        return " ".join(words[:30] + (rng.permutation(telling).tolist() if toxic else []) + words[30:])

    rows = [(i, text(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (None, "plain1")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(350, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(got[i].predicted == (i % 4 == 0) for i in range(300, 400))
    assert [(s["first"], s["last"]) for s in got[300].segments] == [(30, 33)]
    assert got[900].score == got[901].score == 0
    left = {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()}
    assert left == {i for i in range(400) if i % 4} | {900, 901, None}
    assert toxicity.score_toxicity(docs, toxicity.fit(docs, labels.limit(0))).where("predicted = 1").isEmpty()
