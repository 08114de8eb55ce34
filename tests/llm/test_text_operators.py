"""Text operators on small made-up rows, against plain Python."""

import hashlib
import itertools

import numpy as np

import corpus_pipeline
from padron.llm import exact_copies, line_templates, mixing, near_copies, neighbours, repeated_passages

SCHEMA = "doc_id long, text string, kept string"


def test_exact_copies_keep_the_largest_id(spark):
    rows = [(1, "a", None), (2, "a", "x"), (3, None, None), (4, "", None), (5, "b", None)]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.mark_exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True)}


def test_repeated_passages_go_everywhere(spark):
    passage = "".join(chr(97 + (i * i // 7 + i) % 26) for i in range(450))
    rows = [(1, "left " + passage, None), (2, passage + " right", None), (3, None, None)]
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i].n_removed for i in (1, 2, 3)] == [450, 450, 0]
    assert got[2].kept_sha256 == hashlib.sha256(b" right").hexdigest()


def test_nearest_vectors_match_brute_force(spark):
    x = np.random.default_rng(3).normal(size=(60, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(60, x[0].tolist()), (61, None), (62, [0.0] * 4), (63, [1.0, None, 0.0, 0.0]), (64, [float("nan")] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    # With this share every leaf is searched.
    found = neighbours.nearest(vectors, vectors.where("vec_id IN (0, 7, 62)"), share=100.0).collect()
    unit = np.vstack([x, x[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for query in (0, 7):
        score = unit @ unit[query]
        score[query] = -np.inf
        got = sorted((r["rank"], r.vec_id) for r in found if r.query_id == query)
        assert got == list(enumerate(np.lexsort((np.arange(61), -score.round(12)))[:5].tolist(), 1))
    assert {r.query_id for r in found} == {0, 7}


def test_lines_of_one_template_go_and_others_stay(spark):
    own = ["birds sing", "rain falls", "bread bakes", "ships sail", "stars shine"]
    rows = [(i, f"{line} in a place of its own\nPage {i} of 9\n", "x") for i, line in enumerate(own)] + [(8, None, None), (9, "", None)]
    got = {r.row.doc_id: (r.text, r.n_removed) for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (f"{line} in a place of its own\n", 1) for i, line in enumerate(own)} | {8: (None, 0), 9: ("", 0)}


def test_near_copies_in_crowded_bands_are_all_found(spark):
    # Made-up texts in pairs: all share most of their words, and only the two of a pair reach the least similarity.
    rng = np.random.default_rng(5)
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, 7))
    base, rows = [word() for _ in range(400)], []
    for pair in range(150):
        own = [word() for _ in range(4)]
        rows += [(2 * pair + i, " ".join(base + own + [word() for _ in range(24)]), None) for i in range(2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    idf = near_copies.inverse_frequencies(docs)
    parts = [near_copies.shingles(near_copies.word_codes(text)[1], idf) for _, text, _ in rows]
    keys = [set(near_copies.bands(near_copies.samples(*p))) for p in parts]
    root = list(range(len(rows)))
    for i, j in itertools.combinations(root[:], 2):
        if keys[i] & keys[j] and near_copies.weighted_jaccard(parts[i], parts[j]) >= near_copies.SIMILARITY:
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    assert len(set(root)) > 100
    assert {r.doc_id: r.group_id for r in near_copies.near_copy_groups(docs).collect()} == dict(enumerate(root))


def test_different_texts_with_one_id_or_none_stay(spark):
    rows = [(1, "one red fox ran over the hill", "a"), (1, "ships sail at dawn", "b"), (None, "rain falls", "c"), (None, "bread bakes", "d"), (2, "One red fox ran over the hill", "e")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.kept for r in left.collect()) == ["a", "b", "c", "d"]


def test_segmentations_carry_the_training_order(spark):
    docs = spark.createDataFrame([(i, "word " * i, "ab"[i % 2]) for i in range(1, 9)], "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    places = {(r.doc_id, r.slot, r.offset) for r in mixed.collect()}
    got = corpus_pipeline.sample_segmentations(spark, mixed, "").collect()
    assert len(places) == 8 and {(r.doc_id, r.slot, r.offset) for r in got} == places
