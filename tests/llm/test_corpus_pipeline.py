"""The whole preparation of a small corpus; its texts and labels are made up for the test."""

import numpy as np

import corpus_pipeline
from padron.llm import sampled_pieces
from padron.llm.queries import tokenizer_model


def test_toxic_documents_copies_and_common_lines_go(spark, scratch):
    rng = np.random.default_rng(8)
    vocabulary = ["".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(3000)]
    own = lambda n: " ".join(rng.choice(vocabulary, n))
    # Every fourth text of the first hundred holds words that stand for toxic ones.
    texts = [own(30) + (" grumble snarl hiss growl " if i % 4 == 0 and i < 100 else " ") + own(30) for i in range(120)]
    texts += [texts[101] + " once more", texts[101]] + [own(40) + "\nshare this page with friends" for _ in range(8)]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)] + [(500, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "cast(length(text) AS long) AS n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")

    result = corpus_pipeline.run(spark, scratch)
    rows = sampled_pieces.decode_pieces(result, tokenizer_model()).collect()
    left = {r.doc_id: r.text for r in rows}
    toxic = {i for i in range(100) if i % 4 == 0}
    assert set(left) == set(range(130)) - toxic - {120, 121} | {500}
    assert left[102] == texts[102]
    assert [left[i] for i in range(122, 130)] == [t.split("\n")[0] for t in texts[122:]]
    assert [(r.slot, r.offset) for r in rows] == sorted((r.slot, r.offset) for r in rows)
