"""Token counts against the tokenizer's own count of each text, and of each prefix; texts are made up."""

import numpy as np
import sentencepiece

from padron.llm import token_counts
from padron.llm.queries import tokenizer_model

TEXTS = [
    "", " ", "   two  spaces ", "one", "A line\nand\tanother\r\n", "naïve café — “quoted” … 10,000.50 €", "日本語のテキスト", "👩‍👩‍👧 emoji ​ zero width",
    "<s> </s> <unk> special strings", "ﬁ ligature Ⅷ ½ ＡＢＣ", "a" * 3000, "\u0000\u0001 control", "▁▁ own marks ▁", "é combining " * 40,
]


def test_counts_equal_the_tokenizers(spark):
    model = tokenizer_model()
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = np.random.default_rng(6)
    parts = [p for t in TEXTS for p in t[:60].split(" ")]
    texts = TEXTS + [" ".join(rng.choice(parts, 40)) for _ in range(100)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (3, "one")], "doc_id long, text string")
    got = token_counts.count_tokens(docs, model, limit=50).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        text = "" if r.doc_id is None else texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), len(own.encode(text)), len(own.encode(text)) > 50), text


def test_prefixes_count_like_texts_of_their_own():
    model = tokenizer_model()
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    text = "The ships sail at dawn, and 12 birds sing: naïve café."
    prefixes = token_counts.PrefixCounts(text, token_counts.word_counter(model))
    assert [prefixes.tokens(n) for n in range(len(text) + 1)] == [len(own.encode(text[:n])) for n in range(len(text) + 1)]
