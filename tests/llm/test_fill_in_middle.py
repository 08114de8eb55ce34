"""Fill-in-the-middle against a cut made character by character, on made-up texts."""

import hashlib
import re

from pyspark.sql import functions as F

from padron.llm.fill_in_middle import fill_in_middle, restored_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

TEXTS = [
    "", None, " ", "\n\t ", "one", " one", "one ", "one two", "uno  dos\ttres\n\ncuatro ", "señal ñandú über alles 漢字 かな 😀 ok",
    "a<P>b c", "has <S> inside", "ends with <", "< S> <M", "x\u0085y  z\x1cw", "word " * 3000, "ü" * 5000, "\r\n".join("línea %d" % i for i in range(500)),
]


def expected(i, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    units = UNIT.findall(text)
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_cuts_and_restored_texts(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(20 * len(TEXTS))] + [(None, "no id here", "x"), (3, "\n\t ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    out = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert len(out) == len(rows)
    for (i, text, _), row in zip(sorted(rows, key=key), sorted(out, key=key)):
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == expected(i, text)
        assert row.restored == (text or "")
    assert {r.form for r in out} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
