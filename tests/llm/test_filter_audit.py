"""The filter audit against filters applied one after another, on made-up texts."""

from collections import defaultdict
from itertools import permutations
import re

from padron.llm.filter_audit import audit_filters

WORDS = " ".join(f"w{i}" for i in range(60))


def fails(text, smaller):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": text in smaller,
    }


def by_hand(rows, labels):
    out = {}
    failed = [fails(t or "", {u or "" for j, u, _ in rows if i is not None and j is not None and j < i}) for i, t, _ in rows]
    for part in {s or "" for _, _, s in rows}:
        mine = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        total = defaultdict(int)
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, f in enumerate(order, 1):
                gone = {k for k in left if failed[k][f]}
                left -= gone
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(failed[k][f] for k in mine) - len(gone),
                    sum(failed[k][f] and sum(failed[k].values()) == 1 for k in mine),
                    sum(labels.get(rows[k][0], (0, 0))[0] == 1 for k in gone), sum(labels.get(rows[k][0], (0, 0))[1] == 1 for k in gone),
                ]
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                out[part, "".join(order), step].append(total[f])
    return out


def test_all_orders(spark):
    texts = ["", None, "short", WORDS, WORDS, WORDS + " #", "SHOUT " * 60, "same word " * 40, "Few Words & MORE", WORDS.upper(), WORDS + " x", "É" * 30]
    rows = [(i, texts[(i * 7) % len(texts)], ["a", "b", None, ""][i % 4]) for i in range(48)]
    rows += [(None, WORDS, "a"), (3, rows[3][1], "b"), (3, rows[3][1], "a")]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 40)}
    marks = [(i, q, t) for i, (q, t) in labels.items()] + [(50, None, 1), (5, 1, 0)]
    out = audit_filters(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    ).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in out} == by_hand(rows, labels)
    assert len(out) == 3 * 600


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
