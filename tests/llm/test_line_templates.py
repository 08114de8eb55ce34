"""Recurring lines against a plain Python version, on small made-up texts."""

import random
from collections import defaultdict

import pytest

from padron.llm import line_templates

SCHEMA = "doc_id long, text string, drop string, kept string"


def templates(line):
    """The line's templates as tuples: words with digits open, and one quarter of the words after the first two."""
    words = ["<*>" if any(c.isdigit() for c in w) else w for w in line.split()]
    rest = len(words) - 2
    if rest < 8:
        return {tuple(words)}
    cut = [2 + rest * q // 4 for q in range(5)]
    return {tuple(words)} | {(*words[: cut[q]], "open", q, *words[cut[q + 1] :]) for q in range(4)}


def plainly(texts, least=5, share=0.2):
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if line.strip():
                for t in templates(line):
                    holders[t].add(i)
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        count = lambda s: max(n if (n := len(holders[t])) > least // 2 else 1 for t in templates(s))
        filled = sorted((count(s), len(s.strip())) for s in lines if s.strip())
        total, seen, own = sum(n for _, n in filled), 0, 1
        for own, n in filled:
            seen += n
            if seen > share * total:
                break
        out.append("\n".join(s for s in lines if not s.strip() or count(s) < least * own))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    line = lambda n: " ".join(word() for _ in range(n))
    licence = [line(14) for _ in range(3)]
    singles = ["\n".join([line(12) for _ in range(rng.randint(1, 6))] + licence + [f"Page {i} of 90", ""]) for i in range(60)]
    shared = [line(12) for _ in range(8)]
    copies = []
    for i in range(6):
        own = list(shared)
        own[i] = " ".join([*own[i].split()[:-1], word()])
        copies.append("\n".join(own + licence))
    return singles + copies + [None, "", "\n \n", licence[0]]


def test_lines_go_as_in_a_plain_version(spark, texts):
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).select("row.doc_id", "text", "n_removed").collect()
    left = {r.doc_id: r.text for r in got}
    assert {i: text or "" for i, text in left.items()} == dict(enumerate(plainly(texts)))
    assert left[66] is None
    # Texts that are mostly licence lose it, and copies lose it too, but keep what they share.
    licence = texts[-1]
    assert not any(licence in (left[i] or "") for i in range(66)) and all(left[i].count("\n") == 7 for i in range(60, 66))


def test_a_table_without_rows(spark):
    assert line_templates.drop_recurring_lines(spark.createDataFrame([], SCHEMA)).count() == 0
