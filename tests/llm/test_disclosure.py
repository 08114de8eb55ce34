"""Personal data against a plain search with Python's patterns, on made-up texts and numbers."""

import random
import re

from pyspark.sql import functions as F

from padron.llm.disclosure import KINDS, remove_personal_data, spans_as_text

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def by_hand(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(found))


def spans(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = remove_personal_data(docs, **options).select("row.doc_id", spans_as_text(F.col("spans")).alias("spans"), "text")
    return [(r.spans, r.text) for r in out.orderBy("doc_id").collect()]


def test_items_equal_a_plain_search(spark):
    pick = random.Random(5)
    made = ["".join(pick.choices("a.@-_+ 01234(5)é😀\n", k=pick.randint(1, 60))) for _ in range(1500)]
    made += [" ".join(pick.choices(["4111 1111 1111 1111", "4111-1111-1111-1112", "1.2.3.4.5.6.7.8", "0.0.0.0256", "000255.1.1.1", "999.1.1.1", "a@b.co_c@d.org",
                                    "x@y..z", "+1 (555) 010-9999", "+34 600 000 000 12", "ñ@b.es", "é a.b@c-d.e.f-", "+5.5.5.5"], k=9)) for _ in range(300)]
    made += ["", None, "a" * 3000, "1" * 3000, "a@" * 3000, "a@b" + ".c" * 3000, "x 7.7.7.7 " * 3000]
    out = spans(spark, made)
    assert [s for s, _ in out] == [by_hand(t or "") for t in made]
    assert all(text == (made[i] or "") for i, (s, text) in enumerate(out) if not s)


def test_long_runs(spark):
    out = spans(spark, ["a" * 500_000, "1" * 500_000, "a@" * 200_000, "a@b" + ".c" * 100_000])
    assert [s for s, _ in out] == ["", "", "", "email:0:200003"]


def test_cleaned_text(spark):
    text = "é write to ana@x.org, 10.0.0.1 or 4111 1111 1111 1111 now. " * 200
    (_, cleaned), = spans(spark, [text])
    assert cleaned == "é write to <email>, <ip> or <card> now. " * 200


def test_words_that_reveal_an_item(spark):
    others = [f"plain words about day {i} and night" for i in range(60)]
    revealing = [f"talk {w} to Quimera at q@x.org {w} today" for w in ("one", "two", "three", "four")]
    copies = ["unusual sentence with r@x.org inside it"] * 5
    # "Quimera" also stands in a document without the address, so it reveals less than the words that don't.
    out = spans(spark, revealing + copies + others + ["Quimera alone"])
    assert [text for _, text in out[:4]] == [f" {w}  Q…  <email> {w} " for w in ("one", "two", "three", "four")]
    assert [t for _, t in out[4:9]] == ["unusual sentence with <email> inside it"] * 5
    assert [t for _, t in out[9:]] == others + ["Quimera alone"]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a@b.co", 1), (None, None, 2), (1, "a@b.co", 3), (1, "a@b.co", 3)], "doc_id long, text string, spans int")
    assert sorted(r.text for r in remove_personal_data(docs).collect()) == ["", "<email>", "<email>", "<email>"]
    assert remove_personal_data(docs.limit(0)).collect() == []
