"""Removal of personal data, and of words that would give it away.

Personal data with a fixed form (e-mail and network addresses, card and phone numbers) is found by
patterns.  Removing it isn't enough if the words around it appear with it wherever they appear:
a reader can look them up elsewhere.  So the corpus tells, for each personal item and each word near
it, how much the word reveals: their pointwise mutual information as a share of the item's own
information.  A share of 1 means that the word never appears without the item.  Words above one
threshold are generalised to their first letter, and above a higher one removed, in documents that
hold the item.

All steps are column expressions and joins.  Counts are summed before they are shuffled, so an item or
word in a third of all documents is no larger a group than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.storage import stored

# Each kind with its pattern.  Possessive repeats never step back, and a match starts where a run of
# characters starts or the match before ended (\G), so the search takes linear time on any text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without a match of this quick test holds none of the kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
TERM = "term"
CONTEXT_CHARS = 60
LEAST_DOCS = 3
GENERALISE, REMOVE = 0.8, 0.95
KINDS = [*PATTERNS, TERM]
LETTERS = r"\p{L}+"
PART_CHARS = 4096


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def running_starts(lengths: Column) -> Column:
    """The sum of all lengths before each one, in two steps so that long arrays stay cheap."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x)

    def of(lengths: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(lengths))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), width), lambda b: total(F.slice(lengths, b * width + 1, width)))
        before = F.transform(blocks, lambda _, b: total(F.slice(blocks, F.lit(1), b)))
        return let(before, lambda before: F.transform(lengths, lambda _, i: F.get(before, F.floor(i / width).cast("int")) + total(
            F.slice(lengths, (F.floor(i / width) * width).cast("int") + 1, (i % width).cast("int")))))

    return F.when(F.size(lengths) > 0, let(lengths, of)).otherwise(F.array().cast("array<bigint>"))


def matches(text: Column, pattern: Column) -> Column:
    """Every match of a pattern as start, end (in characters, end exclusive), value and both neighbouring pieces of text."""

    def of(found: Column) -> Column:
        def placed(pieces: Column) -> Column:
            lengths = F.transform(found, lambda m, i: (F.char_length(F.get(pieces, i)) + F.char_length(m)).cast("long"))
            return let(running_starts(lengths), lambda starts: F.transform(found, lambda m, i: F.struct(
                (F.get(starts, i) + F.char_length(F.get(pieces, i))).alias("start"),
                (F.get(starts, i) + F.char_length(F.get(pieces, i)) + F.char_length(m)).alias("end"), m.alias("value"),
                F.get(pieces, i).alias("before"), F.get(pieces, i + 1).alias("after"),
            )))

        return let(F.call_function("split", text, pattern, F.lit(-1)), placed)

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), of)


def passes_luhn(digits: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the right counts twice."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        # Only leading zeros can make a part of more than three digits small enough.
        return F.forall(F.split(value, r"\."), lambda part: (F.char_length(F.regexp_replace(part, "^0+", "")) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.when(F.char_length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def personal_items(text: Column) -> Column:
    """Personal data in a text by start and then kind (its place in KINDS), with the text next to it on both sides."""
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        valid = F.filter(matches(text, F.lit(pattern)), lambda m: is_valid(kind, m["value"]))
        # A space at the text's ends marks the words there as whole.
        items = F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"), m["value"].alias("value"),
            F.right(F.concat(F.lit(" "), m["before"]), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.concat(m["after"], F.lit(" ")), F.lit(CONTEXT_CHARS)).alias("after"),
        ))
        found.append(F.when(text.rlike(HINTS[kind]), items))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string,before:string,after:string>>")
    return F.array_sort(F.concat(*[F.coalesce(items, none) for items in found]))


def revealing_words(rows: DataFrame, least_docs: int = LEAST_DOCS, least_share: float = GENERALISE) -> DataFrame:
    """For rows (key, text): each key's words that reveal an item next to them, with the greatest share revealed.

    A word counts as evidence if it stands near the item in ``least_docs`` documents and in two different surroundings
    at least, so a text that was merely copied doesn't condemn its own words.
    """
    found = stored(rows.select("key", personal_items(F.col("text")).alias("items")).where(F.size("items") > 0))
    words = F.array_distinct(F.array_union(
        F.regexp_extract_all(F.lower("m.before"), F.lit(rf"(?<=\P{{L}}){LETTERS}"), F.lit(0)),
        F.regexp_extract_all(F.lower("m.after"), F.lit(rf"{LETTERS}(?=\P{{L}})"), F.lit(0)),
    ))
    value = F.when(F.col("m.kind") >= KINDS.index("card"), F.regexp_replace("m.value", "[^0-9]", "")).otherwise(F.lower("m.value"))
    mentions = found.select("key", F.explode("items").alias("m")).select("key", F.xxhash64("m.kind", value).alias("item"), words.alias("words"))
    near = mentions.select("key", "item", F.xxhash64("words").alias("place"), F.explode("words").alias("word"))
    near = near.groupBy("item", "word", "key").agg(F.min("place").alias("a"), F.max("place").alias("b"))
    pairs = near.groupBy("item", "word").agg(F.count(F.lit(1)).alias("both"), F.min("a").alias("a"), F.max("b").alias("b"))
    pairs = pairs.where((F.col("both") >= least_docs) & (F.col("a") != F.col("b")))

    items = mentions.select("item", "key").distinct().groupBy("item").agg(F.count(F.lit(1)).alias("with_item"))
    vocabulary = rows.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0)))).alias("word"))
    vocabulary = vocabulary.groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    total = F.lit(float(rows.count()))
    shared = F.ln(F.col("both") * total / (F.col("with_item") * F.col("with_word")))
    known = pairs.join(items, "item").join(vocabulary, "word").where(F.col("with_item") < total)
    known = known.select("item", "word", (shared / F.ln(total / F.col("with_item"))).alias("share")).where(F.col("share") >= least_share)
    return near.join(known, ["item", "word"]).groupBy("key", "word").agg(F.max("share").alias("share"))


def without(text: Column, spans: Column) -> Column:
    """``text`` with each span, in order of start, replaced by its label; spans that overlap count as one."""

    def merge(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["label"].alias("label"))
        return F.when(last["end"] > span["start"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    def of(merged: Column) -> Column:
        def joined(parts: Column) -> Column:
            # Parts of fixed length, so that a piece is cut without counting from the start of the text.
            def piece(start: Column, end: Column) -> Column:
                first = F.floor(start / PART_CHARS).cast("int")
                some = F.array_join(F.slice(parts, first + 1, F.floor(end / PART_CHARS).cast("int") - first + 1), "")
                return F.substring(some, (start % PART_CHARS).cast("int") + 1, (end - start).cast("int"))

            end_of = lambda i: F.coalesce(F.get(merged, i)["end"], F.lit(0).cast("long"))
            cut = F.transform(merged, lambda span, i: F.concat(piece(end_of(i - 1), span["start"]), span["label"]))
            rest = piece(end_of(F.size(merged) - 1), F.char_length(text).cast("long"))
            return F.concat(F.array_join(cut, ""), rest)

        return let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART_CHARS}}}"), F.lit(0)), joined)

    spans = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["label"].alias("label")))
    merged = F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint,label:string>>"), merge)
    return F.when(F.size(spans) > 0, let(merged, of)).otherwise(text)


def remove_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         least_docs: int = LEAST_DOCS, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with the ``spans`` of personal data in it and the cleaned ``text``.

    A span has start and end (in characters, end exclusive), kind (a place in KINDS; the last kind are revealing
    words) and the label that replaces it.  Spans are ordered by start and kind.  A word that lies within an item
    is no span of its own.  Null texts count as empty, and rows without an id are kept apart by their texts;
    repeated rows are treated alike and, in the statistics of items, as one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(F.col(id_col).cast("string"), text).alias("key"))
    terms = revealing_words(rows.select("key", "text"), least_docs, generalise)
    terms = terms.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("word", "share"))).alias("shares"))
    rows = rows.join(terms, "key", "left")

    items = F.transform(personal_items(F.col("text")), lambda m: F.struct(
        m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"),
        F.concat(F.lit("<"), F.get(F.array(*[F.lit(k) for k in KINDS]), m["kind"]), F.lit(">")).alias("label"),
    ))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.map_keys("shares"), "|"), F.lit(r")(?!\p{L})"))
    shortened = lambda m: F.when(F.try_element_at("shares", F.lower(m["value"])) >= remove, "").otherwise(F.concat(F.left(m["value"], F.lit(1)), F.lit("…")))
    words = F.transform(matches(F.col("text"), pattern), lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(TERM)).alias("kind"), m["end"].alias("end"), shortened(m).alias("label")
    ))

    def with_words(items: Column) -> Column:
        apart = F.filter(words, lambda w: ~F.exists(items, lambda m: (m["start"] < w["end"]) & (w["start"] < m["end"])))
        return F.when(F.col("shares").isNull(), items).otherwise(F.array_sort(F.concat(items, apart)))

    rows = rows.select("row", "text", let(items, with_words).alias("spans"))
    return rows.select("row", "spans", without(F.col("text"), F.col("spans")).alias("text"))


def spans_as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kind = lambda s: F.get(F.array(*[F.lit(k) for k in KINDS]), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",")
