"""Main text of web pages.

Pages are compared within their host: runs of words that recur on several pages of a host are its boilerplate, and the
unique runs stay.  What may go is checked against the structure of the page.  On pages that mark their article, only text
inside ``<article>`` or ``<main>`` is read, without navigation, forms, adverts, notices and reader comments.  Articles quote
each other, so recurring runs inside an article stay; but where a page has several articles, those that
recur as a whole are cards that link to other pages, and go.  On pages that mark none, the recurring runs are cut out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.storage import stored

RUN_WORDS = 10
LEAST_PAGES = 3

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.S
)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "math", "select"}
DROPPED = {"nav", "aside", "footer", "form", "button", "dialog", "menu", "head"}
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q ruby rt s samp small span strong "
             "sub sup time tt u var wbr img big strike input".split())
SPACED = {"br", "td", "th"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Words in class, id or role that mark parts of a page other than its article.
ASIDE = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|adslot|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|notification|popup|"
    r"modal|newsletter|subscri\w+|signup|shar(?:e|ing)|social|related|recommend\w*|sidebar|menu|nav|navbar|navigation|"
    r"breadcrumbs?|footer|comments?|disqus|respond|replies|pagination|pager|widget|masthead|toolbar)(?:$|[^a-z])"
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HAS_MAIN = r"(?i)<(article|main)[\s>]"


def article_blocks(page: str) -> list[str]:
    """The text blocks of the page's article."""
    return [block for section in article_sections(page) for block in section]


def article_sections(page: str) -> list[list[str]]:
    """The text blocks of each article on the page, and of the stretches of ``<main>`` around them.

    A class such as ``content no-sidebar``, of the article or of an element around it, can look like that of a
    sidebar.  If nothing is left, only names within the article decide what to leave out.
    """
    for names_outside in (True, False):
        edges = [0]
        if found := blocks(page, True, names_outside, edges):
            return [found[a:b] for a, b in pairwise([*edges, len(found)]) if a < b]
    return []


def blocks(page: str, main_only: bool, names_outside: bool = True, edges: list[int] | None = None) -> list[str]:
    """The page's text blocks in order, white space collapsed and character references decoded.

    With ``names_outside`` unset, elements outside the article, and the article itself, are never left out by name.
    The number of blocks before each start and end of an outermost ``<article>`` is added to ``edges``.
    """
    out: list[str] = []
    part: list[str] = []
    skipped, depth, inside, articles, at = "", 0, 0, 0, 0

    def flush() -> None:
        if text := " ".join(html.unescape("".join(part)).split()):
            out.append(text)
        part.clear()

    while m := TAG.search(page, at):
        if not skipped and (inside or not main_only):
            part.append(page[at : m.start()])
        at = m.end()
        closing, tag, attributes = m[1], (m[2] or "").lower(), m[3] or ""
        if not tag:
            continue
        if tag in RAW and not closing:
            end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if skipped:
            if tag == skipped:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
            continue
        if tag in SPACED:
            part.append(" ")
        elif tag not in INLINE:
            flush()
        if not closing and tag not in VOID and tag not in ("html", "body", "main"):
            named = " ".join(NAMED.findall(attributes)).lower()
            if tag in DROPPED or tag == "header" and not inside or named and (inside or names_outside) and ASIDE.search(named):
                skipped, depth = tag, 1
                continue
        if tag in ("article", "main"):
            inside = max(0, inside + (-1 if closing else 1))
        if tag == "article":
            before, articles = articles, max(0, articles + (-1 if closing else 1))
            if edges is not None and 0 in (before, articles):
                edges.append(len(out))
    if not skipped and (inside or not main_only):
        part.append(page[at:])
    flush()
    return out


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: page_id, url, text (blocks joined by newlines) and n_chars.

    Null and empty pages give an empty text.  A page whose article is marked keeps all of it, without the sections that
    ``recurring_sections`` finds.  On other pages, words covered by a run of ``RUN_WORDS`` words that at least
    ``LEAST_PAGES`` different pages of the same host hold are dropped.  Repeated rows are read each.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    )
    kind = rows.schema["page_id"].dataType.simpleString()
    has_main = F.col("html").rlike(HAS_MAIN)
    marked = rows.where(has_main).select("*", host_of("url").alias("host"), F.xxhash64("page_id", "url", "html").alias("page"))
    # Once stored, the size of this table is known, and pages need not be shuffled if few have such sections.
    marked = marked.join(stored(recurring_sections(marked)), "page", "left").select("page_id", "url", "html", "host", "gone")

    def read_article(row: dict) -> list[str]:
        sections = article_sections(row["html"])
        return [b for s in sections if not row["gone"] or text_key(row["host"], "\n".join(s)) not in row["gone"] for b in s]

    def reader(read_blocks: Callable[[dict], list[str]]):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = ["\n".join(read_blocks(row)) for row in batch.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
                )
        return read

    schema = f"page_id {kind}, url string, text string"
    articles = marked.mapInArrow(reader(read_article), schema)
    loose = rows.where(~has_main).mapInArrow(reader(lambda row: blocks(row["html"], False)), schema)
    return articles.unionByName(drop_host_runs(loose)).withColumn("n_chars", F.char_length("text").cast("long"))


def host_of(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://([^/?#:]+)", 1)), F.lit(""))


def text_key(host: str, text: str) -> int:
    """A signed 64-bit hash of a text on a host."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(f"{host}\n{text}".encode())).view(np.int64))


def recurring_sections(marked: DataFrame, run: int = RUN_WORDS, least: int = LEAST_PAGES) -> DataFrame:
    """The keys (``gone``) of the sections that each ``page`` shares with others of its host.

    ``marked`` holds page, host and html.  A section is compared as the runs of ``run`` words that cover it from
    its start, and goes if ``least`` different pages hold each of them.  The longest section of a page always stays.
    """

    def filed(shorter: bool) -> DataFrame:
        """The runs of all sections, or those of every section but the longest of its page."""

        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for row in batch.to_pylist():
                    texts = ["\n".join(section) for section in article_sections(row["html"])]
                    longest = max(texts, key=len, default="")
                    for text in set(texts) - ({longest} if shorter else set()):
                        words = text.split()
                        starts = {max(0, min(at, len(words) - run)) for at in range(0, len(words), run)}
                        keys = {text_key(row["host"], " ".join(words[at : at + run])) for at in starts}
                        section = text_key(row["host"], text)
                        out += [(row["page"], section, len(keys), key) for key in keys]
                columns = list(zip(*out)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["page", "section", "n", "run"])

        return marked.select("page", "host", "html").mapInArrow(file, "page long, section long, n long, run long")

    recurring = filed(False).select("run", "page").distinct().groupBy("run").count().where(F.col("count") >= least).select("run")
    shared = filed(True).distinct().join(recurring, "run").groupBy("page", "section", "n").count().where("count = n")
    return shared.groupBy("page").agg(F.collect_set("section").alias("gone"))


def drop_host_runs(texts: DataFrame, run: int = RUN_WORDS, least: int = LEAST_PAGES) -> DataFrame:
    """``texts`` (page_id, url, text) without the word runs that recur across pages of a host."""
    words = F.filter(F.split("text", r"\s+"), lambda w: w != "")
    pages = texts.select(
        "page_id", "text", host_of("url").alias("host"),
        words.alias("w"),
    ).where(F.size("w") >= run)
    starts = F.transform(F.sequence(F.lit(1), F.size("w") - run + 1), lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice("w", i, run)).alias("h")))
    pages = pages.select("page_id", F.xxhash64("text").alias("t"), "host", starts.alias("runs")).dropDuplicates(["host", "page_id", "t"])
    repeated = (
        pages.select("host", F.explode(F.array_distinct(F.col("runs.h"))).alias("h")).groupBy("host", "h")
        .count().where(F.col("count") >= least).select("host", "h")
    )
    covered = (
        pages.select("page_id", "t", "host", F.inline("runs")).join(repeated, ["host", "h"])
        .groupBy("page_id", "t").agg(F.collect_set("at").alias("at"))
    )
    joined = texts.withColumn("t", F.xxhash64("text")).join(covered, ["page_id", "t"], "left").select("page_id", "url", "text", "at")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_out = []
            for text, at in zip(batch.column("text").to_pylist(), batch.column("at").to_pylist()):
                gone = {i + k for i in at or () for k in range(-1, run - 1)}
                n, lines = 0, []
                for line in text.split("\n") if gone else ():
                    ws = line.split()
                    if left := " ".join(w for k, w in enumerate(ws, n) if k not in gone):
                        lines.append(left)
                    n += len(ws)
                texts_out.append("\n".join(lines) if gone else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts_out, pa.string())], ["page_id", "url", "text"]
            )

    return joined.mapInArrow(cut, texts.schema)
