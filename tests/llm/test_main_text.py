"""Article text of made-up pages."""

import pytest

from padron.llm.main_text import article_blocks, main_text

BODY = "<h1>Title &amp; more</h1><p>First\n  line</p><div class='related'>Other</div><p>Last<br>words</p>"


@pytest.mark.parametrize("page", [
    f"<body><nav>Menu</nav><article>{BODY}</article><footer>End</footer></body>",
    f"<body><article class='content no-sidebar'>{BODY}</article><div class='comments'>Hi</div></body>",
    f"<body><article class='post comments-open'>{BODY}<div class='comments'>Hi</div></article></body>",
    f"<body><div class='social-layout'><aside>Ad</aside><article>{BODY}</article></div></body>",
])
def test_article_is_kept_whatever_its_class(page):
    assert article_blocks(page) == ["Title & more", "First line", "Last words"]


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", None, 1), (2, None, "", 2), (3, "u", "<article>é 😀</article>", 3)], "page_id long, url string, html string, text int")
    assert {(r.page_id, r.text, r.n_chars) for r in main_text(pages).collect()} == {(1, "", 0), (2, "", 0), (3, "é 😀", 3)}


def test_cards_that_recur_on_a_host_are_no_articles(spark):
    # Made-up pages: three show the same card beside their article, and the heading of the card leads its own article.
    card = "Old mill by the river opens its doors again after forty years"
    html = [f"<main><article><h1>Story {i}</h1><p>{f'text{i} ' * 20}</p></article><article><h2>{card}</h2></article></main>" for i in range(3)]
    html += [f"<article><h1>{card}</h1><p>Visitors came</p></article>"] * 3
    rows = [(i, f"http://a.example/{i}", h) for i, h in enumerate(html)] + [(6, "http://b.example/0", html[0])]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    stories = {i: f"Story {i}\n{f'text{i} ' * 20}".strip() for i in range(3)}
    assert got == stories | {i: f"{card}\nVisitors came" for i in range(3, 6)} | {6: f"{stories[0]}\n{card}"}
