"""The article of a page, whole, and nothing else. All pages here are made up."""

import pytest

from headway.llm.page_text import extract_text, main_text

STORY = ["The river rose again last night, and the lower town was cut off.", "Boats carried bread & candles to those who had stayed.",
         "By noon the water had begun to fall."]
PARAGRAPHS = "".join(f"<p>{s.replace('&', '&amp;')}</p>" for s in STORY)
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(12)) + "</ul>"
REPLIES = "".join(f"<p>I was there and saw it too, and it was far worse than they write here, number {i}.</p>" for i in range(30))

PAGES = {
    "marked article": f"<body><nav>{MENU}</nav><div class='ad'>Buy boots, they are very good boots.</div><article><h1>High water</h1>{PARAGRAPHS}</article><footer>&copy; The Paper</footer>",
    "plain blocks": f"<html><body><div>{MENU}</div><div><h1>High water</h1><div>{PARAGRAPHS}</div></div><div>{MENU}</div></body></html>",
    "comments outweigh the story": f"<body><main><h1>High water</h1>{PARAGRAPHS}<section id='comments'>{REPLIES}</section></main></body>",
    "header, form and aside inside": f"<body><header>The Paper</header><article><header><h1>High water</h1></header><form>Mail: <input></form><aside>{REPLIES}</aside>{PARAGRAPHS}</article></body>",
    "unclosed tags": "<body><article><h1>High water</h1>" + "".join(f"<p><b>{s.split()[0]}</b> {s.split(' ', 1)[1].replace('&', '&amp;')}" for s in STORY),
    "scripts and comments": f"<body><!-- <article>no</article> --><script>var a = '<article><p>no</p>';</script><article><h1>High<br>water</h1><style>p {{}}</style>{PARAGRAPHS}</article>",
    "class that only speaks of a sidebar": f"<body class='has-sidebar'><div class='has-sidebar post'><h1>High water</h1>{PARAGRAPHS}</div><div class='cookie-notice'>{REPLIES}</div>",
}


@pytest.mark.parametrize("name", PAGES)
def test_the_article_and_nothing_else(name):
    assert main_text(PAGES[name]) == "\n".join(["High water", *STORY])


def test_text_is_kept_as_it_reads():
    assert main_text("<article><p>a &lt;b&gt; &amp;amp; c&nbsp;d\n\n e</p><ul><li>one<li>two</ul><td>x</article>") == "a <b> &amp; c d e\none\ntwo\nx"
    assert main_text("no tags at all, 1 < 2 &amp; 3 > 2") == "no tags at all, 1 < 2 & 3 > 2"
    assert main_text("<p>" + "long " * 100_000 + "</p>") == " ".join(["long"] * 100_000)
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert [main_text(h) for h in ("", " ", "<", "<p", "<nav>menu</nav>", "<script>x", "<!--", "</p></p>")] == ["", "", "<", "", "", "", "", ""]


def test_every_row_has_a_result(spark):
    rows = [(1, "u", "<p>one</p>", "x"), (1, "u", "<p>one</p>", "x"), (2, None, None, "y"), (None, "v", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_text(pages).collect()), key=repr)
    assert got == [(1, "u", "one", 3), (1, "u", "one", 3), (2, None, "", 0), (None, "v", "", 0)]
    assert extract_text(pages.limit(0)).count() == 0
