"""Articles of small web pages, all made up for the tests."""

from __future__ import annotations

import pytest

from catalog_features.llm.main_text import Page, extract_main_text

LONG = "The river rose in the night, the bridge held, and by noon the water had gone down again. " * 3
LONG = LONG.strip()

PAGES = {
    "plain text": ("just text &amp; more", "just text & more"),
    "article": (f"<nav><a href=/>Home</a></nav><article><h1>Flood</h1><p>{LONG}<p>It &eacute;bbed.</article><footer>&copy; us</footer>",
                f"Flood\n\n{LONG}\n\nIt ébbed."),
    "inline tags stay in their block": ("<article><p>one <b>two</b>\n\tthree<br>four&nbsp;five</p></article>", "one two three four five"),
    "divisions": (f"<div id=menu><a>x</a></div><div class='post'><div>{LONG}</div><div>{LONG}</div></div><div class=sidebar><p>{LONG}</p></div>",
                  f"{LONG}\n\n{LONG}"),
    "what is around": (f"<body class='with-sidebar'><header>Site</header><div class='cookie-notice'>We use cookies, all, of, them</div><main><p>{LONG}</p>"
                       f"<form>Name <input></form><ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul><section id='comments'><p>{LONG}</p></section></main>"
                       "<aside>More</aside>", LONG),
    "scripts and comments": ("<script>if (a < b) '</p>'</script><style>p > a {}</style><article><!-- <p>no</p> --><p>yes<!-->, yes</p></article>", "yes, yes"),
    "quoted and broken tags": ("<article><p title='a > b'>1 < 2</i> and 3</p><p", "1 < 2 and 3"),
    "list and table": ("<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></article>", "a\n\nb\n\nc d\n\ne"),
    "nothing": ("<html><nav>Home</nav><script>x()", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert Page(html).main_text() == expected


def test_broken_pages_take_time_in_proportion():
    for part in ("<b>", "<div>", "<!--", "<a href='", "</p>", "<p><i>", "&", "<li>", "<td><b>"):
        Page(part * 50_000 + "end").main_text()


def test_rows_and_columns_stay(spark):
    rows = [(1, None, "old"), (1, "<p>Hi", "old"), (1, "<p>Hi", "old"), (None, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "html", "text", "n_chars"]
    assert sorted((r["text"], r["n_chars"]) for r in found.collect()) == [("", 0), ("", 0), ("Hi", 2), ("Hi", 2)]
    assert extract_main_text(pages.limit(0)).count() == 0
