import pytest

from meterflow.llm.main_text import extract_main_text, main_text
from tests.llm.texts import with_clashing_columns

# Made-up pages and the text a reader would call their article.
LONG = "This sentence is long enough to be read, and it ends here. Another one follows it; then the part ends."
CASES = [
    (f"<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>{LONG}</article><footer>&copy; x", f"Title {LONG}"),
    (f"<body><div id=page><div class='site-header'>Site</div><h1>Title</h1><div><p>{LONG}</p><p>Short.</p></div></div>"
     f"<div class=sidebar>{LONG} {LONG}</div><div class='cookie-notice'>{LONG}</div></body>", f"Title {LONG} Short."),
    (f"<main><h1>A</h1><p>{LONG}</p><section class=comments><article class=comment><p>{LONG} {LONG}</p></article></section></main>", f"A {LONG}"),
    (f"<body class='with-sidebar'><article><header><h1>T</h1></header><p>{LONG}</p><form>Mail <input></form></article><p>Follow us</p>", f"T {LONG}"),
    (f"<div><ul><li><a href=1>One</a><li><a href=2>Two</a></ul><p>{LONG}</p><p>{LONG} <a href=3>See more</a>.</p></div>", f"{LONG} {LONG} See more."),
    (f"<article>a &lt; b &amp;amp; c&nbsp;d<br>e<b>f</b>g <script>if (a < b) '</p>'</script><!-- <p>no</p> -->h &eacute;&#233;</article>", "a < b &amp; c d efg h éé"),
    ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
    ("<article><td title='a > b'>x</td><td>y</td></article>", "x y"),
    ("<article>whole<p>kept</p><a href='unfinished", "whole kept"),
    ("<nav>only</nav>", ""), ("<p> \n </p>", ""), ("", ""), (None, ""),
]


@pytest.mark.parametrize("source, text", CASES)
def test_article_is_found(source, text):
    assert main_text(source) == text


def test_one_row_a_page_whatever_it_holds(spark):
    rows = [(k, None if k % 2 else "u", source) for k, (source, _) in enumerate(CASES)] + [(None, None, "x"), (0, "u", "x"), (0, "u", "x")]
    pages = with_clashing_columns(spark.createDataFrame(rows, "page_id long, url string, html string"), "text", "lang")
    got = [tuple(r) for r in extract_main_text(pages).collect()]
    want = [(k, u, main_text(source)) for k, u, source in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert extract_main_text(pages.where("false")).count() == 0


def test_very_long_and_broken_pages():
    assert len(main_text(f"<article>{'<p>' + LONG:s}" * 5000)) > 5000 * len(LONG)
    for part in ("<", "<b>", "<a href='", "<!--", "<script>", "</x>", "&amp;", "<div>"):
        main_text(part * 100_000)
