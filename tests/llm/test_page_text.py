"""Main text of pages made up for the tests, whose text is known."""

from __future__ import annotations

import pytest

from cohortlab.llm import page_text

ARTICLE = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>'
    '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy!</div>'
    "<article><h1>Head &amp; tail</h1><p><b>One\n  two&nbsp;three<br><p>a &lt; b</p><div class='comments'><p>First!</p></div></article>"
    "<footer>&copy; host</footer></body></html>"
)


def test_marked_article():
    assert page_text.main_text(ARTICLE, [], 0) == "Head & tail\nOne two three\na < b"


def test_repetitions_fold_and_mismatches_become_optional():
    stream = lambda html: page_text.folded(page_text.page_blocks(html)[0])[0]
    short, long = stream("<div><p>a</p></div>"), stream("<div><h2>x</h2><p>a</p><p>b</p><p>c</p></div>")
    assert [(k, often) for k, often, _, _ in long] == [("div", False), ("h2#", False), ("p#", True), ("/div", False)]
    wrapper = page_text.merged(short, long)
    assert [(k, often, optional) for k, often, optional, _ in wrapper] == [
        ("div", False, False), ("h2#", False, True), ("p#", True, False), ("/div", False, False)
    ]
    assert wrapper[2][3] == 0


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_template_text_is_learned_per_host(spark, broadcast_bytes):
    page = lambda i: f"<body><div>Welcome to us</div><div><h2>Title {i}</h2>" + "".join(f"<p>Text {i} {k}</p>" for k in range(i)) + "</div></body>"
    rows = [(i, f"http://One.example/{i}", page(i), "x") for i in range(1, 9)]
    copies = [(20 + i, "http://two.example/", page(2), "x") for i in range(4)]
    odd = [(30, None, None, "x"), (31, "no address", "", "x"), (33, "u://h/", "<p>" + "word " * 200_000, "x")]
    pages = spark.createDataFrame(rows + copies + odd, "page_id long, url string, html string, host string").repartition(4)
    found = {r.page_id: r for r in page_text.page_texts(pages, broadcast_bytes).collect()}
    for i in range(1, 9):
        assert found[i].text == "\n".join([f"Title {i}"] + [f"Text {i} {k}" for k in range(i)])
    assert {found[i].text for i in range(20, 24)} == {"Welcome to us\nTitle 2\nText 2 0\nText 2 1"}  # nothing tells text from template
    assert found[30].text == found[31].text == "" and found[33].n_chars == 999_999
    assert page_text.page_texts(pages.limit(0)).count() == 0
