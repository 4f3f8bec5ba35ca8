"""Main text of pages that these tests make up: named and unnamed templates, odd markup, copies and nulls."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from lakeplan.llm import main_text

SCHEMA = "page_id long, url string, html string, text string, removed string"


def page(words, k: int) -> tuple[str, str]:
    """A page without telling names, and its main text."""
    blocks = [" ".join(words(100 * k + p, 12)) for p in range(2 + k % 3)]
    html = (
        "<html><head><title>x</title></head><body><div class='a1'><div>Our shop<p>Open daily</div>"
        f"<div class='b'>{''.join(f'<p>{b}' for b in blocks)}</div><div><ul><li>Imprint<li>Prices</ul></div></div>"
    )
    return html, "\n\n".join(blocks)


@pytest.fixture(scope="module")
def site(words):
    """(address, html, main text): one site of unnamed templates, a third of its pages copies of one page."""
    made = [page(words, 0 if k % 3 == 0 else k) for k in range(30)]
    return [(f"http://Shop.example/{k}", *m) for k, m in enumerate(made)]


def test_unnamed_templates_go_and_texts_stay(spark, site):
    odd = [
        (None, "<p>No&nbsp;address &lt;b&gt; &amp;amp;<br>next", "No address <b> &amp; next"),
        ("mail", None, ""),
        ("", "", ""),
        ("http://one.example/", "<nav>Menu</nav><p>Only <b>one</b>page<script>var a='</p>'</script> here</p>\n<footer>End", "Only onepage here"),
    ]
    rows = [(k, url, html, "x", None) for k, (url, html, _) in enumerate([*site, *odd, site[1]])]
    got = {r["page_id"]: r for r in main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    for k, (url, _, text) in enumerate([*site, *odd, site[1]]):
        assert (got[k]["url"], got[k]["text"], got[k]["n_chars"]) == (url, text, len(text))
    assert main_text.extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_named_parts_and_articles():
    html = """<body class="has-sidebar"><header>Site</header><div class="cookie-notice">We bake</div>
      <main><article><header><h1>Title</h1></header><p>One<p>Two<div class="advert">Buy</div><table><tr><td>a<td>b</table>
      <form><input>Sign up</form></article><section id="comments"><article>Nice!</article></section></main><aside>More</aside>"""
    assert main_text.Page(html).main_text(set()) == "Title\n\nOne\n\nTwo\n\na\n\nb"
    wrapped = "<form><div class='menu'>Go</div><article>Text</article></form>"
    assert main_text.Page(wrapped).main_text(set()) == "Text"
    assert main_text.Page("<div>" * 5000 + "deep").main_text(set()) == "deep"


def test_importance_equals_a_direct_calculation(spark, site):
    rows = [(k, url, html, None, None) for k, (url, html, _) in enumerate(site)]
    got = {r["node"]: r for r in main_text.site_style_trees(spark.createDataFrame(rows, SCHEMA)).collect()}
    distinct = {html: main_text.Page(html).features() for _, html, _ in site}.values()
    pages, styles, texts = Counter(), defaultdict(Counter), defaultdict(Counter)
    inside = defaultdict(set)
    for nodes in distinct:
        for n in nodes:
            pages[n["node"]] += 1
            styles[n["node"]][n["style"]] += 1
            texts[n["node"]].update(n["texts"])
            for branch in n["branches"]:
                inside[branch].add(n["node"])
    assert got.keys() == pages.keys()
    for branch, row in got.items():
        base = math.log(max(pages[branch], 8))
        shares = [n / pages[branch] for n in styles[branch].values()]
        presentation = -sum(p * math.log(p) for p in shares) / base
        single = [1 - math.log(n) / math.log(max(pages[node], 8)) for node in inside[branch] for n in texts[node].values()]
        content = sum(single) / len(single) if single else 0.0
        assert row["pages"] == pages[branch]
        assert row["importance"] == pytest.approx(max(presentation, content), abs=1e-9)
