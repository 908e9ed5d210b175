"""Main texts of pages that the tests build around known articles; sites and texts are made up."""

import random
from html import escape

import pytest

from edgewise.llm.page_text import main_text, page_texts

SCHEMA = "page_id long, url string, html string, text string, key string, template int"


@pytest.fixture(scope="module")
def site():
    """Pages of two hosts with the article's blocks that each must give: one marks its articles, one has bare blocks."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeéß&<") for _ in range(rng.randint(1, 6)))
    line = lambda n: " ".join(word() for _ in range(n))
    licence, bar, pages = line(8), line(5), []
    for i in range(24):
        blocks = [line(4), *(line(rng.randint(1, 30)) for _ in range(rng.randint(1, 5)))]
        if i % 6 == 5:
            blocks = pages[-1][3]  # a copy of an article does not make it a template
        if i % 2:
            body = "".join(f"\n<p class=x>{escape(b)}" for b in [*blocks, licence])
            html = f"<body><header>site</header><nav><a href='/'>home</a></nav><article>{body}<div><p>{escape(bar)}</div></article><footer>f</footer>"
            pages.append((i, f"https://marked.example/{i}", html, [*blocks, licence]))
        else:
            body = "".join(f"<div>{escape(b)}</div>" for b in blocks)
            html = f"<html><body><div><span>{escape(bar)}</span></div>{body}<div><div>{escape(licence)}</div>{escape(bar)}</div></body></html>"
            pages.append((i, f"https://bare.example/{i}", html, blocks))
    return pages


def test_articles_come_back_whole(spark, site):
    odd = [(100, None, None), (101, "https://marked.example/x", ""), (102, None, "no markup &amp; no host"), (None, site[1][1], site[1][2]), (1, site[1][1], site[1][2])]
    frame = spark.createDataFrame([(*r, "x", None, 3) for r in [*(s[:3] for s in site), *odd]], SCHEMA).repartition(4)
    got = page_texts(frame).select("page.*", "text").toPandas()
    texts = sorted(zip(got["page_id"].fillna(-1).astype(int), got.iloc[:, -1], strict=True))
    wanted = [(i, "\n".join(blocks)) for i, _, _, blocks in site]
    assert texts == sorted([*wanted, (100, ""), (101, ""), (102, "no markup & no host"), (-1, wanted[1][1]), wanted[1]])
    assert page_texts(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("html, text", [
    ("<article><h1>A&nbsp;b</h1><p>c<br>d <b>e</b>\n f<p>g</article>", "A b\nc d e f\ng"),
    ("<article>x<script>var a = '</p>' < 3;</script>y<!-- <p>z -->w<style>p{}</style></article>", "xyw"),
    ("<article><header><h1>T</h1></header>t<aside>a</aside><form>f<p>g</form><footer>h</footer></article>", "T\nt"),
    ("<div class='cookie-bar'>c</div><div id=content><p>one<p>two</div><section id=comments><article>r</article></section>", "one\ntwo"),
    ("<form><main><p>kept</p><div class=\"ad\">a</div></main></form>", "kept"),
    ("<article><p title='a > b'>1 < 2 &lt; 3 &am &copy</p><ul><li>x<li>y</ul>", "1 < 2 < 3 &am ©\nx\ny"),
    ("<article><p>cut</p><p>off</article><foot", "cut\noff"),
    ("<nav>menu", ""), ("<article></article>outside", ""), ("</div></p>a</p>b", "a\nb")])
def test_markup_is_read_as_browsers_do(html, text):
    assert main_text(html, set()) == text


def test_deep_and_broken_pages_end():
    deep = "<div>" * 50_000
    assert main_text(f"{deep}x{'</section>' * 50_000}", set()) == "x"
    assert main_text("<a b='" * 50_000 + "<!--" * 50_000, set()) == ""
