"""The main text of web pages, without what a site repeats around it.

Every element of a page is hashed with all it holds, and Spark counts on how many
different pages of its host each such subtree stands. Subtrees that recur across many of
them are the site's template and are deleted. Pages count as different when their longest
piece of text differs, so copies of one article don't make a template of it.

Two things are known without counting. Elements that HTML or their class name sets aside
(menus, asides, forms, comments, adverts) go even on a host with few pages. And the text
blocks of an article stay however often they recur, as licence lines and quotes do.
What is then left of the articles is the text; a page without any gives what is left of it.

Defined cases: a null or empty page has an empty text; a page without a host shares one
template with others without; unclosed, stray and cut tags are read as browsers read them;
rows that repeat are treated alike; no rows give no rows. The input row is carried in the
struct ``page``, so names cannot clash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.url_rules import url_host
from edgewise.session import fresh_path

MANY_PAGES = 5
SALTS = 16
# A comment, declaration or tag; quotes hide a closing sign only in attribute values. A tag cut by the end of the page is one too.
MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*>?|<(/?)([a-z][^\s/>]*)((?>[^>=]+|=\s*(?>"[^"]*"|'[^']*')|=)*+)(?:>|\Z)""",
                    re.I | re.S)
NAMES = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WHITE = re.compile(r"[\x09-\x0D\x20]+")
# Elements whose content is text up to their own end tag, and never shown as part of a page's text.
RAW = {"iframe", "noembed", "noframes", "noscript", "script", "style", "textarea", "title", "xmp"}
# Elements that start and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td
    tfoot th thead tr ul""".split())
# Elements that hold other blocks; of an article's elements only these can be parts of a template.
CONTAINERS = {"aside", "details", "div", "dl", "figure", "footer", "header", "menu", "nav", "ol", "section", "table", "ul"}
# Elements that are never part of an article.
ASIDE = set("aside audio button canvas datalist dialog footer form head menu nav object search select svg template video".split())
# Class names, ids and roles of such parts, alone or as the first word of a longer name.
NAMED_ASIDE = re.compile(r"""(?:^|\s)(?:(?:reader|user|site|page|main|top)[-_])?(?:ads?|adverts?|advertisements?|advertising|alert|banner|breadcrumbs?
    |comments?|commentlist|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|paywall
    |popup|promo|promotion|related|repl(?:y|ies)|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)(?:[-_][\w-]*)?(?=\s|$)""",
                         re.I | re.X)
NAMED_HEADER = re.compile(r"(?:^|\s)(?:(?:site|page|main|top|global)[-_])?header(?=\s|$)", re.I)
# Which open elements an opening tag ends, up to the nearest element that may hold another list or table.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}),
        "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"}),
        **dict.fromkeys(["tbody", "thead", "tfoot"], ({"tbody", "thead", "tfoot"}, {"table"}))}


class Element:
    """An element between two places of a page's flow."""

    __slots__ = ("article", "content", "end", "holds", "inside", "parts", "subtree", "tag", "unwanted")

    def __init__(self, tag: str, names: str, above: Element | None):
        self.tag, self.parts, self.end, self.subtree = tag, [tag], 0, 0
        self.article = tag in ("article", "main")
        self.inside = above is not None and (above.inside or above.article)
        self.unwanted = tag in ASIDE or tag not in ("html", "body") and bool(NAMED_ASIDE.search(names))
        if not self.inside:  # an article's own header holds its title
            self.unwanted |= tag == "header" or tag not in ("html", "body") and bool(NAMED_HEADER.search(names))
        self.holds = self.article

    def close(self, end: int, above: Element | None) -> None:
        self.end = end
        digest = blake2b("\0".join(self.parts).encode("utf-8", "surrogatepass"), digest_size=8).digest()
        self.subtree, self.parts = int.from_bytes(digest, "little", signed=True), len(self.parts) > 1
        if above is not None:
            above.holds |= self.holds
            if self.parts:
                above.parts.append(digest.hex())

    def of_template(self) -> bool:
        """Whether the element may belong to a site's template."""
        return self.parts and not self.holds and self.tag not in ("html", "body") and (not self.inside or self.tag in CONTAINERS)


def flow(html: str) -> list[str | Element | None]:
    """A page in reading order: texts, elements where they start, and None where a block ends."""
    out, stack, opened, at = [], [], {}, 0

    def text(piece: str) -> None:
        if piece:
            out.append(unescape(piece))
            if stack and not piece.isspace():
                stack[-1].parts.append(WHITE.sub(" ", out[-1]).strip(" "))

    def close(upto: int) -> None:
        while len(stack) > upto:
            element = stack.pop()
            opened[element.tag] -= 1
            out.append(None if element.tag in BLOCKS else "")
            element.close(len(out), stack[-1] if stack else None)

    while found := MARKUP.search(html, at):
        text(html[at:found.start()])
        at, (ending, tag, attributes) = found.end(), found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if ending:
            if opened.get(tag):
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag))
            elif tag == "p":
                out.append(None)
        elif tag in RAW:
            stop = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
            at = stop.start() if stop else len(html)
        elif tag in ("br", "hr"):
            out.append(" " if tag == "br" else None)
        elif tag in BLOCKS or tag in ASIDE:
            if tag in BLOCKS and stack and (stack[-1].tag == "p" or tag[0] == "h" and tag[1:].isdigit() and stack[-1].tag[1:].isdigit()):
                close(len(stack) - 1)
            ended, within = ENDS.get(tag, ((), ()))
            if any(opened.get(t) for t in ended):
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].tag in ended:
                        close(i)
                        break
                    if stack[i].tag in within:
                        break
            names = " ".join(n.strip("\"'") for n in NAMES.findall(attributes)) if attributes.strip(" /") else ""
            element = Element(tag, names, stack[-1] if stack else None)
            out.append(element)
            stack.append(element)
            opened[tag] = opened.get(tag, 0) + 1
    text(html[at:])
    close(0)
    return out


def template_candidates(html: str) -> tuple[int, set[int]]:
    """A hash of the page's longest piece of text, and the subtrees that may belong to a template."""
    parts = flow(html)
    longest = max((p for p in parts if isinstance(p, str)), key=len, default="")
    digest = blake2b(longest.encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True), {p.subtree for p in parts if isinstance(p, Element) and p.of_template()}


def blocks(parts: list[str | Element | None], start: int, end: int, template: set[int]) -> Iterator[str]:
    """The blocks of text from ``start`` to ``end`` that are neither set aside nor in the template."""
    held, at = [], start
    while at < end:
        part = parts[at]
        at += 1
        if isinstance(part, str):
            held.append(part)
            continue
        if part is None or part.tag in BLOCKS:
            yield "".join(held)
            held = []
        if part is not None and (part.unwanted or part.of_template() and part.subtree in template):
            at = part.end
    yield "".join(held)


def main_text(html: str, template: set[int]) -> str:
    """The text of a page's articles, or of all that is left of a page without any."""
    parts, found, at = flow(html), {"article": [(0, 0)], "main": [(0, 0)]}, 0
    while at < len(parts):
        part = parts[at]
        at += 1
        if isinstance(part, Element):
            if part.unwanted and not (part.tag == "form" and part.holds):  # a form around an article holds the whole page
                at = part.end
            elif part.tag in found and at > found[part.tag][-1][1]:
                found[part.tag].append((at, part.end))
    spans = found["article"][1:] or found["main"][1:] or [(0, len(parts))]
    texts = (WHITE.sub(" ", block).strip(" ") for a, b in spans for block in blocks(parts, a, b, template))
    return "\n".join(t for t in texts if t)


def page_texts(pages: DataFrame, url: str = "url", html: str = "html", many: int = MANY_PAGES) -> DataFrame:
    """One row per page: page (the input row without its HTML) and its main text.

    A subtree is part of a host's template when it stands on ``many`` different pages of it.
    """
    spark = pages.sparkSession
    keyed = pages.select(F.struct(*[c for c in pages.columns if c != html]).alias("page"), F.col(html).alias("html"),
                         F.xxhash64(url_host(url)).alias("host"), F.xxhash64(url, html).alias("key"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[], [], [], []]
            for key, host, source in zip(*(batch.column(c).to_pylist() for c in ("key", "host", "html")), strict=True):
                if source:
                    content, subtrees = template_candidates(source)
                    for column, values in zip(rows, ([key], [host], [content], subtrees), strict=True):
                        column.extend(values if values is subtrees else values * len(subtrees))
            yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], ["key", "host", "content", "subtree"])

    path = fresh_path(spark, "page_subtrees")
    keyed.select("key", "host", "html").mapInArrow(candidates, "key long, host long, content long, subtree long").write.parquet(path)
    subtrees = spark.read.parquet(path)
    template = (subtrees.groupBy("host", "subtree").agg(F.count_distinct("content").alias("pages")).where(F.col("pages") >= many)
                .select("host", "subtree", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    on_page = (subtrees.withColumn("salt", F.pmod("key", F.lit(SALTS)).cast("int")).join(template, ["host", "subtree", "salt"])
               .groupBy("key").agg(F.collect_set("subtree").alias("template")))

    @F.arrow_udf("string")
    def extracted(sources: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(s, set(t or ())) if s else "" for s, t in zip(sources.to_pylist(), templates.to_pylist(), strict=True)], pa.string())

    return keyed.join(on_page, "key", "left").select("page", extracted("html", "template").alias("text"))
