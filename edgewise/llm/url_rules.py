"""Block and allow pages by URL rules, and carry the decisions over to aliases of a page.

A rule names a host and a path prefix. It fits its host and all subdomains; the
longest fitting rule decides. A URL without a fitting rule takes the decision of its
aliases: URLs joined by redirects and canonical links, directly or through others.
An explicit allow among them wins over a block; without either the page is allowed.

Edges come from three places: canonical links and refresh redirects in a page's
HTML, whose addresses may be relative to the page, and the common redirects of one site (other scheme, ``www.`` or ``m.`` host,
query, fragment, closing slash or ``.html``) to one address.

Defined cases: a URL that is null or has no ``://`` has an empty host and path, no
rule and no aliases, and is allowed; rows that repeat are judged alike; no rows give
no rows. The input row is carried in the struct ``page``, so names cannot clash.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
VALUE = r"""\s*=\s*("[^"]*+"|'[^']*+'|[^\s"'>]++)"""
TAG = r"""(?is)<%s\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""


def url_host(url: str | Column) -> Column:
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: str | Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_address(url: str | Column) -> Column:
    """The address that a site's common redirects lead to; null for a URL without a host."""
    host = F.regexp_replace(url_host(url), r"\A(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(/|\.html)\z", "")
    return F.when(host != "", F.concat(host, path))


def attribute(tag: Column, name: str) -> Column:
    """The value of an attribute of an HTML tag, wherever it stands among the others; empty without one."""
    before = rf"""(?:[\s/]++[^\s=>/"']++(?:{VALUE.replace("(", "(?:", 1)})?+)*?"""
    value = F.regexp_extract(tag, rf"(?is)\A<\w++{before}[\s/]++{name}{VALUE}", 1)
    return F.trim(F.regexp_replace(value, r"""\A["']|["']\z""", ""))


def tag_value(html: str | Column, tag: str, name: str, word: str, value: str) -> Column:
    """Attribute ``value`` of the first ``tag`` whose attribute ``name`` lists ``word``; null without such a tag."""
    tags = F.when(F.contains(F.lower(html), F.lit(word)), F.regexp_extract_all(html, F.lit(TAG % tag), F.lit(0)))
    named = F.filter(tags, lambda t: attribute(t, name).rlike(rf"(?i)(\A|\s){word}(\s|\z)") & (attribute(t, value) != ""))
    return attribute(F.get(named, F.lit(0)), value)


def resolved(link: Column, url: str | Column) -> Column:
    """The full address that ``link`` means on the page ``url``; null where there is none."""
    site, path = F.concat(F.lit("http://"), url_host(url)), url_path(url)
    folder = F.concat(F.lit("/"), F.regexp_replace(path, r"\A/|[^/]*\z", ""))
    full = (F.when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when((link == "") | (url_host(url) == ""), None).when(link.startswith("/"), F.concat(site, link))
            .when(link.rlike(r"\A[?#]"), F.concat(site, path, link)).otherwise(F.concat(site, folder, link)))
    steps = F.aggregate(F.split(url_path(full), "/"), F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done)
                        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(step))))
    return F.when(url_path(full).contains("/."), F.concat(F.lit("http://"), url_host(full), F.array_join(steps, "/"))).otherwise(full)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (action, host, path) that fits, as a struct (length, rule, action), or null."""
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(prefix),
                   F.struct(F.lit(len(name + prefix)).alias("length"), F.lit(name + prefix).alias("rule"), F.lit(action).alias("action")))
            for action, name, prefix in rules]
    return F.array_max(F.array(*fits))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url", html: str | None = "html") -> DataFrame:
    """One row per page: page (the input row), host, path, rule and verdict."""
    host, path = url_host(url), url_path(url)
    links = F.array(site_address(url), *([] if html is None else [site_address(resolved(link, url)) for link in (
        tag_value(html, "link", "rel", "canonical", "href"),
        F.regexp_extract(tag_value(html, "meta", "http-equiv", "refresh", "content"), r"""(?is)\burl\s*=\s*["']?([^"'\s]+)""", 1))]))
    kept = F.struct(*[c for c in pages.columns if c != html])
    judged = pages.select(kept.alias("page"), host.alias("host"), path.alias("path"), fitting_rule(host, path, rules).alias("fit"),
                          F.when(host != "", F.xxhash64(url)).alias("address"), links.alias("links")).checkpoint()
    edges = (judged.where("address IS NOT NULL").select("address", F.explode("links").alias("link")).where("link IS NOT NULL")
             .select("address", F.xxhash64("link").alias("link")))
    members = connected_components(edges)
    allowed, blocked = (F.max(F.col("fit.action") == action) for action in (ALLOW, BLOCK))
    decisions = (judged.where("fit IS NOT NULL").groupBy("address").agg(allowed.alias("allowed"), blocked.alias("blocked"))
                 .join(members, F.col("address") == F.col("node")).groupBy("component")
                 .agg(F.max("allowed").alias("allowed"), F.max("blocked").alias("blocked")))
    inherited = members.join(decisions, "component").select(F.col("node").alias("address"), "allowed", "blocked")
    verdict = F.coalesce("fit.action", F.when(F.col("blocked") & ~F.col("allowed"), BLOCK), F.lit(ALLOW))
    return judged.join(inherited, "address", "left").select("page", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))
