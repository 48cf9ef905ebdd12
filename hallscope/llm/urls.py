"""URL filters: allow and block rules, carried over to aliases.

A rule names a host, which stands for its subdomains too, and the start of a
path; the longest rule that fits a URL decides it.  URLs that no rule fits
follow their aliases: redirects and canonical links join URLs into groups
(connected components), and a blocked member blocks the group's undecided
URLs, unless a member is explicitly allowed.
"""

from __future__ import annotations

from html import unescape
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallscope.llm.columns import ascii_lower
from hallscope.llm.components import connected_components

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\shref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""
_BASE = r"""(?is)<base\b[^>]*?\shref\s*=\s*["']?([^"'\s>]+)"""


def resolve(url: str | None, base: str | None, target: str) -> str | None:
    """The address that a link of a page names, from the page's own and its base element's; null if malformed."""
    try:
        return urljoin(urljoin(url or "", unescape(base or "")), unescape(target))
    except ValueError:
        return None


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty for null or without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def page_aliases(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(url, alias)``: other addresses of each page.

    The targets of its canonical link and of an immediate refresh, and the
    secure address without fragment, to which servers send both plain
    addresses and fragments.  Relative targets are resolved as browsers do.
    """
    secure = F.regexp_replace(F.regexp_replace(url, "(?s)#.*$", ""), "^http://", "https://")
    named = F.array(F.regexp_extract(html, _CANONICAL, 1), F.regexp_extract(html, _REFRESH, 1))
    links = (pages.select(F.col(url).alias("url"), F.col(html).alias("html"), F.explode(F.filter(named, lambda x: x != "")).alias("target"))
             .select("url", F.regexp_extract("html", _BASE, 1).alias("base"), "target"))
    targets = links.select("url", F.udf(resolve, "string")("url", "base", "target").alias("alias"))
    return (pages.select(F.col(url).alias("url"), secure.alias("alias")).union(targets)
            .where("alias LIKE '%://%' AND alias != url"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, verdict)`` for each distinct URL that a rule fits.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  Of
    equally long rules, allow wins.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = (urls.select("url").where("url IS NOT NULL").distinct()
             .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).where("host != ''"))
    rule = F.concat("r.host", "r.path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("r.verdict") == "allow").alias("allow"), rule.alias("rule")))
    return (parts.select("url", "path", F.explode(suffixes).alias("suffix")).alias("u")
            .join(rules.alias("r"), F.expr("u.suffix = r.host AND startswith(u.path, r.path)"))
            .groupBy("url").agg(best.alias("best"))
            .select("url", "best.rule", F.when(F.col("best.allow"), "allow").otherwise("block").alias("verdict")))


def judge_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``aliases`` has ``url`` and ``alias``, either of which may be absent from
    ``pages``.  ``rule`` is null where none fits; a null URL, or one without
    ``://``, is allowed.  Columns of these names are replaced.
    """
    groups = connected_components(aliases, "url", "alias")
    members = groups.select(F.col("node").alias("url"), "root").union(groups.select("root", "root").distinct())
    urls = pages.select(F.col(url).alias("url")).union(members.select("url"))
    ruled = match_rules(urls, rules)
    blocked = (members.join(ruled, "url").groupBy("root")
               .agg(F.bool_and(F.col("verdict") == "block").alias("blocked")).where("blocked"))
    follow = members.join(blocked, "root").select("url", F.lit("block").alias("followed"))
    decided = (ruled.join(follow, "url", "full")
               .select(F.col("url").alias("_url"), F.col("rule").alias("_rule"), F.coalesce("verdict", "followed").alias("_verdict")))
    return (pages.join(decided, F.col(url) == F.col("_url"), "left")
            .withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "rule": F.col("_rule"),
                          "verdict": F.coalesce("_verdict", F.lit("allow"))})
            .drop("_url", "_rule", "_verdict"))
