"""URL rules whose block decisions reach every alias of a page.

A page's redirect target and its canonical link name the same resource under
another URL.  URLs linked that way form a group, found as connected
components.  A URL that no rule fits is blocked if its group holds a blocked
one, unless the group also holds one that a rule allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import checkpointed, stored
from gridframe.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# The link and meta tags that may name another URL of the page.
_TAGS = r"(?is)<(?:link|meta)\s[^>]*>"
_CANONICAL = r"""(?is)\brel\s*=\s*["']?canonical\b"""
_HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)\bhttp-equiv\s*=\s*["']?refresh\b"""
_REFRESH_URL = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Applies to a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule("org", "/", True),
    Rule("example.org", "/es/", False),
    Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True),
    Rule("com", "/de/", False),
)


def url_host(url: Column) -> Column:
    """The lower-cased host, empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The name of the longest rule that fits, else null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(r.name))
            for r in sorted(rules, key=lambda r: -len(r.name))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _resource(url: Column) -> Column:
    """What identifies a URL's resource: neither scheme, fragment nor a closing slash matter.  Null without a host."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url_host(url) != "", F.concat(url_host(url), F.regexp_replace(rest, "/$", "")))


def alias_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target``: the redirects and canonical links in each page's HTML.

    A target without a host is taken from the root of the page's own site.
    """
    tags = F.explode(F.regexp_extract_all("html", F.lit(_TAGS), F.lit(0)))
    found = pages.where(F.lower("html").rlike("canonical|refresh")).select("url", tags.alias("tag"))
    target = F.when(F.col("tag").rlike(_CANONICAL), F.regexp_extract("tag", _HREF, 1)).when(
        F.col("tag").rlike(_REFRESH), F.regexp_extract("tag", _REFRESH_URL, 1))
    site = F.concat(F.lit("http://"), url_host(F.col("url")))
    absolute = F.when(target.contains("://"), target).when(target.startswith("//"), F.concat(F.lit("http:"), target)).when(
        target.startswith("/"), F.concat(site, target)).when(target != "", F.concat(site, F.lit("/"), target))
    return found.select("url", absolute.alias("target")).where("url is not null and target is not null")


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Judge every page's URL.

    Reads ``page_id``, ``url`` and ``html``.  Returns one row a page with
    ``host``, ``path``, the ``rule`` that fits (else null), the ``verdict``
    (``allow`` or ``block``) and ``aliases``, whether the verdict came from
    the page's aliases.  A null URL has an empty host and path and is allowed;
    URLs without a host name no resource and have no aliases.
    Pages that share a URL share its verdict.
    """
    allowed = [r.name for r in rules if r.allow]
    links = checkpointed(alias_links(pages).distinct())
    groups = connected_components(
        links.select(_resource(F.col("url")).alias("one"), _resource(F.col("target")).alias("other")), "one", "other")
    # Rules fit URLs as they are written: a closing slash counts for them, though not for what a URL names.
    url, path = F.col("url"), url_path(F.col("url"))
    fits = matching_rule(url_host(url), F.when(path == "", "/").otherwise(path), rules)
    ruled = pages.select("url").unionByName(links.select(F.col("target").alias("url"))).select(
        _resource(url).alias("node"), fits.isin(allowed).alias("allowed")).where("allowed is not null").distinct()
    judged = ruled.join(groups, "node").groupBy("component").agg((~F.bool_or("allowed")).alias("blocked"))
    blocked = groups.join(judged.where("blocked"), "component").select(F.col("node").alias("resource"), "blocked")
    own = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                       _resource(F.coalesce("url", F.lit(""))).alias("resource"))
    own = own.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    through = F.col("rule").isNull() & F.coalesce("blocked", F.lit(False))
    verdict = F.when(F.col("rule").isin(allowed), "allow").when(F.col("rule").isNotNull() | through, "block").otherwise("allow")
    return own.join(blocked, "resource", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), through.alias("aliases"))


def filter_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every stored page."""
    return filter_urls(stored(spark, root, "pages", "page_id", "url", "html"))
