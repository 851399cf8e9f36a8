"""URL block and allow rules that reach every alias of a page.

Only DataFrame functions are used. Redirects and canonical links are read from
the pages' HTML, their connected groups are found by ``connected_components``,
and a blocked address blocks its whole group, except for addresses that a rule
allows explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.components import connected_components
from riskgrid.llm.storage import Workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """Host, path and query: what a server sees of a URL. Null without a host."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1), F.lit(""))
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    return F.when(url_host(url) != "", F.concat(url_host(url), path, query))


def longest_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), rule.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b): addresses joined by a canonical link or an HTML redirect, null where a tag holds neither.

    Commented-out tags don't count.
    """
    html = F.regexp_replace("html", r"(?s)<!--.*?-->", "")
    tags = F.regexp_extract_all(html, F.lit(r"(?i)(<(?:link|meta)\s[^>]*>)"), F.lit(1))
    canonical = F.when(F.col("tag").rlike(r"""(?i)\srel\s*=\s*["']?canonical\b"""),
                       F.regexp_extract("tag", r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)""", 1))
    redirect = F.when(F.col("tag").rlike(r"""(?i)\shttp-equiv\s*=\s*["']?refresh\b"""),
                      F.regexp_extract("tag", r"""(?i)[;\s"']url\s*=\s*["']?([^"'\s>]+)""", 1))
    to = F.regexp_replace(F.coalesce(canonical, redirect), "&amp;", "&")
    site = F.concat(F.lit("http://"), url_host(F.col("url")))
    full = (F.when(F.col("to").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("to"))
            .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
            .when(F.col("to").startswith("/"), F.concat(site, "to"))
            .when(F.col("to").startswith("?"), F.concat(site, url_path(F.col("url")), "to"))
            .when(F.col("to").rlike("^[^#]"), F.concat(site, F.regexp_extract(url_path(F.col("url")), "(?s)^(.*/)", 1), "to")))
    return (pages.where(F.col("html").rlike("(?i)canonical|refresh")).select("url", F.explode(tags).alias("tag"))
            .select("url", to.alias("to")).select("url", full.alias("full"))
            .select(address(F.col("url")).alias("a"), address(F.col("full")).alias("b")))


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Every page's host, path, the longest rule that fits (or null), and its verdict.

    ``pages`` has page_id, url and html. A rule decides its pages itself. A page
    without a rule is blocked if its group of redirects and canonical links holds
    a blocked address, seen as a page or only as a target, and allowed otherwise.
    So an explicit allow always wins over a block that comes from an alias. Null
    and malformed urls have an empty host and path and are allowed. Repeated rows
    are judged alike.
    """
    work = Workspace(pages.sparkSession, "url-filters")
    links = work.keep(alias_links(pages)).where("a <> b").distinct()
    judged = pages.select("page_id", address(F.col("url")).alias("address"), url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    verdict = F.coalesce("found.verdict", F.lit("allow"))
    if not links.isEmpty():
        groups = work.keep(connected_components(links, work))
        url = F.concat(F.lit("http://"), "node")
        blocked = groups.where(longest_rule(rules, url_host(url), url_path(url))["verdict"] == "block")
        aliases = (groups.join(blocked.select("component").distinct(), "component", "left_semi")
                   .select(F.col("node").alias("address"), F.lit("block").alias("by_alias")))
        judged = judged.join(aliases, "address", "left")
        verdict = F.coalesce("found.verdict", "by_alias", F.lit("allow"))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
