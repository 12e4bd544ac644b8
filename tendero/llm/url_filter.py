"""Block and allow web pages by rules on their address, aliases included.

A blocked site often lives on under other addresses.  Pages name them: a
canonical link or a refresh says that two addresses stand for the same page.
These links, and those of a redirect log, form groups of equivalent addresses.
A page that no rule fits is blocked if any address of its group is blocked by
a rule.  An explicit rule always comes first, so a page that one allows stays
allowed whatever its aliases are.

Only SQL functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.components import connected_components
from tendero.llm.hot_keys import look_up
from tendero.session import materialise

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# A tag up to its end; the first group tells what kind of link it is.
CANONICAL = r"""(?is)<link\b[^<>]*\brel\s*=\s*["']?\s*canonical\b[^<>]*>"""
REFRESH = r"""(?is)<meta\b[^<>]*\bhttp-equiv\s*=\s*["']?\s*refresh\b[^<>]*>"""
LINK_TARGET = r"""(?is)\bhref\s*=\s*["']?\s*([^"'\s<>]+)"""
REFRESH_TARGET = r"""(?is)\burl\s*=\s*["']?\s*([^"'\s<>]+)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in small letters; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """The path of an address without its query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest of ``rules`` that fits, or null.

    Rules are tried from the longest on; of two equally long ones, that with
    the longer host wins, then one that allows.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def address_key(url: Column) -> Column:
    """128 bits that stand for an address; its fragment and the case of its host don't count."""
    whole = F.regexp_replace(url, r"(?s)#.*$", "")
    start = F.locate("://", whole) + 3
    host = F.regexp_extract(whole, ADDRESS, 1)
    return F.unhex(F.md5(F.concat(F.lower(F.substr(whole, F.lit(1), start - 1)), host_of(whole),
                                  F.substr(whole, start + F.length(host)))))


def absolute(target: Column, url: Column) -> Column:
    """``target`` as written on the page ``url``, as a full address."""
    target = F.replace(target, F.lit("&amp;"), F.lit("&"))
    scheme = F.regexp_extract(url, r"(?s)^(.*?):", 1)
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(path_of(url), r"(?s)^.*/", 0)
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))


def named_aliases(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of every canonical link and refresh in ``pages`` (url, html)."""
    html = F.regexp_replace("html", r"(?s)<!--.*?-->", "")
    targets = F.array(*[F.regexp_extract(F.regexp_extract(html, tag, 0), target, 1)
                        for tag, target in ((CANONICAL, LINK_TARGET), (REFRESH, REFRESH_TARGET))])
    return (pages.where(F.col("html").rlike("(?i)canonical|refresh") & F.col("url").contains("://"))
            .select("url", F.explode(targets).alias("target")).where("target <> ''")
            .select("url", absolute(F.col("target"), F.col("url")).alias("target")))


def blocked_aliases(links: DataFrame, rules: list[Rule]) -> DataFrame:
    """``key`` of every address that ``links`` (url, target) tie to one that a rule blocks."""
    ends = links.select(F.explode(F.array("url", "target")).alias("url"))
    verdict = fitting_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"]
    blocked = materialise(ends.where(verdict == "block").select(address_key(F.col("url")).alias("node"))
                          .distinct(), "blocked")
    groups = materialise(connected_components(links.select(
        address_key(F.col("url")).alias("a"), address_key(F.col("target")).alias("b"))), "groups")
    roots = materialise(groups.join(blocked, "node").select("root").distinct(), "blocked-groups")
    return look_up(groups, roots, "root").select(F.col("node").alias("key"))


def filter_urls(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``pages`` has page_id, url and html; ``redirects`` may add a log of (url,
    target).  ``rule`` is the one that fits best, such as ``example.com/en/``, or
    null; then ``verdict`` is block if an alias is blocked, else allow.  A null
    address or one without ``://`` has no host, path or aliases and is
    allowed.  Repeated rows are judged alike; other columns are ignored.
    """
    links = named_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target").where(
            F.col("url").contains("://") & F.col("target").contains("://")))
    links = materialise(links.distinct(), "aliases")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), "url").withColumn(
        "found", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = judged.select("page_id", "host", "path", "found.*",
                           F.when(F.col("found").isNull() & F.col("url").contains("://"),
                                  address_key(F.col("url"))).alias("key"))
    if links.isEmpty():
        return judged.select("page_id", "host", "path", "rule",
                             F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    bad = materialise(blocked_aliases(links, rules).withColumn("alias", F.lit("block")), "blocked-aliases")
    return look_up(materialise(judged, "judged"), bad, "key", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "alias", F.lit("allow")).alias("verdict"))
