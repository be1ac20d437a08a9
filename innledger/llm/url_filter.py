"""URL filtering with redirect equivalence.

A list of rules allows or blocks hosts and paths.  A page that no rule names
may still be a blocked page under another address: redirects and canonical
links join addresses into groups, and one blocked address blocks the rest of
its group.  A rule that names a page's own address always decides for it, so an
explicit allow holds against a block that comes from an alias.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.common import connected_components, stored
from innledger.sources.tables import read_source

#: (host and path prefix, verdict); a rule covers its host's subdomains too.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)(\\?[^#]*)?"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query: addresses that differ only in scheme or fragment are one. Null without a host."""
    address = F.concat(host_of(url), path_of(url), F.coalesce(F.regexp_extract(url, PARTS, 3), F.lit("")))
    return F.when(host_of(url) != "", address)


def _without_dots(path: Column) -> Column:
    """A path that begins with ``/``, with its ``.`` and ``..`` segments carried out."""
    closed = F.when(path.rlike("/[.][.]?$"), F.concat(path, F.lit("/"))).otherwise(path)
    kept = F.aggregate(F.split(F.substr(closed, F.lit(2)), "/"), F.expr("cast(array() as array<string>)"), lambda out, part: (
        F.when(part == ".", out).when(part == "..", F.slice(out, F.lit(1), F.greatest(F.size(out) - 1, F.lit(0))))
        .otherwise(F.concat(out, F.array(part)))))
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def resolved(page: Column, target: Column) -> Column:
    """The full address of a link's ``target`` on the page with the address ``page`` (RFC 3986, 5.2).

    Null for targets that name no host by their kind, such as ``mailto:``.
    """
    site, path = F.regexp_extract(page, "(?s)^(.*?://[^/?#]*)", 1), path_of(page)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, "(?s)^.*/", 0))
    full = (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target).when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target)).when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("?"), F.concat(site, path, target))
            .when(target.startswith("#"), F.concat(F.regexp_extract(page, "^[^#]*", 0), target))
            .otherwise(F.concat(site, folder, target)))
    plain = F.concat(F.regexp_extract(full, "(?s)^(.*?://[^/?#]*)", 1), _without_dots(path_of(full)),
                     F.regexp_extract(full, "(?s)^[^?#]*(.*)$", 1))
    return F.when(path_of(full).contains("/."), plain).otherwise(full)


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """``rule, verdict`` of the longest rule that fits, or null; of equally long ones, an allow."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[1] == "allow")):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, f"(?is)\\s{name}\\s*=\\s*(\"[^\"]*\"|'[^']*'|[^\\s>]+)", 1)
    return F.replace(F.trim(F.regexp_replace(value, "^[\"']|[\"']$", "")), F.lit("&amp;"), F.lit("&"))


def declared_links(pages: DataFrame) -> DataFrame:
    """``url, target`` for each canonical link and each ``refresh`` redirect that a page's HTML declares."""
    marked = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select(
        "url", F.explode(F.regexp_extract_all(F.regexp_replace("html", "(?s)<!--.*?(?:-->|\\z)|(?i:<script\\b.*?(?:</script>|\\z))", ""),
                                              F.lit("(?is)<(?:link|meta)\\s(?:\"[^\"]*+\"|'[^']*+'|[^<>\"']++)*+>"), F.lit(0))).alias("tag"))
    tags = marked.select("url", *[_attribute(F.col("tag"), a).alias(a) for a in ("rel", "http-equiv", "href", "content")])
    target = (F.when(F.lower("rel").rlike("(^|\\s)canonical(\\s|$)"), F.col("href"))
              .when(F.lower("http-equiv") == "refresh", F.regexp_extract("content", "(?is)url\\s*=\\s*[\"']?([^\"']+)", 1)))
    found = tags.select("url", target.alias("target")).where("target <> ''")
    return found.select("url", resolved(F.col("url"), F.col("target")).alias("target"))


def judged_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, alias_blocked`` for every row of ``pages``.

    ``redirects`` may add ``url, target`` pairs seen by a crawler, relative
    targets included.  A page
    without a rule is blocked if an alias is, else allowed.  A null url, or one
    without ``://``, has an empty host and path and no aliases.
    """
    links = declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", resolved(F.col("url"), F.col("target")).alias("target")))
    edges = links.select(address_of(F.col("url")).alias("a"), address_of(F.col("target")).alias("b"))
    aliases = connected_components(edges, "url-aliases")
    nodes = aliases.select("component", F.regexp_extract("node", "^[^/?]*", 0).alias("host"),
                           F.regexp_extract("node", "(?s)^[^/?]*([^?]*)", 1).alias("path"))
    blocked = nodes.where(deciding_rule(F.col("host"), F.col("path"), rules)["verdict"] == "block").select("component").distinct()
    blocked = stored(aliases.join(blocked, "component", "left_semi").select("node"), "url-blocked")
    host, path = F.col("host"), F.col("path")
    out = pages.select("page_id", address_of(F.col("url")).alias("node"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    out = out.withColumn("found", deciding_rule(host, path, rules))
    out = out.join(blocked.withColumn("alias_blocked", F.lit(True)), "node", "left")
    verdict = F.coalesce(F.col("found")["verdict"], F.when(F.col("alias_blocked"), "block"), F.lit("allow"))
    return out.select("page_id", "host", "path", F.col("found")["rule"].alias("rule"), verdict.alias("verdict"),
                      F.coalesce("alias_blocked", F.lit(False)).alias("alias_blocked"))


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    return judged_pages(read_source(spark, source_dir, "pages").select("page_id", "url", "html"))
