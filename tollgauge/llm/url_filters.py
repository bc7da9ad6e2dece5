"""Allow and block rules for web addresses that also hold for their aliases.

An address can be reached under other names: a redirect leads to it, or a page
names it as its canonical link.  Such links join addresses into classes.  A
block by a rule also holds for the rest of its class, unless a rule allows the
address itself or another one of the class.
"""

from __future__ import annotations

from html import unescape
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.components import connected_components, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"""\s*=\s*["']?\s*([^"'\s>]+)"""
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref""" + ADDRESS
HIDDEN = r"(?is)<!--.*?-->|<script\b.*?</script\s*>"
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl""" + ADDRESS


def host(url: Column) -> Column:
    """What stands between the first :// and the next /, ?, # or the end, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ?, # or the end; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """The url without scheme and fragment, as the name of what it leads to."""
    return F.concat(host(url), F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def resolved(base: str, target: str) -> str | None:
    """A link's target as it leads on from its page: character references decoded, a relative one completed as RFC 3986 says."""
    try:
        return urljoin(base, unescape(target))
    except ValueError:  # such as a host with an unclosed bracket
        return None


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) for each canonical link and immediate redirect in the column html of pages.

    Those in comments and scripts don't count, nor do targets that aren't addresses with a host.
    """

    @F.pandas_udf("string")
    def followed(bases: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series([resolved(base, target) for base, target in zip(bases, targets)], dtype=object)

    html = F.regexp_replace("html", HIDDEN, " ")
    targets = F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1))
    links = pages.select("url", F.explode(targets).alias("target")).where("target <> '' and url like '%://%'")
    base = F.concat(F.regexp_extract("url", r"(?s)^(.*?://)", 1), host(F.col("url")), F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(.*)", 1))
    return links.select("url", followed(base, "target").alias("target")).where("target like '%://%'")


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of urls (address, host, path) that a rule fits, with that rule and its verdict.

    rules has the columns host, path and verdict ('allow' or 'block').  A rule
    fits its host and all subdomains where the path starts with the rule's.
    The longest rule wins; of two equally long ones, the one that allows.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = urls.select("address", "path", F.explode(suffixes).alias("suffix"))
    rule = F.concat(rules["host"], rules["path"])
    rank = F.struct(F.length(rule), (F.lit("block") != rules["verdict"]).alias("allows"), rule.alias("rule"), rules["verdict"])
    fits = (named["suffix"] == rules["host"]) & named["path"].startswith(rules["path"])
    best = named.join(rules, fits).groupBy("address").agg(F.max(rank).alias("best"))
    return best.select("address", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, default: str = "allow") -> DataFrame:
    """pages with the columns host, path, rule and verdict for the column url.

    links has the columns url and target.  An address that no rule fits gets
    'block' if one of its aliases is blocked and none is allowed by a rule,
    else default.  A null url or one without :// has an empty host and path,
    and gets default.  Every row of pages stays once; columns of the names
    that are added are replaced.
    """
    url = F.col("url")
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host(url), "path": path(url), "_address": address(url)})
    ends = links.select(F.inline(F.array(F.struct("url"), F.struct(F.col("target").alias("url")))))
    named = ends.select(address(url).alias("address"), host(url).alias("host"), path(url).alias("path"))
    addresses = pages.select(F.col("_address").alias("address"), "host", "path").union(named).distinct()
    explicit = stored(ruled(addresses, rules))

    classes = connected_components(links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b")))
    judged = classes.join(explicit, classes["node"] == explicit["address"]).groupBy("component").agg(F.min("verdict").alias("inherited"))
    aliases = classes.join(judged, "component").select(F.col("node").alias("address"), "inherited")
    verdicts = explicit.join(aliases, "address", "full").withColumnRenamed("address", "_address")
    found = pages.join(verdicts, "_address", "left").drop("_address")
    return found.withColumn("verdict", F.coalesce("verdict", "inherited", F.lit(default))).drop("inherited")
