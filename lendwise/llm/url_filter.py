"""Allow and block decisions for URLs, also for their aliases.

Rules name a host, with its subdomains, and the start of a path; the longest
rule that fits decides. URLs without a rule take the decision of their aliases:
pages that redirect to each other or name the same canonical address form one
component, in which an allowed address outweighs blocked ones.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.components import connected_components

#: Query parameters that say where a visitor came from and do not change the page.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)"


def url_host(url: Column) -> Column:
    """Host behind the first ``://``, with A-Z in lower case; empty for null and for other texts."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _query(url: Column) -> Column:
    """The query without tracking parameters."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    return F.regexp_replace(F.regexp_replace(query, rf"(?:^|&){TRACKING}=[^&]*", ""), "^&", "")


def clean_url(url: Column) -> Column:
    """The URL with its host in lower case and without fragment and tracking parameters."""
    query = _query(url)
    return F.concat(F.regexp_extract(url, r"(?s)^(.*?://)", 1), url_host(url), url_path(url), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges from a page's URL to the addresses that it declares as its own (``source``, ``target``).

    These are canonical links and immediate redirects in the HTML, and the URL
    itself. All are written as ``clean_url`` does.
    """
    tag = F.regexp_extract(html, r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    meta = F.regexp_extract(html, r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    declared = F.array(F.regexp_extract(tag, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1), F.regexp_extract(meta, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    scheme = F.regexp_extract(url, r"(?s)^(.*?://)", 1)
    base = F.concat(scheme, url_host(F.col(url)))
    full = F.transform(declared, lambda t: F.when(t.startswith("//"), F.concat(F.lit("http:"), t)).when(t.startswith("/"), F.concat(base, t)).when(t.contains("://"), t))
    targets = F.explode(F.array_distinct(F.transform(F.concat(full, F.array(F.col(url))), clean_url)))
    return pages.where(F.col(url).contains("://")).select(F.col(url).alias("source"), targets.alias("target")).where("target IS NOT NULL AND source <> target").distinct()


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each URL: ``url``, ``rule`` (host and path) and ``verdict``, for URLs that have one.

    At equal length, the more specific host wins.
    """
    parts = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).where("host <> ''")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    fits = parts.withColumn("rule_host", F.explode(suffixes)).join(named, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    return fits.groupBy("url").agg(F.max(F.struct(F.length(rule), F.length("rule_host"), rule.alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best")).select("url", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame, page_id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """A verdict for every row of ``pages``.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``;
    ``links`` has ``source`` and ``target`` URLs of redirects and canonical
    links. Returns ``page_id``, ``host``, ``path``, ``rule`` (null without one)
    and ``verdict``. Pages without a rule are allowed if an alias is allowed by a
    rule, else blocked if one is blocked, else they get ``default``; so do null
    URLs and texts that are none.
    """
    pages = pages.select(F.col(page_id), F.col(url).alias("url"))
    groups = connected_components(links.select(F.col("source").alias("a"), F.col("target").alias("b")))
    urls = pages.select("url").where("url IS NOT NULL").union(groups.select("node")).union(groups.select("component")).distinct()
    ruled = fitting_rules(urls, rules)
    members = groups.union(groups.select("component", "component").distinct()).toDF("url", "component")
    decided = members.join(ruled, "url").groupBy("component").agg(F.min("verdict").alias("inherited"))
    aliases = members.join(decided, "component").select("url", "inherited")
    judged = pages.join(ruled, "url", "left").join(aliases, "url", "left")
    return judged.select(page_id, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule", F.coalesce("verdict", "inherited", F.lit(default)).alias("verdict"))
