"""Allow and block decisions for URLs, spread over pages that are the same page.

A rule names a host and the start of a path; it fits its host and all
subdomains, and the longest fitting rule decides. Redirects and canonical
links tie addresses of one page together: connected components over those
links carry a block to every address without a rule of its own, so a blocked
page cannot stay under another name. A URL that a rule allows stays allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.components import connected_components
from ledgerlift.llm.staging import Stage
from ledgerlift.session import bounded_broadcast

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

HOST_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _without_dots(path: Column) -> Column:
    """A path from ``/`` on with its ``.`` and ``..`` segments followed."""
    segments = F.split(F.substr(path, F.lit(2)), "/")
    one_less = lambda names: F.slice(names, 1, F.greatest(F.size(names) - 1, F.lit(0)))
    step = lambda names, name: F.when(name == ".", names).when(name == "..", one_less(names)).otherwise(F.concat(names, F.array(name)))
    followed = F.aggregate(segments, F.array().cast("array<string>"), step)
    ending = F.when(path.rlike(r"/\.\.?\z"), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return F.when(path.rlike(r"/\.\.?(/|\z)"), F.concat(F.lit("/"), F.array_join(F.concat(followed, ending), "/"))).otherwise(path)


def _address(url: Column) -> Column:
    """One spelling for all URLs that ask a server for the same thing.

    Scheme and host are in small letters, the scheme's own port and the
    fragment are left out, an empty path is ``/`` and dots in it are followed.
    Text without ``://`` stays as it is.
    """
    scheme = F.translate(F.regexp_extract(url, r"(?s)^(.*?)://", 1), CAPITALS, SMALL)
    port = F.when(scheme == "http", r":(80)?\z").when(scheme == "https", r":(443)?\z").otherwise(r":\z")
    path = url_path(url)
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    whole = F.concat(scheme, F.lit("://"), F.regexp_replace(url_host(url), port, F.lit("")), F.when(path == "", "/").otherwise(_without_dots(path)), query)
    return F.when(url.contains("://"), whole).otherwise(url)


def _attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", 1)
    return F.trim(F.replace(F.regexp_replace(value, r"""^["']|["']$""", ""), F.lit("&amp;"), F.lit("&")))


def _resolved(link: Column, base: Column) -> Column:
    """``link`` as an absolute URL, relative to the page ``base``."""
    scheme = F.regexp_extract(base, r"(?s)^(.*?:)//", 1)
    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    joined = F.when(folder.endswith("/"), F.concat(folder, link)).otherwise(F.concat(folder, F.lit("/"), link))
    return (
        F.when(link.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.rlike(r"^[?#]"), F.concat(F.regexp_extract(base, r"(?s)^(.*?://[^?#]*)", 1), link))
        .when(link != "", joined)
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``a``, ``b``: each page's address and the one its canonical link or redirect names.

    Pages without HTML, URL or such a tag give no rows. Only ``http`` and
    ``https`` targets count.
    """
    canonical = F.regexp_extract("html", r"""(?is)<link\b(?=[^>]*\srel\s*=\s*["']?canonical\b)[^>]*>""", 0)
    refresh = F.regexp_extract("html", r"""(?is)<meta\b(?=[^>]*\shttp-equiv\s*=\s*["']?refresh\b)[^>]*>""", 0)
    target = F.regexp_extract(_attribute(refresh, "content"), r"""(?is)url\s*=\s*["']?([^"']*)""", 1)
    links = F.explode(F.array(_attribute(canonical, "href"), F.trim(target)))
    found = pages.where("url IS NOT NULL AND html IS NOT NULL").select("url", links.alias("link")).where("link <> ''")
    pairs = found.select(_address(F.col("url")).alias("a"), _address(_resolved(F.col("link"), F.col("url"))).alias("b"))
    return pairs.where(F.col("b").rlike("(?i)^https?://") & (F.col("a") != F.col("b"))).distinct()


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url`` with the ``rule`` and its ``action`` that decide it; URLs without a fitting rule are left out.

    ``rules`` has ``host``, ``path`` and ``action``. Of rules equally long,
    ``allow`` wins. Null URLs have no rule.
    """
    longest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    parts = F.slice(F.split("host", r"\."), -longest, longest) if longest else F.array(F.lit(""))
    names = F.split("host", r"\.")
    parts = F.when(F.size(names) > longest, F.slice(names, F.lit(-longest), F.lit(longest))).otherwise(names)
    split = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    named = split.select("url", "path", parts.alias("names"))
    suffix = F.transform(F.sequence(F.lit(1), F.size("names")), lambda i: F.array_join(F.slice("names", i, F.size("names")), "."))
    fits = named.select("url", "path", F.explode(suffix).alias("host"))
    listed = bounded_broadcast(rules.select("host", F.col("path").alias("start"), "action"))
    fits = fits.join(listed, "host").where(F.startswith("path", "start"))
    rule = F.concat("host", "start")
    best = F.max(F.struct(F.length(rule).alias("n"), (F.col("action") == "allow").alias("allowed"), rule.alias("rule")))
    chosen = fits.groupBy("url").agg(best.alias("best"))
    return chosen.select("url", "best.rule", F.when(F.col("best.allowed"), "allow").otherwise("block").alias("action"))


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` without their HTML, with ``host``, ``path``, ``rule``, ``verdict`` and ``reason``.

    ``reason`` is ``rule``, ``alias`` (another address of the page is
    blocked) or ``default`` (allowed). Null or malformed URLs have an empty
    host and path and are allowed. Repeated pages get equal verdicts; columns
    with these names are replaced.
    """
    stage = Stage(pages.sparkSession, "urls")
    links = stage.write(page_links(pages))
    own = pages.select("url").distinct()
    decided = stage.write(matched_rules(own, rules))
    groups = stage.write(connected_components(links))
    linked = matched_rules(groups.select(F.col("node").alias("url")), rules)
    blocked = groups.join(linked.where("action = 'block'"), groups["node"] == linked["url"]).select("component").distinct()
    aliases = groups.join(blocked, "component", "left_semi").select(F.col("node").alias("_alias"))

    kept = pages.drop("html", "host", "path", "rule", "verdict", "reason")
    ruled = decided.select(F.col("url").alias("_url"), "rule", "action")
    rows = kept.join(ruled, kept["url"] == F.col("_url"), "left")
    rows = rows.join(aliases, _address(F.col("url")) == F.col("_alias"), "left")
    alias = F.col("_alias").isNotNull()
    return rows.select(
        *kept.columns,
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("action", F.when(alias, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("rule").isNotNull(), "rule").when(alias, "alias").otherwise("default").alias("reason"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page with the rule that decides it and the verdict."""
    rules = spark.createDataFrame(HOST_RULES, "host string, path string, action string")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return judge_pages(pages, rules).drop("url")
