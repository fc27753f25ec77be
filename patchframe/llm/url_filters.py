"""Host and path rules for crawled pages, carried over to their redirect aliases."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.llm.components import connected_components, written


class Rule(NamedTuple):
    """A decision for a host with its subdomains, below a path prefix; written ``host/path``."""

    action: str
    place: str


#: The rules of the standard crawl filter.
CRAWL_RULES = (
    Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"), Rule("block", "com/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or one without ``://``."""
    begin = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits as a struct of ``action`` and ``place``, else null."""
    found = F.lit(None).cast("struct<action:string,place:string>")
    for rule in sorted(set(rules), key=lambda r: (len(r.place), len(r.place.partition("/")[0]), r.action == "allow")):
        name, slash, rest = rule.place.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        value = F.struct(F.lit(rule.action).alias("action"), F.lit(rule.place).alias("place"))
        found = F.when(fits, value).otherwise(found)  # later, so longer, rules come first
    return found


def address(url: Column) -> Column:
    """The URL without its fragment, which is never sent to a server."""
    return F.regexp_replace(url, r"(?s)#.*$", "")


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical links and refresh redirects in the pages' HTML, as ``source`` and ``target`` addresses."""
    html = F.col("html")
    canonical = F.regexp_extract(html, r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract(html, r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    targets = F.array(F.regexp_extract(canonical, r"(?is)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)", 1),
                      F.regexp_extract(refresh, r"(?is)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)", 1))
    url = F.col("url")
    scheme, site = F.regexp_extract(url, r"^[^:/?#]*:", 0), F.regexp_extract(url, r"^[^:/?#]*://[^/?#]*", 0)
    folder = F.regexp_extract(F.regexp_replace(url, r"(?s)[?#].*$", ""), r"(?s)^[^:/?#]*://[^/]*(?:/.*/|/)?", 0)
    link = F.col("link")
    full = (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(scheme, link))
            .when(link.startswith("/"), F.concat(site, link)).otherwise(F.concat(folder, link)))
    return (pages.where(url.contains("://") & (F.lower(html).contains("canonical") | F.lower(html).contains("refresh")))
            .select("url", F.explode(targets).alias("link")).where(link != "")
            .select(address(url).alias("source"), address(full).alias("target")))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = CRAWL_RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Decide for every page whether to keep it.

    A page that a rule fits follows its longest rule.  Any other page follows the pages it
    is an alias of: all addresses connected by canonical links, refresh redirects and the
    ``redirects`` of a crawl log (columns ``source`` and ``target``) count as one; if a
    rule allows one of them the page is allowed, else if a rule blocks one it is blocked,
    and without any rule it is allowed.  Returns ``page_id``, ``host``, ``path``, ``rule``
    (null if none fits) and ``verdict``, one row per row of ``pages``; a null URL has an
    empty host, no rule, no aliases, and is allowed.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(address(F.col("source")).alias("source"),
                                                   address(F.col("target")).alias("target")))
    groups = connected_components(links, "source", "target")
    action = matching_rule(*url_parts(F.col("node")), rules).getField("action")
    groups = groups.withColumn("action", action)
    decided = groups.where("action IS NOT NULL").groupBy("component").agg(F.min("action").alias("inherited"))
    aliases = written(groups.join(decided, "component").select(F.col("node").alias("alias"), "inherited"), "aliases")
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "found", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(aliases, address(F.col("url")) == F.col("alias"), "left").select(
        "page_id", "host", "path", F.col("found.place").alias("rule"),
        F.coalesce("found.action", "inherited", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all pages of the crawl by the standard rules."""
    return judge_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
