"""Allow and block decisions for web pages, shared by all addresses of the same page.

Redirects and canonical links say that two addresses are one page. Their connected components
carry a block from any address to the ones that no rule names; an explicit allow anywhere in
the component comes first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.llm.components import connected_components
from caisse.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TAG = r"(?is)<{}\b[^>]{{0,2000}}>"


@dataclass(frozen=True)
class Rule:
    """A decision for a host with its subdomains, below one path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def _rest(url: Column) -> Column:
    return F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))


def host_of(url: Column) -> Column:
    """The part between ``://`` and the path, in lower case; empty for null and other texts."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def page_key(url: Column) -> Column:
    """One spelling for addresses that servers redirect to each other as a matter of course.

    Scheme, fragment, tracking parameters, a leading ``www.`` or ``m.``, and a last slash or
    ``.html`` make no difference. Null when there is no host.
    """
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(?:/|/index\.html?|\.html?)$", "")
    query = F.split(F.regexp_extract(url, r"^[^#?]*\?([^#]*)", 1), "&")
    query = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike("^(?:utm_[a-z]+|ref)=")))
    return F.when(host != "", F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise("")))


def _first_match(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, with its verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def alias_links(pages: DataFrame) -> DataFrame:
    """(``a``, ``b``): keys of addresses that a canonical link or an immediate redirect declares the same."""
    canonical = F.filter(F.regexp_extract_all("html", F.lit(_TAG.format("link")), F.lit(0)), lambda t: t.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"))
    refresh = F.filter(F.regexp_extract_all("html", F.lit(_TAG.format("meta")), F.lit(0)), lambda t: t.rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"))
    targets = F.concat(
        F.transform(canonical, lambda t: F.regexp_extract(t, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)),
        F.transform(refresh, lambda t: F.regexp_extract(t, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)),
    )
    declared = F.col("html").rlike("(?i)canonical|http-equiv") & F.col("url").contains("://")
    links = pages.where(declared).select("url", F.explode(targets).alias("target"))
    whole = F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target")).when(
        F.col("target").startswith("/"), F.concat(F.lit("http://"), host_of(F.col("url")), "target")).otherwise(F.col("target"))
    return links.select(page_key(F.col("url")).alias("a"), page_key(whole).alias("b"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, links: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row of ``pages``.

    ``links`` adds known redirects (``a``, ``b``: page keys) to those found in ``html``. A page that
    no rule names takes the verdict of its other addresses: allow if one is explicitly allowed,
    else block if one is blocked, else allow. Rows without a host are allowed.
    """
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), page_key(url).alias("key"))
    judged = judged.withColumn("match", _first_match(rules, F.col("host"), F.col("path")))
    edges = alias_links(pages)
    components = connected_components(edges if links is None else edges.unionByName(links))
    named = judged.where("match is not null and key is not null").groupBy("key").agg(F.min("match.verdict").alias("verdict"))
    rooted = named.join(components, F.col("key") == F.col("node"), "left").select(F.coalesce("component", "key").alias("component"), "verdict")
    groups = rooted.groupBy("component").agg(F.min("verdict").alias("shared"))  # "allow" sorts before "block"
    spread = components.join(groups, "component").select(F.col("node").alias("key"), "shared")
    single = groups.join(components.select("component").distinct(), "component", "left_anti").select(F.col("component").alias("key"), "shared")
    return judged.join(spread.unionByName(single), "key", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", "shared", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page with the rule that names it and the decision for it."""
    return judge_pages(read_table(spark, folder, "pages"))
