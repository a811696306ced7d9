"""Block and allow rules for URLs, carried over to their aliases.

Pages that redirect or declare a canonical address are the same page under
several URLs.  Connected components of these links share a block decision,
unless one of their URLs is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.llm.components import connected_components
from bookguard.sources.io import stage_result
from bookguard.sources.tables import read_source

# Host and path prefix of each rule, and its verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def _lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain and whose path starts ``path``; else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(f"/{start}"))
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def url_query(url: Column) -> Column:
    """The query string with its ``?``, up to ``#`` or the end; else, or if nothing follows the ``?``, empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1), F.lit(""))


def page_name(host: Column, path: Column, query: Column) -> Column:
    """One name for the usual spellings of an address: with and without www, a closing slash or an index page."""
    bare = F.regexp_replace(host, r"^www\.|:(80|443)$", "")
    return F.concat(bare, F.lit("/"), F.regexp_replace(path, r"(?s)^/+|/+$|(^|/)index\.html?$", ""), query)


def _without_dots(path: Column) -> Column:
    """``path`` with its segments ``.`` and ``..`` carried out."""
    parts = F.slice(F.split(path, "/"), 2, F.greatest(F.size(F.split(path, "/")) - 1, F.lit(0)))
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
    step = lambda done, x: F.when(x == "..", up(done)).when(x == ".", done).otherwise(F.concat(done, F.array(x)))
    plain = F.concat(F.lit("/"), F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/"))
    closed = F.when(path.rlike(r"(?s)/\.\.?$") & ~F.endswith(plain, F.lit("/")), F.concat(plain, F.lit("/"))).otherwise(plain)
    return F.when(path.rlike(r"(?s)/\.\.?(/|$)"), closed).otherwise(path)


def resolve(url: Column, host: Column, path: Column, query: Column) -> tuple[Column, Column, Column]:
    """Host, path and query of the link ``url`` on the page with the given ones; the host is null for schemes without one, such as mailto."""
    scheme = url.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:")
    full = F.when(F.startswith(url, F.lit("//")), F.concat(F.lit("http:"), url)).when(url.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), url)
    own = F.regexp_extract(url, r"(?s)^([^?#]*)", 1)
    folder = F.regexp_replace(F.when(path == "", "/").otherwise(path), r"(?s)[^/]*$", "")
    near = F.when(own == "", path).when(F.startswith(own, F.lit("/")), own).otherwise(F.concat(folder, own))
    new_query = F.when((own == "") & ~F.startswith(url, F.lit("?")), query).otherwise(url_query(url))
    return (
        F.when(full.isNotNull(), url_host(full)).when(~scheme, host),
        _without_dots(F.when(full.isNotNull(), url_path(full)).otherwise(near)),
        F.when(full.isNotNull(), url_query(full)).otherwise(new_query),
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) from each page (host, path, query, name, html) to the pages that it names as canonical or redirects to."""
    found = F.explode(F.concat(F.regexp_extract_all("html", F.lit(CANONICAL), 1), F.regexp_extract_all("html", F.lit(REFRESH), 1)))
    links = pages.where("name <> '/'").select("host", "path", "query", F.col("name").alias("a"), found.alias("url"))
    # Links write & as &amp; in html.
    url = F.regexp_replace("url", "&(amp|#38|#x26);", "&")
    host, path, query = resolve(url, F.col("host"), F.col("path"), F.col("query"))
    return links.select("a", page_name(host, path, query).alias("b")).where("b is not null")


def judge_urls(pages: DataFrame, redirects: DataFrame | None = None, rules: dict[str, str] = URL_RULES) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict.

    A URL that a rule fits gets that rule's verdict.  Any other is blocked if an
    alias is blocked and none is allowed, and else allowed.  ``redirects``
    (from_url, to_url) adds links observed while crawling to those in the html.
    URLs without ``://`` or null have an empty host and path, fit no rule and are
    no page's alias.  Other columns are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    query = F.when(F.contains("url", F.lit("://")), url_query(F.col("url"))).otherwise("")
    named = pages.select("page_id", host.alias("host"), path.alias("path"), query.alias("query"), "html")
    named = named.withColumn("name", page_name(F.col("host"), F.col("path"), F.col("query")))
    links = alias_links(named)
    if redirects is not None:
        ends = [page_name(url_host(F.col(c)), url_path(F.col(c)), url_query(F.col(c))) for c in ("from_url", "to_url")]
        links = links.union(redirects.select(*ends))
    components = connected_components(links)
    judged = named.select("page_id", "host", "path", "name", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"))
    own = F.lit(None).cast("string")
    for verdict in ("block", "allow"):
        own = F.when(F.col("rule").isin([r for r, v in rules.items() if v == verdict]), verdict).otherwise(own)
    judged = judged.withColumn("own", own).join(components, judged["name"] == components["node"], "left")
    judged = stage_result(judged.withColumn("group", F.coalesce("component", "name")).drop("component", "node"), "judged-urls")
    # Only groups with a decision matter; allow wins within a group.
    decided = judged.where("own is not null and name <> '/'").groupBy("group").agg(F.min("own").alias("shared"))
    verdict = F.coalesce("own", "shared", F.lit("allow"))
    return judged.join(decided, "group", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def judge_urls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts for the URLs of the table ``pages``."""
    return judge_urls(read_source(spark, source_dir, "pages"))
