"""Rule-based URL filtering that also blocks the aliases of blocked pages.

Redirects and canonical links form a graph whose connected components are groups of aliases. A
block on one URL propagates through its component unless a rule explicitly allows. Only built-in
functions are used, and only URLs are shuffled, never HTML.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
)

from saleday.llm.text import ascii_lower, let
from saleday.llm.urls import resolve_link, normalize_url, url_host, url_path
from saleday.operators.components import connected_components
from saleday.operators.joins import lookup
from saleday.sources.scratch import scratch_scope, write_scratch_table

_CANONICAL_TAG = r"""(?i)<link\s[^<>]*?(?<![\w-])rel\s*=\s*["']?canonical\b[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta\s[^<>]*?http-equiv\s*=\s*["']?refresh\b[^<>]*>"""
_LINK_IN_TAG = r"""(?i)(?<![\w-])(?:href|url)\s*=\s*["']?\s*([^"'\s>]+)"""
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


def create_rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    """Rules written like {"example.org/es/": "block"}, as rows of (host, path, verdict)."""
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    parts = [(*rule.partition("/"), verdict) for rule, verdict in rules.items()]
    rows = [
        struct(lit(host), lit(slash + path), lit(v)) for host, slash, path, v in parts
    ]
    array_type = "array<struct<host: string, path: string, verdict: string>>"
    return spark.tvf.inline(array(*rows).cast(array_type))


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    default: str = "allow",
) -> DataFrame:
    """Evaluate each (page_id, url, html) row against any number of (host, path, verdict) rules.

    A rule matches its host and all subdomains when its path is a prefix of the URL's. The longest
    match wins; ties go to `allow`, then to the lexicographically greatest rule. An unmatched page
    inherits from its aliases: it is allowed if a rule allows any of them, else blocked if a rule
    blocks any, else it gets `default`. Aliases come from the pages' canonical links and meta
    refreshes, and from `redirects` (url, target); they need not appear in `pages`.

    Returns per row: `page_id`, `url`, `host`, `path`, the matching `rule` or null, `verdict`, and
    `alias_rule` if the verdict was inherited. A URL that is null or lacks `://` has an empty host
    and path, no rule and no aliases; null HTML has no links. Rows with the same normalized URL
    share a verdict. Other columns are ignored.
    """
    url = col("url")
    page_urls = pages.select("page_id", url, normalize_url(url).alias("node"))
    with scratch_scope() as retain:
        components = connected_components(alias_edges(pages, redirects))
        all_urls = page_urls.select("node").union(components.select("node"))
        matched = write_scratch_table(_match_rules(all_urls, rules))
        verdicts = retain(
            matched.unionByName(
                _propagate_alias_verdicts(components, matched), allowMissingColumns=True
            )
        )
    return lookup(page_urls, verdicts, ["node"], spread_by=["page_id"]).select(
        "page_id",
        url,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
        "alias_rule",
    )


def alias_edges(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Return normalized URL pairs (a, b) where a redirects to b or declares b as canonical.

    All of a page's canonical links and meta refreshes are included.
    """

    def extract_links(html: Column) -> Column:
        patterns = (_CANONICAL_TAG, _REFRESH_TAG)
        tags = concat(
            *(regexp_extract_all(html, lit(pattern), 0) for pattern in patterns)
        )
        return array_remove(
            transform(tags, lambda t: regexp_extract(t, _LINK_IN_TAG, 1)), ""
        )

    links = explode_outer(
        let(regexp_replace("html", _COMMENT_OR_SCRIPT, ""), extract_links)
    )
    edges = pages.select("url", links.alias("target"))
    edges = edges.withColumn("target", replace("target", lit("&amp;"), lit("&")))
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target"))
    url, target = col("url"), col("target")
    return (
        edges.filter(target.isNotNull())
        .select(normalize_url(url).alias("a"), resolve_link(url, target).alias("b"))
        .filter((url_host(col("a")) != "") & (url_host(col("b")) != ""))
        .distinct()
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority `rule` and its `verdict` for each URL that matches a rule.

    The join key is a host suffix plus the path truncated to each of that domain's rule prefix
    lengths. This avoids comparing a URL against every rule for its host.
    """
    node = col("node")

    def build_domain_suffixes(labels: Column) -> Column:
        return transform(
            labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
        )

    domains = explode(let(split(url_host(node), r"\."), build_domain_suffixes))
    domain_rules = rules.filter("host != ''").select(
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    lengths = domain_rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    prefixes = explode(transform("lengths", lambda length: left("path", length)))
    url_domains = urls.select(
        node, url_path(node).alias("path"), domains.alias("domain")
    )
    candidates = lookup(
        url_domains, lengths, ["domain"], spread_by=["node"], how="inner"
    ).select(node, "domain", prefixes.alias("prefix"))
    matches = lookup(
        candidates, domain_rules, ["domain", "prefix"], spread_by=["node"], how="inner"
    )
    matches = matches.withColumn("rule", concat("domain", "prefix"))
    return _select_highest_priority_rule(
        matches, "node", F.length("rule"), col("verdict") == "allow"
    )


def _propagate_alias_verdicts(components: DataFrame, matched: DataFrame) -> DataFrame:
    """Return the inherited `verdict` and `alias_rule` for unmatched URLs with a matched alias."""
    members = write_scratch_table(components.join(matched, "node", "left"))
    has_rule = col("rule").isNotNull()
    verdicts = _select_highest_priority_rule(
        members.filter(has_rule), "component", col("verdict") == "allow"
    )
    unmatched = members.filter(~has_rule).select("node", "component")
    return lookup(
        unmatched, verdicts, ["component"], spread_by=["node"], how="inner"
    ).select("node", "verdict", col("rule").alias("alias_rule"))


def _select_highest_priority_rule(
    df: DataFrame, key: str, *priority_columns: Column
) -> DataFrame:
    top_rule = F.max(struct(*priority_columns, "rule", "verdict")).alias("winner")
    return df.groupBy(key).agg(top_rule).select(key, "winner.rule", "winner.verdict")
