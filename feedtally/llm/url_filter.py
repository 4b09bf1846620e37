"""Blocking URLs by rule, and with them every address that leads to the same page.

Redirects and canonical links say that two addresses are one page. The connected components of
those links are classes of aliases, and a block on any member spreads to the whole class, except
to members that a rule explicitly allows. Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.rows import evaluate_once
from feedtally.graph.components import find_connected_components
from feedtally.llm.rows import join_results
from feedtally.llm.urls import (
    canonicalize_url,
    extract_url_host,
    extract_url_path,
    resolve_url,
)
from feedtally.llm.words import lower_ascii
from feedtally.operators.joins import lookup_join
from feedtally.sources.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"

# The HTTP statuses that send a client on to the address in `Location`.
REDIRECT_STATUS_CODES = (301, 302, 303, 307, 308)

# Comments and scripts are matched only so that tags inside them are passed over.
_LINKING_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:base|link|meta)\s[^<>]*)>)"
_CANONICAL_ENTRY = (
    r'(?i)<([^<>]*)>[^<]*?;\s*rel\s*=\s*(?:"(?:[^"]*\s)?)?canonical(?![^\s";,])'
)


def classify_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Judge each row's `url` by the rules and, where none fits, by its aliases.

    `rules` has `host`, `path` and `action` ("allow" or "block"). A rule fits its host and all
    subdomains if the URL's path starts with its own. The longest rule wins; in a tie, allow wins.
    Rules without a host or a known action are ignored, and a null path fits every path.
    `links` has `url` and `target`, as from `declared_links`, `served_links` or a crawler's log. Its
    addresses need not be pages. Cycles, repeats, nulls and addresses off the web are harmless.

    Adds `host`, `path`, the winning `rule` or null, the `verdict`, and for a URL that is blocked
    as an alias `blocked_via`, the least address of its class that a rule blocks. A null or
    malformed URL has an empty host and path and is allowed. Repeated rows get the same result.
    Other columns pass through, unless they have one of these five names.
    """
    with Scratch(pages.sparkSession) as scratch:
        links = scratch.table(links.select("url", "target").dropna())
        mentioned = pages.select("url").union(
            links.select(F.explode(F.array("url", "target")))
        )
        addresses = scratch.table(_with_canonical_forms(mentioned))
        edges = links.select(
            canonicalize_url(F.col("url")), canonicalize_url(F.col("target"))
        )
        roots = find_connected_components(edges.toDF("node", "other").dropna())
        ruled = scratch.table(
            addresses.join(
                _find_best_matching_rules(
                    addresses, scratch.table(_normalize_rules(rules))
                ),
                "url",
                "left",
            )
            .join(roots, "node", "left")
            .select("url", "rule", "action", F.coalesce("root", "node").alias("root"))
        )
        blocked = ruled.where(F.col("action") == BLOCK).groupBy("root")
        causes = scratch.table(blocked.agg(F.min("url").alias("cause")))
        inherited = F.when(F.col("action").isNull(), F.col("cause"))
        verdicts = materialize(
            lookup_join(ruled, causes, ["root"], "left").select(
                "url",
                "rule",
                F.coalesce("action", F.when(inherited.isNotNull(), BLOCK)).alias(
                    "verdict"
                ),
                inherited.alias("blocked_via"),
            )
        )
    url = F.col("url")
    split = pages.withColumns(
        {"host": extract_url_host(url), "path": extract_url_path(url)}
    )
    judged = join_results(split, verdicts, {"url": url})
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(ALLOW)))


def extract_html_aliases(pages: DataFrame) -> DataFrame:
    """`url` and `target` of each canonical link and refresh redirect in the pages' `html`.

    Relative links start from the page's `<base>`, if it has one. Null html declares nothing.
    """
    tag, url = F.col("tag"), F.col("url")
    found = evaluate_once(F.regexp_extract_all("html", F.lit(_LINKING_TAGS), 1))
    bases = F.filter("tags", lambda one: one.rlike(r"(?is)^base\b.*\shref\s*="))
    tags = (
        pages.select("url", found.alias("tags"))
        .select("url", "tags", F.get(bases, 0).alias("base"))
        .select("url", "base", F.explode("tags").alias("tag"))
        .where(tag.rlike("(?i)canonical|refresh"))
    )
    is_canonical = _extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
    is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    refreshed = _extract_refresh_url(_extract_attribute(tag, "content"))
    link = F.when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, refreshed
    )
    based = tags.withColumn(
        "base", evaluate_once(_extract_attribute(F.col("base"), "href"))
    )
    return _resolve_links(
        based, F.array(link), F.coalesce(resolve_url(url, F.col("base")), url)
    )


def extract_header_aliases(
    responses: DataFrame, redirects: Collection[int] = REDIRECT_STATUS_CODES
) -> DataFrame:
    """`url` and `target` of each redirect and canonical link that a server sent as a header.

    `responses` has `url`, `status` and `headers`, as from `warc.parse_records`. `Location` counts
    under the statuses in `redirects`; pass (301, 308) to trust only permanent moves. `Refresh` and
    a canonical `Link` count on a successful response, since error pages often all name the home
    page. Rows with a null give no link, repeated rows repeat theirs, and other columns are ignored.
    """
    name = F.lower("name")
    value = F.col("value")
    status = F.col("status")
    is_success = status.between(200, 299)
    links = (
        F.when(status.isin(list(redirects)) & (name == "location"), F.array(value))
        .when(is_success & (name == "refresh"), F.array(_extract_refresh_url(value)))
        .when(
            is_success & (name == "link"),
            F.regexp_extract_all(value, F.lit(_CANONICAL_ENTRY)),
        )
    )
    headers = responses.select("url", "status", F.inline("headers")).dropna()
    return _resolve_links(headers, links, F.col("url"))


def _resolve_links(rows: DataFrame, links: Column, base: Column) -> DataFrame:
    """`url` and `target` for each of a row's `links` that is not empty."""
    listed = rows.select("url", base.alias("base"), F.explode(links).alias("link"))
    target = resolve_url(F.col("base"), F.trim("link")).alias("target")
    return listed.where(F.trim("link") != "").select("url", target)


def _extract_refresh_url(refresh: Column) -> Column:
    return F.regexp_extract(
        refresh, r"""(?i)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""", 1
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    quoted = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    value = F.regexp_replace(quoted, r"""^["']|["']$""", "")
    return F.replace(F.trim(value), F.lit("&amp;"), F.lit("&"))


def _with_canonical_forms(mentioned: DataFrame) -> DataFrame:
    """Each distinct `url` with its `node` of the graph. Nodes count as addresses too.

    So a rule also catches spellings that hide its host or path, such as `host.:80/x/../path`.
    """
    node = F.coalesce(canonicalize_url(F.col("url")), "url")
    addresses = mentioned.dropna().select(F.explode(F.array("url", node)).alias("url"))
    return addresses.distinct().withColumn("node", node)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    known = rules.where((F.col("host") != "") & F.col("action").isin(ALLOW, BLOCK))
    return known.select(
        lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "action",
    ).distinct()


def _find_best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """`url`, `rule` and `action` of the addresses that a rule fits.

    Both joins are on equality: first each parent domain finds the lengths that its rules' paths
    have, then the URL's prefixes of those lengths find the rules.
    """
    most_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = [
        F.substring_index("host", ".", -labels) for labels in range(1, most_labels + 1)
    ]
    url = F.col("url")
    hosts = addresses.select("url", evaluate_once(extract_url_host(url)).alias("host"))
    parents = hosts.select(
        "url", F.explode(F.array_distinct(F.array(*domains))).alias("domain")
    )
    lengths = rules.select("domain", F.length("prefix").alias("length")).distinct()
    prefixes = lookup_join(parents, lengths, ["domain"]).select(
        "url", "domain", F.left(extract_url_path(url), F.col("length")).alias("prefix")
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action"
    )
    fitting = lookup_join(prefixes, rules, ["domain", "prefix"])
    best = fitting.groupBy("url").agg(F.max(precedence).alias("best"))
    return best.select("url", "best.rule", "best.action")
