"""Allow or block pages by URL, propagating blocks to aliases of blocked pages.

Redirects and canonical links make addresses (normalized URLs) aliases of each other. An address
with no matching rule is blocked if a chain of aliases connects it to a blocked one. An explicitly
allowed address stays allowed and does not propagate blocks, so linking to an allowed site cannot
block its other aliases.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    right,
    split,
    udf,
)

from farebox.llm.frames import lower_ascii, steps
from farebox.plans.graphs import connected_components
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.tables import union_all

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
# The maximum DNS hostname length, which also limits the host of a rule.
MAX_HOST_LENGTH = 253

COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
CANONICAL_TAG_PATTERN = r"""(?i)<link\s(?=[^<>]*?\brel\s*=\s*["']?canonical\b)[^<>]*"""
CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
REFRESH_TAG_PATTERN = (
    r"""(?i)<meta\s(?=[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*"""
)
REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s]*)"""


def extract_host(url: Column) -> Column:
    return lower_ascii(regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, 2)


def address_of(url: Column) -> Column:
    """Normalize a URL to HTTPS, dropping user info, default port, tracking parameters and fragment.

    Returns null for a URL without a host.
    """
    host = regexp_replace(extract_host(url), r"^.*@|\.?(:80|:443)?$", "")
    params = split(regexp_extract(url, URL_PARTS_PATTERN, 3), "&")
    query = array_join(
        F.filter(params, lambda param: ~param.rlike(TRACKING_PARAM_PATTERN)), "&"
    )
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    resource = concat_ws("?", path, nullif(query, lit("")))
    return concat(lit("https://"), nullif(host, lit("")), resource)


def _resolve_url(base: str | None, target: str) -> str | None:
    try:
        return urljoin(base or "", unescape(target))
    except ValueError:
        return None


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return (`url`, `target`) for each page's first canonical link and first meta refresh."""
    candidates = pages.where("html RLIKE '(?i)canonical|refresh'")
    cleaned = candidates.select(
        "url", regexp_replace("html", COMMENT_OR_SCRIPT_PATTERN, "").alias("html")
    )
    targets = (
        regexp_extract(regexp_extract("html", tag_pattern, 0), target_pattern, 1)
        for tag_pattern, target_pattern in (
            (CANONICAL_TAG_PATTERN, CANONICAL_TARGET_PATTERN),
            (REFRESH_TAG_PATTERN, REFRESH_TARGET_PATTERN),
        )
    )
    return cleaned.select("url", explode(array(*targets)).alias("target")).where(
        "target <> ''"
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each distinct `url` with a match."""
    rules = rules.where("host <> '' AND verdict IN ('allow', 'block')").select(
        lower_ascii("host").alias("suffix"),
        expr("coalesce(path, '') AS prefix"),
        "verdict",
    )
    host_suffix = right(
        concat(lit("."), extract_host(col("url"))), lit(MAX_HOST_LENGTH + 1)
    )
    suffixes = "transform(labels, (_, i) -> array_join(slice(labels, i + 2, size(labels)), '.'))"
    candidates = (
        urls.distinct()
        .select(
            "url",
            extract_path(col("url")).alias("path"),
            split(host_suffix, r"\.").alias("labels"),
        )
        .selectExpr("url", "path", f"explode({suffixes}) AS suffix")
    )
    priority = "struct(length(suffix || prefix), verdict = 'allow', suffix)"
    return (
        lookup(candidates.where("suffix <> ''"), rules.distinct(), "suffix", "inner")
        .where("startswith(path, prefix)")
        .groupBy("url")
        .agg(
            expr(
                f"max_by(struct(suffix || prefix AS rule, verdict), {priority}) AS best"
            )
        )
        .select("url", "best.*")
    )


def _find_blocked_aliases(
    addresses: DataFrame, edges: DataFrame, rules: DataFrame
) -> DataFrame:
    """Map each directly or transitively blocked `address` to a blocked address, `blocked_as`."""
    endpoints = edges.selectExpr("explode(array(src, dst)) AS address")
    verdicts = materialize(_match_rules(addresses.union(endpoints).toDF("url"), rules))
    allowed = verdicts.where("verdict = 'allow'").select("url")
    blocked = verdicts.where("verdict = 'block'").selectExpr("url AS node")
    for join_key in ("src", "dst"):
        edges = lookup(edges, allowed.toDF(join_key), join_key, "left_anti")
    components = connected_components(edges)
    blocked_components = (
        blocked.join(components, "node", "left")
        .groupBy(expr("coalesce(component, node) AS component"))
        .agg(expr("min(node) AS blocked_as"))
    )
    members = lookup(components, blocked_components, "component", "inner").select(
        "node", "blocked_as"
    )
    return members.union(blocked_components).toDF("address", "blocked_as")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    mirrors: Sequence[str] = ("www", "m"),
) -> DataFrame:
    """Classify pages (`page_id`, `url`, `html`) using rules (`host`, `path`, `verdict`).

    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest
    match applies, with "allow" taking precedence on ties. Aliases come from
    `extract_declared_links`, from a crawler's `redirects` (`url`, `target`), and from hosts whose
    first label is in `mirrors`, which are treated as redirects to the host without that label.
    Targets may be relative and need not appear in `pages`.

    Returns `page_id`, `host`, `path`, the matching `rule` if any, and the `verdict`. For a page
    blocked only through an alias, `blocked_as` holds the blocked address.

    A null URL or one without "://" has an empty host and path and is allowed. Null HTML yields no
    links, and alias cycles are supported. Rules without a host or a known verdict are skipped, and
    a rule whose host exceeds the DNS length limit raises ValueError. URLs and pages of any length
    are read in full. Each input row produces one output row, extra columns are ignored, and any
    input may be empty.
    """
    if (
        invalid_rule := rules.where(length("host") > MAX_HOST_LENGTH)
        .select("host")
        .first()
    ):
        raise ValueError(
            f"a rule's host has over {MAX_HOST_LENGTH} characters: {invalid_rule.host}"
        )
    links = extract_declared_links(pages)
    if redirects is not None:
        links = links.union(
            redirects.where("target IS NOT NULL").select("url", "target")
        )
    resolve_udf = udf(_resolve_url, "string", useArrow=True)
    links = links.withColumn(
        "target", resolve_udf(*map(make_valid_utf8, ("url", "target")))
    )
    pages = pages.select("page_id", "url", address_of(col("url")).alias("address"))

    with steps(pages.sparkSession) as keep_result:
        addresses = materialize(pages.select("address").distinct())
        edges = [
            materialize(links).select(
                *(address_of(col(name)) for name in ("url", "target"))
            )
        ]
        if mirrors:
            mirror_pattern = (
                rf"^https://(?:{'|'.join(map(re.escape, mirrors))})\.(?=[^/]+\.)"
            )
            primary_address = regexp_replace("address", mirror_pattern, "https://")
            edges.append(addresses.select("address", primary_address))
        edges = union_all(df.toDF("src", "dst") for df in edges).where("src <> dst")
        blocked_aliases = _find_blocked_aliases(addresses, materialize(edges), rules)
        pages_with_rules = lookup(
            pages, _match_rules(pages.select("url"), rules), "url"
        )
        return keep_result(
            lookup(pages_with_rules, blocked_aliases, "address").select(
                "page_id",
                extract_host(col("url")).alias("host"),
                extract_path(col("url")).alias("path"),
                "rule",
                expr(
                    "coalesce(verdict, IF(blocked_as IS NULL, 'allow', 'block')) AS verdict"
                ),
                expr("IF(rule IS NULL, blocked_as, NULL) AS blocked_as"),
            )
        )
