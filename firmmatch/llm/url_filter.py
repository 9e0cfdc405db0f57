"""Allow or block pages by URL, using explicit rules with host reputation as a fallback.

Hosts matched by a rule are used as seeds, and their scores propagate to other hosts through the
link graph. No Python runs on the executors, and HTML is never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from firmmatch.llm.corpus import stored
from firmmatch.llm.link_graph import compute_host_reputations
from firmmatch.llm.url_rules import RuleTable
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate
from firmmatch.validation import require_columns

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Captures the host of an outbound link, skipping links marked nofollow, sponsored or ugc.
_LINK_PATTERN = (
    r"(?i)<a(?![^<>]*\srel\s*=[^<>=]*\b(?:nofollow|sponsored|ugc)\b)(?:\s[^<>]*?)?"
    r"""\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class HostPolicy:
    """Settings for blocking hosts by reputation.

    A host is blocked if its distrust is at least ``min_distrust`` and
    distrust / (trust + distrust) exceeds ``max_distrust_share``.
    """

    min_distrust: float = 0.05
    max_distrust_share: float = 0.7
    damping: float = 0.85
    tolerance: float = 1e-3


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    policy: HostPolicy = HostPolicy(),
) -> DataFrame:
    """Classify each (page_id, url, html) row as allowed or blocked.

    Returns (page_id, host, path, rule, verdict, trust, distrust). The host follows the first
    ``://`` and is ASCII-lowercased; the path excludes the query string and fragment.

    The longest matching ``rule`` sets the verdict, with block rules winning ties. If no rule
    matches, ``policy`` is applied to the host's reputation scores. A host's seed scores are the
    fractions of its pages that the rules allow and block; a host that appears only as a link target
    is seeded from its root path. A list of rules is evaluated against every row, so pass large rule
    sets as a DataFrame with the same three columns to use a join instead (see ``RuleTable``).

    A URL that is null or has no ``://`` gets an empty host and path and is allowed by default. HTML
    is scanned in full regardless of length, and null HTML yields no links. IDs may be null,
    duplicate rows are counted and classified individually, and extra columns are ignored. Empty
    input produces empty output.
    """
    require_columns(pages, ["page_id", "url", "html"])
    with_rule = _make_rule_matcher(rules)
    page_urls = with_rule(_parse_urls(pages.select("page_id", "url")))
    links = stored(extract_host_links(pages))
    seeds = _build_seeds(page_urls, links, with_rule)
    scores = stored(
        compute_host_reputations(links, seeds, policy.damping, policy.tolerance)
    )

    scored = lookup(page_urls, scores, ["host"]).fillna(0.0, ["trust", "distrust"])
    # Round so that nondeterministic floating-point sums do not change a verdict between runs.
    distrust_share = F.round(expr("try_divide(distrust, trust + distrust)"), 9)
    is_distrusted = (F.round("distrust", 9) >= policy.min_distrust) & (
        distrust_share > policy.max_distrust_share
    )
    verdict = coalesce("rule.verdict", when(is_distrusted, "block").otherwise("allow"))
    return scored.select(
        "page_id",
        "host",
        "path",
        concat("rule.host", "rule.path").alias("rule"),
        verdict.alias("verdict"),
        *(F.round(score, 9).alias(score) for score in ("trust", "distrust")),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (source, target) links between hosts, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_PATTERN), 1))
    outlinks = _parse_urls(pages.select("url", "html")).select(
        "host", explode(targets).alias("to")
    )
    edges = outlinks.select(
        col("host").alias("source"), _ascii_lower(col("to")).alias("target")
    )
    return edges.where("source != '' AND source != target").distinct()


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    return pages.withColumns({"host": host, "path": path}).drop("url")


def _make_rule_matcher(
    rules: Sequence[Rule] | DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    if isinstance(rules, DataFrame):
        return RuleTable(rules).with_rule
    if invalid_rules := [
        rule
        for rule in rules
        if rule.verdict not in ("allow", "block") or not rule.host
    ]:
        raise ValueError(
            f"a rule needs a host and the verdict allow or block: {invalid_rules}"
        )
    return partial(_with_rule, rules=rules)


def _precedence(rule: Rule) -> tuple:
    return -len(rule.host + rule.path), rule.verdict != "block", -len(rule.host)


def _with_rule(places: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``rule`` struct with the highest-precedence match for each host and path, or null."""
    sorted_rules = sorted(rules, key=_precedence)
    rule_array = array(*(struct(*map(lit, rule)) for rule in sorted_rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )

    def matches_url(rule: Column) -> Column:
        url_host, rule_host = (
            concat(lit("."), host) for host in (col("host"), rule.host)
        )
        return url_host.endswith(rule_host) & col("path").startswith(rule.path)

    return places.withColumn("rule", get(F.filter(typed_rules, matches_url), 0))


def _build_seeds(
    page_urls: DataFrame, links: DataFrame, with_rule: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def compute_seed_scores(urls: DataFrame) -> DataFrame:
        trust, distrust = (
            f"avg(int(rule.verdict <=> '{verdict}'))" for verdict in ("allow", "block")
        )
        return aggregate(urls, ["host"], trust=trust, distrust=distrust)

    crawled = stored(compute_seed_scores(page_urls))
    uncrawled = (
        links.selectExpr("target AS host").distinct().join(crawled, "host", "left_anti")
    )
    return crawled.unionByName(
        compute_seed_scores(with_rule(uncrawled.withColumn("path", lit("/"))))
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
