"""Find each URL's longest matching rule in a table of any size, such as a public blocklist.

Instead of being compared with every rule, a URL is expanded into its host's domain suffixes and,
for each domain, the path prefixes with the same lengths as that domain's rules. Both steps are
equi-joins, so they scale even if one domain has a million rules or a third of all URLs.
"""

from pyspark.sql import DataFrame

from firmmatch.llm.corpus import stored
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate
from firmmatch.sources.scratch import run_with_metrics
from firmmatch.validation import require_columns

_IS_VALID_RULE = "(verdict IN ('allow', 'block') AND host != '') IS TRUE"


class RuleTable:
    """A table of (verdict, host, path) rules prepared for joining. Hosts must be lowercase.

    Null paths are treated as empty, rules are deduplicated, and extra columns are ignored. Raises
    ``ValueError`` if a rule has no host or a verdict other than allow or block.
    """

    def __init__(self, rules: DataFrame):
        require_columns(rules, ["verdict", "host", "path"])
        distinct_rules = aggregate(
            rules.select("verdict", "host", "path"),
            ["host AS domain", "coalesce(path, '') AS prefix"],
            allowed="every(verdict = 'allow')",
            faulty=f"count_if(NOT ({_IS_VALID_RULE}))",
        )
        self.rules, metrics = run_with_metrics(
            stored,
            distinct_rules,
            faults="coalesce(sum(faulty), 0)",
            labels="coalesce(max(regexp_count(domain, '[.]')), 0) + 1",
        )
        if metrics["faults"]:
            raise ValueError(
                f"{metrics['faults']} rules lack a host or the verdict allow or block"
            )
        self.most_labels = metrics["labels"]
        self.sizes = stored(
            aggregate(self.rules, ["domain"], sizes="collect_set(length(prefix))")
        )

    def with_rule(self, urls: DataFrame) -> DataFrame:
        """Add a ``rule`` struct with the highest-precedence match per host and path, or null."""
        urls = stored(urls)
        label_counts = (
            f"sequence(1, least(regexp_count(host, '[.]') + 1, {self.most_labels}))"
        )
        domains = f"explode(transform({label_counts}, n -> substring_index(host, '.', -n))) AS domain"
        url_domains = stored(urls.select("host", "path").distinct()).selectExpr(
            "*", domains
        )
        prefixes = (
            "transform(filter(sizes, n -> n <= length(path)), n -> left(path, n))"
        )
        probes = lookup(url_domains, self.sizes, ["domain"], "inner").selectExpr(
            "host", "path", "domain", f"explode({prefixes}) AS prefix"
        )
        matches = lookup(stored(probes), self.rules, ["domain", "prefix"], "inner")
        rule = "struct(if(allowed, 'allow', 'block') AS verdict, domain AS host, prefix AS path)"
        precedence = "struct(-length(domain || prefix), allowed, -length(domain))"
        best_matches = aggregate(
            matches, ["host", "path"], rule=f"min_by({rule}, {precedence})"
        )
        return stored(lookup(urls, stored(best_matches), ["host", "path"]))
