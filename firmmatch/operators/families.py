"""Corporate hierarchies built from the parent links in each company's hierarchy block."""

from pyspark.sql import DataFrame

from firmmatch.operators.graphs import Forest, build_forest, compute_subtree_sums
from firmmatch.sources.scratch import staged


def find_ultimate_parents(profiles: DataFrame) -> DataFrame:
    """Return each company's ultimate parent and depth, flagging cyclic ancestry as ``circular``."""
    companies = profiles.selectExpr("duns AS node")
    roots = _build_ownership_forest(profiles).roots.selectExpr(
        "*", "root IS NULL AS circular"
    )
    return companies.join(roots, "node", "left").selectExpr(
        "node AS duns",
        "if(circular IS NULL, node, root) AS root_duns",
        "if(circular IS NULL, 0, int(depth)) AS depth",
        "coalesce(circular, false) AS circular",
    )


def roll_up_accounts(companies: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roll up (duns, accounts) counts to each company and all of its ancestors."""
    direct_counts = companies.selectExpr("duns AS node", "accounts AS direct_accounts")
    node_values = companies.selectExpr(
        "duns AS node", "accounts AS total_accounts", "1L AS matched_companies"
    )
    totals = compute_subtree_sums(_build_ownership_forest(profiles), node_values)
    return totals.join(direct_counts, "node", "left").selectExpr(
        "node AS duns",
        "coalesce(direct_accounts, 0) AS direct_accounts",
        "total_accounts",
        "matched_companies",
    )


def _build_ownership_forest(profiles: DataFrame) -> Forest:
    subsidiaries = profiles.where("parent_duns != duns")
    return build_forest(
        staged(subsidiaries.selectExpr("duns AS node", "parent_duns AS parent"))
    )
