"""Change feed of company data for the downstream systems that own the accounts.

Delivery state is stored as one id and one digest per account. These narrow rows are shuffled to the
company store's buckets for comparison, so payloads are never shuffled and are only written for
accounts that changed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from firmmatch.jobs.company_store import CompanyStore
from firmmatch.sources.output import Output
from firmmatch.sources.scratch import run_with_metrics, staged

CHANGE_TYPES = ("new", "removed", "rematched", "updated")

_DIGEST_EXPR = "sha2(to_json(sort_array(map_entries(append_data))), 256) AS digest"
_DELIVERED_SCHEMA = "source_id bigint, duns string, digest string"


def write_account_changes(
    matches: DataFrame,
    store: CompanyStore,
    output: Output,
    block_ids: Sequence[str],
    run_date: date | None = None,
) -> dict:
    """Write accounts whose company or data changed since the last run to ``changes``.

    ``matches`` has one (source_id, duns) row per matched account. ``change_kind`` is 'new',
    'removed' (no longer matched), 'rematched' (different company) or 'updated' (different
    payloads). Refetching a block with an identical payload is not a change. The ``delivered``
    table is written last, so retrying an interrupted run produces the same changes.
    """
    state = output.table("delivered")
    delivered = (
        state.read()
        if state.exists()
        else output.spark.createDataFrame([], _DELIVERED_SCHEMA)
    )
    previous = delivered.selectExpr(
        "source_id", "duns AS previous_duns", "digest AS previous_digest"
    )
    joined = staged(
        matches.select("source_id", "duns").join(previous, "source_id", "full")
    )
    change_kind_expr = """CASE WHEN previous_duns IS NULL THEN 'new'
                   WHEN duns IS NULL THEN 'removed'
                   WHEN duns != previous_duns THEN 'rematched'
                   WHEN digest IS DISTINCT FROM previous_digest THEN 'updated' END AS change_kind"""
    compared = store.append_data(joined, block_ids, run_date).selectExpr(
        "*", _DIGEST_EXPR, change_kind_expr
    )
    changes, counts = run_with_metrics(
        lambda df: output.publish("changes", df),
        compared.where("change_kind IS NOT NULL").drop("previous_digest"),
        **{name: f"count_if(change_kind = '{name}')" for name in CHANGE_TYPES},
    )
    if any(counts.values()):
        upserts = changes.where("change_kind != 'removed'").select(delivered.columns)
        state.replace(
            delivered.join(changes, "source_id", "left_anti").unionByName(upserts)
        )
    return output.report(**counts)
