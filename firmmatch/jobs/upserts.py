"""Jobs that upsert batches into persistent tables.

Each job takes batches keyed by label and returns the table's contents. Batches whose label is
already committed are skipped, so an interrupted run can resume. Conflicts are resolved by timestamp
and id alone, so duplicates, batch order and batch boundaries do not affect the result.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from firmmatch.operators import accounts, blocks, directory, membership
from firmmatch.operators.replies import parse_match_responses
from firmmatch.operators.results import MINIMUM_CONFIDENCE
from firmmatch.operators.watchlists import MEMBER_KEY, invalid_requests
from firmmatch.sources.output import Output
from firmmatch.sources.versioned import MergedTable, make_label
from firmmatch.validation import require_confidence

Batches = Mapping[str, DataFrame]


def merge_current_matches(
    responses: Batches, output: Output, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Upsert each account's latest accepted match and its grade into ``current_matches``.

    Rejected responses are not stored, so changing the minimum confidence between runs is an error.
    """
    require_confidence(minimum_confidence)
    output.require_same(minimum_confidence=minimum_confidence)

    def extract_matches(batch: DataFrame) -> DataFrame:
        return accounts.account_matches(
            parse_match_responses(batch),
            "confidence_code",
            "grade",
            minimum_confidence=minimum_confidence,
        )

    table = output.merged("current_matches", ["source_id"], accounts.latest_matches)
    return _merge_batches(table, responses, extract_matches)


def merge_data_blocks(fetches: Batches, output: Output) -> DataFrame:
    """Upsert the current payload for each company and block into ``current_blocks``."""
    table = output.merged("current_blocks", ["duns", "block_id"], blocks.current_blocks)
    return _merge_batches(table, fetches)


def merge_directory_updates(
    entries: DataFrame, updates: Batches, output: Output
) -> DataFrame:
    """Upsert updates into ``directory``, seeded from ``entries``. Deletes leave tombstones."""
    table = output.merged("directory", ["duns"], directory.last_updates)
    table.start_from(directory.as_updates(entries))
    return directory.surviving_entries(_merge_batches(table, updates))


def merge_watchlist_requests(
    members: DataFrame, requests: Batches, output: Output
) -> DataFrame:
    """Merge watchlist requests into ``membership``, seeded from ``members``.

    Invalid requests are written to ``invalid_requests``.
    """
    table = output.merged("membership", MEMBER_KEY, membership.since_last_delete)
    table.start_from(membership.build_initial_events(members))
    invalid = invalid_requests(reduce(DataFrame.unionByName, requests.values()))
    quarantine_table = output.merged("invalid_requests", ["seq"], DataFrame.distinct)
    _merge_batches(quarantine_table, {make_label(*requests): invalid})
    return membership.get_current_members(
        _merge_batches(table, requests, membership.request_events)
    )


def _merge_batches(
    table: MergedTable,
    batches: Batches,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge the batches, compacting only if that costs little more than writing the deltas did."""
    for label, batch in batches.items():
        table.merge(transform(batch) if transform else batch, label)
    if table.has_large_changes():
        table.compact()
    return table.read()
