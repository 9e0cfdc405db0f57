"""Jobs that apply manual reviews to matches, and deduplicate and extend the company directory."""

from pyspark.sql import DataFrame

from firmmatch.operators.directory import (
    chained_retirements,
    extended_directory,
    merged_entries,
    retired_ids,
    sighted_entries,
    with_surviving_ids,
)
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.reviews import final_matches, with_reviewed_account
from firmmatch.operators.watchlists import MEMBER_KEY
from firmmatch.sources.output import Output
from firmmatch.sources.scratch import run_with_metrics, staged
from firmmatch.validation import require_string_columns


def apply_reviews(
    auto_matches: DataFrame, responses: DataFrame, reviews: DataFrame, output: Output
) -> dict:
    """Write the reviewed matches to ``final_matches`` and invalid reviews to ``ignored_reviews``.

    The automatic (source_id, duns) matches are not modified, so a review can be reverted.
    """
    validated = staged(with_reviewed_account(reviews, responses))
    ignored = validated.where("problem IS NOT NULL")
    valid = validated.where("problem IS NULL")
    return output.report(
        ignored_reviews=output.table("ignored_reviews").replace(ignored),
        accounts=output.table("final_matches").replace(
            final_matches(auto_matches, valid)
        ),
    )


def merge_companies(
    directory: DataFrame, matches: DataFrame, members: DataFrame, output: Output
) -> DataFrame:
    """Merge each cluster of duplicates into one company, keeping the smallest id.

    Writes ``retired_ids``, then ``account_matches``, ``watchlist_members`` and
    ``company_directory`` remapped to the surviving ids. Each is written as a new version, leaving
    the tables being read intact. The directory is written last, so retrying an interrupted run
    finds the same duplicates. Returns the merged companies with their ``entries``, ``accounts`` and
    ``watchlists`` counts.

    Ids retired by earlier runs on this output stay in ``retired_ids``, because old responses and
    requests still reference them.
    """
    require_string_columns(members, MEMBER_KEY)
    id_mapping = retired_ids(directory)
    retired_table = output.table("retired_ids")
    if retired_table.exists():
        id_mapping = chained_retirements(
            retired_table.read(), staged(id_mapping), directory
        )
    id_mapping = output.publish("retired_ids", id_mapping)
    remapped_matches = output.publish(
        "account_matches", with_surviving_ids(staged(matches), id_mapping)
    )
    remapped_members = output.publish(
        "watchlist_members",
        with_surviving_ids(members.select(*MEMBER_KEY), id_mapping).distinct(),
    )
    merged = output.publish("company_directory", merged_entries(directory, id_mapping))
    return (
        merged.join(
            aggregate(remapped_matches, ["duns"], accounts="count(1)"), "duns", "left"
        )
        .join(
            aggregate(remapped_members, ["duns"], watchlists="count(1)"), "duns", "left"
        )
        .fillna({"accounts": 0, "watchlists": 0})
    )


def extend_directory(
    responses: DataFrame, output: Output, directory: DataFrame | None = None
) -> dict:
    """Write ``company_directory``, adding the companies that appear only in the responses.

    It is written as a new version, leaving the directory being read intact.
    """
    num_entries, metrics = run_with_metrics(
        output.table("company_directory").replace,
        extended_directory(directory, sighted_entries(responses)),
        added="count_if(origin = 'replies')",
    )
    return output.report(entries=num_entries, **metrics)
