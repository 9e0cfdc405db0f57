"""Generate candidate pairs of companies and directory entries by blocking.

Within a country, a company and an entry form a candidate pair if they share a blocking key: name,
postcode, or city plus name prefix. This reduces the search to an equi-join (Christen,
"Data Matching", 2012).
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmmatch.operators.inputs import STANDARD_FIELDS, deduplicate_records, standardize
from firmmatch.operators.joins import is_small, lookup, splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.schemas import INQUIRY_FIELDS
from firmmatch.sources.scratch import checkpointed, run_with_metrics
from firmmatch.validation import require_columns, require_positive

log = logging.getLogger(__name__)

# Keys shared by more entries than this, such as an office tower's postcode, are too unselective.
MAX_BLOCK_SIZE = 1000

KEY_COLUMNS = ("key_value", "key_kind", "std_country")

KEY_EXPRESSIONS = {
    "name": "{side}std_name",
    "postcode": "{side}std_postcode",
    "city_name": "concat({side}std_city, '|', left({side}std_name, 4))",
}

# Entry counts are stored for keys with more entries than this.
_HOT_KEY_THRESHOLD = 32
# Comparing a company with this many entries costs about as much as joining one row.
_ENTRIES_PER_ROW = 4

_MAX_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class DirectoryIndex:
    """A blocking index over a directory; see ``index_directory``.

    ``postings`` has one row per entry and usable key. ``crowded_keys`` holds the hot keys and the
    keys that exceed ``max_block``, with their counts in ``entries``.
    """

    directory: DataFrame
    postings: DataFrame
    crowded_keys: DataFrame
    max_block: int
    too_common_keys: int


def generate_blocking_keys(standardized: DataFrame) -> DataFrame:
    """Expand each standardized row to one row per non-null blocking key, adding ``KEY_COLUMNS``."""
    stack_args = ", ".join(
        f"'{kind}', {_blocking_key_expr(kind)}" for kind in KEY_EXPRESSIONS
    )
    keyed = standardized.selectExpr(
        "*", f"stack({len(KEY_EXPRESSIONS)}, {stack_args}) AS (key_kind, key_value)"
    )
    return keyed.where("key_value IS NOT NULL AND std_country IS NOT NULL")


def index_directory(
    directory: DataFrame, max_block: int = MAX_BLOCK_SIZE
) -> DirectoryIndex:
    """Build the directory's blocking index. Key counts are computed eagerly, postings lazily."""
    require_columns(directory, ["duns", *INQUIRY_FIELDS])
    require_positive(max_block=max_block)
    entries = standardize(directory, "duns")

    block_sizes = aggregate(
        generate_blocking_keys(entries), KEY_COLUMNS, entries="count(1)"
    )
    hot_keys = block_sizes.where(f"entries > {min(_HOT_KEY_THRESHOLD, max_block)}")
    hot_keys, metrics = run_with_metrics(
        checkpointed,
        hot_keys,
        too_common=f"count_if(entries > {max_block})",
        size="coalesce(sum(octet_length(key_value) + octet_length(std_country) + 64L), 0)",
    )
    hot_keys = hot_keys.hint(
        "broadcast" if metrics["size"] <= _MAX_BROADCAST_BYTES else "merge"
    )
    log.log(
        logging.WARNING if metrics["too_common"] else logging.INFO,
        "%d match keys are held by over %d entries and too common to use",
        metrics["too_common"],
        max_block,
    )
    postings = _build_postings(entries, hot_keys, max_block)
    return DirectoryIndex(
        directory, postings, hot_keys, max_block, metrics["too_common"]
    )


def generate_candidate_pairs(
    companies: DataFrame, index: DirectoryIndex, id_column: str, *keep: str
) -> DataFrame:
    """Return one row per company-entry pair sharing a usable key. ``id_column`` must be unique.

    Each row has the company's standardized fields, the entry's fields prefixed with ``entry_``, and
    the ``by_name``, ``by_postcode`` and ``by_city_name`` flags. A pair that shares several keys is
    kept only for the first of them, which deduplicates the pairs without a shuffle.
    """
    keys = generate_blocking_keys(standardize(companies, id_column, *keep))
    probes = splittable_join(keys, index.crowded_keys, KEY_COLUMNS).where(
        _usable(index.max_block)
    )
    match_flags = [
        f"""{kind}_usable
            AND ({_blocking_key_expr(kind)} = {_blocking_key_expr(kind, 'entry_')}) IS TRUE AS by_{kind}"""
        for kind in KEY_EXPRESSIONS
    ]
    first_match_cases = " ".join(
        f"WHEN by_{kind} THEN {ordinal}" for ordinal, kind in enumerate(KEY_EXPRESSIONS)
    )
    # The ``by_`` flags compare the original fields, so hash collisions are filtered out.
    probes = _with_numeric_key(probes)
    postings = _with_numeric_key(index.postings)
    if is_small(companies):
        pairs = splittable_join(probes, postings, KEY_COLUMNS, "inner")
    else:
        # Split skewed keys by pair count (companies * entries); replicate entries only for those.
        weight = f"greatest(entries div {_ENTRIES_PER_ROW}, 1)"
        pairs = lookup(probes, postings, KEY_COLUMNS, "inner", weight)
    return (
        pairs.selectExpr("*", *match_flags)
        .where(f"key_kind = CASE {first_match_cases} END")
        .drop("key_kind", "key_value", "entries")
    )


def compute_block_sizes(
    records: DataFrame, directory: DataFrame, max_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Count the entries, records and pairs for each blocking key shared by multiple entries."""
    require_positive(max_block=max_block)
    combined = standardize(directory, "true AS listed").unionByName(
        standardize(deduplicate_records(records), "false AS listed")
    )
    block_sizes = aggregate(
        generate_blocking_keys(combined),
        KEY_COLUMNS,
        entries="count_if(listed)",
        records="count_if(NOT listed)",
    )
    return block_sizes.where("entries >= 2").selectExpr(
        "std_country AS country",
        "key_kind",
        "key_value",
        "entries",
        "records",
        "entries * records AS pairs",
        f"entries > {max_block} AS too_common",
    )


def _build_postings(
    entries: DataFrame, hot_keys: DataFrame, max_block: int
) -> DataFrame:
    """Build one posting per entry and usable key, flagging which of the entry's keys are usable."""
    for kind in KEY_EXPRESSIONS:
        keyed = entries.selectExpr(
            "*", f"'{kind}' AS key_kind", f"{_blocking_key_expr(kind)} AS key_value"
        )
        entries = splittable_join(keyed, hot_keys, KEY_COLUMNS).selectExpr(
            "* EXCEPT (key_kind, key_value, entries)",
            f"{_usable(max_block)} AS {kind}_usable",
        )
    usable_cases = " ".join(
        f"WHEN '{kind}' THEN {kind}_usable" for kind in KEY_EXPRESSIONS
    )
    return (
        generate_blocking_keys(entries)
        .where(f"CASE key_kind {usable_cases} END")
        .selectExpr(
            *KEY_COLUMNS,
            "duns",
            *(f"{field} AS entry_{field}" for field in STANDARD_FIELDS),
            *(f"{kind}_usable" for kind in KEY_EXPRESSIONS),
        )
    )


def _with_numeric_key(keyed: DataFrame) -> DataFrame:
    """Replace the key value with its hash and the key kind with its ordinal.

    The key text duplicates other fields in the row, so this reduces shuffle size at no loss.
    """
    ordinal_cases = " ".join(
        f"WHEN '{kind}' THEN {ordinal}" for ordinal, kind in enumerate(KEY_EXPRESSIONS)
    )
    return keyed.selectExpr(
        "xxhash64(key_value) AS key_value",
        f"CASE key_kind {ordinal_cases} END AS key_kind",
        "* EXCEPT (key_value, key_kind)",
    )


def _usable(max_block: int) -> str:
    return f"coalesce(entries <= {max_block}, true)"


def _blocking_key_expr(kind: str, side: str = "") -> str:
    return KEY_EXPRESSIONS[kind].format(side=side)
