"""Remove a small set of documents from a corpus without shuffling the rest.

A Bloom filter of the target ids is broadcast, and the corpus is scanned once for possible matches
and once for the remaining rows. Only the possible matches are joined, on id and text digest.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from firmmatch.llm.corpus import TEXT_DIGEST, stored
from firmmatch.operators.keyed import aggregate

# Maximum Bloom filter size in 64-bit words. Each id sets four bits in a single word.
MAX_WORDS = 1 << 21
# Target and maximum ids per word, with false positive rates of 0.5% and 50% respectively.
_IDS_PER_WORD, _TOO_MANY_PER_WORD = 4, 30

_DOC_ID_HASH_EXPR = "xxhash64(string(doc_id))"
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright({_DOC_ID_HASH_EXPR}, {6 * n}) & 63))"
    for n in range(4)
)


def split_by_bloom_filter(
    documents: DataFrame, target_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``doc_id`` may be in ``target_ids`` and definite non-matches.

    Null ids match each other. If there are too many ids for a filter, every row is a possible match.
    """
    n_ids = target_ids.count()
    if n_ids > MAX_WORDS * _TOO_MANY_PER_WORD:
        return documents, documents.limit(0)
    n_words = min(n_ids // _IDS_PER_WORD + 1, MAX_WORDS)
    slot_expr = f"shiftrightunsigned({_DOC_ID_HASH_EXPR}, 24) % {n_words} AS slot"
    bloom_filter = broadcast(
        aggregate(target_ids, [slot_expr], word=f"bit_or({_BLOOM_MASK_EXPR})")
    )
    rows = documents.selectExpr(
        "struct(*) AS row", slot_expr, f"{_BLOOM_MASK_EXPR} AS bits"
    )
    probed = rows.join(bloom_filter, "slot", "left")
    might_match = expr("word & bits <=> bits")
    return probed.where(might_match).select("row.*"), probed.where(~might_match).select(
        "row.*"
    )


def drop_documents(documents: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop rows whose (doc_id, digest) is in ``keys_to_drop``, preserving all columns."""
    keys_to_drop = stored(keys_to_drop.select("doc_id", "digest").distinct())
    candidates, unmatched = split_by_bloom_filter(documents, keys_to_drop)
    return unmatched.union(_anti_join(_keyed(candidates), keys_to_drop))


def drop_marked_duplicates(documents: DataFrame, rivals: DataFrame) -> DataFrame:
    """Deduplicate documents using the (doc_id, digest, kept) rows in ``rivals``.

    Listed documents retain one row if marked ``kept`` and are dropped otherwise. Unlisted documents
    are preserved. Every document with multiple rows must be listed.
    """
    rivals = stored(
        aggregate(rivals, ["doc_id", "digest"], kept="bool_or(kept)", n="count(1)")
    )
    candidates, unmatched = split_by_bloom_filter(
        documents, rivals.where("NOT kept OR n > 1")
    )
    deduplicated = _keyed(candidates).dropDuplicates(["key"])
    return unmatched.union(_anti_join(deduplicated, rivals.where("NOT kept")))


def _keyed(documents: DataFrame) -> DataFrame:
    # A struct join key is null-safe: null ids compare equal as struct fields.
    key_expr = f"struct(doc_id, {TEXT_DIGEST} AS digest) AS key"
    return documents.selectExpr(key_expr, "struct(*) AS row")


def _anti_join(keyed_rows: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    join_keys = keys_to_drop.selectExpr("struct(doc_id, digest) AS key")
    return keyed_rows.join(join_keys, "key", "left_anti").select("row.*")
