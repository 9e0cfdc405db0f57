"""Exact deduplication using an extendible hash index with buckets stored in shared storage.

Each text is keyed by its 64-bit hash, and the directory maps key prefixes to buckets. A bucket
that exceeds its capacity is split on the next bit, doubling the directory if its local depth
equals the global depth. Each bucket is processed by a single task, which resolves hash collisions
by chaining and comparing the full text, so equality never depends on the hash alone.

Texts are shuffled once, only the buckets affected by a batch are rewritten, and no Python runs on
the executors.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    expr,
    lit,
    rank,
    row_number,
    xxhash64,
)

from firmmatch.llm.corpus import TEXT, constant_array, optimized_writes, stored
from firmmatch.llm.sieve import drop_marked_duplicates
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate
from firmmatch.sources.files import Location, join_path
from firmmatch.sources.scratch import run_with_metrics, new_scratch_path
from firmmatch.validation import require_columns, require_positive

BUCKET_BYTES = 16 << 20

# The directory is sent to every task, so cap it at 2**20 slots. Beyond that, buckets grow instead.
_MAX_DEPTH = 20
# Estimated per-row overhead in bytes, excluding the text.
_ROW_BYTES = 64

_BUCKET_SCHEMA = (
    "key long, link int, is_entry boolean, text string, weight long, keep_id long, "
    "group_size long, text_sha256 string, is_document boolean, doc_id long"
)
_RESULT_COLUMNS = [
    "doc_id",
    "keep_id",
    "group_size",
    "doc_id <=> keep_id AS kept",
    "text_sha256",
]


@dataclass(frozen=True)
class Bucket:
    """A bucket of keys whose first ``depth`` bits equal ``prefix``. Has no folder when empty."""

    depth: int = 0
    prefix: int = 0
    folder: str | None = None

    def span(self, depth: int) -> slice:
        """Return the slice of ``depth``-bit prefixes covered by this bucket."""
        shift = depth - self.depth
        return slice(self.prefix << shift, (self.prefix + 1) << shift)


class BucketDirectory:
    """Hash directory with one slot per ``depth``-bit prefix. Adjacent slots may share a bucket."""

    def __init__(self, buckets: list[Bucket]):
        self.depth = max(bucket.depth for bucket in buckets)
        self.slots = [Bucket()] * (1 << self.depth)
        for bucket in buckets:
            self.assign(bucket)

    def buckets(self) -> list[Bucket]:
        return list(dict.fromkeys(self.slots))

    def assign(self, bucket: Bucket) -> None:
        self.slots[bucket.span(self.depth)] = [bucket] * (
            1 << self.depth - bucket.depth
        )

    def split(
        self, bucket: Bucket, should_split: Callable[[Bucket], bool]
    ) -> list[Bucket]:
        """Recursively split a bucket while ``should_split`` is true and return the leaf buckets."""
        if not should_split(bucket):
            self.assign(bucket)
            return [bucket]
        if bucket.depth == self.depth:
            self.slots = [slot for slot in self.slots for _ in range(2)]
            self.depth += 1
        children = [Bucket(bucket.depth + 1, 2 * bucket.prefix + bit) for bit in (0, 1)]
        return [leaf for child in children for leaf in self.split(child, should_split)]

    def place_among(self, buckets: list[Bucket]) -> Column:
        """Map each row's ``key`` to the index of its bucket in ``buckets``, or -1 if absent."""
        bucket_indices = {bucket: index for index, bucket in enumerate(buckets)}
        lookup_table = constant_array(
            (bucket_indices.get(slot, -1) for slot in self.slots), "int"
        )
        return lookup_table[expr(_key_prefix_expr(self.depth))]


@dataclass(frozen=True)
class _PrefixSizes:
    """Projected index size and incoming batch size, in bytes per ``depth``-bit prefix."""

    depth: int
    capacity: int
    held: list[int]
    arriving: list[int]

    def is_empty(self, bucket: Bucket) -> bool:
        return not any(self.held[bucket.span(self.depth)])

    def is_touched(self, bucket: Bucket) -> bool:
        return any(self.arriving[bucket.span(self.depth)])

    def is_overfull(self, bucket: Bucket) -> bool:
        return (
            bucket.depth < self.depth
            and sum(self.held[bucket.span(self.depth)]) > self.capacity
        )

    def is_crowded(self, bucket: Bucket) -> bool:
        """Return whether the bucket is skewed by duplicates, which splitting cannot separate."""
        span = bucket.span(self.depth)
        return sum(self.arriving[span]) > 2 * max(sum(self.held[span]), self.capacity)


class ExtendibleHashIndex:
    """Persistent index of the distinct texts in all inserted batches, stored under ``path``.

    ``normalize`` defines text equality and ``hash_key`` computes the keys; neither may change over
    the lifetime of an index. An insert is committed once its directory file exists, so an
    interrupted insert has no effect. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        normalize: Callable[[Column], Column] = lambda text: text,
        hash_key: Callable[[Column], Column] = xxhash64,
    ):
        require_positive(bucket_bytes=bucket_bytes)
        self.spark = spark
        self.path = path
        self.bucket_bytes = bucket_bytes
        self.normalize = normalize
        self.hash_key = hash_key
        self.version = sum(
            name.endswith(".json") for name in Location(spark, path).children()
        )
        saved_buckets = (
            json.loads(self._directory_file(self.version).read_text())
            if self.version
            else [{}]
        )
        self.directory = BucketDirectory([Bucket(**bucket) for bucket in saved_buckets])

    def insert(self, documents: DataFrame) -> DataFrame:
        """Insert a batch and flag its duplicates across batches; see ``find_exact_duplicates``."""
        keyed_df = self._keyed(documents)
        sizes = self._loads(keyed_df)
        directory = BucketDirectory(self.directory.buckets())
        affected_buckets = list(filter(sizes.is_touched, directory.buckets()))
        target_buckets = [
            leaf
            for bucket in affected_buckets
            for leaf in directory.split(bucket, sizes.is_overfull)
        ]
        skewed_buckets = list(filter(sizes.is_crowded, target_buckets))
        is_skewed = (
            directory.place_among(skewed_buckets) >= 0 if skewed_buckets else lit(False)
        )

        input_df = _build_bucket_input(
            keyed_df.where(~is_skewed),
            keyed_df.where(is_skewed),
            self._entries(affected_buckets),
        )
        assigned_df = input_df.withColumn(
            "owner", directory.place_among(target_buckets)
        )
        deduplicated_df = _deduplicate_bucket_rows(
            assigned_df.repartitionById(max(len(target_buckets), 1), "owner")
        )
        generation = f"{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        with optimized_writes(self.spark):
            deduplicated_df.write.parquet(
                join_path(self.path, generation), partitionBy="owner"
            )

        for partition_id, bucket in enumerate(target_buckets):
            folder = (
                None if sizes.is_empty(bucket) else f"{generation}/owner={partition_id}"
            )
            directory.assign(replace(bucket, folder=folder))
        self._commit(directory)

        result_df = (
            self._read([generation]).where("is_document").selectExpr(*_RESULT_COLUMNS)
        )
        if not skewed_buckets:
            return result_df
        entries_df = self._entries(filter(sizes.is_crowded, directory.buckets()))
        skewed_result_df = lookup(
            keyed_df.where(is_skewed), entries_df, ["key", "text"], "inner"
        )
        return result_df.unionByName(skewed_result_df.selectExpr(*_RESULT_COLUMNS))

    def entries(self) -> DataFrame:
        """Return each distinct text with its key, collision chain position (``link``) and group."""
        return self._entries(self.directory.buckets())

    def _keyed(self, documents: DataFrame) -> DataFrame:
        require_columns(documents, ["doc_id", "text"])
        text = coalesce(self.normalize(expr(TEXT)), lit(""))
        normalized_df = documents.select(col("doc_id").cast("long"), text.alias("text"))
        return normalized_df.withColumn("key", self.hash_key(col("text")).cast("long"))

    def _loads(self, keyed_df: DataFrame) -> _PrefixSizes:
        """Compute sizes for prefixes only slightly finer than buckets to keep the collect small."""
        size_expr = f"bigint(octet_length(text)) + {_ROW_BYTES}"
        row_sizes_df = keyed_df.selectExpr(
            "key", f"{size_expr} AS weight", f"{size_expr} AS arriving"
        )
        row_sizes_df = row_sizes_df.unionByName(
            self.entries().selectExpr("key", "weight", "0L AS arriving")
        )
        key_sizes_df = aggregate(
            row_sizes_df, ["key"], held="max(weight)", arriving="sum(arriving)"
        )
        key_sizes_df, metrics = run_with_metrics(
            stored, key_sizes_df, held="coalesce(sum(held), 0)"
        )

        required_depth = (metrics["held"] // self.bucket_bytes).bit_length() + 2
        depth = min(max(required_depth, self.directory.depth), _MAX_DEPTH)
        sizes = _PrefixSizes(
            depth, self.bucket_bytes, [0] * (1 << depth), [0] * (1 << depth)
        )
        prefix_sizes_df = aggregate(
            key_sizes_df,
            [_key_prefix_expr(depth)],
            held="sum(held)",
            arriving="sum(arriving)",
        )
        for prefix, index_bytes, incoming_bytes in prefix_sizes_df.collect():
            sizes.held[prefix], sizes.arriving[prefix] = index_bytes, incoming_bytes
        return sizes

    def _entries(self, buckets: Iterable[Bucket]) -> DataFrame:
        df = self._read([bucket.folder for bucket in buckets if bucket.folder])
        return df.where("is_entry").drop("is_entry", "is_document", "doc_id")

    def _read(self, folders: list[str]) -> DataFrame:
        paths = [join_path(self.path, folder) for folder in folders]
        return self.spark.read.schema(_BUCKET_SCHEMA).parquet(*paths)

    def _commit(self, directory: BucketDirectory) -> None:
        buckets = [asdict(bucket) for bucket in directory.buckets()]
        self._directory_file(self.version + 1).create_text(json.dumps(buckets))
        self.version, self.directory = self.version + 1, directory

    def _directory_file(self, version: int) -> Location:
        return Location(
            self.spark, join_path(self.path, f"directory-{version:08d}.json")
        )


def find_exact_duplicates(documents: DataFrame, **index_options) -> DataFrame:
    """Group documents by identical text and mark the largest ``doc_id`` in each group as kept.

    Returns (doc_id, keep_id, group_size, kept, text_sha256) for every row, using a new index in the
    shared scratch directory. See ``ExtendibleHashIndex`` for the options. Null and empty texts are
    treated as equal, and texts are compared in full regardless of length. A null id is kept only if
    its group has no non-null id. Repeated rows are each counted and get the same result. Other
    columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    path = new_scratch_path(spark, "hash-index")
    result_df = ExtendibleHashIndex(spark, path, **index_options).insert(documents)
    Location(spark, path).remove_at_exit()
    return result_df


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ``doc_id`` and all its columns."""
    duplicates_df = find_exact_duplicates(documents).where("group_size > 1")
    marked_df = duplicates_df.selectExpr(
        "doc_id", "unhex(left(text_sha256, 32)) AS digest", "kept"
    )
    return drop_marked_duplicates(documents, marked_df)


def _key_prefix_expr(depth: int) -> str:
    # Shift in two steps, because a single shift by 64 bits is a no-op.
    return f"int(shiftrightunsigned(shiftrightunsigned(key, 1), {63 - depth}))"


def _build_bucket_input(
    unskewed_df: DataFrame, skewed_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Union unskewed documents, skewed documents pre-aggregated by text, and existing entries."""
    totals_df = aggregate(
        skewed_df, ["key", "text"], keep_id="max(doc_id)", group_size="count(1)"
    )
    totals_df = totals_df.unionByName(entries_df.select(totals_df.columns))
    return unskewed_df.selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size", "true AS is_document"
    ).unionByName(
        totals_df.selectExpr("*", "false AS is_document"), allowMissingColumns=True
    )


def _deduplicate_bucket_rows(df: DataFrame) -> DataFrame:
    """Within each bucket, sort each key's rows by text and store every distinct text once."""
    key_window = Window.partitionBy("owner", "key").orderBy("text")
    text_window = Window.partitionBy("owner", "key", "text")
    ranked_df = df.withColumns(
        {
            "link": dense_rank().over(key_window) - 1,
            "is_entry": row_number().over(key_window) == rank().over(key_window),
            "keep_id": F.max("keep_id").over(text_window),
            "group_size": F.sum("group_size").over(text_window),
        }
    )
    return ranked_df.selectExpr(
        "* EXCEPT (text)",
        "sha2(text, 256) AS text_sha256",
        f"bigint(octet_length(text)) + {_ROW_BYTES} AS weight",
        "if(is_entry, text, NULL) AS text",
    )
