"""Remove long repeated substrings using suffix arrays built from a prefix-free parse.

1. Parse all texts into phrases and count phrase frequencies in Spark. A window containing a phrase
   that occurs only once cannot repeat, which rules out most of a typical corpus.
2. Partition the remaining suffixes into shards, colocating those that start with the same window.
3. Sort each shard by suffix using the suffix arrays of its dictionary and parse, then compare
   neighbours byte by byte. No ordering across shards is needed.
4. Join the repeated ranges back to their texts and remove them.

Hashes are only used to select and partition windows, so the result is exact.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    sort_array,
    substring,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmmatch.llm import repeat_windows
from firmmatch.llm.corpus import TEXT, evaluate_once, stored
from firmmatch.operators.joins import lookup, splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.sources.scratch import run_with_metrics
from firmmatch.validation import require_columns, require_positive

SHARD_BYTES = 512 << 10

_ANCHOR_BYTES = 32
# After this many rounds, an anchor covers all or nearly all of its window.
_MAX_REPARTITION_ROUNDS = 7
# 120 bits of the SHA-256 of a text or segment, as longs because Spark aggregates those fastest.
_KEY_COLUMNS = ["high", "low"]
# The key identifies the segment's owner: the text or larger segment it was extracted from.
_SEGMENT_SCHEMA = "high long, low long, copies long, start long, width int, anchor long, segment binary"
_COLLECT_RUNS_EXPR = "collect_list(struct(start, end))"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = SHARD_BYTES,
    report_bytes: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes`` UTF-8 bytes.

    All occurrences are removed, within or across texts, including overlapping ones; a match never
    spans two texts. Returns (doc_id, n_bytes, removed, kept, passages, text) for every row.
    ``removed`` holds the maximal (start, end) byte ranges, ``kept`` the remaining bytes, and
    ``text`` those bytes as a string, with any split character replaced by U+FFFD. ``passages``
    holds the text of the ranges found for ``report_bytes``, which defaults to ``min_bytes``; use a
    lower value to report shorter repeats without removing them. ``shard_bytes`` limits how much
    data is sorted at once.

    Null, empty and short texts have nothing removed, and long texts are searched in full. A
    duplicate row counts as another occurrence of its text. IDs may be null, other columns are
    ignored, and empty input produces empty output.
    """
    require_columns(documents, ["doc_id", "text"])
    width_by_column = {
        "removed": min_bytes,
        "reported": min_bytes if report_bytes is None else report_bytes,
    }
    require_positive(
        min_bytes=min_bytes,
        shard_bytes=shard_bytes,
        report_bytes=width_by_column["reported"],
    )
    widths = sorted(set(width_by_column.values()))
    if widths[0] < 2:
        raise ValueError("min_bytes and report_bytes must be at least 2")
    rows = documents.selectExpr(
        "doc_id", f"binary({TEXT}) AS bytes", *_hash_key_exprs(TEXT)
    )
    eligible_rows = rows.where(f"length(bytes) >= {widths[0]}")
    segments = stored(
        _extract_candidate_segments(
            eligible_rows, _find_unique_phrases(eligible_rows), widths
        )
    )

    agg_exprs = {
        name: f"{_COLLECT_RUNS_EXPR} FILTER (WHERE width = {width})"
        for name, width in width_by_column.items()
    }
    runs = aggregate(_runs_in_owners(segments, shard_bytes), _KEY_COLUMNS, **agg_exprs)
    runs = stored(
        runs.withColumns({name: _merge_runs(col(name)) for name in width_by_column})
    )
    # Don't broadcast: the runs grow with the corpus and are much larger in memory than on disk.
    with_runs = lookup(rows, runs, _KEY_COLUMNS, broadcast=False)
    with_runs = with_runs.withColumns(
        {name: coalesce(name, array()) for name in width_by_column}
    )
    passage_expr = (
        "make_valid_utf8(string(substring(bytes, run.start + 1, run.end - run.start)))"
    )
    return with_runs.select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "removed",
        _remove_ranges(col("bytes"), col("removed")).alias("kept"),
        expr(f"transform(reported, run -> {passage_expr}) AS passages"),
    ).selectExpr("*", "make_valid_utf8(string(kept)) AS text")


def _hash_key_exprs(data_expr: str) -> list[str]:
    key_sides = zip(("left", "right"), _KEY_COLUMNS)
    return [
        f"bigint(conv({side}(sha2({data_expr}, 256), 15), 16, 10)) AS {name}"
        for side, name in key_sides
    ]


def _find_unique_phrases(rows: DataFrame) -> DataFrame:
    """For each text, collect the hashes of its phrases that occur only once in the corpus."""

    @arrow_udf("array<long>")
    def hash_phrases(texts: pa.Array) -> pa.Array:
        hashes = [
            repeat_windows.find_complete_phrases(text.as_py())[2] for text in texts
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    occurrences = rows.select(
        *_KEY_COLUMNS, explode(hash_phrases("bytes")).alias("phrase")
    )
    phrase_counts = aggregate(
        occurrences, ["phrase"], uses="count(1)", high="min(high)", low="min(low)"
    )
    return stored(
        aggregate(
            phrase_counts.where("uses = 1"), _KEY_COLUMNS, unique="collect_list(phrase)"
        )
    )


def _extract_candidate_segments(
    rows: DataFrame, unique: DataFrame, widths: list[int]
) -> DataFrame:
    """Extract the segments that may contain repeated windows from each distinct text."""

    def extract_segments(texts: Iterable[tuple]) -> Iterator[tuple]:
        for *owner, text, phrases in texts:
            unique_hashes = np.array(phrases or [], np.int64)
            for width, span_start, span_end in repeat_windows.iter_candidate_spans(
                text, unique_hashes, widths
            ):
                segments = repeat_windows.iter_anchored_segments(
                    text[span_start:span_end], width, _anchor_bytes(width)
                )
                yield from (
                    (*owner, span_start + start, width, *rest)
                    for start, *rest in segments
                )

    texts = aggregate(rows, _KEY_COLUMNS, copies="count(1)", bytes="first(bytes)")
    return _map_partitions(
        texts.join(unique, _KEY_COLUMNS, "left"), extract_segments, _SEGMENT_SCHEMA
    )


def _runs_in_owners(
    segments: DataFrame, shard_bytes: int, reroutings: int = 0
) -> DataFrame:
    """Return (width, start, end) runs of repeated windows, with their owners' keys and offsets.

    The distinct segments of a skewed anchor are split recursively, and the subsegments' runs are
    merged before being joined back. Further splitting therefore adds no rows to this join.
    """
    group_keys = ["width", "anchor"]
    sizes = segments.selectExpr(
        *group_keys, "xxhash64(segment)", "length(segment) AS size"
    ).distinct()
    oversized = aggregate(sizes, group_keys, size="sum(size)").where(
        f"size > {shard_bytes}"
    )
    skewed_anchors, metrics = run_with_metrics(stored, oversized, anchors="count(1)")
    distinct_segments = aggregate(
        segments, [*group_keys, "segment"], copies="sum(copies)"
    )
    if metrics["anchors"] and reroutings < _MAX_REPARTITION_ROUNDS:
        marked = stored(splittable_join(distinct_segments, skewed_anchors, group_keys))
        subsegments = stored(_rerouted(marked.where("size IS NOT NULL"), reroutings))
        subsegment_runs = _runs_in_owners(subsegments, shard_bytes, reroutings + 1)
        merged_runs = aggregate(
            subsegment_runs, [*_KEY_COLUMNS, "width"], runs=_COLLECT_RUNS_EXPR
        ).select(*_KEY_COLUMNS, "width", inline(_merge_runs(col("runs"))))
        runs = _find_segment_repeats(
            marked.where("size IS NULL"), shard_bytes
        ).unionByName(merged_runs)
    else:
        runs = _find_segment_repeats(distinct_segments, shard_bytes)

    owner_exprs = "high AS owner_high", "low AS owner_low", "start AS offset"
    segment_offsets = stored(
        segments.selectExpr(*owner_exprs, "width", *_hash_key_exprs("segment"))
    )
    owner_runs = lookup(
        segment_offsets,
        stored(runs),
        [*_KEY_COLUMNS, "width"],
        "inner",
        broadcast=False,
    )
    shifted_bounds = (f"offset + {bound} AS {bound}" for bound in ("start", "end"))
    return owner_runs.selectExpr(
        "owner_high AS high", "owner_low AS low", "width", *shifted_bounds
    )


def _rerouted(crowds: DataFrame, reroutings: int) -> DataFrame:
    """Split distinct segments, re-anchoring where they differ from their anchor's longest one."""

    def split_segments(rows: Iterable[tuple]) -> Iterator[tuple]:
        for *owner, width, segment, reference in rows:
            subsegments = repeat_windows.iter_anchored_segments(
                segment, width, _anchor_bytes(width, reroutings), reference
            )
            yield from ((*owner, start, width, *rest) for start, *rest in subsegments)

    group_keys = ["width", "anchor"]
    longest_expr = "max_by(segment, struct(length(segment), xxhash64(segment)))"
    with_reference = lookup(
        crowds, stored(aggregate(crowds, group_keys, model=longest_expr)), group_keys
    )
    rows = with_reference.selectExpr(
        *_hash_key_exprs("segment"), "copies", "width", "segment", "model"
    )
    return _map_partitions(rows, split_segments, _SEGMENT_SCHEMA)


def _anchor_bytes(width: int, reroutings: int = 0) -> int:
    """Return the anchor length, which approaches ``width`` with each round that skew persists."""
    return width - max(width - _ANCHOR_BYTES, 0) // 4**reroutings


def _find_segment_repeats(distinct_segments: DataFrame, shard_bytes: int) -> DataFrame:
    """Find the runs of repeated windows in each distinct segment, keyed by segment hash."""

    def search_shard(shard: list[tuple], width: int) -> Iterator[tuple]:
        ranges = repeat_windows.find_repeated_ranges([row[-1] for row in shard], width)
        for index, start, end in zip(*(values.tolist() for values in ranges)):
            *key, copies, _ = shard[index]
            if copies == 1:
                yield *key, width, start, end

    def search_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for width, width_rows in groupby(rows, lambda row: row[0]):
            shard, size = [], 0
            for _, group in groupby(width_rows, lambda row: row[1]):
                group = [row[2:] for row in group]
                yield from (
                    (*key, width, 0, len(text)) for *key, n, text in group if n > 1
                )
                if len(group) > 1 or repeat_windows.may_have_internal_repeat(
                    group[0][-1], width
                ):
                    shard += group
                    size += sum(len(row[-1]) for row in group)
                # Flush early because small shards sort fastest; only a skewed anchor fills one.
                if size >= shard_bytes // 2:
                    yield from search_shard(shard, width)
                    shard, size = [], 0
            if shard:
                yield from search_shard(shard, width)

    partitioned = distinct_segments.repartition("width", "anchor").sortWithinPartitions(
        "width", "anchor"
    )
    rows = partitioned.selectExpr(
        "width", "anchor", *_hash_key_exprs("segment"), "copies", "segment"
    )
    return _map_partitions(
        rows, search_partition, "high long, low long, width int, start long, end long"
    )


def _map_partitions(
    rows: DataFrame, func: Callable[[Iterable], Iterator], columns: str
) -> DataFrame:
    """Apply a generator function to each partition's row tuples, using small Arrow batches."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield from zip(
                    *(column.to_pylist() for column in batch.slice(start, 256).columns)
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(func(iter_rows(batches)), 4096):
            yield pa.record_batch(list(map(list, zip(*output_rows))), schema=schema)

    return rows.mapInArrow(process_partition, columns)


def _merge_runs(runs: Column) -> Column:
    """Sort runs and merge those that overlap or are adjacent.

    Relies on each run ending after the previous one, as their fixed-width windows do.
    """

    def merge_sorted(runs: Column) -> Column:
        first_runs = F.filter(
            runs, lambda run, i: (i == 0) | (get(runs, i - 1).end < run.start)
        )
        last_runs = F.filter(
            runs,
            lambda run, i: (i == F.size(runs) - 1) | (run.end < get(runs, i + 1).start),
        )
        return zip_with(
            first_runs, last_runs, lambda first, last: first.withField("end", last.end)
        )

    return evaluate_once(sort_array(runs), merge_sorted)


def _remove_ranges(data: Column, removed: Column) -> Column:
    starts = concat(array(lit(0)), removed["end"])
    ends = concat(removed["start"], array(length(data)))
    retained_slices = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(retained_slices, "").cast("binary")
