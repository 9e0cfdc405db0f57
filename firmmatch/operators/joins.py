"""Join strategies that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import AtomicType

from firmmatch.operators.keyed import aggregate
from firmmatch.sources.scratch import staged

# A hot key gets one salt value per this many rows.
ROWS_PER_SALT = 10_000
_TYPICAL_ROW_BYTES = 100

# Cap the broadcast and replication cost of salting. Adaptive execution handles any remaining skew.
_MAX_SALTED_KEYS = 1000
_MAX_SALTS = 1000

# Minimum rows on each side of a tile, and maximum rows on the side that a task buffers.
_MIN_TILE_ROWS = 500
_MAX_TILE_ROWS = 200_000
_TILES_PER_CORE = 3

# Pairs evaluated per filter call (sized to fit a core's cache), and pairs per output batch.
_SIEVED_PAIRS = 1 << 15
_BATCH_PAIRS = 10_000

# Takes a tile's left and right rows; returns a function from a left slice to a boolean pair mask.
PairFilter = Callable[[pa.RecordBatch, pa.RecordBatch], Callable[[slice], np.ndarray]]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    weight: str = "1",
    broadcast: bool = True,
    gather: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join skewed rows to a lookup table with few rows per key (inner, left, semi or anti).

    The table is broadcast if ``broadcast`` is set and its estimated size allows it. Otherwise hot
    keys are salted: their rows are spread across several tasks and the matching table rows are
    replicated to each. Detecting hot keys reads ``rows`` again, so it must be deterministic and
    should come from a scan, a checkpoint or a shuffle. ``weight`` is a SQL expression that lets
    rows with a high join fan-out count for more.

    ``gather`` maps output columns to expressions on the table. Each row then gets a sorted array
    per expression for its key, instead of the table rows. Arrays are built after the join shuffle.
    """

    def join_sides(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        if gather:
            right = _collect_by_key(right, join_keys, gather)
        return left.join(
            right if broadcast else right.hint("merge"), list(join_keys), how
        )

    if rows.isStreaming or is_small(rows) or broadcast and is_broadcastable(table):
        return join_sides(rows, table, *keys)

    key_hash = _route(keys)
    hot_keys = (
        aggregate(rows, [key_hash], size=f"sum({weight})")
        .where(f"size > {ROWS_PER_SALT}")
        .orderBy(desc("size"), "_route")
        .limit(_MAX_SALTED_KEYS)
        .selectExpr(
            "_route",
            f"int(least(ceil(size / {ROWS_PER_SALT}), {_MAX_SALTS})) AS _salts",
        )
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = side.selectExpr("*", key_hash).join(
            F.broadcast(hot_keys), "_route", "left"
        )
        return with_salt_counts.selectExpr(
            "* EXCEPT (_route, _salts)", f"{salt_expr} AS _salt"
        )

    # The partition ID spreads duplicate rows and, unlike a random salt, is stable on task retry.
    atomic_columns = [
        f"`{field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    ]
    num_salts = "coalesce(_salts, 1)"
    salted_rows = add_salt(
        rows,
        f"pmod(hash({', '.join(['spark_partition_id()', *atomic_columns])}), {num_salts})",
    )
    replicated_table = add_salt(table, f"explode(sequence(0, {num_salts} - 1))")
    return join_sides(salted_rows, replicated_table, *keys, "_salt").drop("_salt")


def _collect_by_key(
    table: DataFrame, keys: Sequence[str], items: Mapping[str, str]
) -> DataFrame:
    """Collect sorted arrays per key. Unlike groupBy, a window shares its sort with a merge join."""
    window_prefix = (
        f"PARTITION BY {', '.join(keys)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    array_exprs = (
        f"sort_array(collect_list({item}) OVER ({window_prefix} UNBOUNDED FOLLOWING)) AS {name}"
        for name, item in items.items()
    )
    # Shuffle and sort the source columns, since the items derived from them may be much larger.
    sorted_table = table.repartition(*keys).sortWithinPartitions(*keys)
    row_no = f"count(1) OVER ({window_prefix} CURRENT ROW) AS _row_no"
    return (
        sorted_table.selectExpr(*keys, *array_exprs, row_no)
        .where("_row_no = 1")
        .drop("_row_no")
    )


def tiled_join(
    rows: DataFrame, table: DataFrame, key: str, pair_filter: PairFilter | None = None
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides. Each side is read twice.

    Both sides of a hot key are split into chunks, and each pair of chunks is joined as one tile.
    There are only enough tiles to keep the cores busy, so replication scales with the row count
    rather than the pair count. ``pair_filter`` prunes a tile's pairs before they are materialized.
    It is not applied to untiled keys, so the caller must still filter the result.
    """
    spark = rows.sparkSession
    target_tiles = _TILES_PER_CORE * spark.sparkContext.defaultParallelism
    tagged_keys = rows.selectExpr(key, "true AS _is_row").union(
        table.selectExpr(key, "false")
    )
    key_counts = aggregate(
        tagged_keys, [key], _rows="count_if(_is_row)", _held="count_if(NOT _is_row)"
    )

    def chunk_count_expr(count_column: str) -> str:
        return f"least(ceil({count_column} / {_MIN_TILE_ROWS}), {math.ceil(math.sqrt(target_tiles))})"

    hot_keys = key_counts.where(
        f"double(_rows) * _held > {min(_MIN_TILE_ROWS**2, _MAX_TILE_ROWS)}"
    )
    hot_keys = hot_keys.orderBy(expr("-double(_rows) * _held"), key).limit(
        _MAX_SALTED_KEYS
    )
    chunk_counts = hot_keys.selectExpr(
        key,
        f"int({chunk_count_expr('_rows')}) AS _across",
        f"int(greatest({chunk_count_expr('_held')}, ceil(_held / {_MAX_TILE_ROWS}))) AS _down",
    ).toArrow()
    if not chunk_counts.num_rows:
        return rows.join(table.hint("merge"), key)

    def assign_tiles(side: DataFrame, split_axis: str, replica_axis: str) -> DataFrame:
        with_chunk_counts = side.join(
            F.broadcast(spark.createDataFrame(chunk_counts)), key, "left"
        )
        chunk_id = f"pmod(xxhash64({', '.join(side.columns)}), {split_axis})"
        return with_chunk_counts.selectExpr(
            *side.columns,
            f"if({split_axis} IS NULL, 0, int({chunk_id})) AS {split_axis}_no",
            f"explode(sequence(0, coalesce({replica_axis}, 1) - 1)) AS {replica_axis}_no",
        )

    def repartition_by_tile(tiled: DataFrame) -> DataFrame:
        # Tiles are small but compute-heavy, so adaptive execution must not coalesce the partitions.
        return tiled.repartition(num_partitions, *tile_keys)

    tile_keys = [key, "_across_no", "_down_no"]
    num_partitions = max(
        target_tiles, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    if pair_filter is None:
        right = repartition_by_tile(assign_tiles(table, "_down", "_across")).hint(
            "merge"
        )
        return (
            repartition_by_tile(assign_tiles(rows, "_across", "_down"))
            .join(right, tile_keys)
            .drop(*tile_keys[1:])
        )

    is_tiled = col(key).isin(chunk_counts[key].drop_null().to_pylist())
    untiled_pairs = rows.where(~is_tiled).join(
        table.where(~is_tiled).hint("merge"), key
    )
    right = assign_tiles(table.where(is_tiled), "_down", "_across").selectExpr(
        "*", "false AS _is_row"
    )
    left = assign_tiles(rows.where(is_tiled), "_across", "_down").selectExpr(
        "*", "true AS _is_row"
    )
    both_sides = repartition_by_tile(right.unionByName(left, allowMissingColumns=True))
    return untiled_pairs.unionByName(
        _filter_tile_pairs(
            both_sides, tile_keys, rows.columns, table.drop(key).columns, pair_filter
        )
    )


def _filter_tile_pairs(
    both_sides: DataFrame,
    tile_keys: list[str],
    left_columns: list[str],
    right_columns: list[str],
    pair_filter: PairFilter,
) -> DataFrame:
    """Filter each tile's pairs. A task buffers one tile's right side and streams its left side."""

    def split_by_tile_and_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_arrays = (
                batch[column].to_numpy(zero_copy_only=False)
                for column in (*tile_keys, "_is_row")
            )
            boundaries = (
                np.flatnonzero(
                    np.any([values[1:] != values[:-1] for values in key_arrays], axis=0)
                )
                + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    def iter_pair_indices(
        rows: pa.RecordBatch, right_batch: pa.RecordBatch
    ) -> Iterator[np.ndarray]:
        compute_mask = pair_filter(rows, right_batch)
        step = max(1, _SIEVED_PAIRS // len(right_batch))
        pair_indices = np.empty(0, np.int64)
        for start in range(0, len(rows), step):
            new_indices = np.flatnonzero(
                compute_mask(slice(start, start + step))
            ) + start * len(right_batch)
            pair_indices = np.concatenate([pair_indices, new_indices])
            while len(pair_indices) > _BATCH_PAIRS:
                yield pair_indices[:_BATCH_PAIRS]
                pair_indices = pair_indices[_BATCH_PAIRS:]
        yield pair_indices

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in groupby(
            split_by_tile_and_side(batches),
            lambda batch: batch.select(tile_keys)[:1].to_pylist(),
        ):
            right_batches = []
            for tile_batch in tile_batches:
                if not tile_batch["_is_row"][0].as_py():
                    right_batches.append(tile_batch.select(right_columns))
                elif right_batches:
                    rows = tile_batch.select(left_columns)
                    right_batches = [pa.concat_batches(right_batches)]
                    for pair_indices in iter_pair_indices(rows, right_batches[0]):
                        left_indices, right_indices = np.divmod(
                            pair_indices, len(right_batches[0])
                        )
                        columns = (
                            rows.take(left_indices).columns
                            + right_batches[0].take(right_indices).columns
                        )
                        yield pa.record_batch(
                            columns, names=left_columns + right_columns
                        )

    sorted_sides = both_sides.sortWithinPartitions(*tile_keys, "_is_row")
    return sorted_sides.mapInArrow(
        join_partition, both_sides.select(*left_columns, *right_columns).schema
    )


def bucketed_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a table bucketed by the single join key, without shuffling the table.

    Salting would shuffle the table, so rows with hot keys are joined separately, against only the
    table rows for those keys. ``rows`` is read up to three times.
    """
    (key,) = keys
    if is_small(rows) or is_broadcastable(table):
        return rows.join(table, key, "left")
    hot_key_counts = aggregate(rows, [key], _size="count(1)").where(
        f"_size > {ROWS_PER_SALT}"
    )
    hot_keys = [
        row[key]
        for row in hot_key_counts.orderBy(desc("_size"), key).head(_MAX_SALTED_KEYS)
    ]
    if not hot_keys:
        return rows.join(table, key, "left")
    is_hot = col(key).isin([value for value in hot_keys if value is not None])
    is_hot_or_null = col(key).isNull() | is_hot
    hot_joined = lookup(rows.where(is_hot_or_null), staged(table.where(is_hot)), keys)
    return rows.where(~is_hot_or_null).join(table, key, "left").unionByName(hot_joined)


def splittable_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join so that adaptive execution can split skewed partitions. Each side is read once.

    Spark only splits if both sides come directly from a shuffle and nothing downstream relies on
    its partitioning. Neither holds next to an aggregation on the same keys. Adding a hash of the
    keys to the join condition restores both.
    """
    key_hash = _route(keys)
    joined = rows.selectExpr("*", key_hash).join(
        table.selectExpr("*", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys present in ``batch`` using a semi join.

    Spark broadcasts the batch's keys if they are small enough, so the table is only scanned. A left
    join from the batch would shuffle the entire table.
    """
    return table.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size is too small to need salting, even with a single key."""
    return estimate_size_bytes(rows) <= ROWS_PER_SALT * _TYPICAL_ROW_BYTES


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is the file size for stored data."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _route(keys: Sequence[str]) -> str:
    """Build a key hash expression. String casts make equal numbers hash alike across types."""
    return f"xxhash64({', '.join(f'string({key})' for key in keys)}) AS _route"
