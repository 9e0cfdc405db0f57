"""Shared Spark helpers for the corpus operators: hashing, sampling and materialization."""

import pickle
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    lit,
    shiftrightunsigned,
    split,
    transform,
    xxhash64,
)

from firmmatch.operators.joins import estimate_size_bytes
from firmmatch.session import temporary_settings
from firmmatch.sources.scratch import staged
from firmmatch.sources.tables import table_path

TEXT = "coalesce(text, '')"
# Spark strings can contain invalid UTF-8, which Python cannot decode.
VALID_TEXT = f"make_valid_utf8({TEXT})"
# The first 128 bits of the text's SHA-256, used as a join key in place of the full text.
TEXT_DIGEST = f"unhex(left(sha2({TEXT}, 256), 32))"

_SMALL_BYTES_PER_CORE = 4 << 20

_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus_table(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of ``<table>.parquet`` from ``input_dir``."""
    return spark.read.parquet(table_path(input_dir, table))


def optimized_writes(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable zstd compression and shuffle file cleanup after each write."""
    return temporary_settings(spark, _WRITE_SETTINGS)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, so that downstream steps survive executor loss."""
    with optimized_writes(rows.sparkSession):
        return staged(rows)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, as its few row groups would leave most idle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(rows) <= cores * _SMALL_BYTES_PER_CORE
    return rows.repartition(cores) if is_small else rows


def bounded_sample(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows with distinct keys, deterministically by key hash.

    Inputs within the limit are only deduplicated. Rows are filtered before any shuffle.
    """
    hash_fraction = shiftrightunsigned(xxhash64(*keys), 11) / 2**53
    sampled = stored(
        rows.where(hash_fraction <= max_rows / max(rows.count(), 1)).dropDuplicates(
            list(keys)
        )
    )
    lowest_hashes = (
        sampled.select(hash_fraction.alias("draw")).orderBy("draw").limit(max_rows)
    )
    return sampled.where(
        hash_fraction <= lit(lowest_hashes.agg(F.max("draw")).first()[0])
    )


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object with its class; a plain broadcast needs this package on the executors."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a numeric array from one literal; ``lit`` would create one expression per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate a costly value once per row, however often ``func`` uses it, even in lambdas."""
    return transform(array(value), func)[0]
