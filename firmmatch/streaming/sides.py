"""The static side of a stream-static join, persisted across runs and bucketed to avoid shuffles."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firmmatch.operators.joins import (
    estimate_size_bytes,
    is_broadcastable,
    prefilter_by_keys,
)
from firmmatch.sources.bucketed import BucketedTable, estimate_num_buckets

# Batches with at most this many join keys use an IN filter, which enables bucket pruning.
_MAX_FILTER_KEYS = 1000


class StaticJoinTable:
    """The result of ``transform(source_df)``, materialized as a bucketed table.

    ``version`` identifies the source's content, e.g. a ``tables.fingerprint_files`` result. The
    table is rebuilt only if the stored version differs or no version is given.
    """

    def __init__(
        self,
        table: BucketedTable,
        source_df: DataFrame,
        version: str | None,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        if version is None or table.layout.get("version") != version:
            table.replace(
                transform(source_df),
                estimate_num_buckets(estimate_size_bytes(source_df)),
                version=version,
            )
        self.key = table.key
        self.rows = table.read()

    def narrowed_to(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the batch's keys, without shuffling the rest."""
        if is_broadcastable(self.rows):
            return self.rows
        join_keys = (
            batch_df.select(self.key).dropna().distinct().head(_MAX_FILTER_KEYS + 1)
        )
        if len(join_keys) > _MAX_FILTER_KEYS:
            return prefilter_by_keys(self.rows, batch_df, [self.key])
        return self.rows.where(col(self.key).isin([key for (key,) in join_keys]))
