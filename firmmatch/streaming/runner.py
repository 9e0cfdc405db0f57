"""Run streaming queries in micro-batches with exactly-once semantics."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from firmmatch.operators.keyed import aggregate
from firmmatch.session import temporary_settings
from firmmatch.sources.output import Output
from firmmatch.sources.scratch import cached, is_local
from firmmatch.sources.versioned import batch_label

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, str], object]


def run_stream(
    stream_df: DataFrame,
    output: Output,
    handler: BatchHandler,
    every: timedelta | None = None,
) -> None:
    """Call ``handler(batch_df, label)`` for each micro-batch.

    On restart, Spark replays the uncommitted batch with the same rows, and it gets the same label.
    A handler that passes the label to its table writes is therefore idempotent.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", output.path("checkpoint"))
    writer = writer.foreachBatch(
        lambda df, batch_id: handler(df, batch_label(batch_id))
    )
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds():f} seconds")

    defaults = dict(_STATE_SETTINGS)
    # The state partition count is fixed at first start. Only local mode is sure not to scale out.
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    missing = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with temporary_settings(spark, missing):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_deduplicated_stream(
    stream_df: DataFrame,
    id_column: str,
    output: Output,
    handler: BatchHandler,
    every: timedelta | None = None,
) -> None:
    """Like ``run_stream``, but deduplicate by ``id_column``, keeping the first row for each id."""
    _run_stateful_stream(stream_df.dropDuplicates([id_column]), output, handler, every)


def run_distinct_stream(
    stream_df: DataFrame,
    output: Output,
    handler: BatchHandler,
    every: timedelta | None = None,
) -> None:
    """Like ``run_stream``, but deduplicate on all columns in a way that tolerates skew.

    ``dropDuplicates`` has no map-side reduction, whereas an aggregation shuffles one row per key
    and task. A row is new if the timestamps of its first and last batches are equal.
    """
    timed_df = stream_df.selectExpr("*", "current_timestamp() AS _batch_time")
    agg_df = aggregate(
        timed_df, stream_df.columns, _is_new="min(_batch_time) = max(_batch_time)"
    )
    _run_stateful_stream(
        agg_df.where("_is_new").drop("_is_new"), output, handler, every
    )


def _run_stateful_stream(
    stream_df: DataFrame, output: Output, handler: BatchHandler, every: timedelta | None
) -> None:
    aqe_settings = {_AQE_ENABLED_KEY: stream_df.sparkSession.conf.get(_AQE_ENABLED_KEY)}

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Spark disables AQE for stateful streams, but the handler's joins need it.
        with temporary_settings(batch_df.sparkSession, aqe_settings), cached(batch_df):
            # State is only committed if every partition is read, which a join does not guarantee.
            batch_df.count()
            handler(batch_df, label)

    run_stream(stream_df, output, process_batch, every)
