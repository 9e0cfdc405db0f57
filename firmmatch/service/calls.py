"""Send a DataFrame of API calls, logging the responses so an interrupted run can resume."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from datetime import UTC, datetime
from math import ceil

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from firmmatch.service import client
from firmmatch.service.client import Connection, ServiceResponse, ServiceConfig
from firmmatch.sources.scratch import checkpointed, run_with_metrics, staged
from firmmatch.sources.versioned import VersionedTable
from firmmatch.validation import require_positive

# Serialize the client module with each task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(client)

# Circuit breaker: after this many consecutive failed calls, a task assumes an outage and stops
# sending. The run then fails, and the next run sends the remaining calls.
_OUTAGE_THRESHOLD = 10

_CALL_COLUMNS = ["call_id", "method", "path"]
_RESPONSE_SCHEMA = (
    "answered boolean, http_status int, body string, replied_at timestamp_ltz"
)


class PendingCallsError(RuntimeError):
    """Some calls are still pending. Completed calls are stored; rerun the job to send the rest."""

    def __init__(self, outstanding: int):
        super().__init__(
            f"{outstanding} calls are unanswered; run the job again to make them"
        )
        self.outstanding = outstanding


def send_calls(
    calls: DataFrame,
    service: ServiceConfig,
    call_log: VersionedTable,
    skip_failing: bool = False,
) -> DataFrame:
    """Run ``attempt_calls`` and return the calls with ``http_status``, ``body`` and ``replied_at``.

    Raises ``PendingCallsError`` if any call is still pending. With ``skip_failing``, failed calls
    are dropped instead, provided that at least one call completed and every call has been
    attempted.
    """
    pending_count = attempt_calls(calls, service, call_log)
    completed_calls = calls.join(read_completed_calls(call_log), _CALL_COLUMNS)
    if pending_count:
        attempted_calls = call_log.read().where("replied_at IS NOT NULL")
        unattempted_calls = calls.join(attempted_calls, _CALL_COLUMNS, "left_anti")
        if (
            not skip_failing
            or completed_calls.isEmpty()
            or not unattempted_calls.isEmpty()
        ):
            raise PendingCallsError(pending_count)
    return completed_calls


def read_completed_calls(call_log: VersionedTable) -> DataFrame:
    """Return the logged calls that received a final (non-retryable) response."""
    return call_log.read().where("answered").drop("answered", "run")


def attempt_calls(
    calls: DataFrame, service: ServiceConfig, call_log: VersionedTable
) -> int:
    """Send the (call_id, method, path) calls not logged as completed and return how many remain.

    Calls are sent in steps of consecutive IDs, and each step's responses are persisted before the
    next begins. Calls to the same path are sent in ID order, and are deferred to a later run if an
    earlier one fails. An interruption or a lost executor replays calls from one step only, in the
    same order, so calls must be idempotent.
    """
    require_positive(
        calls_per_task=service.calls_per_task,
        connections=service.connections,
        attempts=service.attempts,
    )
    if calls.sparkSession.conf.get("spark.speculation", "false").lower() == "true":
        raise RuntimeError(
            "turn spark.speculation off: it would make calls twice and out of order"
        )

    pending_calls = calls.select(_CALL_COLUMNS)
    if call_log.exists():
        pending_calls = pending_calls.join(
            read_completed_calls(call_log), _CALL_COLUMNS, "left_anti"
        )
    pending_calls, pending_metrics = run_with_metrics(
        checkpointed, pending_calls, calls="count(1)"
    )
    pending_count = pending_metrics["calls"]
    num_steps = max(
        ceil(pending_count / (service.connections * service.calls_per_task)), 1
    )
    staged_calls = _partition_by_step(pending_calls, num_steps)

    log_schema = StructType(
        [*pending_calls.schema.toNullable(), *StructType.fromDDL(_RESPONSE_SCHEMA)]
    )
    run_id, unanswered_count = uuid.uuid4().hex, 0
    for step in range(num_steps):
        step_calls = staged_calls.where(f"step = {step}").drop("step")
        if unanswered_count:
            unanswered_calls = call_log.read().where(
                f"run = '{run_id}' AND NOT answered"
            )
            step_calls = step_calls.join(unanswered_calls, "path", "left_anti").select(
                _CALL_COLUMNS
            )
        sorted_calls = step_calls.repartition(
            service.connections, "path"
        ).sortWithinPartitions("call_id")
        responses = sorted_calls.mapInArrow(
            _make_partition_caller(service), log_schema
        ).selectExpr("*", f"'{run_id}' AS run")
        logged_count, step_metrics = run_with_metrics(
            call_log.append, responses, unanswered="count_if(NOT answered)"
        )
        unanswered_count += step_metrics["unanswered"]
        pending_count -= logged_count - step_metrics["unanswered"]
        if step_metrics["unanswered"] == logged_count >= _OUTAGE_THRESHOLD:
            break
    return pending_count


def _partition_by_step(calls: DataFrame, num_steps: int) -> DataFrame:
    """Stage the calls partitioned by ``step`` so that each step reads only its own partition."""
    partitioned_calls = calls.repartitionByRange(num_steps, "call_id")
    return staged(
        partitioned_calls.selectExpr("*", "spark_partition_id() AS step"), "step"
    )


def _make_partition_caller(
    service: ServiceConfig,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def send_partition_calls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocked_paths, consecutive_failures = set(), 0
        with closing(Connection(service)) as connection:
            for batch in batches:
                responses, timestamps = [], []
                for method, path in zip(
                    batch["method"].to_pylist(), batch["path"].to_pylist()
                ):
                    response, timestamp = ServiceResponse(), None
                    if (
                        path not in blocked_paths
                        and consecutive_failures < _OUTAGE_THRESHOLD
                    ):
                        response, timestamp = connection.call(
                            method, path
                        ), datetime.now(UTC)
                        consecutive_failures = (
                            0 if response.answered else consecutive_failures + 1
                        )
                    if not response.answered:
                        blocked_paths.add(path)
                    responses.append(response)
                    timestamps.append(timestamp)
                columns = {
                    "answered": pa.array(
                        [response.answered for response in responses], pa.bool_()
                    ),
                    "http_status": pa.array(
                        [response.status for response in responses], pa.int32()
                    ),
                    "body": pa.array(
                        [response.body for response in responses], pa.string()
                    ),
                    "replied_at": pa.array(timestamps, pa.timestamp("us", "UTC")),
                }
                yield pa.record_batch(
                    dict(zip(batch.column_names, batch.columns)) | columns
                )

    return send_partition_calls
