"""Intermediate results that survive the loss of any executor.

They are written to the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmmatch.sources.files import Location, join_path

T = TypeVar("T")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="firmmatch-")
    if urlsplit(folder).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(
        get_shared_folder(spark), "firmmatch", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize the rows and truncate their lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize the rows to a new Parquet folder, which is deleted when the application exits.

    This is slower than a checkpoint, but gives the optimizer accurate size statistics. Loops need
    them: a checkpoint keeps the size estimate of its plan, which every subsequent join multiplies.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    rows.write.parquet(folder, partitionBy=partition_by)
    Location(spark, folder).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder)


def run_with_metrics(
    action: Callable[[DataFrame], T], rows: DataFrame, **metrics: str
) -> tuple[T, dict]:
    """Run an action on the rows and evaluate aggregate expressions in the same pass."""
    observation = Observation()
    aggregates = [F.expr(f"{expr} AS `{name}`") for name, expr in metrics.items()]
    result = action(rows.observe(observation, *aggregates))
    return result, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
