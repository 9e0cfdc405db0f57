"""Read an input table incrementally, in batches or as a stream. A rerun reads only new rows."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from firmmatch.schemas import TABLE_SCHEMAS, get_table_columns
from firmmatch.sources.files import Location, join_path
from firmmatch.sources.output import Output
from firmmatch.sources.tables import (
    select_declared_columns,
    file_labels,
    read_table,
    table_path,
)
from firmmatch.sources.versioned import VersionedTable, make_label
from firmmatch.validation import require_columns, require_positive

DEFAULT_BATCHES = 3

# Maximum rows per replay file, so that a large batch is read by many tasks.
_REPLAY_FILE_ROWS = 20_000

# Maximum files per micro-batch. A large backlog is split into more batches than requested, so that
# an interruption loses little work.
_MAX_STREAM_FILES = 10_000


class SourceReplacedError(ValueError):
    """A stream's source was overwritten, not appended to, so its new rows cannot be identified."""

    def __init__(self, path: str):
        super().__init__(
            f"{path} was replaced since the stream last read it; use a new output"
        )


@contextmanager
def new_batches(
    spark: SparkSession,
    input_dir: str,
    table: str,
    output: Output,
    batches: int = DEFAULT_BATCHES,
) -> Iterator[dict[str, DataFrame]]:
    """Yield the rows of files not yet processed for this output, as batches keyed by label.

    The files are marked as processed when the ``with`` block succeeds. Batches are groups of files,
    or id ranges if there are too few files. If there are no new files, one empty batch is yielded.
    """
    require_positive(batches=batches)
    source_df = read_table(spark, input_dir, table)
    require_columns(source_df, get_table_columns(table))
    seen_labels = set(output.last_note("seen_files").get(table, ()))
    labels = file_labels(source_df)
    new_files = [file for file, label in labels.items() if label not in seen_labels]
    if not new_files:
        yield {make_label(): source_df.limit(0)}
        return

    path = table_path(input_dir, table)
    groups = (
        batched(new_files, ceil(len(new_files) / batches))
        if len(new_files) >= batches
        else [new_files]
    )
    batch_dfs = {
        make_label(*map(labels.get, files)): read_files(source_df, path, files)
        for files in groups
    }
    yield (
        batch_dfs
        if len(new_files) >= batches
        else _split_by_id_range(*batch_dfs.popitem(), table, batches)
    )
    output.note("seen_files", {table: list(labels.values())})


def read_files(table: DataFrame, path: str, files: Sequence[str]) -> DataFrame:
    """Read a subset of the files of a table that was loaded from ``path``."""
    spark = table.sparkSession
    # Spark needs the base path to discover the values of any partition columns.
    options = {"basePath": path} if Location(spark, path).is_folder() else {}
    return (
        spark.read.schema(table.schema)
        .options(**options)
        .parquet(*files)
        .select(table.columns)
    )


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    output: Output,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream a table with its declared schema, splitting the existing rows into micro-batches.

    A folder is monitored for new files. A single file or another job's table is replayed from a
    copy in the output folder, to which each call adds the rows appended since the previous call. If
    such a source has been overwritten instead, ``SourceReplacedError`` is raised.
    """
    require_positive(batches=batches)
    source_df = read_table(spark, input_dir, table)
    require_columns(source_df, get_table_columns(table))
    folder, options = table_path(input_dir, table), {}
    if not Location(spark, folder).is_folder():
        folder = output.path("replay")
        options = {"recursiveFileLookup": True}
        copied_version = max(Location(spark, folder).children(), default=None)
        current_version, new_rows = _read_new_rows(
            copied_version, source_df, input_dir, table
        )
        if current_version != copied_version:
            staging_path = output.path("_drafts", uuid.uuid4().hex)
            rows_per_file = min(ceil(new_rows.count() / batches), _REPLAY_FILE_ROWS)
            new_rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staging_path
            )
            Location(spark, staging_path).move_to(
                Location(spark, join_path(folder, current_version))
            )
        source_df = (
            spark.read.schema(source_df.schema).options(**options).parquet(folder)
        )
    files_per_batch = min(
        max(ceil(len(source_df.inputFiles()) / batches), 1), _MAX_STREAM_FILES
    )
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(maxFilesPerTrigger=files_per_batch, **options)
        .parquet(folder)
    )


def _split_by_id_range(
    label: str, rows: DataFrame, table: str, batches: int
) -> dict[str, DataFrame]:
    """Split rows by id range. Ids increase over time, so each scan skips most other row groups."""
    id_col = get_table_columns(table)[0]
    min_id, max_id = (
        bound or 0
        for bound in rows.selectExpr(f"min({id_col})", f"max({id_col})").first()
    )
    bounds = [min_id + (max_id + 1 - min_id) * i // batches for i in range(batches + 1)]
    predicates = [
        f"{id_col} >= {start} AND {id_col} <= {end - 1}"
        for start, end in pairwise(bounds)
    ]
    predicates[-1] += f" OR {id_col} IS NULL"
    return {
        make_label(label, predicate): rows.where(predicate) for predicate in predicates
    }


def _read_new_rows(
    copied_version: str | None, source_df: DataFrame, input_dir: str, table: str
) -> tuple[str, DataFrame]:
    """Return the source's current version and the rows appended since ``copied_version``."""
    spark = source_df.sparkSession
    path = table_path(input_dir, table)
    if (file := Location(spark, path)).exists():
        current_version = f"{0:08d}-{make_label(file.stamp())}"
        if copied_version not in (None, current_version):
            raise SourceReplacedError(path)
        return current_version, source_df

    source_table = VersionedTable(spark, join_path(input_dir, table))
    current_version = source_table.commits[-1].folder
    if copied_version is None:
        return current_version, select_declared_columns(source_table.read(), table)
    commits = source_table.history(max(int(copied_version.partition("-")[0]), 1))
    new_commits = [commit for commit in commits[1:] if commit.kind != "compaction"]
    is_append_only = all(
        commit.kind == "addition" and not commit.days for commit in new_commits
    )
    if not (commits and commits[0].folder == copied_version and is_append_only):
        raise SourceReplacedError(source_table.path)
    return current_version, select_declared_columns(
        source_table.read_commits(new_commits), table
    )
