"""Versioned output tables with atomic commits.

Spark's overwrite mode clears a directory before writing, so a failure loses the table, and a job
cannot read the table it overwrites. Here each write goes to a new Parquet folder and is committed
by a small version file. That file lists every folder in the table, so opening the table reads only
the latest one. Nothing is ever deleted. Concurrent writers are not supported.
"""

import hashlib
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmmatch.functions.instants import is_in_dates
from firmmatch.sources.files import Location, join_path
from firmmatch.sources.scratch import run_with_metrics

log = logging.getLogger(__name__)

# Changes up to this fraction of a table's rows are applied without re-aggregating the whole table.
_SMALL_CHANGE_RATIO = 0.1
# Once appends bring a table to this many folders, the smaller ones are compacted into one.
_MAX_FOLDERS = 50

_BATCH_LABEL_PREFIX = "batch-"

CommitKind = Literal["whole", "addition", "change", "compaction"]


def batch_label(batch_id: int) -> str:
    """Return a micro-batch's label. Tables retain only the latest, as no other is replayed."""
    return f"{_BATCH_LABEL_PREFIX}{batch_id}"


def make_label(*parts: object) -> str:
    """Return a short, deterministic label by hashing the values that identify a unit of work."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


@dataclass(frozen=True)
class Commit:
    """A committed write: a full overwrite, an append, or a change to a ``MergedTable``.

    An append with ``days`` overwrites the existing rows for those dates. A compaction contains
    exactly the rows of the previous ``replaces`` commits.
    """

    folder: str
    rows: int
    kind: CommitKind
    label: str | None = None
    day_column: str | None = None
    days: list[str] = field(default_factory=list)
    replaces: int = 0

    def outdates(self, earlier: "Commit") -> bool:
        """Return whether this commit overwrites every date of an earlier commit."""
        return bool(earlier.days) and set(earlier.days) <= set(self.days)


class VersionedTable:
    """A table snapshot taken at construction, plus any writes made through this instance.

    ``version`` is the total number of commits, and ``commits`` lists those still active.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.version = _find_last_version(
            lambda version: self._version_file(version).exists()
        )
        metadata = self._state(self.version) if self.version else {}
        self.commits = [Commit(**commit) for commit in metadata.get("commits", [])]
        self._labels: list[str] = metadata.get("labels", [])
        self._schema: dict | None = metadata.get("schema")

    def exists(self) -> bool:
        return bool(self.commits)

    def holds(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self._labels

    def history(self, start_version: int = 1) -> list[Commit]:
        """Return the commits from ``start_version`` onward. Reads one version file per commit."""
        versions = range(start_version, self.version + 1)
        return [Commit(**self._state(version)["commits"][-1]) for version in versions]

    def read(self) -> DataFrame:
        """Read the latest committed version, or the last compacted one for a merged table."""
        commits = [commit for commit in self._live() if commit.kind != "change"]
        if not any(commit.day_column for commit in commits):
            return self.read_commits(commits)
        commit_dfs, seen_days = [], set()
        for commit in reversed(commits):
            commit_df = self.read_commits([commit])
            if stale_days := seen_days.intersection(commit.days):
                is_stale = is_in_dates(
                    commit.day_column, map(date.fromisoformat, stale_days)
                )
                commit_df = commit_df.where(f"NOT {is_stale}")
            commit_dfs.append(commit_df)
            seen_days.update(commit.days)
        # Restore the column order, since Spark moves the partition column to the end.
        columns = StructType.fromJson(self._schema).names
        return reduce(DataFrame.unionByName, commit_dfs).selectExpr(*columns)

    def replace(
        self, rows: DataFrame, label: str | None = None, partition_by: str | None = None
    ) -> int:
        """Overwrite the table and return the row count. ``rows`` may be derived from this table."""
        return self._write(rows, "whole", partition_by, label=label)

    def replace_by_folder(self, written: str, schema: StructType, rows: int) -> int:
        """Overwrite the table by moving a fully written Parquet folder into it."""
        folder = self._new_folder()
        Location(self.spark, written).move_to(
            Location(self.spark, join_path(self.path, folder))
        )
        self._commit(Commit(folder, rows, "whole"), schema)
        return rows

    def append(self, rows: DataFrame, label: str | None = None) -> int:
        """Append rows unless the label is already committed, and return the number written."""
        row_count = (
            0 if self.holds(label) else self._write(rows, "addition", label=label)
        )
        if len(self.commits) >= _MAX_FOLDERS:
            self._compact_additions()
        return row_count

    def replace_days(
        self,
        rows: DataFrame,
        column: str,
        days: Iterable[date],
        label: str | None = None,
        divided: bool = False,
    ) -> int:
        """Overwrite the given dates of a daily table. Empty ``rows`` clear those dates."""
        commit_args = {
            "label": label,
            "day_column": column,
            "days": [d.isoformat() for d in days],
        }
        return self._write(rows, "addition", column if divided else None, **commit_args)

    def day_labels(self) -> dict[date, str | None]:
        """Return the label of the latest commit for each date."""
        return {
            date.fromisoformat(d): commit.label
            for commit in self.commits
            for d in commit.days
        }

    def superseded(self) -> list[str]:
        """Return the folders of superseded commits, which can be expired once no longer read."""
        inactive_commits = [
            commit for commit in self.history() if commit not in self.commits
        ]
        return [join_path(self.path, commit.folder) for commit in inactive_commits]

    def read_commits(self, commits: list[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        paths = [join_path(self.path, commit.folder) for commit in commits]
        return self.spark.read.schema(StructType.fromJson(self._schema)).parquet(*paths)

    def _live(self) -> list[Commit]:
        if not self.commits:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return self.commits

    def _compact_additions(self) -> None:
        """Compact appends, skipping leading folders larger than all later ones to save rewrites."""
        to_compact = self.commits
        while len(to_compact) > 2 and to_compact[0].rows > sum(
            c.rows for c in to_compact[1:]
        ):
            to_compact = to_compact[1:]
        self._write(
            self.read_commits(to_compact), "compaction", replaces=len(to_compact)
        )

    def _write(
        self,
        rows: DataFrame,
        kind: CommitKind,
        partition_by: str | None = None,
        **commit_args,
    ) -> int:
        folder = self._new_folder()
        target_path = join_path(self.path, folder)
        _, metrics = run_with_metrics(
            lambda observed_df: observed_df.write.parquet(
                target_path, partitionBy=partition_by
            ),
            rows,
            written="count(1)",
        )
        self._commit(
            Commit(folder, metrics["written"], kind, **commit_args), rows.schema
        )
        return metrics["written"]

    def _new_folder(self) -> str:
        return f"{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, commit: Commit, schema: StructType) -> None:
        num_retained = (
            0 if commit.kind == "whole" else len(self.commits) - commit.replaces
        )
        commits = [
            *(c for c in self.commits[:num_retained] if not commit.outdates(c)),
            commit,
        ]
        labels = self._labels
        if commit.label:
            prefix = (
                _BATCH_LABEL_PREFIX
                if commit.label.startswith(_BATCH_LABEL_PREFIX)
                else ()
            )
            labels = list(
                {old for old in labels if not old.startswith(prefix)} | {commit.label}
            )
        state = {
            "schema": schema.jsonValue(),
            "labels": labels,
            "commits": [*map(asdict, commits)],
        }
        self._version_file(self.version + 1).create_text(json.dumps(state))
        self.version += 1
        self.commits, self._labels, self._schema = commits, labels, state["schema"]
        log.info(
            "wrote %d rows to %s", commit.rows, join_path(self.path, commit.folder)
        )

    def _state(self, version: int) -> dict:
        return json.loads(self._version_file(version).read_text())

    def _version_file(self, version: int) -> Location:
        return Location(
            self.spark, join_path(self.path, "_versions", f"{version:08d}.json")
        )


class MergedTable(VersionedTable):
    """A merge-on-read table, where the cost of merging a batch depends only on that batch.

    ``combine`` reduces the rows for each key, for example to the latest record. Its result must not
    depend on how the rows are batched or ordered. Keys must be non-null. Each batch is combined and
    stored as a delta, and deltas are applied on read. They are compacted into the base after
    ``compact_every`` batches, or on demand once they grow large.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = 20,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.combine = combine
        self.compact_every = compact_every

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with already combined rows. Do nothing if the table exists."""
        if not self.exists():
            self.replace(rows)

    def merge(self, batch_df: DataFrame, label: str | None = None) -> None:
        """Merge a batch unless its label is already committed."""
        if not self.holds(label):
            self._write(
                self.combine(batch_df),
                "change" if self.exists() else "whole",
                label=label,
            )
        if len(self._live()) > self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Compact the base and its deltas into a single plain Parquet folder."""
        if len(self._live()) > 1:
            self.replace(self.read())

    def has_large_changes(self) -> bool:
        """Return whether compaction would cost at most a few times what writing the deltas did."""
        base, *deltas = self._live()
        return sum(commit.rows for commit in deltas) > base.rows * _SMALL_CHANGE_RATIO

    def read(self) -> DataFrame:
        """Read the table with all merged batches applied."""
        base, *deltas = self._live()
        if not deltas:
            return self.read_commits([base])
        if self.has_large_changes():
            return self.combine(self.read_commits([base, *deltas]))
        # Combine only the changed keys. If Spark can broadcast them, other rows avoid a shuffle.
        base_df = self.read_commits([base])
        delta_df = self.read_commits(deltas)
        keys_df = delta_df.select(self.keys).distinct()
        merged_df = self.combine(
            base_df.join(keys_df, self.keys, "left_semi").unionByName(delta_df)
        )
        return merged_df.unionByName(base_df.join(keys_df, self.keys, "left_anti"))


def _find_last_version(exists: Callable[[int], bool]) -> int:
    """Find the last of the consecutive versions 1, 2, ... by exponential search, in O(log n)."""
    upper = 1
    while exists(upper):
        upper *= 2
    return (
        bisect_left(range(upper), True, upper // 2 + 1, key=lambda n: not exists(n)) - 1
    )
