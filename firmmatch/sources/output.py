"""The output folder in which a job stores its tables and reports."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from firmmatch.session import temporary_settings
from firmmatch.sources.files import Location, join_path
from firmmatch.sources.scratch import run_with_metrics, new_scratch_path
from firmmatch.sources.versioned import MergedTable, VersionedTable

log = logging.getLogger(__name__)


class Output:
    """A job's output folder. Without a folder, a new one under ``spark.checkpoint.dir`` is used.

    Giving a job the same folder again makes it resume, merge or replace, as the job describes.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "output")

    def path(self, *segments: str) -> str:
        return join_path(self.folder, *segments)

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def merged(
        self, name: str, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]
    ) -> MergedTable:
        return MergedTable(self.spark, self.path(name), keys, combine)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with the given rows and read it back."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def publish_divided(
        self, rows: DataFrame, **table_columns: Sequence[str]
    ) -> dict[str, int]:
        """Overwrite several tables in one pass over the rows, and return each table's row count.

        Rows are routed by their ``destination`` column, and each table has the columns given for it.
        """
        staging_path = self.path("_drafts", uuid.uuid4().hex)
        # With one concurrent writer per table, Spark does not need to sort the rows by destination.
        writer_settings = {
            "spark.sql.maxConcurrentOutputFileWriters": len(table_columns) + 1
        }
        with temporary_settings(rows.sparkSession, writer_settings):
            _, counts = run_with_metrics(
                lambda df: df.write.parquet(staging_path, partitionBy="destination"),
                rows,
                **{name: f"count_if(destination = '{name}')" for name in table_columns},
            )
        for name, columns in table_columns.items():
            projected = rows.select(*columns)
            table = self.table(name)
            if counts[name]:
                partition_path = join_path(staging_path, f"destination={name}")
                table.replace_by_folder(partition_path, projected.schema, counts[name])
            else:
                table.replace(projected.limit(0))
        return counts

    def require_same(self, **parameters: object) -> None:
        """Store an incremental job's parameters on its first run, and raise if they later differ."""
        current_json = json.dumps(parameters, sort_keys=True)
        parameters_file = Location(self.spark, self.path("parameters.json"))
        if not parameters_file.exists():
            parameters_file.create_text(current_json)
        elif (stored_json := parameters_file.read_text()) != current_json:
            raise ValueError(
                f"the tables in {self.folder} were made with {stored_json}; "
                f"use a new output folder for {current_json}"
            )

    def report(self, **metrics: object) -> dict:
        """Log a run's metrics, store them under ``reports/`` and return them."""
        self.note("reports", metrics)
        log.info("%s: %s", self.folder, json.dumps(metrics))
        return metrics

    def last_report(self) -> dict:
        """Return the latest run's metrics, or an empty dict if none have been reported."""
        return self.last_note("reports")

    def note(self, subfolder: str, content: dict) -> None:
        """Write a small JSON document to a new timestamped file in the subfolder."""
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}.json"
        Location(self.spark, self.path(subfolder, name)).create_text(
            json.dumps(content)
        )

    def last_note(self, subfolder: str) -> dict:
        """Return the latest JSON document in the subfolder, or an empty dict if there is none."""
        names = Location(self.spark, self.path(subfolder)).children()
        json_files = [name for name in names if name.endswith(".json")]
        if not json_files:
            return {}
        return json.loads(
            Location(self.spark, self.path(subfolder, json_files[-1])).read_text()
        )
