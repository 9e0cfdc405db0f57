"""Tables in Spark's native bucketed layout, which can be joined on their key without a shuffle.

Every write goes to a new folder and is committed by a metadata file recording the folder and its
layout. Spark reads bucketing metadata only from its catalog, so the folder is registered as an
external table just while it is written or opened. No persistent metastore is needed, and no catalog
entries are left behind.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from firmmatch.sources.files import Location
from firmmatch.sources.output import Output
from firmmatch.sources.scratch import new_scratch_path

BUCKET_BYTES = 256 << 20

# A join with the table runs one task per bucket. The maximum is Spark's default limit.
_MIN_BUCKETS = 8
_MAX_BUCKETS = 100_000


def estimate_num_buckets(expected_bytes: int) -> int:
    """Return a suitable bucket count for a table of the given size."""
    return min(max(expected_bytes // BUCKET_BYTES + 1, _MIN_BUCKETS), _MAX_BUCKETS)


class BucketedTable:
    """An output table bucketed and sorted by one key. Concurrent writers are not supported.

    ``layout`` holds the last write's metadata, including any extra fields; it is initially empty.
    """

    def __init__(self, output: Output, name: str, key: str):
        self.output = output
        self.name = name
        self.key = key
        self.layout = output.last_note(f"{name}/_layouts")

    def replace(
        self, rows: DataFrame, buckets: int, prepartitioned: bool = False, **metadata
    ) -> None:
        """Overwrite the table with the given rows.

        Set ``prepartitioned`` to skip the shuffle when each partition already holds one bucket, as
        after a join with this table. Setting it incorrectly only increases the number of files.
        """
        folder = uuid.uuid4().hex
        writer = (rows if prepartitioned else rows.repartition(buckets, self.key)).write
        with self._catalog_entry() as table_name:
            writer.bucketBy(buckets, self.key).sortBy(self.key).saveAsTable(
                table_name, "parquet", path=self._address(folder)
            )
        schema_ddl = rows.schema.toNullable().toDDL()
        self.layout = {
            "folder": folder,
            "buckets": buckets,
            "columns": schema_ddl,
            **metadata,
        }
        self.output.note(f"{self.name}/_layouts", self.layout)

    def read(self) -> DataFrame:
        """Read the latest committed version, with its bucketing metadata available to Spark."""
        if not self.layout:
            raise FileNotFoundError(
                f"no complete table at {self.output.path(self.name)}"
            )
        escaped_uri = (
            self._address(self.layout["folder"])
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with self._catalog_entry() as table_name:
            self.output.spark.sql(
                f"""CREATE TABLE {table_name} ({self.layout['columns']}) USING parquet
                    CLUSTERED BY ({self.key}) SORTED BY ({self.key})
                    INTO {self.layout['buckets']} BUCKETS LOCATION '{escaped_uri}'"""
            )
            return self.output.spark.table(table_name)

    def _address(self, folder: str) -> str:
        return Location(
            self.output.spark, self.output.path(self.name, folder)
        ).address()

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit. External tables keep their files."""
        table_name = f"firmmatch_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.output.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def stage_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Materialize rows like ``staged``, bucketed for repeated joins or aggregations on the key."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "buckets")
    table = BucketedTable(Output(spark, folder), "rows", key)
    table.replace(rows, buckets)
    Location(spark, folder).remove_at_exit()
    return table.read()
