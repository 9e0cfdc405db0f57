"""Read input tables, each stored as a Parquet file or folder named ``<table>.parquet``.

One job's output folder can be the next job's input: if no such file or folder exists, the versioned
table with that name is read instead.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from firmmatch.schemas import get_table_columns
from firmmatch.sources.files import Location, join_path
from firmmatch.sources.versioned import VersionedTable, make_label


def table_path(input_dir: str, table: str) -> str:
    return join_path(input_dir, f"{table}.parquet")


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table, dropping any columns that are not in its declared schema.

    The stored schema is used, so a missing column raises an error where it is referenced instead
    of being filled with nulls.
    """
    path = table_path(input_dir, table)
    if Location(spark, path).exists():
        return select_declared_columns(spark.read.parquet(path), table)
    versioned_table = VersionedTable(spark, join_path(input_dir, table))
    if not versioned_table.exists():
        raise FileNotFoundError(f"there is no table {table} in {input_dir}")
    return select_declared_columns(versioned_table.read(), table)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of the versioned table at ``path``, falling back to plain Parquet."""
    versioned_table = VersionedTable(spark, path)
    return (
        versioned_table.read() if versioned_table.exists() else spark.read.parquet(path)
    )


def file_labels(rows: DataFrame) -> dict[str, str]:
    """Map each input file to a fingerprint of its path, size and modification time."""
    files = sorted(map(unquote, rows.inputFiles()))
    return {
        file: make_label(file, Location(rows.sparkSession, file).stamp())
        for file in files
    }


def fingerprint_files(rows: DataFrame) -> str:
    """Return a fingerprint that changes whenever the input files do, without reading any rows."""
    return make_label(*file_labels(rows).values())


def content_label(rows: DataFrame) -> str:
    """Return a fingerprint of the row contents, regardless of their source. Requires a full scan."""
    return make_label(
        *rows.selectExpr("count(1)", "sum(cast(xxhash64(*) AS decimal(38)))").first()
    )


def select_declared_columns(rows: DataFrame, table: str) -> DataFrame:
    """Drop columns not in the table's declared schema, as they could collide with derived ones."""
    declared_columns = get_table_columns(table)
    extra_columns = [
        column for column in rows.columns if column not in declared_columns
    ]
    return rows.drop(*extra_columns) if extra_columns else rows
