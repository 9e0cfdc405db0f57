"""Skew-tolerant aggregation and row selection by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate(rows: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by the keys, which may be ``expression AS name``, and compute named aggregates."""
    aggregates = [
        expr(f"{expression} AS `{name}`") for name, expression in columns.items()
    ]
    return rows.groupBy(*map(expr, keys)).agg(*aggregates)


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra: str
) -> DataFrame:
    """Return the latest row for each key according to ``order``, plus any ``extra`` aggregates.

    With map-side partial aggregation, a hot key shuffles only one row per task.
    An aggregate with the same name as an existing column replaces that column.
    """
    value_columns = [
        column for column in rows.columns if column not in keys and column not in extra
    ]
    last_row = f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order)}))"
    return aggregate(rows, keys, _last=last_row, **extra).selectExpr(
        *keys, "_last.*", *extra
    )


def with_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that a report still has its fixed rows when the input is empty."""
    return rows.unionByName(
        rows.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
