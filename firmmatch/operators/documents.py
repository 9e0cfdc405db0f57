"""Strict parsing of JSON text columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

_END_MARKER = "_end_of_document"

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'damage')"""


def with_pushdown_barrier(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier.

    Spark pushes a filter below a projection by inlining the expression into each predicate. It
    cannot push the filter through a generator, so a single-row generator avoids re-evaluation.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def parse_json_object(
    rows: DataFrame, column: str, fields: Mapping[str, str], output_column: str
) -> DataFrame:
    """Parse a JSON column into a new struct column with the given fields (name to SQL type).

    The struct is null unless the text is exactly one complete object that matches the schema.
    ``from_json`` ignores trailing content after the first value, so the text is wrapped in an array
    whose second element must be an end marker. The marker is the text's own hash, so the input
    cannot feasibly forge it.
    """
    schema_ddl = ", ".join(f"{field} {sql_type}" for field, sql_type in fields.items())
    marker = f"string(xxhash64({column}))"
    envelope = f"""from_json(concat('{{"items":[', {column}, ',{{"{_END_MARKER}":"', {marker}, '"}}]}}'),
                             'items array<struct<{schema_ddl}, {_END_MARKER} string>>, damage string',
                             {_STRICT_JSON_OPTIONS})"""
    is_valid = f"""_envelope.damage IS NULL AND size(_envelope.items) = 2
                   AND get(_envelope.items, 0) IS NOT NULL
                   AND get(_envelope.items, 1).{_END_MARKER} <=> {marker}"""
    field_exprs = ", ".join(
        f"_envelope.items[0].{field} AS {field}" for field in fields
    )
    return with_pushdown_barrier(rows, _envelope=envelope).selectExpr(
        "* EXCEPT (_envelope)",
        f"if({is_valid}, struct({field_exprs}), NULL) AS {output_column}",
    )
