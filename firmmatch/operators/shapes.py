"""Audit every JSON path and type in the raw responses against the parser's schema.

The parser ignores unknown keys and marks responses as malformed without giving a reason. This
audit shows when the service started sending a key and which value caused a parse failure.

Each response is first masked to a *skeleton*: string values are emptied and digits are collapsed,
preserving the number format. Most responses share a skeleton with many others, so a recursive
query traverses only the distinct skeletons, to any depth.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    regexp_replace,
    split,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from firmmatch.functions.instants import utc_day
from firmmatch.operators.documents import with_pushdown_barrier
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.replies import get_response_fields
from firmmatch.session import temporary_settings
from firmmatch.sources.scratch import staged

# The service echoes the inquiry under this path, with no fixed schema.
_FREE_FORM_PATH_PATTERN = r"(?s)\A\$\.inquiryDetail(\z|\.|\[\])"

_JSON_TYPES = {
    "struct": "object",
    "array": "array",
    "string": "string",
    "integer": "integer",
    "double": "number",
}

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_VALID_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
# Matches a key, a valid string value, or a malformed string and everything after it.
# Only valid string values are masked.
_STRING_MASK_PATTERN = (
    rf'(?s)({_JSON_STRING_PATTERN}\s*+:)|("){_VALID_CONTENT_PATTERN}(")|(".*)'
)
# Matches through the next digits outside a string.
# Leading zeros are preserved because they make a number invalid.
_DIGIT_MASK_PATTERN = (
    rf'(?s)\G(?<before>(?:{_JSON_STRING_PATTERN}|[^"1-9]++)*+)[1-9][0-9]*+'
)

_TRAVERSAL_SQL = """
WITH RECURSIVE walk(shape, path, json_type, content) AS (
    SELECT shape, '$', if(content IS NULL, 'unreadable', 'object'), content FROM {documents}
    UNION ALL
    SELECT shape, path, json_type, if(json_type IN ('object', 'array'), value, NULL)
    FROM (
        SELECT shape, value, concat(path, coalesce(concat('.', key), '[]')) AS path,
            CASE left(schema_of_variant(value), 4)
                WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array' WHEN 'STRI' THEN 'string'
                WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null' WHEN 'BIGI' THEN 'integer'
                ELSE 'number' END AS json_type
        FROM walk, LATERAL variant_explode(content)))
SELECT shape, path, json_type, count(1) AS uses FROM walk GROUP BY ALL
"""

_TRAVERSAL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Documents are finite, so the traversal terminates without recursion limits.
    "spark.sql.cteRecursionLevelLimit": "-1",
    "spark.sql.cteRecursionRowLimit": "-1",
}


class SchemaAudit:
    """Audit the JSON values in stored responses, counting duplicate responses once.

    The root path is ``$``; object members append ``.`` and their key, and array elements append
    ``[]``. For duplicate keys, the last value is used. Text that is not a single complete JSON
    object counts as one value of type 'unreadable'. Each value's ``finding`` is 'declared',
    'wrong_type' or, if its path is not in the schema, 'unknown'.
    """

    def __init__(self, responses: DataFrame):
        masked = responses.select(
            "response_id",
            expr(utc_day("requested_at")).alias("request_date"),
            _mask_json_values(col("response_json")).alias("skeleton"),
        )
        masked = staged(
            masked.selectExpr("*", "unhex(left(sha2(skeleton, 256), 32)) AS shape")
        )
        self._replies = masked.drop("skeleton").distinct()
        with temporary_settings(responses.sparkSession, _TRAVERSAL_CONF):
            path_counts = _traverse_json_paths(
                masked.select("shape", "skeleton").distinct()
            )
            self._values = staged(
                path_counts.withColumn("finding", _classify_schema_finding())
            )

    def daily_counts(self) -> DataFrame:
        """Count occurrences and responses per UTC day, path and type, with the lowest response id."""
        daily_shape_counts = aggregate(
            self._replies,
            ["request_date", "shape"],
            replies="count(1)",
            first="min(response_id)",
        )
        return aggregate(
            daily_shape_counts.join(self._values, "shape"),
            ["request_date", "path", "json_type"],
            occurrences="sum(replies * uses)",
            replies="sum(replies)",
            first_response_id="min(first)",
        ).withColumn("finding", _classify_schema_finding())

    def wrong_values(self) -> DataFrame:
        """Return one (response_id, path, json_type) row per value with a type mismatch."""
        type_mismatches = self._values.where("finding = 'wrong_type'")
        joined = lookup(self._replies, type_mismatches, ["shape"], "inner")
        exploded = joined.selectExpr("*", "explode(sequence(1, uses))")
        return exploded.select("response_id", "path", "json_type")


def _mask_json_values(json_col: Column) -> Column:
    """Mask strings and numbers, preserving paths, types and whether the JSON is valid."""
    masked = regexp_replace(
        coalesce(json_col, lit("")), _STRING_MASK_PATTERN, "$1$2$3$4"
    )
    return regexp_replace(masked, _DIGIT_MASK_PATTERN, "${before}1")


def _traverse_json_paths(skeletons: DataFrame) -> DataFrame:
    # The parser ignores trailing content, so append a sentinel that no skeleton contains.
    parsed = with_pushdown_barrier(
        skeletons,
        items="cast(try_parse_json(concat('[', skeleton, ',9]')) AS array<variant>)",
    )
    is_valid = """size(items) = 2 AND to_json(get(items, 1)) = '9'
                  AND startswith(schema_of_variant(get(items, 0)), 'OBJECT')"""
    documents = parsed.selectExpr("shape", f"if({is_valid}, items[0], NULL) AS content")
    return skeletons.sparkSession.sql(_TRAVERSAL_SQL, documents=documents)


def _classify_schema_finding() -> Column:
    ddl = ", ".join(
        f"{name} {sql_type}"
        for name, sql_type in get_response_fields(components=True).items()
    )
    path_types = dict(_iter_schema_paths("$", StructType.fromDDL(ddl)))
    expected = try_element_at(
        map_from_arrays(*map(_string_array_literal, zip(*path_types.items()))), "path"
    )
    actual = col("json_type")
    is_compatible = actual.isin("null", expected) | (
        (actual == "integer") & (expected == "number")
    )
    return (
        when(col("path").rlike(_FREE_FORM_PATH_PATTERN), "declared")
        .when(expected.isNull(), "unknown")
        .when(is_compatible, "declared")
        .otherwise("wrong_type")
    )


def _iter_schema_paths(path: str, data_type: DataType) -> Iterator[tuple[str, str]]:
    yield path, _JSON_TYPES[data_type.typeName()]
    if isinstance(data_type, ArrayType):
        yield from _iter_schema_paths(f"{path}[]", data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_schema_paths(f"{path}.{field.name}", field.dataType)


def _string_array_literal(texts: tuple[str, ...]) -> Column:
    return split(lit(" ".join(texts)), " ")
