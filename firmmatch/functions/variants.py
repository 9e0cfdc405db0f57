"""Typed accessors for JSON variants that avoid the type coercion of a plain cast."""


def text_value(value: str) -> str:
    """Return the variant's value if it is a JSON string, else null."""
    return f"if(schema_of_variant({value}) = 'STRING', cast({value} AS string), NULL)"


def integer_value(value: str, sql_type: str) -> str:
    """Return the variant's value if it is a JSON integer that fits ``sql_type``, else null."""
    return f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS {sql_type}), NULL)"


def array_length(value: str) -> str:
    """Return the number of elements if the variant is a JSON array, else null."""
    return f"array_size(try_cast({value} AS array<variant>))"


def object_field(value: str, key: str) -> str:
    """Return the value for ``key`` if the variant is a JSON object containing it, else null."""
    return f"try_variant_get({value}, '$.{key}')"
