"""Parameter and input schema validation. These checks read no data and trigger no Spark jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StringType

from firmmatch.schemas import INPUT_COLUMNS

CONFIDENCE_CODES = range(1, 11)


def require_confidence(minimum_confidence: int) -> None:
    if (
        type(minimum_confidence) is not int
        or minimum_confidence not in CONFIDENCE_CODES
    ):
        raise ValueError(
            f"minimum_confidence is {minimum_confidence!r}; use a whole number from 1 to 10"
        )


def require_positive(**parameters: int) -> None:
    for name, value in parameters.items():
        if type(value) is not int or value < 1:
            raise ValueError(f"{name} is {value!r}; use a whole number of at least 1")


def require_block_ids(block_ids: Sequence[str]) -> None:
    if (
        isinstance(block_ids, str)
        or not block_ids
        or not all(map(_is_valid_id, block_ids))
    ):
        raise ValueError(
            f"block_ids is {block_ids!r}; use a list of one or more block ids"
        )


def require_reg_id(reg_id: str) -> None:
    if not _is_valid_id(reg_id):
        raise ValueError(f"reg_id is {reg_id!r}; use the id of a watchlist")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    actual_columns = df.columns
    if missing := [column for column in columns if column not in actual_columns]:
        raise ValueError(f"the input lacks these columns: {', '.join(missing)}")


def require_string_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Require string columns, since numeric ids lose leading zeros and compare incorrectly."""
    require_columns(df, columns)
    for column in columns:
        data_type = df.schema[column].dataType
        if not isinstance(data_type, StringType):
            raise TypeError(f"{column} must be text, not {data_type.simpleString()}")


def require_company_inputs(df: DataFrame) -> None:
    require_columns(df, INPUT_COLUMNS)
    data_type = df.schema["source_id"].dataType
    if not isinstance(data_type, IntegralType):
        raise TypeError(f"source_id must be an integer, not {data_type.simpleString()}")


def _is_valid_id(value: object) -> bool:
    return isinstance(value, str) and bool(value.strip(" "))
