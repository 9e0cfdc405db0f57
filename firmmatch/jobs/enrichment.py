"""Enrichment of match results with stored company data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from firmmatch.operators.blocks import append_data, company_data
from firmmatch.schemas import GRADE_COMPONENTS, PROFILE_COMPONENTS
from firmmatch.sources.output import Output
from firmmatch.validation import require_string_columns

_ENRICHED_COLUMNS = ("update_date", "duns", "append_data")

# Fixed-length string columns in the standard result schema.
_CODE_COLUMNS = (*GRADE_COMPONENTS, *PROFILE_COMPONENTS)


def write_enriched(
    results: DataFrame,
    blocks: DataFrame,
    output: Output,
    block_ids: Sequence[str],
    run_date: date | None = None,
) -> dict:
    """Enrich stored results on ``match_duns`` without rematching, writing all rows to ``enriched``.

    The output has update_date, duns and append_data, followed by all result columns with other
    names. ``results`` is read twice, so it should be cheap to compute.
    """
    require_string_columns(results, ["match_duns"])
    companies = company_data(blocks, block_ids)
    base_results = results.drop(*_ENRICHED_COLUMNS)
    # match_duns is the join key, so leave it out of the struct to avoid duplicating it.
    struct_fields = ", ".join(
        map(
            _quote_identifier,
            _order_columns_for_shuffle(base_results.drop("match_duns")),
        )
    )
    keyed_results = base_results.selectExpr(
        "match_duns AS duns", f"struct({struct_fields}) AS result"
    )
    joined = append_data(keyed_results, companies, run_date).selectExpr(
        *_ENRICHED_COLUMNS, "duns AS match_duns", "result.*"
    )
    enriched = joined.select(
        *_ENRICHED_COLUMNS, *map(_quote_identifier, base_results.columns)
    )
    return output.report(result_rows=output.table("enriched").replace(enriched))


def _order_columns_for_shuffle(df: DataFrame) -> list[str]:
    """Return the column names with variable-length strings last, to improve shuffle compression.

    A shuffled row stores each string's offset, and offsets after free text vary from row to row.
    """
    free_text_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in _CODE_COLUMNS
    ]
    return [
        name for name in df.columns if name not in free_text_columns
    ] + free_text_columns


def _quote_identifier(column: str) -> str:
    return f"`{column.replace('`', '``')}`"
