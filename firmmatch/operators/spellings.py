"""Normalize names and addresses that differ only in their accents or Unicode composition.

Standardization keeps a precomposed u-umlaut (U+00FC) but splits a word at the combining mark of a
decomposed one, and neither equals a plain "u". This module joins all three under an ICU collation
and maps them to the directory's most frequent spelling, so matching the normalized tables needs no
special rules.

Only distinct spellings are collated, so that join has no hot keys and each expensive collation key
is computed once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_replace

from firmmatch.functions import text
from firmmatch.operators.documents import with_pushdown_barrier
from firmmatch.operators.joins import splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.sources.scratch import staged

SPELLING_FIELDS = ("name", "streetaddress", "city", "state")


def find_spelling_variants(companies: DataFrame, directory: DataFrame) -> DataFrame:
    """Return (field, spelling, usual) for each non-canonical spelling in either table.

    The canonical spelling, ``usual``, is the most frequent one in the directory. Ties are broken by
    code point order.
    """
    spellings = _unpivot_spellings(companies, listed=False).unionByName(
        _unpivot_spellings(directory, listed=True)
    )
    counts = staged(
        aggregate(spellings, ["field", "spelling"], entries="count_if(listed)")
    )
    collated = counts.selectExpr(
        "*", f"{text.fold_case_and_accents('spelling')} AS letters"
    )
    canonical = aggregate(
        collated.where("entries > 0"),
        ["field", "letters"],
        usual="min_by(spelling, struct(-entries, spelling))",
    )
    variants = collated.join(canonical, ["field", "letters"]).where("spelling != usual")
    return variants.select("field", "spelling", "usual")


def normalize_spellings(companies: DataFrame, variants: DataFrame) -> DataFrame:
    """Clean the ``SPELLING_FIELDS``, apply canonical spellings and strip combining marks."""
    for field in SPELLING_FIELDS:
        field_variants = variants.where(col("field") == field).select(
            "spelling", "usual"
        )
        cleaned = with_pushdown_barrier(companies, _whole=text.spelling(field))
        keyed = cleaned.selectExpr("*", f"{_stem(field, '_whole')} AS _stem")
        joined = splittable_join(
            keyed, field_variants.toDF("_stem", "_usual"), ["_stem"]
        )
        canonical = expr(
            "concat(coalesce(_usual, _stem), substring(_whole, length(_stem) + 1))"
        )
        normalized = regexp_replace(canonical, r"\p{M}+", "")
        companies = joined.withColumn(field, normalized).select(companies.columns)
    return companies


def _unpivot_spellings(companies: DataFrame, listed: bool) -> DataFrame:
    stack_args = ", ".join(
        f"'{field}', {_stem(field, text.spelling(field))}" for field in SPELLING_FIELDS
    )
    stack_expr = f"stack({len(SPELLING_FIELDS)}, {stack_args}) AS (field, spelling)"
    return companies.selectExpr(stack_expr, f"{listed} AS listed").where(
        "spelling IS NOT NULL"
    )


def _stem(field: str, spelling: str) -> str:
    return text.strip_legal_form(spelling) if field == "name" else spelling
