"""Match companies against a directory table by scoring and ranking candidate pairs.

Inquiries are deduplicated before matching and the results are joined back, so duplicate records
and resubmitted accounts add no comparisons.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from firmmatch.functions import text
from firmmatch.functions.similarity import is_match_rating, rate_similarity, similarity
from firmmatch.operators.blocking import (
    KEY_COLUMNS,
    DirectoryIndex,
    generate_candidate_pairs,
    generate_blocking_keys,
)
from firmmatch.operators.documents import with_pushdown_barrier
from firmmatch.operators.inputs import (
    STANDARD_FIELDS,
    select_company_inputs,
    standardize,
    with_inquiry_id,
)
from firmmatch.operators.joins import lookup, splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.replies import with_status
from firmmatch.operators.results import MINIMUM_CONFIDENCE
from firmmatch.schemas import ENTRY_FIELDS, GRADE_COMPONENTS, INQUIRY_FIELDS
from firmmatch.sources.scratch import staged
from firmmatch.validation import require_columns, require_confidence, require_positive

# Maps each address component of the match grade to the standardized field it compares.
ADDRESS_SLOTS = {
    "MG_StreetNumber": "street_number",
    "MG_StreetName": "street_name",
    "MG_City": "std_city",
    "MG_State": "std_state",
    "MG_PostCode": "std_postcode",
}

# Confidence points for the name comparison. Each matching address field adds 1 more.
EQUAL_NAME, CLOSE_NAME, OTHER_NAME = 5, 3, -1

SCORE_COLUMNS = ("match_grade", "name_score", "confidence_code")

# Adds ``inquiry_id`` to rows that have the six inquiry fields.
IdAssigner = Callable[[DataFrame], DataFrame]

_RANKING_WINDOW = (
    "PARTITION BY inquiry_id ORDER BY confidence_code DESC, name_score DESC"
)

# A scored directory entry in the service's candidate schema.
_CANDIDATE_STRUCT = f"""struct(
    struct(duns,
           name AS primaryName,
           registration_numbers AS registrationNumbers,
           struct(struct(streetaddress AS line1) AS streetAddress,
                  struct(city AS name) AS addressLocality,
                  struct(country AS isoAlpha2Code) AS addressCountry,
                  postal_code AS postalCode) AS primaryAddress,
           struct(struct(status AS description) AS operatingStatus) AS dunsControlStatus
    ) AS organization,
    struct(confidence_code AS confidenceCode,
           name_score AS nameMatchScore,
           match_grade AS matchGrade,
           {len(GRADE_COMPONENTS)} AS matchGradeComponentsCount,
           if({is_match_rating('left(match_grade, 1)')}, '00', '') AS matchDataProfile
    ) AS matchQualityInformation)"""


def score_candidates(pairs: DataFrame) -> DataFrame:
    """Add an ``MG_`` letter rating for each compared field, plus the ``SCORE_COLUMNS``.

    An exact name match scores 5 and a close one 3, plus 1 per matching address field. Without a
    name match the score is at most 4, so an address alone stays below the default threshold.
    """
    with_name_score = pairs.selectExpr(
        "*", f"double({similarity('std_name', 'entry_std_name')}) AS name_score"
    )
    ratings = {
        "MG_Name": rate_similarity(
            "std_name", "entry_std_name", known_similarity="name_score"
        )
    }
    ratings |= {
        component: rate_similarity(field, f"entry_{field}")
        for component, field in ADDRESS_SLOTS.items()
    }
    rated = with_name_score.selectExpr(
        "*", *(f"{rating} AS {component}" for component, rating in ratings.items())
    )

    components = ", ".join(
        component if component in ratings else "'Z'" for component in GRADE_COMPONENTS
    )
    address_points = " + ".join(
        f"int({is_match_rating(component)})" for component in ADDRESS_SLOTS
    )
    name_points = f"""CASE MG_Name WHEN 'A' THEN {EQUAL_NAME} WHEN 'B' THEN {CLOSE_NAME}
                               ELSE {OTHER_NAME} END"""
    return rated.selectExpr(
        "*",
        f"concat({components}) AS match_grade",
        f"greatest(1, {address_points} + {name_points}) AS confidence_code",
    )


def score_pairs(
    pairs: DataFrame, inquiries: DataFrame, entries: DataFrame
) -> DataFrame:
    """Join stored (inquiry_id, duns) pairs to both sides' standardized fields and score them.

    A pushdown barrier prevents downstream filters from recomputing the scores.
    """
    prefixed_entries = entries.selectExpr(
        "duns", *(f"{field} AS entry_{field}" for field in STANDARD_FIELDS)
    )
    joined = splittable_join(
        lookup(pairs, prefixed_entries, ["duns"]), inquiries, ["inquiry_id"]
    )
    scores = f"struct({', '.join(SCORE_COLUMNS)})"
    return with_pushdown_barrier(score_candidates(joined), _scores=scores).select(
        *joined.columns, "_scores.*"
    )


def score_inquiries(
    companies: DataFrame, index: DirectoryIndex, assign_id: IdAssigner = with_inquiry_id
) -> DataFrame:
    """Score each distinct inquiry (``inquiry_id``) against its candidate entries (``duns``)."""
    inquiries = assign_id(companies.selectExpr(*INQUIRY_FIELDS).distinct())
    scored = score_candidates(generate_candidate_pairs(inquiries, index, "inquiry_id"))
    return scored.selectExpr("inquiry_id", "duns", *SCORE_COLUMNS)


def rank_candidates(scored: DataFrame) -> DataFrame:
    """Add ``candidate_no``: each pair's rank within its inquiry, breaking ties by lowest ``duns``.

    Window partitions are small, since an inquiry has at most three usable blocking keys.
    """
    return scored.selectExpr(
        "*", f"row_number() OVER ({_RANKING_WINDOW}, duns) AS candidate_no"
    )


def best_candidates(scored: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` pairs per inquiry. Spark drops the rest pre-shuffle where it can."""
    require_positive(k=k)
    return rank_candidates(scored).where(f"candidate_no <= {k}")


def with_best_entry(companies: DataFrame, index: DirectoryIndex) -> DataFrame:
    """Add the ``duns`` and scores of each row's best match, or nulls if it has no candidates."""
    top_candidates = best_candidates(score_inquiries(companies, index))
    joined = lookup(with_inquiry_id(companies), top_candidates, ["inquiry_id"])
    return joined.drop("inquiry_id", "candidate_no")


def match_companies(inputs: DataFrame, index: DirectoryIndex, k: int = 1) -> DataFrame:
    """Match each row against the directory, adding a service-compatible ``response`` and status.

    The response lists the top ``k`` entries as stored, best first, or is empty without candidates.
    """
    top_candidates = best_candidates(score_inquiries(inputs, index, _with_short_id), k)
    return with_response(inputs, top_candidates, index.directory, _with_short_id)


def with_response(
    inputs: DataFrame,
    top_candidates: DataFrame,
    directory: DataFrame,
    assign_id: IdAssigner = with_inquiry_id,
) -> DataFrame:
    """Add the ``response`` and status from top candidates produced by any matching strategy."""
    require_columns(directory, ENTRY_FIELDS)
    entries = directory.selectExpr("duns", *ENTRY_FIELDS)
    candidates = splittable_join(top_candidates, entries, ["duns"], "inner")
    ranked_struct = f"struct(candidate_no, {_CANDIDATE_STRUCT} AS candidate)"
    with_candidates = lookup(
        assign_id(inputs), candidates, ["inquiry_id"], gather={"_ranked": ranked_struct}
    )
    responses = with_candidates.selectExpr(
        "* EXCEPT (inquiry_id, _ranked)",
        """struct(cast(NULL AS struct<errorCode string>) AS error,
                  coalesce(_ranked.candidate, array()) AS matchCandidates) AS response""",
    )
    return with_status(responses)


def shortlist_candidates(
    records: DataFrame, index: DirectoryIndex, k: int
) -> DataFrame:
    """Return the top ``k`` directory entries for each record, regardless of confidence."""
    inputs = select_company_inputs(records, "record_id")
    return join_candidates_to_records(
        inputs, best_candidates(score_inquiries(inputs, index), k)
    )


def join_candidates_to_records(
    records: DataFrame, top_candidates: DataFrame, *keep_columns: str
) -> DataFrame:
    """Join each inquiry's top candidates back to its deduplicated records."""
    record_inquiries = (
        with_inquiry_id(records).selectExpr("record_id", "inquiry_id").distinct()
    )
    return lookup(record_inquiries, top_candidates, ["inquiry_id"], "inner").selectExpr(
        "record_id",
        "candidate_no",
        "duns",
        "confidence_code",
        "name_score",
        *keep_columns,
    )


def find_unresolved_records(
    records: DataFrame,
    index: DirectoryIndex,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
) -> DataFrame:
    """Return the records that have no unambiguous, accepted match, each with a ``reason``."""
    require_confidence(minimum_confidence)
    inputs = select_company_inputs(records, "record_id")
    ranked = score_inquiries(inputs, index).selectExpr(
        "*", f"rank() OVER ({_RANKING_WINDOW}) AS place"
    )
    top_rank_stats = aggregate(
        ranked.where("place = 1"),
        ["inquiry_id"],
        best_confidence="max(confidence_code)",
        tied="count(1)",
    )
    record_inquiries = with_inquiry_id(inputs).selectExpr(
        "record_id", "source_id", "country", "inquiry_id"
    )
    classified = lookup(
        record_inquiries.distinct(), top_rank_stats, ["inquiry_id"]
    ).selectExpr(
        "record_id",
        "source_id",
        f"""CASE WHEN {text.clean_text('country')} IS NULL THEN 'no_country'
                 WHEN tied IS NULL THEN 'no_candidate'
                 WHEN best_confidence < {minimum_confidence} THEN 'low_confidence'
                 WHEN tied > 1 THEN 'ambiguous' END AS reason""",
        "best_confidence",
        "coalesce(tied, 0) AS tied_entries",
    )
    return classified.where("reason IS NOT NULL")


def find_affected_records(
    records: DataFrame, changed_entries: DataFrame, index: DirectoryIndex
) -> DataFrame:
    """Return the ``record_id`` of each record whose match may be affected by a directory update.

    ``index`` covers the new directory, and ``changed_entries`` has the old and new version of every
    changed entry. Only their blocking keys can have gained or lost entries. A key that exceeds the
    block size limit even without those entries also exceeded it before, so it is ignored.
    """
    changed_keys = aggregate(
        generate_blocking_keys(standardize(changed_entries)),
        KEY_COLUMNS,
        forms="count(1)",
    )
    relevant_keys = splittable_join(
        changed_keys, index.crowded_keys, KEY_COLUMNS
    ).where(f"entries IS NULL OR entries - forms <= {index.max_block}")
    record_keys = generate_blocking_keys(standardize(records, "record_id")).select(
        "record_id", *KEY_COLUMNS
    )
    affected = lookup(
        record_keys,
        staged(relevant_keys.select(*KEY_COLUMNS)),
        KEY_COLUMNS,
        "left_semi",
    )
    return affected.select("record_id").distinct()


def _with_short_id(rows: DataFrame) -> DataFrame:
    """Add a half-length ``inquiry_id`` for use within one run, since digests do not compress.

    With 128 bits, the probability of any collision among ten billion inquiries is below 1e-18.
    """
    return with_inquiry_id(rows).selectExpr(
        "* EXCEPT (inquiry_id)", "substring(inquiry_id, 1, 16) AS inquiry_id"
    )
