"""Aliases for phrases in company names and street addresses, learned from confirmed matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firmmatch.functions import text
from firmmatch.operators.documents import with_pushdown_barrier
from firmmatch.operators.joins import lookup, splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.replies import get_usable_candidates
from firmmatch.operators.reviews import REVIEW_KEY, get_latest_verdicts
from firmmatch.sources.scratch import checkpointed

MAX_P_VALUE = 0.01

# Predicates on a sorted pair of phrases that rule it out as a spelling variant.
_HAS_NUMBERS = r"array_join(phrases, '') RLIKE r'\p{N}'"
_IS_WORD_REORDERING = (
    "sort_array(split(phrases[0], ' ')) = sort_array(split(phrases[1], ' '))"
)
_IS_TRUNCATION = """startswith(phrases[1], phrases[0])
                    AND contains(substring(phrases[1], length(phrases[0]) + 1), ' ')"""


def learn_name_aliases(
    replies: DataFrame, reviews: DataFrame, max_p_value: float = MAX_P_VALUE
) -> DataFrame:
    """Find substitutions between phrases of any length that are too frequent to be typos.

    ``stands_for`` is the canonical phrase (used by more companies, or longer on a tie) and
    ``alias`` is its variant. ``companies`` counts the companies with the substitution. ``chance``
    is the p-value of that count under typos alone, and is at most ``max_p_value``. The null model
    assumes that typos are as frequent as the phrase's rarer substitutions combined, and are spread
    over as many spellings as the phrase has characters.
    """
    spellings = checkpointed(_get_confirmed_spellings(replies, reviews))
    substitutions = checkpointed(_extract_substitutions(spellings))
    phrases = substitutions.selectExpr("*", "explode(phrases) AS phrase")
    sort_key = "struct(users, length(phrase), phrase)"
    aliases = aggregate(
        lookup(
            phrases,
            _count_companies_per_phrase(spellings, phrases),
            ["field_name", "phrase"],
        ),
        ["field_name", "phrases", "companies"],
        alias=f"min_by(phrase, {sort_key})",
        stands_for=f"max_by(phrase, {sort_key})",
    )
    # Each window partition has one row per distinct spelling of a phrase.
    running_total = (
        "sum(companies) OVER (PARTITION BY field_name, stands_for ORDER BY companies)"
    )
    with_typo_rate = aliases.selectExpr(
        "*", f"({running_total} - companies + 1) / length(stands_for) AS slips"
    )
    return with_typo_rate.selectExpr(
        "field_name",
        "alias",
        "stands_for",
        "companies",
        f"{_poisson_tail_bound('companies', 'slips')} AS chance",
    ).where((col("companies") > 1) & (col("chance") <= max_p_value))


def _get_confirmed_spellings(replies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Tokenize confirmed names and streets into ``given`` (input) and ``listed`` (match) words."""
    confirmed = get_latest_verdicts(reviews).where("verdict")
    candidates = get_usable_candidates(replies).selectExpr(
        *REVIEW_KEY, "name", "match_name", "streetaddress", "match_streetaddress"
    )
    text_pairs = splittable_join(
        candidates.distinct(), confirmed, REVIEW_KEY, "left_semi"
    ).selectExpr(
        "duns",
        """stack(2, 'name', name, match_name, 'streetaddress', streetaddress, match_streetaddress)
           AS (field_name, given_text, listed_text)""",
    )
    token_exprs = {
        side: f"split({text.clean_text(f'{side}_text')}, ' ')"
        for side in ("given", "listed")
    }
    return (
        with_pushdown_barrier(text_pairs, **token_exprs)
        .select("duns", "field_name", *token_exprs)
        .distinct()
    )


def _extract_substitutions(spellings: DataFrame) -> DataFrame:
    """Strip common leading and trailing words, and count ``companies`` per pair of ``phrases``."""

    def common_prefix_length(left: str, right: str) -> str:
        return f"int(array_position(zip_with({left}, {right}, (a, b) -> a <=> b), false)) - 1"

    def strip_common_words(words: str) -> str:
        return f"array_join(slice({words}, head + 1, size({words}) - head - tail), ' ')"

    differing = spellings.where("given != listed").selectExpr(
        "*",
        f"{common_prefix_length('given', 'listed')} AS head",
        f"{common_prefix_length('reverse(given)', 'reverse(listed)')} AS tail",
    )
    substitutions = differing.where(
        "head + tail BETWEEN 1 AND least(size(given), size(listed)) - 1"
    )
    phrases_expr = f"sort_array(array({strip_common_words('given')}, {strip_common_words('listed')}))"
    variants = with_pushdown_barrier(substitutions, phrases=phrases_expr).where(
        f"NOT ({_HAS_NUMBERS} OR {_IS_WORD_REORDERING} OR {_IS_TRUNCATION})"
    )
    return aggregate(
        variants, ["field_name", "phrases"], companies="count(DISTINCT duns)"
    )


def _count_companies_per_phrase(spellings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count companies per phrase, including other n-grams with the same first word and length."""
    ngram_keys = phrases.selectExpr(
        "field_name",
        "split(phrase, ' ')[0] AS word",
        "size(split(phrase, ' ')) AS extent",
    )
    texts = spellings.selectExpr(
        "duns", "field_name", "explode(array(given, listed)) AS words"
    )
    tokens = texts.selectExpr("*", "posexplode(words) AS (place, word)")
    return aggregate(
        lookup(tokens, ngram_keys.distinct(), ["field_name", "word"], "inner"),
        ["field_name", "array_join(slice(words, place + 1, extent), ' ') AS phrase"],
        users="count(DISTINCT duns)",
    )


def _poisson_tail_bound(count: str, mean: str) -> str:
    """Return SQL for a tight upper bound on Poisson P(X >= count), using Stirling's formula."""
    pmf = (
        f"exp({count} * (1 + ln({mean} / {count})) - {mean}) / sqrt(2 * pi() * {count})"
    )
    return f"if({count} > {mean}, least({pmf} / (1 - {mean} / ({count} + 1)), 1), 1)"
