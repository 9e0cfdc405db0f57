"""Detect secrets in text: known formats by regex, other random strings by Markov models.

Two first-order character Markov models are trained, one on random strings and one on ordinary
identifiers. A token is flagged if it is much more likely under the first. Spark counts transitions
in the labelled samples, and the log-likelihood ratio table is embedded in the scan as a constant.
A scan is a single projection, with no shuffle and no Python on the executors.
"""

import string
from collections import Counter
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from firmmatch.llm.corpus import (
    TEXT,
    VALID_TEXT,
    bounded_sample,
    constant_array,
    evaluate_once,
)
from firmmatch.validation import require_columns, require_positive

# Spans with the same start offset are sorted in this order. The Markov models detect the last kind.
SECRET_KINDS = ("assign", "access", "hex", "random")
SAMPLE_DOCUMENTS = 1000

# Patterns for an assignment to a secret-like name, a cloud access key, and a long hex string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_MIN_VALUE_LENGTH = 12

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# The ratio table has a row and column per code point from the lowest to the highest token character.
_CODE_POINTS = range(ord("+"), ord("z") + 1)
# Interpolation weight of the character-class model, which smooths unseen transitions.
_CLASS_SHARE = 0.25


@dataclass(frozen=True)
class MarkovRatio:
    """Log-likelihood ratios of character transitions: random strings versus identifiers."""

    table: tuple[float, ...]

    def of(self, token: Column) -> Column:
        """Return the token's mean log-likelihood ratio per transition; above 0 suggests random."""
        table = constant_array(self.table, "double")
        total = aggregate(
            _transition_indices(token), lit(0.0), lambda acc, index: acc + table[index]
        )
        return total / greatest(length(token) - 1, lit(1))


def fit_markov_ratio(samples: DataFrame) -> MarkovRatio:
    """Train both models on all (text, is_random) rows, skipping nulls and counting duplicates.

    If either class has no samples, every ratio is 0, so only the regex patterns detect secrets.
    """
    require_columns(samples, ["text", "is_random"])
    tokens = samples.where("is_random IS NOT NULL").selectExpr(
        "boolean(is_random) AS is_random",
        f"explode(regexp_extract_all(text, '{_TOKEN_CHARACTER}+', 0)) AS token",
    )
    transitions = tokens.select(
        "is_random", explode(_transition_indices(col("token"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, index, count in (
        transitions.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][
            tuple(chr(_CODE_POINTS[code]) for code in divmod(index, len(_CODE_POINTS)))
        ] = count
    if not all(counts.values()):
        return MarkovRatio((0.0,) * len(_CODE_POINTS) ** 2)
    random_logp = _log_probabilities(counts[True])
    identifier_logp = _log_probabilities(counts[False])
    bigrams = [
        (chr(first), chr(second)) for first in _CODE_POINTS for second in _CODE_POINTS
    ]
    return MarkovRatio(
        tuple(
            round(random_logp.get(b, 0) - identifier_logp.get(b, 0), 4) for b in bigrams
        )
    )


def generate_training_samples(
    documents: DataFrame, max_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic (text, is_random) training samples from an unlabelled corpus.

    Adjacent word pairs from at most ``max_documents`` texts are formatted as identifiers in common
    naming styles, and their hashes as keys in common encodings.
    """
    require_positive(max_documents=max_documents)
    texts = bounded_sample(
        documents.selectExpr(f"{TEXT} AS text"), max_documents, "text"
    )
    word_pairs = texts.selectExpr(
        "posexplode(regexp_extract_all(lower(text), '(?<![a-z])[a-z]+ [a-z]+', 0)) AS (place, pair)"
    ).selectExpr("*", "unhex(sha1(concat(pair, place))) AS noise")
    identifier_exprs = [
        "replace(pair, ' ', '')",
        "replace(pair, ' ', '_')",
        "replace(initcap(pair), ' ', '')",
        "upper(replace(pair, ' ', '_'))",
        "concat(replace(pair, ' ', '-'), '-', place)",
        "replace(pair, ' ', '/')",
        "concat('get', replace(initcap(pair), ' ', ''))",
    ]
    key_exprs = [
        "base64(noise)",
        "translate(base64(noise), '+/', '-_')",
        "upper(translate(base64(noise), '+/', ''))",
        "lower(hex(noise))",
        "hex(noise)",
    ]
    sample_exprs = [
        f"elt(place % {len(styles)} + 1, {', '.join(styles)})"
        for styles in (identifier_exprs, key_exprs)
    ]
    return word_pairs.selectExpr(
        f"stack(2, {sample_exprs[0]}, false, {sample_exprs[1]}, true) AS (text, is_random)"
    )


def scan_secrets(
    documents: DataFrame,
    model: MarkovRatio,
    min_length: int = 16,
    min_ratio: float = 0.75,
) -> DataFrame:
    """Add a ``secrets`` column of (start, kind, end, ratio) spans, sorted by start and then kind.

    Offsets are zero-based, in code points and end-exclusive. Each pattern yields its leftmost
    non-overlapping matches. An assignment spans both name and value, and requires a value of at
    least 12 characters. Spans of different kinds may overlap. A ``random`` span is a whole token of
    at least ``min_length`` characters with ``ratio >= min_ratio``; other kinds have a null ratio.

    Texts are never truncated, and null or empty texts have no spans. All rows, including
    duplicates, are preserved unchanged, except that an existing ``secrets`` column is overwritten.
    """
    require_columns(documents, ["text"])
    require_positive(min_length=min_length)
    text = expr(VALID_TEXT)
    assignments = F.filter(
        _find_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: length(regexp_extract(match.text, _ASSIGNMENT_PATTERN, 2))
        >= _MIN_VALUE_LENGTH,
    )
    tokens = _find_matches(
        text, f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}"
    )
    spans = concat(
        _build_spans(assignments, "assign"),
        _build_spans(_find_matches(text, _ACCESS_KEY_PATTERN), "access"),
        _build_spans(_find_matches(text, _HEX_PATTERN), "hex"),
        F.filter(
            _build_spans(tokens, "random", model), lambda span: span.ratio >= min_ratio
        ),
    )
    kind_names = array(*map(lit, SECRET_KINDS))
    secrets = transform(
        sort_array(spans), lambda span: span.withField("kind", kind_names[span.kind])
    )
    return documents.withColumn("secrets", secrets)


def _build_spans(
    matches: Column, kind: str, model: MarkovRatio | None = None
) -> Column:
    return transform(
        matches,
        lambda match: struct(
            (match.end - length(match.text)).alias("start"),
            lit(SECRET_KINDS.index(kind)).alias("kind"),
            match.end.alias("end"),
            (model.of(match.text) if model else lit(None).cast("double")).alias(
                "ratio"
            ),
        ),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return (text, end) for each match. End offsets are prefix sums of gap and match lengths."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        steps = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        ends = when(size(matches) > 0, evaluate_once(steps, _prefix_sums)).otherwise(
            array()
        )
        return zip_with(
            matches,
            ends,
            lambda match, end: struct(match.alias("text"), end.alias("end")),
        )

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _prefix_sums(steps: Column) -> Column:
    """Compute prefix sums by doubling the stride; appending one at a time would be quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(
        sequence(lit(0), length(F.bin(size(steps))) - 1), steps, add_shifted
    )


def _transition_indices(token: Column) -> Column:
    """Return the ratio table index of each pair of adjacent characters."""

    def to_indices(codes: Column) -> Column:
        from_codes, to_codes = (
            F.slice(codes, start, size(codes) - 1) for start in (1, 2)
        )
        return zip_with(
            from_codes,
            to_codes,
            lambda first, second: first * len(_CODE_POINTS) + second,
        )

    return evaluate_once(
        transform(split(token, ""), lambda char: F.ascii(char) - _CODE_POINTS[0]),
        to_indices,
    )


def _log_probabilities(counts: Counter) -> dict[tuple[str, str], float]:
    """Estimate log P(second | first) from bigram counts, smoothed with character-class counts."""
    alphabet = "".join(_CHARACTER_CLASSES)
    log_probs = {}
    for from_class in _CHARACTER_CLASSES:
        class_counts = [
            1 + sum(counts[a, b] for a in from_class for b in to_class)
            for to_class in _CHARACTER_CLASSES
        ]
        class_priors = {
            second: count / sum(class_counts) / len(to_class)
            for to_class, count in zip(_CHARACTER_CLASSES, class_counts)
            for second in to_class
        }
        for first in from_class:
            total = sum(counts[first, second] for second in alphabet)
            for second, prior in class_priors.items():
                bigram_prob = (counts[first, second] + prior * len(alphabet)) / (
                    total + len(alphabet)
                )
                log_probs[first, second] = log(
                    (1 - _CLASS_SHARE) * bigram_prob + _CLASS_SHARE * prior
                )
    return log_probs
