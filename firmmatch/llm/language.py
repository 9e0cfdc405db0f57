"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a binary naive Bayes classifier over character
n-grams separates the languages with that bit set from the rest. Prediction selects the nearest
codeword by loss-weighted decoding, weighting each bit's loss by its classifier's reliability for
that language. Codewords differ in many bits, so the result tolerates some classifier errors.

Training and prediction process texts within their partitions; only counts are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    posexplode,
    size,
    struct,
)

from firmmatch.llm.corpus import VALID_TEXT, bounded_sample, stored
from firmmatch.llm.features import (
    HASH_MULTIPLIER,
    to_normalized_code_points,
    iter_text_batches,
)
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate
from firmmatch.validation import require_columns, require_positive

UNDETERMINED = "und"
HAS_LETTER = r"text RLIKE r'\p{L}'"
CALIBRATION_DOCUMENTS = 20_000
MIN_SCORE_MARGIN = 0.2

_SLOT_BITS = 16
_MAX_NGRAM_LENGTH = 3
_CHARACTERS_PER_BATCH = 1 << 15
# A task flushes its partial counts once it holds more than this many languages.
_LANGUAGES_PER_BATCH = 64
# Round losses so that ties do not depend on floating-point summation order.
_DECIMALS = 9
# Fraction of each n-gram's probability taken from the distribution pooled over all languages.
_SMOOTHING = 0.05
# Pseudocount added to each text's letter count so that short texts get low margins.
_IDLE_LETTERS = 10
# Log-odds that a typical margin is scaled to in the loss.
_TYPICAL_ODDS = 6.0


@dataclass(frozen=True)
class LanguageModel:
    """ECOC language classifier.

    ``codewords`` (+1/-1) and ``reliability`` have shape (languages, bits); ``weights`` has shape
    (slots, bits).
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the length-normalized classifier margins and the letter count for each text."""
        code_points, text_offsets = to_normalized_code_points(texts, "L")
        letter_counts = np.add.reduceat(
            code_points != 0, text_offsets[:-1], dtype=np.int64
        )
        totals = np.zeros((len(texts), self.weights.shape[1]))
        for start, slots_by_length in _iter_ngram_slots(code_points):
            log_ratios = sum(
                self.weights.take(slots, axis=0) for slots in slots_by_length
            )
            first, last = np.searchsorted(
                text_offsets, [start, start + len(log_ratios) - 1], "right"
            )
            segment_starts = np.maximum(text_offsets[first - 1 : last] - start, 0)
            totals[first - 1 : last] += np.add.reduceat(
                log_ratios, segment_starts, dtype=np.float64
            )
        return totals / (letter_counts[:, None] + _IDLE_LETTERS), letter_counts

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Return (texts, languages) probabilities as a softmax over negative decoding losses."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.codewords == sign)).T
            for sign in (1, -1)
        ).round(_DECIMALS)
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def build_codebook(num_languages: int) -> np.ndarray:
    """Build +1/-1 codewords: an exhaustive code for up to seven languages, else a random code."""
    if num_languages <= 7:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(num_languages)
    num_bits = ceil(10 * log2(num_languages))
    balanced_splits = np.tile(np.arange(num_languages)[:, None] % 2 * 2 - 1, num_bits)
    # With many languages, random codes perform about equally well and are expensive to evaluate.
    candidates = [
        rng.permuted(balanced_splits, axis=0)
        for _ in range(min(10**7 // num_languages**2 + 1, 200))
    ]
    if len(candidates) == 1:
        return candidates[0]
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def fit_language_model(
    documents: DataFrame, calibration_documents: int = CALIBRATION_DOCUMENTS
) -> LanguageModel:
    """Fit a model on the (text, lang) rows that have a language label and at least one letter.

    N-grams are counted over all such rows, including duplicates, for any number of languages.
    Classifier reliability and typical margins are estimated on a sample of at most
    ``calibration_documents`` rows.
    """
    require_columns(documents, ["text", "lang"])
    require_positive(calibration_documents=calibration_documents)
    training_df = documents.where(f"lang IS NOT NULL AND {HAS_LETTER}").selectExpr(
        f"{VALID_TEXT} AS text", "lang"
    )
    counts_df = stored(_count_ngrams(training_df))
    ngram_totals = dict(aggregate(counts_df, ["lang"], size="sum(count)").collect())
    languages = sorted(ngram_totals)
    codewords = build_codebook(len(languages))
    if len(languages) < 2:
        empty_weights = np.zeros((2**_SLOT_BITS, 0), np.float32)
        return LanguageModel(
            languages, codewords, empty_weights, np.ones(codewords.shape)
        )
    weights = _compute_bit_weights(
        counts_df, {lang: ngram_totals[lang] for lang in languages}, codewords
    )
    model = LanguageModel(languages, codewords, weights, np.ones(codewords.shape))
    return _calibrate_model(
        model, bounded_sample(training_df, calibration_documents, "text", "lang")
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score_margin: float = MIN_SCORE_MARGIN,
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` (0 to 1) and an ``ambiguous`` flag.

    A prediction is ambiguous if its score exceeds the runner-up's by less than
    ``min_score_margin``. Only the text is used, without truncation. Texts that are null or have no
    letters are labeled ``und`` with score 0 and flagged as ambiguous, as are all texts if the model
    has no languages. Ties go to the language that sorts first. All rows are preserved, including
    duplicates, and existing columns with the three output names are overwritten.
    """
    require_columns(documents, ["text"])
    predictions_df = documents.withColumn(
        "lang_pred", _predict_language(model, min_score_margin)
    )
    prediction = predictions_df["lang_pred"]
    is_ambiguous = size(prediction.contenders) != 1
    return predictions_df.withColumns(
        {
            "lang_pred": prediction.lang_pred,
            "score": prediction.score,
            "ambiguous": is_ambiguous,
        }
    )


def filter_by_language_confidence(
    documents: DataFrame,
    model: LanguageModel,
    min_score_margin: float = MIN_SCORE_MARGIN,
) -> DataFrame:
    """Keep rows with a confident language prediction and use it to fill null ``lang`` values.

    An ambiguous row is kept if its declared language is among the candidates, or if all candidates
    are variants of one language, such as ``en`` and ``en-US``. Texts without letters, including
    null and empty texts, are dropped; if the model has no languages, only those are dropped.
    Duplicate rows are preserved.
    """
    require_columns(documents, ["text", "lang"])
    if not model.languages:
        return documents.where(HAS_LETTER)
    predictions_df = documents.select(
        struct("*").alias("row"),
        _predict_language(model, min_score_margin).alias("verdict"),
    )
    base_languages_expr = (
        "transform(verdict.contenders, name -> lower(split(name, '[-_]')[0]))"
    )
    confident_df = predictions_df.where(
        f"size(array_distinct({base_languages_expr})) = 1 OR array_contains(verdict.contenders, row.lang)"
    )
    lang = coalesce("row.lang", "verdict.lang_pred")
    return confident_df.select(col("row").withField("lang", lang).alias("kept")).select(
        "kept.*"
    )


def _predict_language(model: LanguageModel, min_score_margin: float) -> Column:
    """Return a struct column with the top language, its score and the candidate languages.

    ``contenders`` holds the top language and any others within ``min_score_margin`` of it.
    """

    def decode(texts: list[str]) -> pa.StructArray:
        margins, letter_counts = model.margins(texts)
        scores = np.zeros((len(texts), len(model.languages) + 1))
        if model.languages:
            scores[:, 1:] = model.chances(margins) * (letter_counts[:, None] > 0)
        labels = pa.array([UNDETERMINED, *model.languages])
        top_scores = scores.max(axis=1)
        score_gaps = top_scores[:, None] - scores
        is_candidate = ((score_gaps < min_score_margin) | (score_gaps == 0)) & (
            top_scores[:, None] > 0
        )
        is_candidate[:, 0] = False
        offsets = np.append(0, np.cumsum(is_candidate.sum(axis=1))).astype(np.int32)
        candidates = pa.ListArray.from_arrays(
            offsets, labels.take(np.nonzero(is_candidate)[1])
        )
        columns = labels.take(scores.argmax(axis=1)), top_scores, candidates
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "contenders"])

    @arrow_udf("lang_pred string, score double, contenders array<string>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([decode(batch) for batch in iter_text_batches(texts)])

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return predict.asNondeterministic()(expr(VALID_TEXT))


def _iter_ngram_slots(
    code_points: np.ndarray,
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each batch's start offset and, per n-gram length, the hash slot at each position.

    All non-letters map to the same separator, which may only start or end an n-gram. Invalid
    n-grams map to slot 0, which has zero weight.
    """
    for start in range(0, len(code_points), _CHARACTERS_PER_BATCH):
        first_chars = code_points[start : start + _CHARACTERS_PER_BATCH]
        padded = np.pad(
            code_points[start : start + len(first_chars) + _MAX_NGRAM_LENGTH],
            (0, _MAX_NGRAM_LENGTH),
        )
        slots = []
        hashes = np.zeros(len(first_chars), np.uint64)
        valid_interior = True
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            last_chars = padded[length - 1 :][: len(first_chars)]
            hashes = (hashes + last_chars + np.uint64(1)) * HASH_MULTIPLIER
            is_valid = (
                valid_interior if length > 2 else (first_chars != 0) | (last_chars != 0)
            )
            slots.append(
                np.maximum(hashes >> 64 - _SLOT_BITS, 1).view(np.int64) * is_valid
            )
            if length > 1:
                valid_interior = valid_interior & (last_chars != 0)
        yield start, slots


def _count_ngrams(training_df: DataFrame) -> DataFrame:
    """Count hashed n-grams per language, returning (lang, slot, count) rows."""

    def flush_counts(counts_by_lang: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, counts = counts_by_lang.popitem()
            nonzero_slots = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero_slots)),
                    "slot": nonzero_slots,
                    "count": counts[nonzero_slots],
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                counts_by_lang[lang] = counts_by_lang.get(lang, 0) + sum(
                    np.bincount(np.concatenate(slots), minlength=2**_SLOT_BITS)
                    for texts in iter_text_batches(lang_texts)
                    for _, slots in _iter_ngram_slots(
                        to_normalized_code_points(texts, "L")[0]
                    )
                )
                if len(counts_by_lang) > _LANGUAGES_PER_BATCH:
                    yield from flush_counts(counts_by_lang)
        yield from flush_counts(counts_by_lang)

    partial_counts_df = training_df.mapInArrow(
        count_partition, "lang string, slot long, count long"
    )
    return aggregate(partial_counts_df, ["lang", "slot"], count="sum(count)")


def _compute_bit_weights(
    counts_df: DataFrame, ngram_totals: dict[str, int], codewords: np.ndarray
) -> np.ndarray:
    """Return (slots, bits) log ratios of mean n-gram frequency in languages with vs. without a bit.

    Frequencies are summed per bit in Spark, so the driver collects only as much data as the result.
    """
    has_bit = codewords > 0
    language_table = pa.table(
        {
            "lang": [*ngram_totals],
            "size": [*ngram_totals.values()],
            "bits": has_bit.tolist(),
        }
    )
    joined_df = lookup(
        counts_df, counts_df.sparkSession.createDataFrame(language_table), ["lang"]
    )
    bit_exprs = {
        f"bit_{n}": f"sum(if(bits[{n}], count / size, 0))"
        for n in range(has_bit.shape[1])
    }
    slot_sums = aggregate(
        joined_df, ["slot"], total="sum(count / size)", **bit_exprs
    ).toArrow()

    frequencies = np.zeros((2**_SLOT_BITS, 1 + len(bit_exprs)))
    frequencies[slot_sums["slot"].to_numpy()] = np.column_stack(slot_sums.columns[1:])
    total = frequencies[:, :1]
    positive_sum = frequencies[:, 1:]
    smoothing = _SMOOTHING * total / len(ngram_totals) + 1 / sum(ngram_totals.values())
    positive_mean = positive_sum / has_bit.sum(axis=0)
    negative_mean = (total - positive_sum) / (~has_bit).sum(axis=0)
    return np.log((positive_mean + smoothing) / (negative_mean + smoothing)).astype(
        np.float32
    )


def _calibrate_model(model: LanguageModel, sample_df: DataFrame) -> LanguageModel:
    """Scale all classifiers to the same typical margin and weight them by per-language accuracy."""

    @arrow_udf("array<double>")
    def compute_margins(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for batch in iter_text_batches(texts)
                for row in model.margins(batch)[0]
            ]
        )

    stats_df = aggregate(
        sample_df.select(
            "lang", posexplode(compute_margins("text")).alias("bit", "margin")
        ),
        ["lang", "bit"],
        texts="count(1)",
        ones="count_if(margin > 0)",
        strength="sum(cast(abs(margin) AS decimal(18, 9)))",
    )
    shape = model.codewords.shape
    text_counts = np.zeros(shape)
    positive_counts = np.zeros(shape)
    abs_margin_sums = np.zeros(shape)
    lang_indices = {lang: index for index, lang in enumerate(model.languages)}
    for lang, bit, *stats in stats_df.collect():
        cell = lang_indices[lang], bit
        text_counts[cell], positive_counts[cell], abs_margin_sums[cell] = stats
    accuracy = (
        np.where(model.codewords > 0, positive_counts, text_counts - positive_counts)
        + 1
    ) / (text_counts + 2)
    mean_abs_margin = (abs_margin_sums.sum(axis=0) + 1) / (text_counts.sum(axis=0) + 1)
    # With more languages, higher log-odds are needed to reach the same score.
    target_log_odds = max(_TYPICAL_ODDS, 2 * log(len(model.languages)))
    # Two codewords differ in about half their bits, so scale that half to one full comparison.
    return replace(
        model,
        weights=(model.weights * target_log_odds / mean_abs_margin).astype(np.float32),
        reliability=2 * accuracy / accuracy.sum(axis=1, keepdims=True),
    )
