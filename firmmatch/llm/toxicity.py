"""Score toxicity with a k-nearest-neighbour classifier, returning the neighbours as evidence.

Each text is a TF-IDF vector over all its words and word prefixes. Plain TF-IDF neighbours would
match on topic rather than tone, so terms are boosted by how confidently the labels associate them
with toxicity. No terms are dropped. Exact neighbours are retrieved from a block-max index, and their
votes are weighted by squared cosine similarity. Platt scaling converts the vote to a probability;
it is fitted on out-of-fold votes, with held-out examples excluded from term boosts and the index.

Only the training sample is bounded. Document frequencies come from the full corpus, which is
scanned once to compute them and once for scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, lit

from firmmatch.llm.block_max import BlockMaxIndex, Entries
from firmmatch.llm.corpus import (
    VALID_TEXT,
    bounded_sample,
    broadcast_with_code,
    repartition_if_small,
    stored,
)
from firmmatch.llm.features import (
    TokenizedTexts,
    gather,
    iter_text_batches,
    run_start_mask,
)
from firmmatch.operators.keyed import aggregate
from firmmatch.sources.scratch import run_with_metrics
from firmmatch.validation import require_columns, require_positive

STEM_LENGTHS = (4, 5, 6)
# Maximum boost for a term that reliably indicates toxicity, and the z-score for the lower
# confidence bound on the toxic rate of the examples containing it.
TOXIC_TERM_BOOST = 300.0
WILSON_Z_SCORE = 2.5

_FOLDS = 4
_TEXTS_PER_BATCH = 512
# A vector counts as plain if it retains this fraction of its squared norm without term boosts.
_PLAIN = 0.25
# Weight of the prior vote for "clean", so that a few distant neighbours cannot dominate the score.
_PRIOR_VOTE_WEIGHT = 0.25


class Vocabulary:
    """Maps the training examples' terms to ids. All out-of-vocabulary terms share the last id."""

    def __init__(self, texts: pa.Array):
        batch_hashes = (
            pa.array(_extract_terms(batch)[1]).unique().to_numpy()
            for batch in _iter_bounded_batches(texts)
        )
        self.hashes = np.unique(np.concatenate([np.empty(0, np.int64), *batch_hashes]))
        self.size = len(self.hashes) + 1

    def counts(self, texts: list[str]) -> Entries:
        """Return (text, term, frequency) for each text's distinct terms, including unknown ones."""
        text_indices, hashes = _extract_terms(texts)
        encoded = pa.array(hashes).dictionary_encode()
        unique_hashes, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        term_ids, upper_bounds = (
            np.searchsorted(self.hashes, unique_hashes, side)
            for side in ("left", "right")
        )
        term_ids = np.where(upper_bounds > term_ids, term_ids, len(self.hashes)).astype(
            np.int32
        )
        pairs = np.sort(text_indices << 32 | gather(ranks, encoded.indices.to_numpy()))
        run_starts = np.flatnonzero(run_start_mask(pairs))
        pairs, term_freqs = gather(pairs, run_starts), np.diff(
            run_starts, append=len(pairs)
        )
        return Entries(pairs >> 32, gather(term_ids, pairs & 0xFFFFFFFF), term_freqs)


class KnnClassifier:
    """Weighted k-nearest-neighbour classifier over labelled (doc_id, text, toxic) examples."""

    def __init__(
        self,
        examples: pa.Table,
        vocabulary: Vocabulary,
        idf: np.ndarray,
        n_neighbours: int,
    ):
        self.vocabulary = vocabulary
        self.voters = n_neighbours
        toxic = examples["toxic"].to_numpy()
        counts = self._all_counts(examples["text"].combine_chunks())
        doc_freqs = np.bincount(counts.columns, minlength=len(idf))
        toxic_freqs = np.bincount(counts.columns, toxic[counts.rows], len(idf))
        boosts = _compute_term_boosts(
            toxic_freqs, doc_freqs, toxic.sum() / max(len(toxic), 1)
        )
        self.weights = idf * boosts

        # Group similar examples to tighten the block bounds. Those dominated by boosted terms are
        # far from all clean texts; the rest are sorted by their highest document frequency.
        vectors = self._unit_vectors(counts)
        max_doc_freqs = np.zeros(len(toxic), np.int64)
        unboosted = vectors.values / boosts[counts.columns]
        unboosted_sq_norms = np.minimum(
            np.bincount(counts.rows, unboosted**2, len(toxic)), _PLAIN
        )
        np.maximum.at(max_doc_freqs, counts.rows, doc_freqs[counts.columns])
        order = np.lexsort((max_doc_freqs, unboosted_sq_norms))
        self.doc_ids = examples["doc_id"].to_numpy()[order]
        self.toxic = toxic[order]
        vectors = vectors._replace(rows=np.argsort(order)[counts.rows])
        self.index = BlockMaxIndex(vectors, vocabulary.size)

    def poll(self, texts: list[str]) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's toxic vote share and its (doc_id, toxic, cosine) neighbours."""
        vectors = self._unit_vectors(self.vocabulary.counts(texts))
        text_indices, neighbour_indices, cosines = self.index.nearest(
            vectors, len(texts), self.voters
        )
        vote_weights = cosines**2
        toxic = self.toxic[neighbour_indices]
        total_weights = (
            np.bincount(text_indices, vote_weights, len(texts)) + _PRIOR_VOTE_WEIGHT
        )
        fields = self.doc_ids[neighbour_indices], toxic, np.minimum(cosines, 1.0)
        neighbours = pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "cosine"])
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        vote_shares = (
            np.bincount(text_indices, vote_weights * toxic, len(texts)) / total_weights
        )
        return vote_shares, pa.ListArray.from_arrays(offsets, neighbours)

    def _all_counts(self, texts: pa.Array) -> Entries:
        batch_counts = [self.vocabulary.counts([""])]
        row_offset = 0
        for batch in _iter_bounded_batches(texts):
            counts = self.vocabulary.counts(batch)
            batch_counts.append(counts._replace(rows=counts.rows + row_offset))
            row_offset += len(batch)
        return Entries(*map(np.concatenate, zip(*batch_counts)))

    def _unit_vectors(self, counts: Entries) -> Entries:
        weights = (1 + np.log(counts.values)) * gather(self.weights, counts.columns)
        norms = np.sqrt(np.bincount(counts.rows, weights**2))
        return counts._replace(values=weights / gather(norms, counts.rows))


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration that maps a toxic vote share to a probability."""

    slope: float
    intercept: float

    @staticmethod
    def fit(
        vote_shares: np.ndarray, toxic: np.ndarray, weights: np.ndarray | float = 1.0
    ) -> "Calibration":
        """Fit by Platt scaling, with label smoothing to keep the coefficients finite."""
        n_positive = np.sum(weights * toxic)
        n_negative = np.sum(weights * (1 - toxic))
        targets = np.where(
            toxic, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        features = np.column_stack([vote_shares, np.ones(len(vote_shares))])
        coefficients = np.zeros(2)
        for _ in range(100):
            probs = _sigmoid(features @ coefficients)
            hessian = features.T * (
                weights * probs * (1 - probs)
            ) @ features + 1e-3 * np.eye(2)
            step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
            coefficients += step / max(1, np.abs(step).max())
        return Calibration(*coefficients.tolist())

    def __call__(self, vote_shares: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * vote_shares + self.intercept)


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 3_000,
    max_example_bytes: int = 8 << 20,
) -> DataFrame:
    """Train on (doc_id, toxic) labels and return (doc_id, score, evidence) for every document row.

    ``score`` is the probability that the text is toxic, and ``evidence`` lists its (doc_id, toxic,
    cosine) neighbours, nearest first. The model is fitted on a sample of at most ``max_examples``
    labelled documents, up to half of them from the minority class. If their total size exceeds
    ``max_example_bytes``, the longest texts are dropped from the sample.

    A score depends only on the text, which is never truncated. Out-of-vocabulary terms do not
    affect the neighbour ranking; they add to the vector norm as terms with document frequency 1.
    A text that shares no term with any example, such as a null or empty one, has no evidence and
    the score of an all-clean vote, which is 0.5 if there are no examples. Null labels and labels
    with null ids are skipped; a text with any toxic label becomes a single toxic example. Ties
    between neighbours are broken deterministically. Duplicate rows are preserved, extra columns
    are ignored, and empty input gives empty output.
    """
    require_columns(documents, ["doc_id", "text"])
    require_columns(labels, ["doc_id", "toxic"])
    require_positive(neighbours=neighbours, max_examples=max_examples)
    require_positive(max_example_bytes=max_example_bytes)
    texts = documents.selectExpr("doc_id", f"{VALID_TEXT} AS text")
    sampled_labels = _sample_labels(labels, max_examples)
    examples = _collect_examples(texts, sampled_labels, max_examples, max_example_bytes)
    vocabulary = Vocabulary(examples["text"].combine_chunks())
    texts = repartition_if_small(texts)
    idf = _compute_idf(texts, vocabulary)

    folds = examples["draw"].to_numpy() % _FOLDS
    vote_shares = np.zeros(len(examples))
    for fold in np.unique(folds):
        fold_model = KnnClassifier(
            examples.filter(folds != fold), vocabulary, idf, neighbours
        )
        held_out = examples["text"].filter(folds == fold).combine_chunks()
        vote_shares[folds == fold] = np.concatenate(
            [fold_model.poll(batch)[0] for batch in _iter_bounded_batches(held_out)]
        )
    calibration = Calibration.fit(
        vote_shares, *(examples[c].to_numpy() for c in ("toxic", "weight"))
    )

    model = KnnClassifier(examples, vocabulary, idf, neighbours)
    prediction = _predict_toxicity(
        broadcast_with_code(texts.sparkSession, model), calibration
    )
    return texts.withColumn("verdict", prediction).select("doc_id", "verdict.*")


def _iter_bounded_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Yield untruncated texts in order, in batches bounded by size and row count."""
    for batch in iter_text_batches(texts) if len(texts) else ():
        for start in range(0, len(batch), _TEXTS_PER_BATCH):
            yield batch[start : start + _TEXTS_PER_BATCH]


def _extract_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and of its ``STEM_LENGTHS`` prefixes."""
    words = TokenizedTexts(texts)
    text_indices = words.owners()
    lengths = words.lengths()
    stem_hashes = [words.hashes(length)[lengths > length] for length in STEM_LENGTHS]
    stem_text_indices = [text_indices[lengths > length] for length in STEM_LENGTHS]
    hashes = np.concatenate([words.hashes(), *stem_hashes]).view(np.int64)
    return np.concatenate([text_indices, *stem_text_indices]), hashes


def _compute_term_boosts(
    toxic_freqs: np.ndarray, doc_freqs: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return boosts that grow from 1 as the toxic rate's Wilson lower bound exceeds the base rate."""
    variance = (
        toxic_freqs * (doc_freqs - toxic_freqs) / np.maximum(doc_freqs, 1)
        + WILSON_Z_SCORE**2 / 4
    )
    lower_bound = (
        toxic_freqs + WILSON_Z_SCORE**2 / 2 - WILSON_Z_SCORE * np.sqrt(variance)
    ) / (doc_freqs + WILSON_Z_SCORE**2)
    return (
        1
        + TOXIC_TERM_BOOST
        * (np.maximum(lower_bound - base_rate, 0) / (1 - base_rate or 1)) ** 2
    )


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    """Return a bounded stratified (doc_id, toxic, weight) sample; a row represents ``weight`` labels."""
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    by_id = aggregate(valid_labels, ["doc_id"], toxic="max(int(int(toxic) != 0))")
    by_id, class_counts = run_with_metrics(
        stored, by_id, clean="count_if(toxic = 0)", toxic="count_if(toxic = 1)"
    )

    def sample_class(label: int, n_class: int, n_other: int) -> DataFrame:
        sample = by_id.where(f"toxic = {label}")
        quota = max((max_examples + label) // 2, max_examples - n_other)
        if n_class > quota:
            sample = bounded_sample(sample, quota, "doc_id")
        return sample.withColumn("weight", lit(max(n_class / max(quota, 1), 1.0)))

    n_clean = class_counts["clean"]
    n_toxic = class_counts["toxic"]
    return sample_class(0, n_clean, n_toxic).union(sample_class(1, n_toxic, n_clean))


def _collect_examples(
    texts: DataFrame, sampled_labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Apply the size limits, then collect the distinct sampled texts with their hash as ``draw``."""
    distinct_texts = aggregate(
        texts.join(broadcast(sampled_labels), "doc_id"),
        ["text"],
        doc_id="bigint(min(doc_id))",
        toxic="max(toxic)",
        weight="max_by(weight, toxic)",
    )
    candidates = stored(
        distinct_texts.selectExpr(
            "*", "octet_length(text) AS size", "xxhash64(text) AS draw"
        )
    )
    # Examples can outnumber labels only when several texts share an id.
    shortest = (
        candidates.select("size", "draw").orderBy("size", "draw").head(max_examples)
    )
    n_within_budget = np.searchsorted(
        np.cumsum([row.size for row in shortest]), max_bytes, "right"
    )
    cutoff_size, cutoff_hash = (
        shortest[n_within_budget - 1] if n_within_budget else (-1, 0)
    )
    selected = candidates.where(
        f"size < {cutoff_size} OR size = {cutoff_size} AND draw <= {cutoff_hash}"
    )
    return selected.toArrow().sort_by("draw")


def _compute_idf(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute IDF over the full corpus, collecting one row per vocabulary term to the driver."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocabulary.size, np.int64)
        n_texts = 0
        for batch in batches:
            n_texts += len(batch)
            for text_batch in _iter_bounded_batches(batch["text"]):
                np.add.at(doc_freqs, vocabulary.counts(text_batch).columns, 1)
        # Reuse the out-of-vocabulary slot for the total text count.
        doc_freqs[-1] = n_texts
        term_ids = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"term": term_ids, "holders": doc_freqs[term_ids]})

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    totals = aggregate(partial_counts, ["term"], holders="sum(holders)").toArrow()
    doc_freqs = np.zeros(vocabulary.size)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    n_texts, doc_freqs[-1] = doc_freqs[-1], 1
    return np.log((1 + n_texts) / (1 + doc_freqs)) + 1


def _predict_toxicity(broadcast_model: Broadcast, calibration: Calibration) -> Column:
    def predict_batch(texts: list[str]) -> pa.StructArray:
        vote_shares, evidence = broadcast_model.value.poll(texts)
        return pa.StructArray.from_arrays(
            [calibration(vote_shares), evidence], ["score", "evidence"]
        )

    @arrow_udf(
        "score double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>"
    )
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(predict_batch, _iter_bounded_batches(texts))))

    return predict("text")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
