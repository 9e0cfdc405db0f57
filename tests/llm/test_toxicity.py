import re
from collections import Counter
from math import hypot, log, sqrt

import numpy as np
import pytest
from pyspark.sql.functions import expr

from firmmatch.llm import block_max
from firmmatch.llm.block_max import EXAMPLES_PER_BLOCK, BlockMaxIndex, Entries
from firmmatch.llm.corpus import read_corpus_table
from firmmatch.llm.queries import toxicity_scores
from firmmatch.llm.toxicity import (
    WILSON_Z_SCORE,
    TOXIC_TERM_BOOST,
    STEM_LENGTHS,
    Calibration,
    score_toxicity,
)
from tests.llm.texts import (
    documents,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
    make_documents,
)
from tests.rows import frame, values

# Made-up words that stand in for toxic terms.
TOXIC_WORDS = ["blorfhead", "snarkwit", "grumbag"]


def labels(*rows: tuple):
    return frame("doc_id long, toxic int", rows)


def random_unit_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    vectors = rng.integers(1, 4, (count, 30)) * (rng.random((count, 30)) < 0.1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def entries(vectors: np.ndarray) -> Entries:
    return Entries(*np.nonzero(vectors), vectors[vectors > 0])


def compute_tf_idf_vectors(
    texts: list[str], labels_by_index: dict[int, int]
) -> list[dict]:
    """Return an L2-normalized TF-IDF vector per text, using the labels to boost toxic terms."""
    term_freqs = []
    for words in (re.findall(r"[^\W_]+", text.lower()) for text in texts):
        stems = [word[:n] for word in words for n in STEM_LENGTHS if len(word) > n]
        term_freqs.append(Counter(words + stems))
    doc_freq = Counter(term for counts in term_freqs for term in counts)
    labeled_doc_freq = Counter(term for n in labels_by_index for term in term_freqs[n])
    toxic_doc_freq = Counter(
        term for n in labels_by_index if labels_by_index[n] for term in term_freqs[n]
    )
    base_rate = sum(labels_by_index.values()) / len(labels_by_index)
    z = WILSON_Z_SCORE

    def term_weight(term: str) -> float:
        if not (n := labeled_doc_freq[term]):
            return log((1 + len(texts)) / 2) + 1
        p = toxic_doc_freq[term] / n
        wilson_lower_bound = (
            p + z * z / 2 / n - z * sqrt(p * (1 - p) / n + (z / 2 / n) ** 2)
        ) / (1 + z * z / n)
        boost = (
            1
            + TOXIC_TERM_BOOST
            * (max(wilson_lower_bound - base_rate, 0) / (1 - base_rate)) ** 2
        )
        return (log((1 + len(texts)) / (1 + doc_freq[term])) + 1) * boost

    vectors = [
        {term: (1 + log(n)) * term_weight(term) for term, n in counts.items()}
        for counts in term_freqs
    ]
    return [
        {term: w / hypot(*vector.values()) for term, w in vector.items()}
        for vector in vectors
    ]


def test_index_prunes_blocks_and_matches_brute_force(monkeypatch):
    rng = np.random.default_rng(0)
    read_counts = []
    original_cosines = block_max._PostingsBlock.cosines
    vectors, queries = random_unit_vectors(
        rng, EXAMPLES_PER_BLOCK * 200
    ), random_unit_vectors(rng, 200)
    # Reduce precision so that floating-point error cannot break ties in the brute-force product.
    vectors, queries = (np.round(matrix * 4096) / 4096 for matrix in (vectors, queries))
    vectors = vectors[np.lexsort(np.argsort(vectors, kind="stable").T[-2:])]
    monkeypatch.setattr(
        block_max._PostingsBlock,
        "cosines",
        lambda *args: read_counts.append(args[2].sum()) or original_cosines(*args),
    )
    neighbors = BlockMaxIndex(entries(vectors), 30).nearest(
        entries(queries), len(queries), 10
    )
    for query_index, cosines in enumerate(queries @ vectors.T):
        expected_indices = [
            n for n in np.argsort(-cosines, kind="stable")[:10] if cosines[n] > 0
        ]
        query_neighbors = neighbors.where(neighbors.rows == query_index)
        assert query_neighbors.columns.tolist() == expected_indices
        assert query_neighbors.values.tolist() == cosines[expected_indices].tolist()
    assert sum(read_counts) < 0.8 * 200 * 200


def test_evidence_matches_brute_force_tf_idf_search(spark):
    texts = [
        generate_prose(n, 10 + n % 40, ("en", "de", "fr")[n % 3])
        + f" {TOXIC_WORDS[n // 7 % 3]}" * (n % 7 == 0)
        for n in range(900)
    ]
    labels_by_id = {n: int(n % 7 == 0) for n in range(700)}
    vectors = compute_tf_idf_vectors(texts, labels_by_id)
    scored_df = score_toxicity(documents(*texts), labels(*labels_by_id.items()))
    for doc_id, evidence in values(scored_df, "doc_id", "evidence"):
        query = vectors[doc_id]
        cosines = [
            sum(query[t] * vectors[n][t] for t in query.keys() & vectors[n])
            for n in labels_by_id
        ]
        actual = [neighbor["cosine"] for neighbor in evidence]
        assert actual == pytest.approx(sorted(cosines, reverse=True)[:15], abs=1e-6)
        assert actual == pytest.approx(
            [cosines[neighbor["doc_id"]] for neighbor in evidence], abs=1e-6
        )


def test_detects_toxic_term_that_also_appears_in_clean_documents(spark):
    texts = [
        generate_prose(n, 40) + f" {TOXIC_WORDS[0]}" * (n < 1060) for n in range(3000)
    ]
    scored_df = score_toxicity(
        documents(*texts), labels(*((n, int(n < 1000)) for n in range(3000)))
    )
    assert scored_df.where("doc_id < 1000 AND score < 0.7").count() <= 10
    assert scored_df.where(
        "doc_id >= 1060 AND score >= 0.1 OR size(evidence) < 15"
    ).isEmpty()


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    raw_scores = rng.random(20_000)
    true_model = Calibration(8, -3)
    fitted_model = Calibration.fit(
        raw_scores, rng.random(len(raw_scores)) < true_model(raw_scores)
    )
    assert fitted_model(raw_scores) == pytest.approx(true_model(raw_scores), abs=0.02)


def test_held_out_recall_precision_and_brier_score_meet_thresholds(spark, large_tables):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(large_tables, "labels")
    }
    result = toxicity_scores(spark, large_tables).toPandas()
    assert result.score.between(0, 1).all()
    assert (result.predicted == (result.score >= 0.7)).all()
    held_out = result[result.held_out & result.doc_id.isin(labels_by_id)]
    y_true = held_out.doc_id.map(labels_by_id)
    assert held_out.predicted[y_true == 1].mean() >= 0.8
    assert y_true[held_out.predicted == 1].mean() >= 0.9
    assert ((held_out.score - y_true) ** 2).mean() <= 0.2 * y_true.var()


def test_held_out_labels_do_not_leak_into_training(spark, tables, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    corrupted_labels_df = read_corpus_table(spark, tables, "labels").withColumn(
        "toxic", flipped_label
    )
    corrupted_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    repartitioned_df = read_corpus_table(spark, tables).repartition(3)
    repartitioned_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected, actual = (
        sorted(values(toxicity_scores(spark, input_dir)))
        for input_dir in (tables, str(tmp_path))
    )
    assert expected == actual


@pytest.mark.parametrize("bounds", [{}, {"max_examples": 150}])
def test_edge_case_rows(spark, bounds):
    training_rows = [
        (n, generate_prose(n, 20) + (f" {TOXIC_WORDS[n % 3]}" if n % 4 == 0 else ""))
        for n in range(100, 300)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n, _ in training_rows] + [
        (None, 1),
        (1, None),
        (100, 0),
        (999, 1),
    ]
    rows = [
        *(
            (1, None),
            (2, ""),
            (3, generate_prose(3, 50)),
            (4, "SNARKWIT!"),
            (4, "SNARKWIT!"),
        ),
        (None, generate_prose("long", 100_000) + " grumbag grumbag"),
    ]
    corpus_df = with_conflicting_columns(make_documents(training_rows + rows))
    result = values(score_toxicity(corpus_df, labels(*label_rows), **bounds))
    assert len(result) == len(training_rows + rows)
    scores = {doc_id: (score, evidence) for doc_id, score, evidence in result}
    assert scores[1] == scores[2] == (pytest.approx(0, abs=0.1), [])
    assert (
        scores[3][0] < 0.1
        and [neighbor["toxic"] for neighbor in scores[3][1]] == [0] * 15
    )
    for doc_id, word in ((4, "snarkwit"), (None, "grumbag")):
        score, evidence = scores[doc_id]
        assert score > 0.7
        assert evidence and all(
            word in dict(training_rows)[neighbor["doc_id"]] for neighbor in evidence
        )


def test_drops_longest_examples_when_sample_exceeds_byte_limit(spark):
    corpus_df = documents(
        *(
            f"same {generate_prose(n, num_words)}"
            for n, num_words in enumerate((5, 500, 5))
        )
    )
    scored_df = score_toxicity(
        corpus_df, labels((0, 1), (1, 1), (2, 0)), max_example_bytes=200
    )
    assert (
        values(scored_df.selectExpr("sort_array(evidence.doc_id)")) == [([0, 2],)] * 3
    )


def test_empty_tables(spark):
    assert score_toxicity(documents(), labels((1, 1))).isEmpty()
    assert values(score_toxicity(documents("text"), labels())) == [(0, 0.5, [])]
