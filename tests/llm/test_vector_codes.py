from collections import Counter
from hashlib import sha256
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col

from firmmatch.llm.queries import vector_codes
from firmmatch.llm.vector_codes import (
    codebooks_to_dataframe,
    compress_vectors,
    encode_vectors,
    read_codebooks,
)
from tests.llm.texts import read_stored_rows, with_conflicting_columns
from tests.rows import assert_rows, frame, values


def embeddings(*rows: tuple):
    return frame("vec_id long, embedding array<float>, label int", rows)


def quantize_vectors(
    vectors: list, num_subspaces: int, num_centroids: int, num_iterations: int
) -> tuple:
    """Return brute-force product quantization codes, errors and codebooks, initialized from the first vectors."""
    subvectors = (
        np.floor(256 * np.float32(vectors))
        .astype(int)
        .reshape(len(vectors), num_subspaces, -1)
    )
    codebooks = subvectors[:num_centroids].swapaxes(0, 1).copy()
    for remaining in range(num_iterations, -1, -1):
        distances = ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace, centroid in np.ndindex(codebooks.shape[:2]) if remaining else ():
            if len(members := subvectors[codes[:, subspace] == centroid, subspace]):
                codebooks[subspace, centroid] = members.sum(axis=0) // len(members)
    return (
        list(map(bytes, codes.tolist())),
        distances.min(axis=2).sum(axis=1).tolist(),
        codebooks,
    )


def summarize_quantization(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = zip(*rows)
    codes, errors, codebooks = quantize_vectors(vectors, 16, 64, 2)
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    encoded_rows = zip(
        ids, map(bytes.hex, codes), errors, map(error_by_label.get, labels)
    )
    return [(*row, digest) for row in encoded_rows]


def test_query_matches_brute_force(spark, tables):
    rows = sorted(tuple(row.values()) for row in read_stored_rows(tables, "embeddings"))
    assert_rows(vector_codes(spark, tables), summarize_quantization(rows))


def test_edge_case_rows(spark, tmp_path):
    rng = np.random.default_rng(0)
    valid_rows = [
        (n, rng.normal(0, 0.01, 32).tolist(), (None, 1, 1)[n % 3]) for n in range(150)
    ]
    valid_rows += [valid_rows[-1]] * 80 + [(None, [-1e-30] * 16 + [900.0] * 16, 2)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [0.0] * 33,
        *([0.0] * 31 + [x] for x in (None, nan, -inf)),
    ]
    embeddings_df = embeddings(
        *valid_rows, *((-1, vector, 1) for vector in invalid_vectors)
    ).repartition(5)
    with_conflicting_columns(embeddings_df).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_rows(vector_codes(spark, str(tmp_path)), summarize_quantization(valid_rows))


def test_small_input_uses_vectors_as_centroids_and_round_trips(spark):
    vectors = np.random.default_rng(1).normal(size=(9, 6000)).tolist()
    encoded_df, codebooks = compress_vectors(
        embeddings(*enumerate(vectors * 2)), parts=3
    )
    assert codebooks.entries.shape == (3, 18, 2000)
    decoded_df = encoded_df.withColumn("vector", codebooks.decoded(col("code")))
    for vec_id, code, error, vector in values(decoded_df):
        assert (code, error) == (bytes([vec_id % 9] * 3), 0)
        assert np.abs(np.subtract(vector, vectors[vec_id % 9])).max() < 1.001 / 512


def test_returns_empty_without_valid_vectors_and_rejects_out_of_range_values(spark):
    for rows in ([], [(1, None)]):
        encoded_df, codebooks = compress_vectors(embeddings(*rows))
        assert encoded_df.isEmpty() and not codebooks.entries.size
    with pytest.raises(ValueError, match="scale"):
        compress_vectors(embeddings((1, [-1e30] * 16)))


def test_saved_codebooks_encode_new_vectors(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(30, 4)).tolist()
    rows = [(n, vector, n % 2) for n, vector in enumerate(vectors)]
    _, fitted_codebooks = compress_vectors(
        embeddings(*rows[:5]), parts=2, entries=5, rounds=0
    )
    codebooks_to_dataframe(spark, fitted_codebooks).write.parquet(
        str(tmp_path / "books")
    )
    loaded_codebooks = read_codebooks(spark.read.parquet(str(tmp_path / "books")))

    invalid_rows = [
        (0, None, 0),
        (0, [], 0),
        (0, [nan] * 4, 0),
        *[(0, [1.0] * 6, 0)] * 40,
    ]
    new_df = with_conflicting_columns(embeddings(*rows[5:], rows[-1], *invalid_rows))
    codes, errors, _ = quantize_vectors(vectors, 2, 5, 0)
    expected = [(n, codes[n], errors[n], n % 2) for n in [*range(5, 30), 29]]
    assert_rows(encode_vectors(new_df, loaded_codebooks, keep=["label"]), expected)
    with pytest.raises(ValueError, match="each part exactly once"):
        read_codebooks(
            codebooks_to_dataframe(spark, fitted_codebooks).where("part = 1")
        )


def test_empty_codebooks_round_trip_and_encode_no_rows(spark):
    codebooks = read_codebooks(
        codebooks_to_dataframe(spark, compress_vectors(embeddings(), parts=2)[1])
    )
    assert codebooks.entries.shape == (2, 0, 0)
    assert encode_vectors(
        embeddings((1, [], 0), (2, [1.0, 2.0], 0)), codebooks
    ).isEmpty()
