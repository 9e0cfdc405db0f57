"""Compress vectors to one byte per subvector using integer product quantization.

Components are scaled to integers, so each dimension has low cardinality. Each task
dictionary-encodes every dimension of a batch and builds a lookup table of squared differences to
all centroids in the codebook. Subvector distances are computed by gathering table rows by
dictionary index and summing them. This avoids per-vector multiplication, and dictionary size is
bounded by batch size.

Vectors are never shuffled. Each training iteration shuffles only partial sums per centroid and
dimension.

Jegou, Douze and Schmid: Product quantization for nearest neighbor search, 2011.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    conv,
    desc,
    expr,
    flatten,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
)

from firmmatch.llm.corpus import constant_array, stored
from firmmatch.operators.keyed import aggregate
from firmmatch.validation import require_columns, require_positive

_VECTORS_PER_BATCH = 4096


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks, one per subvector.

    ``entries`` holds the centroids in units of 1 / ``scale``, with shape
    (n_subvectors, n_centroids, subvector_dim).
    """

    entries: np.ndarray
    scale: int

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid index and each vector's squared error.

        Ties go to the lowest index.
        """
        n_subvectors, n_centroids, subvector_dim = self.entries.shape
        assignments = np.empty((len(vectors), n_subvectors), np.uint8)
        errors = np.zeros(len(vectors), np.int64)
        for subvector_idx, codebook in enumerate(self.entries):
            distances = np.zeros((len(vectors), n_centroids), np.int64)
            for dim in range(subvector_dim):
                column = pa.array(
                    vectors[:, subvector_idx * subvector_dim + dim]
                ).dictionary_encode()
                squared_diffs = (
                    np.subtract.outer(column.dictionary.to_numpy(), codebook[:, dim])
                    ** 2
                )
                distances += squared_diffs.take(column.indices.to_numpy(), axis=0)
            assignments[:, subvector_idx] = distances.argmin(axis=1)
            errors += distances[np.arange(len(vectors)), assignments[:, subvector_idx]]
        return assignments, errors

    def decoded(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each quantization step."""
        n_subvectors, n_centroids, subvector_dim = self.entries.shape
        values = constant_array((self.entries.ravel() + 0.5) / self.scale, "double")

        def get_centroid(subvector_idx: Column) -> Column:
            centroid_idx = conv(
                F.hex(substring(code, subvector_idx + 1, 1)), 16, 10
            ).cast("int")
            return F.slice(
                values,
                (subvector_idx * n_centroids + centroid_idx) * subvector_dim + 1,
                subvector_dim,
            )

        return flatten(transform(sequence(lit(0), lit(n_subvectors - 1)), get_centroid))


def compress_vectors(
    embeddings: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks and encode the embeddings with them.

    Returns a DataFrame of (vec_id, code, error) plus the ``keep`` columns, and the codebooks.

    Each component x of ``embedding`` is quantized to floor(scale * x), and each vector is split
    into ``parts`` subvectors. Codebooks are initialized from the ``entries`` vectors with the
    smallest IDs, or from all vectors if there are fewer. Each of the ``rounds`` k-means iterations
    updates the centroid of every non-empty cluster to the mean of its subvectors, rounded down.
    ``code`` has one byte per subvector, and ``error`` is the squared distance to the assigned
    centroids. Ties go to the lowest centroid index.

    Vectors are dropped if they are null, empty, or contain a null or non-finite component. Of the
    lengths divisible by ``parts``, only the most common is kept. Null IDs sort last, equal IDs are
    ordered by vector, and duplicate rows are counted and encoded individually. Extra columns are
    ignored. If there are no valid vectors, both the DataFrame and the codebooks are empty. Raises
    ``ValueError`` if components are large enough that the error could overflow 64 bits.
    """
    require_columns(embeddings, ["vec_id", "embedding", *keep])
    require_positive(parts=parts, entries=entries, scale=scale)
    if entries > 256 or rounds < 0:
        raise ValueError("use at most 256 entries, and 0 or more rounds")
    vectors = _to_integer_vectors(embeddings, parts, scale, keep)
    codebooks = _init_codebooks(vectors, parts, entries, scale)
    for _ in range(rounds):
        codebooks = _refine_codebooks(codebooks, vectors)
    return _encode_rows(vectors, codebooks, keep), codebooks


def encode_vectors(
    embeddings: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode new vectors with existing codebooks, keeping their codes compatible with earlier ones.

    Columns and invalid rows are handled as in ``compress_vectors``, except that vectors must match
    the codebooks' dimension. Empty codebooks produce no rows.
    """
    require_columns(embeddings, ["vec_id", "embedding", *keep])
    n_subvectors, _, subvector_dim = codebooks.entries.shape
    compatible = embeddings.where(size("embedding") == n_subvectors * subvector_dim)
    return _encode_rows(
        _to_integer_vectors(compatible, n_subvectors, codebooks.scale, keep),
        codebooks,
        keep,
    )


def codebooks_to_dataframe(spark: SparkSession, codebooks: Codebooks) -> DataFrame:
    """Serialize the codebooks as (part, scale, entries) rows to store alongside the codes."""
    n_subvectors = len(codebooks.entries)
    centroids = pa.array(codebooks.entries.tolist(), pa.list_(pa.list_(pa.int64())))
    columns = {
        "part": range(n_subvectors),
        "scale": [codebooks.scale] * n_subvectors,
        "entries": centroids,
    }
    return spark.createDataFrame(pa.table(columns))


def read_codebooks(table: DataFrame) -> Codebooks:
    """Load codebooks from ``codebooks_to_dataframe`` output, which has one row per subvector."""
    require_columns(table, ["part", "scale", "entries"])
    rows = table.orderBy("part").collect()
    if not rows or [row.part for row in rows] != list(range(len(rows))):
        raise ValueError("a table of codebooks must have each part exactly once")
    shape = (
        (len(rows), len(rows[0].entries), -1) if rows[0].entries else (len(rows), 0, 0)
    )
    centroids = np.array([row.entries for row in rows], np.int64)
    return Codebooks(centroids.reshape(shape), rows[0].scale)


def _encode_rows(
    vectors: DataFrame, codebooks: Codebooks, keep: Sequence[str]
) -> DataFrame:
    encoded = vectors.withColumn("coded", _encode_vector_column(codebooks))
    return encoded.select("vec_id", "coded.*", *(["kept.*"] if keep else []))


def _to_integer_vectors(
    embeddings: DataFrame, parts: int, scale: int, keep: Sequence[str]
) -> DataFrame:
    # Spark orders NaN above infinity, so this comparison filters out both.
    finite = embeddings.where("forall(embedding, x -> abs(x) < double('infinity'))")
    scaled = finite.where(
        f"size(embedding) > 0 AND size(embedding) % {parts} = 0"
    ).select(
        "vec_id",
        expr(f"transform(embedding, x -> floor({scale} * double(x))) AS vector"),
        size("embedding").alias("size"),
        *([struct(*keep).alias("kept")] if keep else []),
    )
    vectors = stored(scaled)
    max_abs_expr = (
        "max(greatest(double(array_max(vector)), -double(array_min(vector))))"
    )
    size_stats = aggregate(vectors, ["size"], vectors="count(1)", extreme=max_abs_expr)
    most_common = size_stats.orderBy(desc("vectors"), "size").first()
    if most_common is None:
        return vectors
    if most_common.extreme > isqrt(2**61 // most_common.size - 1):
        raise ValueError(
            f"components reach {most_common.extreme / scale:g}; use a smaller scale"
        )
    return vectors.where(f"size = {most_common.size}")


def _init_codebooks(
    vectors: DataFrame, parts: int, entries: int, scale: int
) -> Codebooks:
    seed_vectors = (
        vectors.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .select("vector")
    )
    if centroids := [row.vector for row in seed_vectors.collect()]:
        return Codebooks(
            np.array(centroids).reshape(len(centroids), parts, -1).swapaxes(0, 1), scale
        )
    return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)


def _refine_codebooks(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one k-means iteration, collecting at most one row per centroid component."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_subvectors, n_centroids, subvector_dim = codebooks.entries.shape
        totals, counts = np.zeros((2, codebooks.entries.size), np.int64)
        for batch in batches:
            for vector_batch in _iter_vector_batches(batch["vector"]):
                centroid_indices = (
                    codebooks.assign(vector_batch)[0]
                    + np.arange(n_subvectors) * n_centroids
                )
                flat_indices = (
                    centroid_indices[:, :, None] * subvector_dim
                    + np.arange(subvector_dim)
                ).ravel()
                np.add.at(totals, flat_indices, vector_batch.ravel())
                np.add.at(counts, flat_indices, 1)
        used_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": used_indices,
                "total": totals[used_indices],
                "members": counts[used_indices],
            }
        )

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_sums, "cell long, total long, members long"
    )
    component_sums = aggregate(
        partial_sums, ["cell"], total="sum(total)", members="sum(members)"
    )
    new_centroids = codebooks.entries.flatten()
    for flat_idx, total, count in component_sums.collect():
        new_centroids[flat_idx] = total // count
    return Codebooks(new_centroids.reshape(codebooks.entries.shape), codebooks.scale)


def _encode_vector_column(codebooks: Codebooks) -> Column:
    def encode_batch(vector_batch: np.ndarray) -> pa.StructArray:
        assignments, errors = codebooks.assign(vector_batch)
        codes = pa.array(map(bytes, assignments), pa.binary())
        return pa.StructArray.from_arrays([codes, errors], ["code", "error"])

    @arrow_udf("code binary, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(encode_batch, _iter_vector_batches(vectors))))

    return encode("vector")


def _iter_vector_batches(vectors: pa.ListArray) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), _VECTORS_PER_BATCH):
        batch = vectors[start : start + _VECTORS_PER_BATCH]
        yield batch.flatten().to_numpy().reshape(len(batch), -1)
