from hashlib import sha256

import pytest
from pyspark.sql.functions import length, lower

from firmmatch.llm.exact_dedup import (
    Bucket,
    BucketDirectory,
    ExtendibleHashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from firmmatch.llm.queries import exact_copies
from firmmatch.llm.sql import EXACT_COPIES_SQL
from tests.compare import assert_same_table
from tests.conftest import Stopped
from tests.llm.texts import (
    documents,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
    make_documents,
)
from tests.rows import assert_rows


def expected_dedup_results(
    batch: list[tuple], existing_rows: list[tuple] = ()
) -> list[tuple]:
    results = []
    for doc_id, text in batch:
        group_ids = [
            other_id
            for other_id, other_text in [*existing_rows, *batch]
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = sha256((text or "").encode()).hexdigest()
        results.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    return results


def test_query_matches_reference_sql_and_uses_native_operators(
    spark, tables, assert_native
):
    result_df = exact_copies(spark, tables)
    assert_same_table(result_df.toArrow(), run_corpus_sql(EXACT_COPIES_SQL, tables))
    assert_native(result_df)


def test_directory_doubles_only_when_split_bucket_is_at_global_depth():
    directory = BucketDirectory([Bucket()])
    directory.split(Bucket(), lambda bucket: bucket.prefix == 0 and bucket.depth < 2)
    assert directory.slots == [Bucket(2, 0), Bucket(2, 1), Bucket(1, 1), Bucket(1, 1)]
    directory.split(Bucket(1, 1), lambda bucket: bucket.depth < 2)
    assert directory.slots == [Bucket(2, prefix) for prefix in range(4)]


def test_handles_edge_case_rows(spark):
    long_text = generate_prose("long", 200_000)
    rows = [
        *(
            (1, None),
            (2, ""),
            (3, " "),
            (4, "a"),
            (4, "a"),
            (None, "a"),
            (5, "A"),
            (None, "b"),
        ),
        *((6, long_text), (7, long_text), (8, long_text + "."), (8, "same id")),
    ]
    corpus_df = with_conflicting_columns(make_documents(rows))
    assert_rows(find_exact_duplicates(corpus_df), expected_dedup_results(rows))
    deduplicated_df = drop_exact_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows(
        deduplicated_df, [(2,), (3,), (4,), (5,), (None,), (7,), (8,), (8,)], "doc_id"
    )
    assert find_exact_duplicates(documents()).isEmpty()


def test_resolves_hash_collisions_by_chaining(spark, tmp_path):
    rows = list(enumerate(["ab", "cd", "ab", "ef", "xyz"]))
    index = ExtendibleHashIndex(spark, str(tmp_path), hash_key=length)
    assert_rows(index.insert(make_documents(rows)), expected_dedup_results(rows))
    expected_entries = [(2, 0, "ab"), (2, 1, "cd"), (2, 2, "ef"), (3, 0, "xyz")]
    assert_rows(index.entries(), expected_entries, "key", "link", "text")


def test_inserts_split_buckets_and_rewrite_only_affected_buckets(spark, tmp_path):
    def open_index() -> ExtendibleHashIndex:
        return ExtendibleHashIndex(spark, str(tmp_path), bucket_bytes=3000)

    first_batch = [(n, generate_prose(n % 20, 10)) for n in range(30)]
    assert_rows(
        open_index().insert(make_documents(first_batch)),
        expected_dedup_results(first_batch),
    )
    initial_depth = open_index().directory.depth

    skewed_batch = [
        (n, generate_prose(n % 150, 10) if n % 3 else "hot") for n in range(30, 630)
    ]
    assert_rows(
        open_index().insert(make_documents(skewed_batch)),
        expected_dedup_results(skewed_batch, first_batch),
    )
    directory_before = open_index().directory
    assert directory_before.depth > initial_depth
    entries_df = spark.read.parquet(
        *{str(tmp_path / b.folder) for b in directory_before.buckets() if b.folder}
    )
    assert (
        entries_df.where(f"text_sha256 = '{sha256(b'hot').hexdigest()}'").count() == 1
    )

    last_batch = [(0, "hot")]
    assert_rows(
        open_index().insert(make_documents(last_batch)),
        expected_dedup_results(last_batch, first_batch + skewed_batch),
    )
    assert (
        len(set(open_index().directory.buckets()) - set(directory_before.buckets()))
        == 1
    )


def test_interrupted_insert_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    def failing_commit(*_):
        raise Stopped

    ExtendibleHashIndex(spark, str(tmp_path), normalize=lower).insert(documents("a"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(ExtendibleHashIndex, "_commit", failing_commit)
        ExtendibleHashIndex(spark, str(tmp_path), normalize=lower).insert(
            documents("b", "A")
        )
    index = ExtendibleHashIndex(spark, str(tmp_path), normalize=lower)
    assert_rows(
        index.insert(documents("b", "A")), [(0, 1), (1, 2)], "doc_id", "group_size"
    )
