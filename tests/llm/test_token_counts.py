import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from firmmatch.llm.queries import token_counts
from firmmatch.llm.token_counts import Vocabulary, count_tokens
from tests.conftest import Stopped
from tests.llm.texts import (
    documents,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
    make_documents,
)
from tests.rows import assert_rows

BYTE_BPE = "byte_bpe_50k.json"
WHITESPACE_CHARS = [*" \n\t\r\x0b\x1c\x85\xa0", chr(0x180E), chr(0x3000)]
EDGE_CASE_FRAGMENTS = [*WHITESPACE_CHARS, *"a1é.'猫", "'s", " the", "<|endoftext|>"]


def make_reference_token_counter(filename: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], filename))
    if filename.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def test_per_word_counting_matches_full_text_encoding():
    counter = Vocabulary.load(BYTE_BPE).counter()
    reference_counter = make_reference_token_counter(BYTE_BPE)

    @settings(max_examples=2000, deadline=None)
    @given(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text()
    )
    def assert_counts_match(text):
        assert counter([text]) == [reference_counter(text)]

    assert_counts_match()


def test_query_matches_reference_tokenizer(spark, tables):
    reference_counter = make_reference_token_counter(BYTE_BPE)
    expected = []
    for row in read_stored_rows(tables, "documents"):
        num_tokens = reference_counter(row["text"])
        expected.append(
            (row["doc_id"], len(row["text"].encode()), num_tokens, num_tokens > 512)
        )
    assert_rows(token_counts(spark, tables), expected)


def test_edge_case_rows_with_three_tokenizers_sharing_a_cache(spark, output):
    rows = [(1, None), (2, ""), (None, "Größe <|endoftext|>"), (3, "x"), (3, "x")]
    rows.append((4, generate_prose(4, 50_000)))
    corpus_df = with_conflicting_columns(make_documents(rows))
    cache = output.table("cache")
    assert count_tokens(documents(), Vocabulary.load(BYTE_BPE), cache).isEmpty()
    for filename in (BYTE_BPE, "word_bpe_49k.json", "piece_bpe_32k.model"):
        reference_counter = make_reference_token_counter(filename)
        expected = [
            (doc_id, len((text or "").encode()), reference_counter(text or ""))
            for doc_id, text in rows
        ]
        assert_rows(count_tokens(corpus_df, Vocabulary.load(filename), cache), expected)
    assert [commit.rows for commit in cache.commits] == [0, 4, 4, 4]


def test_encodes_only_distinct_cache_misses_and_reuses_cache_hits(spark, output):
    vocabulary = Vocabulary.load(BYTE_BPE)
    cache = output.table("cache")
    count_tokens(documents(*["one"] * 100, "ONE", "two"), vocabulary, cache, lower)
    assert cache.commits[-1].rows == 2
    cache.replace(cache.read().withColumn("n_tokens", lit(99).cast("long")))
    counts_df = count_tokens(documents("two", "three"), vocabulary, cache)
    assert_rows(counts_df, [(0, 3, 99), (1, 5, 1)])
    assert cache.commits[-1].rows == 1


def test_retry_after_interruption_does_not_duplicate_cache_entries(
    spark, output, stop_before_commit
):
    vocabulary = Vocabulary.load(BYTE_BPE)
    stop_before_commit("cache")
    with pytest.raises(Stopped):
        count_tokens(documents("one"), vocabulary, output.table("cache"))
    assert_rows(
        count_tokens(documents("one"), vocabulary, output.table("cache")), [(0, 3, 1)]
    )


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="json"):
        Vocabulary.load("vocabulary.txt")
