import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmmatch.llm import repeat_windows, repeats
from firmmatch.llm.prefix_free import find_phrase_bounds, sort_by_suffix
from firmmatch.llm.queries import repeated_spans
from firmmatch.llm.repeats import remove_repeats
from tests.llm.texts import (
    documents,
    edited,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
    make_documents,
)
from tests.rows import assert_rows, values

BYTE_FRAGMENTS = st.sampled_from([b"a", b"ab", b"\0", b"abcabcabcab", b"\xff" * 9])
REPETITIVE_BYTES = st.lists(BYTE_FRAGMENTS, max_size=60).map(b"".join)


def remove_repeats_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    """Return the expected (doc_id, n_bytes, n_spans, kept) rows by counting every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + width]) for t in texts for i in range(len(t) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[hash(text[i : i + width])] > 1:
                repeat_mask[i : i + width] = b"x" * width
        remaining_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append(
            (doc_id, len(text), len(re.findall(b"x+", repeat_mask)), remaining_bytes)
        )
    return results


def assert_matches_brute_force(
    corpus_df, rows: list[tuple], width: int, **options
) -> None:
    result_df = remove_repeats(corpus_df, width, **options)
    assert_rows(
        result_df,
        remove_repeats_brute_force(rows, width),
        "doc_id",
        "n_bytes",
        "size(removed)",
        "kept",
    )


@given(REPETITIVE_BYTES, st.sampled_from([1, 2, 5, 48]))
def test_prefix_free_parsing_produces_suffix_array(data, spacing):
    suffix_array = sort_by_suffix(data, np.arange(len(data)), spacing)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


@given(REPETITIVE_BYTES, st.integers(1, 12), st.sampled_from([None, b"abcabcabcaba\0"]))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    data, anchor_bytes, reference
):
    anchor_by_window, window_starts = {}, []
    for start, anchor, segment in repeat_windows.iter_anchored_segments(
        data, 12, anchor_bytes, reference
    ):
        if (
            len({segment[n : n + 12] for n in range(len(segment) - 11)})
            < len(segment) - 11
        ):
            assert repeat_windows.may_have_internal_repeat(segment, 12)
        for offset in range(len(segment) - 11):
            window_starts.append(start + offset)
            assert (
                anchor_by_window.setdefault(segment[offset : offset + 12], anchor)
                == anchor
            )
    assert window_starts == list(range(len(data) - 11))


def test_query_matches_brute_force(spark, tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(tables, "documents")
    ]
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(remaining_bytes),
            num_spans,
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, num_bytes, num_spans, remaining_bytes in remove_repeats_brute_force(
            rows, 400
        )
    ]
    result_df = repeated_spans(spark, tables)
    assert_rows(result_df, expected, *result_df.columns[:5])


def test_flags_repeated_passage_below_removal_threshold(spark, tmp_path):
    passages = [
        generate_prose("long", 51),
        generate_prose("short", 48),
        generate_prose("cut", 90),
    ]
    assert [len(passage) // 200 for passage in passages] == [1, 1, 2]
    texts = [
        f"{generate_prose(n, 99)}{n}{passages[n // 2]}{n}{generate_prose(-n - 1, 99)}"
        for n in range(6)
    ]
    documents(*texts, generate_prose("own", 500), None).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [(n, n in (0, 1, 4, 5), n in (4, 5)) for n in range(8)]
    result_df = repeated_spans(spark, str(tmp_path))
    assert_rows(result_df, expected, "doc_id", "repeats_passage", "n_removed > 0")


def test_handles_edge_case_rows(spark):
    passage = generate_prose("passage", 200)
    long_text = generate_prose("long", 60_000, "de")
    phrase_start = find_phrase_bounds(passage.encode())[0][12]
    rows = [
        *(
            (1, None),
            (2, ""),
            (3, "short"),
            (4, "short"),
            (5, "a" * 400),
            (6, "b" * 401),
        ),
        *(
            (7, "<" + passage[:399] + ">"),
            (8, passage),
            (None, passage[phrase_start : phrase_start + 400]),
        ),
        *(
            (9, generate_prose(9, 100)),
            (9, generate_prose(9, 100)),
            (10, long_text + long_text[5000:5500]),
        ),
        (11, "xyz" * 30_000),
        # These two halves form a repeated passage only if joined across a document boundary.
        *((12, "-" * 150 + long_text[:250]), (13, long_text[250:500] + "+" * 150)),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(make_documents(rows)), rows, 400
    )
    assert remove_repeats(documents()).isEmpty()


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    result_df = remove_repeats(documents("abcdé!", "abcdè?"), min_bytes=5)
    assert sorted(values(result_df, "removed", "kept", "text"), key=str) == [
        ([{"start": 0, "end": 5}], b"\xa8?", "\N{REPLACEMENT CHARACTER}?"),
        ([{"start": 0, "end": 5}], b"\xa9!", "\N{REPLACEMENT CHARACTER}!"),
    ]


@pytest.mark.parametrize("width", [20, 150])
def test_finds_common_passage_after_splitting_skewed_shard(spark, monkeypatch, width):
    rng = random.Random(1)
    passage = generate_prose("hot", 40)
    reroute_calls = []
    rows = [
        (
            n,
            generate_prose(n, 30)
            + passage[rng.randrange(9) :]
            + generate_prose(-n, 30),
        )
        for n in range(150)
    ]
    original_rerouted = repeats._rerouted
    monkeypatch.setattr(
        repeats,
        "_rerouted",
        lambda *args: reroute_calls.append(args) or original_rerouted(*args),
    )
    assert_matches_brute_force(make_documents(rows), rows, width, shard_bytes=3000)
    assert bool(reroute_calls) == (width > 32)


def test_intermediate_row_count_scales_linearly_with_near_duplicates(
    spark, monkeypatch
):
    base_text = generate_prose("base", 110)
    find_runs = repeats._runs_in_owners
    row_counts = []

    def find_runs_and_count(segments_df, *args):
        runs_df = find_runs(segments_df, *args)
        row_counts[-1].append(segments_df.count() + runs_df.count())
        return runs_df

    monkeypatch.setattr(repeats, "_runs_in_owners", find_runs_and_count)
    for num_duplicates in (500, 2000):
        row_counts.append([])
        rows = [
            (n, edited(base_text, n % 110, word=generate_prose(n, 1) + str(n)))
            for n in range(num_duplicates)
        ]
        assert_matches_brute_force(make_documents(rows), rows, 400, shard_bytes=60_000)
    assert min(map(len, row_counts)) > 1
    assert sum(row_counts[1]) < 5 * sum(row_counts[0])
