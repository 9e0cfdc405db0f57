import re
from collections import Counter

import pytest

from firmmatch.llm.decontamination import (
    find_benchmark_matches,
    detect_contamination,
    drop_contaminated,
)
from firmmatch.llm.queries import benchmark_leaks
from tests.llm.texts import (
    documents,
    edited,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
    make_documents,
)
from tests.rows import assert_rows, frame, values


def items(*texts: str | None):
    return frame("item_id long, text string", enumerate(texts))


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.upper())


def shingles(words: list[str]) -> set:
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def find_contaminated_pairs(
    texts: list[str], benchmark: list[str]
) -> dict[tuple[int, int], float]:
    """Brute-force the best window similarity per (doc_id, item_id), keeping those of at least 0.8."""
    shingles_by_item = [shingles(words_of(item)) for item in benchmark]
    item_freq = Counter(
        shingle for item_shingles in shingles_by_item for shingle in item_shingles
    )
    similarities = {}
    for doc_id, words in enumerate(map(words_of, texts)):
        doc_shingles = shingles(words)
        for item_id, item_shingles in enumerate(shingles_by_item):
            if item_shingles & doc_shingles:
                window_size = len(words_of(benchmark[item_id]))
                windows = (
                    shingles(words[i : i + window_size]) for i in range(len(words))
                )
                max_overlap = max(
                    sum(1 / item_freq[shingle] for shingle in item_shingles & window)
                    for window in windows
                )
                similarities[doc_id, item_id] = max_overlap / sum(
                    1 / item_freq[shingle] for shingle in item_shingles
                )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def test_query_matches_brute_force_and_uses_native_operators(
    spark, tables, assert_native
):
    texts = [row["text"] for row in read_stored_rows(tables, "documents")]
    expected = find_contaminated_pairs(
        texts, [row["text"] for row in read_stored_rows(tables, "benchmark")]
    )
    result_df = benchmark_leaks(spark, tables)
    assert expected
    assert_rows(result_df, list(expected), "doc_id", "explode(item_ids)")
    assert_native(result_df)


def test_sharded_index_finds_items_of_any_length_at_any_offset(spark):
    benchmark = [generate_prose(size, size, "de") for size in (*range(5, 70), 150)]
    texts = [
        f"{generate_prose(n, n % 9)} {benchmark[n // 9]} {generate_prose(-n, n % 2)}"
        for n in range(9 * 66)
    ]
    matches_df = find_benchmark_matches(
        documents(*texts), items(*benchmark), max_broadcast_keys=300
    )
    expected = [(n, n // 9, n % 9, 1.0) for n in range(len(texts))]
    assert_rows(matches_df, expected, "doc_id", "item_id", "first_word", "similarity")


def test_matches_edited_items_but_not_shared_boilerplate(spark):
    preamble = generate_prose("preamble", 45, "es")
    benchmark = [generate_prose(n, 30 + n, "de") for n in range(40)]
    benchmark += [f"{preamble} {generate_prose(n, 6, 'fr')}" for n in range(10)]
    texts = [
        f"{generate_prose(n, 20)} {edited(benchmark[n], 12 + n // 2)} the end"
        for n in range(40)
    ]
    texts += [f"{preamble} {generate_prose('own', 6)}", edited(benchmark[0], 7, 14, 21)]
    matches_df = find_benchmark_matches(documents(*texts), items(*benchmark))
    similarities = {
        row[:2]: row[2] for row in values(matches_df, "doc_id", "item_id", "similarity")
    }
    expected = find_contaminated_pairs(texts, benchmark)
    assert len(expected) == 40
    assert similarities == pytest.approx(expected)


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_keys": 150}], ids=["whole", "divided"]
)
def test_finds_all_edited_or_truncated_passages_at_threshold(spark, options):
    benchmark = [generate_prose(n, 24 + 2 * n, "de") for n in range(24)]
    benchmark += [
        f"{generate_prose('preamble', 20, 'es')} {generate_prose(n, 24, 'fr')}"
        for n in range(4)
    ]
    texts = []
    for n, item in enumerate(benchmark):
        words = item.split()
        max_missing = (len(words) - 4) // 5
        variants = [
            edited(item, *range(start, start + max(max_missing - 4, 1)))
            for start in (6, 11, 17)
        ]
        for num_trimmed in (max_missing, max_missing + 1):
            variants += map(
                " ".join,
                (words[num_trimmed:], words[:-num_trimmed], words[2 : 2 - num_trimmed]),
            )
        texts += [
            f"{generate_prose(k, (n + k) % 3 * 29)} {variant}"
            for k, variant in enumerate(variants)
        ]
    matches_df = find_benchmark_matches(documents(*texts), items(*benchmark), **options)
    similarities = {
        row[:2]: row[2] for row in values(matches_df, "doc_id", "item_id", "similarity")
    }
    expected = find_contaminated_pairs(texts, benchmark)
    assert len(texts) / 2 < len(expected) < len(texts)
    assert len(similarities) == len(expected)
    assert similarities == pytest.approx(expected)


def test_finds_full_item_after_partial_quotation(spark):
    benchmark = [generate_prose(n, 24 + 4 * n, "de") for n in range(10)]
    texts, expected = [], []
    for item_id, words in enumerate(map(str.split, benchmark)):
        for quote_length in range(5, len(words) // 3):
            expected.append((len(texts), item_id, 20 + quote_length, 1.0))
            texts.append(
                " ".join(
                    [
                        generate_prose(quote_length, 20),
                        *words[:quote_length],
                        *words,
                        *words[-6:],
                    ]
                )
            )
    matches_df = find_benchmark_matches(documents(*texts), items(*benchmark))
    assert_rows(matches_df, expected, "doc_id", "item_id", "first_word", "similarity")


def test_handles_edge_case_rows(spark):
    item = generate_prose("item", 20, "de") + " straße"
    benchmark_df = frame(
        "item_id long, text string",
        [
            (1, item),
            (1, item),
            (2, item.upper()),
            (3, None),
            (4, "?"),
            (None, "two rare"),
        ],
    )
    rows = [
        *((1, None), (2, ""), (3, item), (3, item), (3, "clean")),
        *((4, "rare two"), (5, "Two rare!")),
        (
            None,
            generate_prose("long", 100_000) + "\n" + item.upper().replace(" ", "!! "),
        ),
    ]
    corpus_df = with_conflicting_columns(make_documents(rows))
    expected_clean = [(n, False, 0, "[]") for n in (1, 2, 3, 4)]
    assert_rows(
        detect_contamination(corpus_df, with_conflicting_columns(benchmark_df)),
        [
            *expected_clean,
            *((n, True, 2, "[1, 2]") for n in (3, 3, None)),
            (5, True, 1, "[null]"),
        ],
        *("doc_id", "contaminated", "n_items", "string(item_ids)"),
    )
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns
    assert_rows(clean_df, [row[:1] for row in expected_clean], "doc_id")


def test_handles_empty_tables(spark):
    assert detect_contamination(documents(), items("some item")).isEmpty()
    assert values(detect_contamination(documents("text"), items())) == [
        (0, False, 0, [], 0.0)
    ]
