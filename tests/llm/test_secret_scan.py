"""All passwords, keys and tokens in these tests are synthetic."""

import random
import re
import string
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import pairwise
from math import log
from statistics import fmean

import pytest

from firmmatch.llm.corpus import read_corpus_table
from firmmatch.llm.queries import secret_spans
from firmmatch.llm.secret_scan import (
    SECRET_KINDS,
    generate_training_samples,
    fit_markov_ratio,
    scan_secrets,
)
from tests.llm.texts import (
    documents,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
    make_documents,
)
from tests.rows import assert_rows, frame, values

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    *"""Token API_KEY apikey secret passwd = : " ' AKIA 0123456789 abcdef ABCDEFGH .""".split(),
    *("é", "😀", "ſecret", " ", "\n", "token=", "deadbeefdeadbeef"),
]
WORDS = """account buffer cache client config connection create default delete element factory file
    handler index input length listener manager message name number output parse provider reader
    request response result server service session source stream string table update user value
    window writer""".split()


def find_baseline_spans(text: str | None) -> list[tuple]:
    matches = re.finditer(ASSIGNMENT_PATTERN, text or "", re.IGNORECASE | re.ASCII)
    spans = [(m.start(), 0, m.end()) for m in matches if len(m[2]) >= 12]
    for kind, pattern, min_length in ((1, "AKIA[A-Z0-9]+", 18), (2, "[0-9a-f]+", 16)):
        matches = re.finditer(pattern, text or "")
        spans += [
            (m.start(), kind, m.end()) for m in matches if len(m[0]) >= min_length
        ]
    return spans


def build_baseline_row(doc_id: int | None, text: str | None) -> tuple:
    spans = find_baseline_spans(text)
    serialized_spans = ",".join(
        f"{SECRET_KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans)
    )
    counts = (sum(span[1] == kind for span in spans) for kind in range(3))
    return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()


def generate_labeled_tokens(seed: int, count: int) -> list[tuple[str, bool]]:
    rng, samples = random.Random(seed), []
    for _ in range(count):
        words = rng.choices(WORDS, k=4)
        identifiers = (
            "_".join(words),
            "".join(map(str.title, words)),
            "_".join(words).upper(),
        )
        random_chars = rng.choices(
            string.ascii_letters + string.digits, k=rng.randint(20, 40)
        )
        samples += [(rng.choice(identifiers), False), ("".join(random_chars), True)]
    return samples


def fit_markov_model(samples: list[str]):
    """Fit P(next char | current char), smoothed with transitions between four character classes."""
    classes = string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-"
    char_class = {char: members for members in classes for char in members}
    bigrams = [bigram for sample in samples for bigram in pairwise(sample)]
    bigram_counts = Counter(bigrams)
    class_counts = Counter((char_class[a], char_class[b]) for a, b in bigrams)

    @cache
    def transition_probability(a: str, b: str) -> float:
        class_prob = (1 + class_counts[char_class[a], char_class[b]]) / sum(
            1 + class_counts[char_class[a], other] for other in classes
        )
        prior = class_prob / len(char_class[b])
        bigram_prob = (bigram_counts[a, b] + prior * len(char_class)) / sum(
            bigram_counts[a, other] + 1 for other in char_class
        )
        return 0.75 * bigram_prob + 0.25 * prior

    return transition_probability


def compute_accuracy(model, cases: list[tuple[str, bool]]) -> float:
    scanned_df = scan_secrets(frame("text string, is_random boolean", cases), model)
    return values(
        scanned_df, "avg(int(array_contains(secrets.kind, 'random') = is_random))"
    )[0][0]


def test_query_matches_regex_baseline_without_python_udfs(spark, tables, assert_native):
    result = secret_spans(spark, tables)
    expected = [
        build_baseline_row(row["doc_id"], row["text"])
        for row in read_stored_rows(tables, "documents")
    ]
    assert_rows(result.drop("spans"), expected)
    assert result.where("n_assign + n_hex = 0 AND spans != ''").isEmpty()
    assert_native(result)


def test_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=25))) for n in range(10, 1000)]
    rows += [
        (1, None),
        (2, ""),
        (None, "token=secret: abcdefghijklmnop"),
        *[(3, "AKIA" * 5)] * 2,
    ]
    rows += [
        (4, "é 0123456789abcdef" * 20_000),
        (5, generate_prose(5, 100_000) + " " + "f" * 300_000),
    ]
    with_conflicting_columns(make_documents(rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(
        secret_spans(spark, str(tmp_path)).drop("spans"),
        [build_baseline_row(*row) for row in rows],
    )


def test_model_fit_on_labeled_samples_classifies_held_out_tokens(spark):
    samples = [
        *generate_labeled_tokens(1, 500),
        (None, True),
        ("", False),
        ("unlabelled", None),
    ]
    model = fit_markov_ratio(frame("text string, is_random boolean", samples))
    assert compute_accuracy(model, generate_labeled_tokens(2, 500)) >= 0.99
    text = "é apiKey: 'q7Zp3Kx9Vb2Lw8Rj5Ty1' createDefaultSessionManager"
    scanned_df = scan_secrets(documents(text), model)
    actual = values(scanned_df, "secrets.kind", "secrets.start", "secrets.end")
    assert actual == [(["assign", "random"], [2, 11], [31, 31])]


def test_spans_and_ratios_match_reference_markov_models(spark):
    samples = generate_labeled_tokens(1, 300)
    rng = random.Random(3)
    identifier_model, random_model = (
        fit_markov_model([t for t, label in samples if label == kind])
        for kind in (0, 1)
    )
    # Mixing fragments of both token types produces ratios on either side of the threshold.
    fragments = (
        TEXT_FRAGMENTS
        + [" "] * 40
        + [token[: rng.randint(5, 20)] for token, _ in generate_labeled_tokens(4, 40)]
    )
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    model = fit_markov_ratio(frame("text string, is_random boolean", samples))
    for text, secrets in values(
        scan_secrets(documents(*texts), model), "text", "secrets"
    ):
        expected_ratios = dict.fromkeys(find_baseline_spans(text))
        for token in re.finditer("[A-Za-z0-9+/_-]{16,}", text):
            ratio = fmean(
                log(random_model(*bigram) / identifier_model(*bigram))
                for bigram in pairwise(token[0])
            )
            if ratio >= 0.75:
                expected_ratios[token.start(), 3, token.end()] = pytest.approx(
                    ratio, abs=1e-4
                )
        actual = [
            ((s["start"], SECRET_KINDS.index(s["kind"]), s["end"]), s["ratio"])
            for s in secrets
        ]
        assert actual == sorted(expected_ratios.items())


def test_model_fit_on_corpus_samples_generalizes_to_unseen_identifiers(spark, tables):
    model = fit_markov_ratio(
        generate_training_samples(read_corpus_table(spark, tables), max_documents=200)
    )
    assert compute_accuracy(model, generate_labeled_tokens(2, 500)) >= 0.98


def test_regex_detection_works_without_training_samples(spark):
    model = fit_markov_ratio(generate_training_samples(documents()))
    assert scan_secrets(documents(), model).isEmpty()
    scanned_df = scan_secrets(documents("0123456789abcdef"), model)
    assert values(scanned_df, "secrets.kind") == [(["hex"],)]
