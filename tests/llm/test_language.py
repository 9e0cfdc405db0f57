import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from firmmatch.llm.corpus import read_corpus_table
from firmmatch.llm.language import (
    LanguageModel,
    build_codebook,
    fit_language_model,
    identify_languages,
)
from firmmatch.llm.queries import document_languages
from tests.llm.texts import (
    SYLLABLES,
    documents,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
    make_documents,
)
from tests.rows import assert_rows, frame, values


def make_examples(*rows: tuple):
    return frame("text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    train_rows = [
        (generate_prose(n, 80, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    return fit_language_model(
        make_examples(*train_rows, (None, "en"), ("123", "xx"), ("text", None))
    )


@pytest.mark.parametrize("languages, errors", [(4, 1), (7, 15), (30, 6)])
def test_decoding_corrects_bit_errors(languages, errors):
    codebook = build_codebook(languages)
    model = LanguageModel(
        list(range(languages)), codebook, None, np.ones(codebook.shape)
    )
    for start in range(codebook.shape[1]):
        error_mask = np.roll(np.arange(codebook.shape[1]) < errors, start)
        decoded = model.chances(np.where(error_mask, -codebook, codebook)).argmax(
            axis=1
        )
        assert decoded.tolist() == model.languages


def test_decoding_downweights_unreliable_classifiers():
    codebook = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    for reliability, expected in (([0.5, 0.5], 1), ([0.9, 0.1], 0)):
        model = LanguageModel(["a", "b"], codebook, None, np.array([reliability] * 2))
        assert model.chances(margins).argmax() == expected


def test_classifies_held_out_documents_without_label_leakage(spark, tables, tmp_path):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(tables, "documents")
    }
    predictions = values(document_languages(spark, tables))
    assert len(predictions) == len(true_labels)
    assert (
        np.mean([true_labels[row[0]] == row[2] for row in predictions if row[1]])
        >= 0.99
    )
    assert all(0 <= row[3] <= 1 for row in predictions)

    corrupted_label = expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    relabeled_df = read_corpus_table(spark, tables).withColumn("lang", corrupted_label)
    relabeled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_predictions = values(document_languages(spark, str(tmp_path)))
    assert sorted(rerun_predictions) == [
        pytest.approx(row) for row in sorted(predictions)
    ]


def generate_text(lang: int, seed: int) -> str:
    vocabulary_rng = random.Random(lang)
    vocabulary = [
        "".join(vocabulary_rng.choices("abcdefghijklmnop", k=5)) for _ in range(100)
    ]
    return " ".join(random.Random(seed).choices(vocabulary, k=40))


def test_distinguishes_languages_with_shared_alphabet(spark):
    model = fit_language_model(
        make_examples(*((generate_text(n % 12, n), f"l{n % 12}") for n in range(120)))
    )
    predictions_df = identify_languages(
        documents(*(generate_text(n, -n) for n in range(12))), model
    )
    assert_rows(
        predictions_df,
        [(n, f"l{n}", False) for n in range(12)],
        "doc_id",
        "lang_pred",
        "ambiguous",
    )


def test_scales_to_hundreds_of_languages(spark):
    train_df = make_examples(
        *((generate_text(n % 300, n), str(n % 300)) for n in range(3000))
    )
    test_df = documents(*(generate_text(n, 10**6 + n) for n in range(300)))
    predictions_df = identify_languages(test_df, fit_language_model(train_df))
    accuracy, unambiguous_rate = values(
        predictions_df, "avg(int(doc_id = lang_pred))", "avg(int(NOT ambiguous))"
    )[0]
    assert accuracy >= 0.95 and unambiguous_rate >= 0.9


def test_margins_match_naive_bayes_on_unhashed_ngrams(model):
    def count_ngrams(text: str) -> Counter:
        padded = f" {text} "
        ngrams = (
            padded[n : n + size]
            for size in (1, 2, 3)
            for n in range(len(padded) - size + 1)
        )
        return Counter(
            ngram for ngram in ngrams if ngram != " " and " " not in ngram[1:-1]
        )

    counts_by_lang = [
        count_ngrams(" ".join(generate_prose(n, 80, lang) for n in range(20)))
        for lang in model.languages
    ]
    min_frequency = 1 / sum(counts.total() for counts in counts_by_lang)

    def compute_log_ratios(ngram: str) -> np.ndarray:
        frequencies = np.array(
            [counts[ngram] / counts.total() for counts in counts_by_lang]
        )
        smoothing = 0.05 * frequencies.mean() + min_frequency
        likelihoods = [
            [frequencies[bit == sign].mean() for bit in model.codewords.T]
            for sign in (1, -1)
        ]
        return np.subtract(*np.log(np.add(likelihoods, smoothing)))

    texts = [generate_prose("new", 15, lang) for lang in SYLLABLES]
    expected = [
        sum(map(compute_log_ratios, count_ngrams(text).elements()))
        / (len(text.replace(" ", "")) + 10)
        for text in texts
    ]
    # Allow for per-classifier calibration scaling and a few n-gram hash collisions.
    actual = model.margins(texts)[0]
    scales = np.abs(actual).sum(axis=0) / np.abs(expected).sum(axis=0)
    assert actual / scales == pytest.approx(np.array(expected), rel=0.05)


def test_breaks_language_ties_alphabetically(spark, model):
    zero_weight_model = replace(model, weights=0 * model.weights)
    predictions_df = identify_languages(documents("any text"), zero_weight_model)
    assert values(predictions_df, "lang_pred", "score", "ambiguous") == [
        ("de", 0.25, True)
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [
        *(
            (1, None),
            (2, ""),
            (3, "12 ?!"),
            (None, generate_prose(4, 30, "es").upper()),
        ),
        *((5, generate_prose(5, 30, "de")), (5, generate_prose(5, 30, "de"))),
        (6, generate_prose(6, 2000) + " " + generate_prose(6, 100_000, "fr")),
    ]
    corpus_df = with_conflicting_columns(make_documents(rows))
    predictions_df = identify_languages(corpus_df, model)
    assert predictions_df.columns == [*corpus_df.columns, "lang_pred", "ambiguous"]
    unambiguous_rows = [(None, "es"), (5, "de"), (5, "de"), (6, "fr")]
    expected = [
        *((n, "und", 0, True) for n in (1, 2, 3)),
        *((*row, 1, False) for row in unambiguous_rows),
    ]
    assert_rows(
        predictions_df, expected, "doc_id", "lang_pred", "round(score)", "ambiguous"
    )
    assert identify_languages(documents(), model).isEmpty()


def test_flags_mixed_languages_and_unknown_script_as_ambiguous(spark, model):
    mixed_texts = [
        generate_prose(n, n, "de") + " " + generate_prose(n, 200 - n, "fr")
        for n in range(0, 201, 5)
    ]
    predictions_df = identify_languages(documents(*mixed_texts, "猫が好き"), model)
    ambiguous_by_id = dict(values(predictions_df, "doc_id", "ambiguous"))
    ambiguous_ids = [n for n in range(41) if ambiguous_by_id[n]]
    assert ambiguous_ids and set(ambiguous_ids) <= set(range(14, 27))
    assert ambiguous_by_id[41]


@pytest.mark.parametrize(
    "known, answer", [([], ("und", 0.0)), ([("word", "en")], ("en", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, known, answer):
    predictions_df = identify_languages(
        documents("text"), fit_language_model(make_examples(*known))
    )
    assert values(predictions_df, "lang_pred", "score") == [answer]
