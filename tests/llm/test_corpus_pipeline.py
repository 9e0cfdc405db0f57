import pytest

import corpus_pipeline
from firmmatch.llm import sieve
from firmmatch.llm.corpus import TEXT_DIGEST, bounded_sample
from tests.llm.texts import SYLLABLES, edited, generate_prose, with_conflicting_columns
from tests.rows import assert_rows, frame, values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_prose("item", 25)


@pytest.fixture
def run(spark, tmp_path, output):
    def run_pipeline(rows: list[tuple]):
        corpus_df = with_conflicting_columns(frame(DOCUMENT_SCHEMA, rows))
        corpus_df.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = frame("item_id long, text string", [(1, BENCHMARK_ITEM)])
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        result_df = corpus_pipeline.run(spark, str(tmp_path), output.folder)
        for stage, _ in corpus_pipeline.STAGES[:-1]:
            assert output.table(stage).read().dtypes == corpus_df.dtypes
        return result_df

    return run_pipeline


def test_each_stage_removes_only_its_target_documents(run, output):
    languages = list(SYLLABLES) * 20
    clean_rows = [
        (n, generate_prose(n, 100, lang), lang, f"src{n % 20}")
        for n, lang in enumerate(languages)
    ]
    edge_case_rows = [
        (None, generate_prose("no id", 100), "en", None),
        (80, generate_prose("no language", 50_000, "de"), None, "src1"),
        *((81, None, "en", "src1"), (82, "", None, None), (83, "1 2 3", "de", "src1")),
        *(clean_rows[1], (-1, *clean_rows[2][1:])),
        (84, edited(clean_rows[0][1], 50), "en", "src2"),
        (85, f"{generate_prose(85, 60)} {BENCHMARK_ITEM}", "en", "src3"),
    ]
    mixed_df = run(clean_rows + edge_case_rows)

    def read_doc_ids(stage: str) -> set:
        return {doc_id for (doc_id,) in values(output.table(stage).read(), "doc_id")}

    expected_ids = {None, *range(81)}
    assert read_doc_ids("language_id") == expected_ids | {-1, 84, 85}
    assert read_doc_ids("exact_dedup") == expected_ids | {84, 85}
    assert read_doc_ids("near_dedup") == expected_ids | {85}
    assert read_doc_ids("decontamination") == expected_ids
    assert list(output.last_report().values())[:4] == [86, 84, 83, 82]
    assert set(values(mixed_df.where("doc_id = 80"), "lang", "n_tokens")) == {
        ("de", 50_000)
    }
    assert read_doc_ids("source_mixing") <= expected_ids
    expected_rejected = [
        *((81, "language_id"), (82, "language_id"), (83, "language_id")),
        *(
            (1, "exact_dedup"),
            (-1, "exact_dedup"),
            (84, "near_dedup"),
            (85, "decontamination"),
        ),
    ]
    assert_rows(output.table("rejected").read(), expected_rejected)


def test_language_id_keeps_documents_when_a_language_has_two_labels(spark):
    labels = ["en"] * 40 + ["en-US"] * 10 + ["de"] * 30 + [None] * 5
    rows = [
        (n, generate_prose(n, 80, (lang or "en")[:2]), lang)
        for n, lang in enumerate(labels)
    ]
    assert corpus_pipeline.language_id(
        spark, frame(DOCUMENT_SCHEMA, rows), ""
    ).count() == len(labels)


@pytest.mark.parametrize("words", [1, 8, sieve.MAX_WORDS])
def test_drop_documents_is_exact_for_any_bloom_filter_size(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    rows = [(n, f"text {n}") for n in range(2000)] + [
        (None, "a"),
        (None, "b"),
        (0, "other text"),
    ]
    docs_df = frame("doc_id long, text string", rows)
    to_drop_df = docs_df.where("text = 'a' OR doc_id % 20 = 0 AND text != 'other text'")
    remaining_df = sieve.drop_documents(
        docs_df, to_drop_df.selectExpr("doc_id", f"{TEXT_DIGEST} AS digest")
    )
    assert_rows(remaining_df, set(rows) - set(values(to_drop_df)))
    if words > 8:
        assert sieve.split_by_bloom_filter(docs_df, to_drop_df)[0].count() < 150


def test_language_id_keeps_documents_with_words_in_unlabeled_corpus(spark):
    docs_df = frame(DOCUMENT_SCHEMA, [(1, "some words"), (2, "123"), (3, None)])
    assert values(corpus_pipeline.language_id(spark, docs_df, ""), "doc_id") == [(1,)]


def test_empty_corpus_produces_empty_output(run):
    assert run([]).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    sample = sorted(values(bounded_sample(df, 100, "key")))
    assert 40 <= len(set(sample)) == len(sample) <= 100
    assert sorted(values(bounded_sample(df.repartition(3), 100, "key"))) == sample
    assert bounded_sample(spark.range(100), 100, "id").count() == 100
