"""Predefined queries that run the corpus operators on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding,
label), each as ``<table>.parquet``.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from firmmatch.llm.corpus import read_corpus_table, stored
from firmmatch.llm.decontamination import detect_contamination
from firmmatch.llm.exact_dedup import find_exact_duplicates
from firmmatch.llm.language import fit_language_model, identify_languages
from firmmatch.llm.lexical_search import rank_documents
from firmmatch.llm.main_text import extract_main_text
from firmmatch.llm.mixing import Recipe, mix_sources
from firmmatch.llm.near_dedup import cluster_near_duplicates
from firmmatch.llm.repeats import remove_repeats
from firmmatch.llm.secret_scan import (
    generate_training_samples,
    fit_markov_ratio,
    scan_secrets,
)
from firmmatch.llm.token_counts import Vocabulary, count_tokens
from firmmatch.llm.toxicity import score_toxicity
from firmmatch.llm.url_filter import Rule, classify_urls
from firmmatch.llm.vector_codes import compress_vectors
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate
from firmmatch.sources.output import Output

# Default mix for sources named src0, src1, etc. Pass a custom recipe for other source names.
_SOURCE_NUMBERS = {"news": range(8, 13), "books": range(13, 18), "wiki": range(18, 20)}
STANDARD_RECIPE = Recipe(
    source_domains={
        f"src{n}": domain for domain, ids in _SOURCE_NUMBERS.items() for n in ids
    },
    other_domain="web",
    domain_weights={"web": 0.35, "news": 0.2, "books": 0.25, "wiki": 0.2},
    language_weights={"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15},
    max_epochs=2,
)

STANDARD_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def source_mix(
    spark: SparkSession, input_dir: str, recipe: Recipe = STANDARD_RECIPE
) -> DataFrame:
    """Sample documents by epoch to match the recipe's mix at the same total word count."""
    mixed = mix_sources(read_corpus_table(spark, input_dir), recipe)
    return mixed.select(
        "doc_id", "domain", "lang", "source", "epoch", "position", "n_tokens"
    )


def near_copies(
    spark: SparkSession, input_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_corpus_table(spark, input_dir), threshold).drop(
        "digest"
    )


def toxicity_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity, holding out a third from training for evaluation."""
    held_out = _is_held_out(folds=3, fold=1)
    labels = read_corpus_table(spark, input_dir, "labels").where(f"NOT {held_out}")
    return score_toxicity(read_corpus_table(spark, input_dir), labels).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
        "evidence",
    )


def token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count tokens per document. Runs that share a cache directory only tokenize new texts."""
    counts = count_tokens(
        read_corpus_table(spark, input_dir),
        Vocabulary.load(tokenizer, tokenizer_dir),
        Output(spark, cache_dir).table("token_cache"),
    )
    return counts.selectExpr("*", f"n_tokens > {limit} AS over_limit")


def repeated_spans(
    spark: SparkSession,
    input_dir: str,
    min_bytes: int = 400,
    report_bytes: int = 240,
    passage_words: int = 50,
) -> DataFrame:
    """Remove long repeated substrings and report what remains of each document.

    A passage with more than ``passage_words`` words may still be too short to remove.
    ``repeats_passage`` flags documents with a passage over that word count that is covered by
    repeated substrings of ``report_bytes`` bytes.
    """
    documents = read_corpus_table(spark, input_dir)
    is_long = rf"regexp_count(passage, r'\S+') > {passage_words}"
    return remove_repeats(documents, min_bytes, report_bytes=report_bytes).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        f"exists(passages, passage -> {is_long}) AS repeats_passage",
        "removed",
        "text",
    )


def benchmark_leaks(
    spark: SparkSession, input_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Report which benchmark items each document contains."""
    benchmark = read_corpus_table(spark, input_dir, "benchmark")
    return detect_contamination(
        read_corpus_table(spark, input_dir), benchmark, threshold=threshold
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_corpus_table(spark, input_dir))


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter from training for evaluation."""
    documents = read_corpus_table(spark, input_dir)
    held_out = _is_held_out(folds=4, fold=2)
    model = fit_language_model(documents.where(f"NOT {held_out}"))
    return identify_languages(documents.select("doc_id", "text"), model).selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score", "ambiguous"
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_corpus_table(spark, input_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with a digest of the pattern matches."""
    documents = read_corpus_table(spark, input_dir)
    scanned = scan_secrets(
        documents, fit_markov_ratio(generate_training_samples(documents))
    )

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_matches = "filter(secrets, s -> s.kind != 'random')"
    return scanned.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("assign", "access", "hex")
        ),
        f"sha2({format_spans(pattern_matches)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def benchmark_search(spark: SparkSession, input_dir: str, k: int = 50) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item, ranked by BM25."""
    benchmark = read_corpus_table(spark, input_dir, "benchmark")
    return rank_documents(read_corpus_table(spark, input_dir), benchmark, k)


def url_verdicts(
    spark: SparkSession,
    input_dir: str,
    rules: tuple[Rule, ...] = STANDARD_RULES,
    rule_table: str | None = None,
) -> DataFrame:
    """Allow or block each page based on a matching URL rule or its host's reputation.

    ``rule_table`` is the path to a Parquet table with any number of (verdict, host, path) rules.
    If given, it overrides ``rules``.
    """
    pages = read_corpus_table(spark, input_dir, "pages")
    return classify_urls(pages, spark.read.parquet(rule_table) if rule_table else rules)


def vector_codes(
    spark: SparkSession,
    input_dir: str,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> DataFrame:
    """Compress vectors to short codes and report the quantization error per vector and label."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    encoded, codebooks = compress_vectors(
        embeddings, parts, entries, rounds, keep=["label"]
    )
    # Wrap the label in a struct to make the join key null-safe.
    encoded = stored(encoded).selectExpr("*", "struct(label) AS class")
    label_errors = stored(aggregate(encoded, ["class"], label_error="sum(error)"))
    digest = sha256(",".join(map(str, codebooks.entries.ravel())).encode()).hexdigest()
    return lookup(encoded, label_errors, ["class"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def _is_held_out(folds: int, fold: int) -> str:
    return f"(crc32(binary(string(doc_id))) % {folds} <=> {fold})"
