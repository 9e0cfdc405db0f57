"""Build a training mix from raw documents by running the ``firmmatch.llm`` stages in sequence.

Each stage reads the previous stage's output, which is persisted as Parquet. All but the last
preserve their input columns, regardless of name. Every stage processes texts of any length without
truncation, accepts nulls in any column, and returns an empty result for empty input.
"""

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from firmmatch.llm.corpus import read_corpus_table
from firmmatch.llm.decontamination import drop_contaminated
from firmmatch.llm.exact_dedup import drop_exact_duplicates
from firmmatch.llm.language import fit_language_model, filter_by_language_confidence
from firmmatch.llm.mixing import mix_sources
from firmmatch.llm.near_dedup import drop_near_duplicates
from firmmatch.llm.queries import STANDARD_RECIPE
from firmmatch.session import session_builder
from firmmatch.sources.output import Output


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by language confidence and fill in missing language labels.

    The model is trained on the labeled documents. On a tie, a document is kept if its label is one
    of the tied languages, or if they are variants of the same language. Texts with no letters,
    including null and empty ones, are dropped; if no document is labeled, only those are dropped.
    Duplicate rows are preserved.
    """
    return filter_by_language_confidence(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id; null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    The similarity threshold is 0.8 on five-word shingles. Null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts count as uncontaminated. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents with the standard recipe, using the remaining word count as the budget.

    The result has one row for each time a document is sampled. Null and empty texts are never
    sampled, and duplicate rows are sampled together. Adds ``domain``, ``n_tokens``, ``epoch`` and
    ``position``, overwriting any existing columns with those names.
    """
    return mix_sources(docs, STANDARD_RECIPE)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the input ``documents``, writing a table and a row count for each stage.

    The ``rejected`` table records the ``doc_id`` and ``stage`` of every row removed by a filter.
    """
    output = Output(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    row_counts, rejected_dfs = {}, []
    for stage_name, stage in STAGES:
        table = output.table(stage_name)
        input_ids = docs.select("doc_id")
        row_counts[stage_name] = table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
        removed_ids = input_ids.exceptAll(docs.select("doc_id"))
        rejected_dfs.append(
            removed_ids.selectExpr("doc_id", f"'{stage_name}' AS stage")
        )
    output.publish("rejected", reduce(DataFrame.union, rejected_dfs[:-1]))
    output.report(**row_counts)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "input_dir", help="the folder with the documents and the benchmark"
    )
    parser.add_argument("output_dir", help="the folder for the stages' tables")
    folders = parser.parse_args()
    run(
        session_builder("corpus pipeline").getOrCreate(),
        folders.input_dir,
        folders.output_dir,
    )
