"""Builders for small test corpora. All texts in these tests are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.rows import frame

SYLLABLES = {
    "en": "th er on an ing st wh ea ly nd".split(),
    "de": "sch ich ü ung keit ä pf tz ei ge".split(),
    "fr": "eau é oi que è ment ç aux ier ê".split(),
    "es": "ción ñ os ll ado í ue rr ez ja".split(),
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """key row digest node words hashes start size item score kept n_bytes n_tokens domain
    epoch position document weight owner bytes counts toxic fold verdict _route _salt a.b
    rank term host path rule trust vector code error""".split()


def generate_prose(seed: object, num_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edited(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split())
    )


def documents(*texts: str | None) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents(enumerate(texts))


def make_documents(rows) -> DataFrame:
    return frame("doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def read_stored_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(input_dir, f"{table_name}.parquet")).to_pylist()


def run_corpus_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.register(
                table_name, pq.read_table(Path(input_dir, f"{table_name}.parquet"))
            )
        return pa.table(connection.sql(sql))
