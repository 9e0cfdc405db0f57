"""Cached token counting, so that the same tokenizer never encodes a text twice.

The cache table maps (tokenizer version digest, text digest) to a token count. Each run joins its
texts to the cache, encodes each distinct miss once, appends those counts, and reads the results
from the cache.
"""

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import import_module
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from firmmatch.llm.corpus import TEXT, TEXT_DIGEST, VALID_TEXT, optimized_writes, stored
from firmmatch.llm.features import iter_text_batches
from firmmatch.operators.joins import lookup
from firmmatch.sources.versioned import VersionedTable
from firmmatch.validation import require_columns

TokenCountFn = Callable[[list[str]], list[int]]

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
# Characters with the Unicode White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
_MAX_CACHED_WORDS = 500_000
# Latin letters followed by punctuation, which byte-level BPE pre-tokenizes into exactly these groups.
_PLAIN_WORD_PATTERN = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)?([!#$%&*,.:;?]*)")
# Byte-level BPE maps these bytes to code points starting at U+0100, and all others to Latin-1.
_UNPRINTABLE_BYTE_MAP = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file. Its content is sent with tasks, so executors need no access to its path."""

    library: str
    content: bytes

    @staticmethod
    def load(name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``.json`` or ``.model`` file from a folder, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{name} is not a tokenizer; use a .json or .model file")
        return Vocabulary(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    def version(self) -> str:
        """Return a digest of the file content and library version, which determine the counts."""
        release = f"{self.library} {import_module(self.library).__version__}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def counter(self) -> TokenCountFn:
        """Build a token counter that adds no special tokens (e.g. BOS/EOS) and never pads or truncates."""
        library = import_module(self.library)
        if self.library == "sentencepiece":
            model = library.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: list(map(len, model.encode(texts, num_threads=1)))

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = library.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def get_token_counts(texts: list[str]) -> list[int]:
            return [
                len(encoding)
                for batch in batched(texts, 1000)
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]

        if _splits_on_whitespace(json.loads(self.content)):
            return _make_word_cached_counter(get_token_counts, tokenizer.model.tokenize)
        return get_token_counts


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    cache: VersionedTable,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each row's normalized text, caching any new counts.

    Multiple tokenizers can share a cache. Appends are atomic, so an interrupted run leaves the
    cache unchanged. Texts are never truncated, and null or empty texts have zero tokens. Ids may be
    null, duplicate rows are preserved, extra columns are ignored, and empty input gives empty
    output.
    """
    require_columns(documents, ["doc_id", "text"])
    version = vocabulary.version()
    texts = documents.select("doc_id", normalize(expr(TEXT)).alias("text"))

    def read_cached_counts() -> DataFrame:
        return cache.read().where(col("tokenizer") == version).drop("tokenizer")

    misses = texts.selectExpr(f"{TEXT_DIGEST} AS digest", f"{VALID_TEXT} AS text")
    misses = misses.dropDuplicates(["digest"])
    if cache.exists():
        misses = misses.join(read_cached_counts(), "digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_fn = None
        for batch in batches:
            count_fn = count_fn or vocabulary.counter()
            counts = [
                n
                for text_batch in iter_text_batches(batch["text"])
                for n in count_fn(text_batch)
            ]
            yield batch.select(["digest"]).append_column(
                "n_tokens", pa.array(counts, pa.int64())
            )

    new_counts = misses.mapInArrow(encode, "digest binary, n_tokens long")
    with optimized_writes(documents.sparkSession):
        cache.append(new_counts.withColumn("tokenizer", lit(version)))

    keys = texts.selectExpr(
        "doc_id", f"{TEXT_DIGEST} AS digest", f"bigint(octet_length({TEXT})) AS n_bytes"
    )
    return lookup(stored(keys), read_cached_counts(), ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _splits_on_whitespace(config: dict) -> bool:
    """Return whether whitespace runs always start at a token boundary, as in plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(f"[{_WHITESPACE_CHARS}]", token["content"])
            or _PLAIN_WORD_PATTERN.fullmatch(token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _make_word_cached_counter(
    count_fn: TokenCountFn, tokenize: Callable[[str], list]
) -> TokenCountFn:
    """Build an equivalent counter that caches counts per word, including its leading whitespace.

    Plain words go directly to the model's ``tokenize``, which avoids most of the per-call overhead.
    """
    cache: dict[str, int] = {}

    def count_piece_tokens(piece: str) -> int:
        if piece not in cache:
            cache[piece] = len(
                tokenize(
                    piece.encode().decode("latin-1").translate(_UNPRINTABLE_BYTE_MAP)
                )
            )
        return cache[piece]

    def get_token_counts(texts: list[str]) -> list[int]:
        if len(cache) > _MAX_CACHED_WORDS:
            cache.clear()
        words_per_text = list(map(_WORD_PATTERN.findall, texts))
        fallback_words = []
        for word in set().union(*words_per_text).difference(cache):
            if plain_match := _PLAIN_WORD_PATTERN.fullmatch(word):
                cache[word] = sum(map(count_piece_tokens, plain_match.groups("")))
            else:
                fallback_words.append(word)
        cache.update(zip(fallback_words, count_fn(fallback_words)))
        return [sum(map(cache.__getitem__, words)) for words in words_per_text]

    return get_token_counts
