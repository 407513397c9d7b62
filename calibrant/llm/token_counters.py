"""Count tokens using a tiktoken, Hugging Face Tokenizers or SentencePiece vocabulary file."""

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from calibrant.llm.pair_merging import merge_pairs

# Pre-tokenization regex for GPT-2-style byte-level BPE; rank files do not include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Chunk the input, as tiktoken overflows its stack on very long runs. Split before a single space, where no token can cross.
MAX_CHUNK_CHARS = 100_000
CHUNK_PATTERN = re.compile(
    rf"(?s)(?:.{{1,{MAX_CHUNK_CHARS}}}|.+?)(?:\Z|(?<=\S)(?= \S))"
)


def tokenizer_version(path: str) -> str:
    """Return the file name plus a content hash, so the version changes whenever the vocabulary does."""
    return (
        f"{Path(path).name}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )


def token_count(spark: SparkSession, text: Column, path: str) -> Column:
    """Count the tokens in each text, excluding special tokens; null counts as 0. The vocabulary is broadcast."""
    loader = LOADERS.get(Path(path).suffix)
    if loader is None:
        raise ValueError(
            f"{path} is none of the known kinds of vocabulary file: {', '.join(LOADERS)}"
        )
    vocabulary = spark.sparkContext.broadcast(Path(path).read_bytes())

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = loader(vocabulary.value)
        for texts in batches:
            yield pa.array([counter(text.as_py() or "") for text in texts], pa.int64())

    return count_tokens(text)


def _load_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    import regex
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def iter_chunks(text: str) -> Iterator[str]:
        """Yield text chunks, splitting oversized ones into pre-tokens, which BPE encodes independently anyway."""
        for chunk in CHUNK_PATTERN.findall(text):
            yield from (
                [chunk]
                if len(chunk) <= MAX_CHUNK_CHARS
                else (match[0] for match in regex.finditer(SPLIT_PATTERN, chunk))
            )

    def count_chunk_tokens(chunk: str) -> int:
        if len(chunk) <= MAX_CHUNK_CHARS:
            return len(encoding.encode_ordinary(chunk))
        return sum(1 for _ in merge_pairs(chunk.encode(), ranks))

    return lambda text: sum(map(count_chunk_tokens, iter_chunks(text)))


def _load_huggingface_counter(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}
