"""Encode documents as SentencePiece ids and decode them back to text.

Each distinct word in the corpus is tokenized once, using the lattice. Joining its ids to every occurrence
would shuffle many times the corpus size, and the vocabulary grows too large to broadcast. Instead,
documents are partitioned into chunks of bounded size, and each chunk is encoded with a lookup table of
its distinct words. A frequent word then takes one row per chunk. Texts are shuffled once, compressed.
The rare words that are too long for the lattice are tokenized whole in the task that encodes their chunk.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from itertools import islice
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibrant.llm.batches import (
    Columns,
    arrow_schema,
    map_text_batches,
    slice_bounds,
    to_batch,
    to_list_array,
)
from calibrant.llm.corpus import document_key
from calibrant.llm.lattice import tokenize_words
from calibrant.llm.piece_model import MAX_WORD_BYTES, PieceModel
from calibrant.llm.words import hash_spans, counts_to_offsets

CHUNK_BYTES = 2**25
BATCHES_PER_FLUSH = 16
PACKED_SCHEMA = "chunk int, doc_id long, size long, packed binary"
ENCODED_SCHEMA = "doc_id long, n_tokens long, ids array<int>, round_trip boolean"


class Lexicon(NamedTuple):
    """Token ids per word, sorted by word hash for binary search. Uses far less memory than a hash table."""

    hashes: np.ndarray
    ids: pa.ListArray

    def spell(self, words: pa.StringArray, model: PieceModel) -> pa.ListArray:
        distinct = words.dictionary_encode()
        word_bytes, lengths = _flatten_word_bytes(distinct.dictionary)
        positions = self.hashes.searchsorted(_hash_words(word_bytes, lengths))
        is_long = lengths > MAX_WORD_BYTES
        if not is_long.any():
            return self.ids.take(positions[distinct.indices])
        long_word_ids = pa.array(
            map(model.spell_run, distinct.dictionary.filter(is_long).to_pylist()),
            self.ids.type,
        )
        combined_ids = pa.concat_arrays(
            [self.ids.take(positions[~is_long]), long_word_ids]
        )
        return combined_ids.take(
            is_long.argsort(kind="stable").argsort()[distinct.indices]
        )


def encode_documents(
    docs: DataFrame, model: PieceModel, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per input row with doc_id, n_tokens, ``ids`` and whether they decode to the text (``round_trip``).

    The ids match SentencePiece's with one exception: a literal U+2581 is preserved as bytes, whereas
    SentencePiece converts it to a space. With byte fallback, texts of any length round-trip exactly.

    Null text yields null ids and empty text an empty array; both have 0 tokens. Duplicate rows and
    null document ids are preserved, and empty input yields empty output.
    """
    sc = docs.sparkSession.sparkContext
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    size_in_chunks = text_bytes / chunk_bytes
    worker_model = replace(model, table=None)
    schema = arrow_schema(ENCODED_SCHEMA)

    def extract_chunk_words(key: tuple, chunk: pa.Table) -> pa.Table:
        words = _distinct_words(chunk, worker_model)
        return pa.table({"chunk": pa.repeat(key[0], len(words)), "word": words})

    def encode_chunk(chunk: pa.Table, serialized_lexicon: pa.Table) -> pa.Table:
        lexicon = _deserialize_lexicon(serialized_lexicon)
        parts = (
            _encode(doc_ids, texts, lexicon, worker_model)
            for doc_ids, texts in _unpack(chunk)
        )
        return pa.Table.from_batches([to_batch(part, schema) for part in parts], schema)

    n_chunks = max(ceil(size_in_chunks), sc.defaultParallelism)
    # A lattice is about 100x the size of its word, and vocabulary size grows roughly as the square root of corpus size.
    n_lattice_partitions = max(
        ceil(4 * size_in_chunks + 16 * sqrt(size_in_chunks)), sc.defaultParallelism
    )
    packed = _pack(docs, n_chunks).repartitionById(n_chunks, "chunk")
    chunk_words = (
        packed.groupBy("chunk")
        .applyInArrow(extract_chunk_words, "chunk int, word string")
        .filter("word IS NOT NULL")
    )
    chunk_words = chunk_words.repartition(n_lattice_partitions, "word")
    # Deduplicate with a window: unlike ``distinct``, it shares its shuffle with the join below.
    row_number = F.row_number().over(Window.partitionBy("word").orderBy("chunk"))
    vocabulary = (
        chunk_words.withColumn("turn", row_number).filter("turn = 1").select("word")
    )
    tokenized_words = chunk_words.join(tokenize_words(vocabulary, model), "word")
    lexicons = tokenized_words.mapInArrow(
        _serialize_lexicon, "chunk int, bundle array<binary>"
    ).repartitionById(n_chunks, "chunk")
    return (
        packed.groupBy("chunk")
        .cogroup(lexicons.groupBy("chunk"))
        .applyInArrow(encode_chunk, ENCODED_SCHEMA)
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text; see ``PieceModel.decode``."""
    decode = replace(model, table=None).decode

    @F.arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decode(id_lists[bounds])
                for bounds in slice_bounds(pc.list_value_length(id_lists))
            ]
        )

    return decoded(ids)


def _pack(docs: DataFrame, n_chunks: int) -> DataFrame:
    """Compress each text and assign it to a chunk by row hash. Duplicate rows are spread round-robin across chunks."""
    task_key_counts = Counter()

    def assign_chunk(key: int) -> int:
        task_key_counts[key] += 1
        return (key + task_key_counts[key]) % n_chunks

    def pack_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        compress = zstandard.ZstdCompressor(level=1).compress
        texts = batch["text"].cast(pa.large_binary())
        yield {
            "chunk": list(map(assign_chunk, batch["doc_key"].to_pylist())),
            "doc_id": batch["doc_id"],
            "size": pc.binary_length(texts),
            "packed": [text and compress(text) for text in texts.to_pylist()],
        }

    return map_text_batches(
        docs.select(document_key().alias("doc_key"), "doc_id", "text"),
        pack_batch,
        PACKED_SCHEMA,
    )


def _unpack(chunk: pa.Table) -> Iterator[tuple[pa.Array, list[bytes | None]]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for bounds in slice_bounds(chunk["size"]):
        texts = [
            packed and decompress(packed)
            for packed in chunk["packed"][bounds].to_pylist()
        ]
        yield chunk["doc_id"][bounds].combine_chunks(), texts
    # Workers are reused, and Arrow's pool would otherwise retain freed memory that later tasks need.
    pa.default_memory_pool().release_unused()


def _flatten_word_bytes(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all words and the byte length of each."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())), b""
    )
    return joined[0].as_py(), pc.binary_length(words).cast(pa.int32()).to_numpy()


def _hash_words(word_bytes: bytes, lengths: np.ndarray) -> np.ndarray:
    offsets = counts_to_offsets(lengths)
    padded = word_bytes + bytes(8)
    parts = [
        hash_spans(padded, offsets[:-1][bounds], offsets[1:][bounds])
        for bounds in slice_bounds(pa.array(lengths))
    ]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _distinct_words(chunk: pa.Table, model: PieceModel) -> pa.StringArray:
    word_batches = []
    seen_hashes = np.zeros(0, np.uint64)
    for _, texts in _unpack(chunk):
        words = pc.unique(model.split(texts).values)
        words = words.filter(pc.less_equal(pc.binary_length(words), MAX_WORD_BYTES))
        hashes, first_indices = np.unique(
            _hash_words(*_flatten_word_bytes(words)), return_index=True
        )
        insert_positions = seen_hashes.searchsorted(hashes)
        is_new = insert_positions == seen_hashes.searchsorted(hashes, "right")
        word_batches.append(words.take(first_indices[is_new]))
        seen_hashes = np.insert(seen_hashes, insert_positions[is_new], hashes[is_new])
    return pa.concat_arrays(word_batches)


def _serialize_lexicon(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each chunk's tokenized words as compressed columns, which are far smaller than rows."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for buffered_batches in iter(lambda: list(islice(batches, BATCHES_PER_FLUSH)), []):
        sorted_batch = pa.concat_batches(buffered_batches).sort_by("chunk")
        chunk_ids, starts, counts = np.unique(
            sorted_batch["chunk"].to_numpy(), return_index=True, return_counts=True
        )
        bundles = []
        for entries in map(sorted_batch.slice, starts, counts):
            ids = entries["ids"]
            columns = (
                *_flatten_word_bytes(entries["word"]),
                pc.list_value_length(ids).to_numpy(),
                ids.flatten().to_numpy(),
            )
            bundles.append(list(map(compress, columns)))
        yield pa.record_batch({"chunk": chunk_ids, "bundle": bundles})


def _deserialize_lexicon(serialized_lexicon: pa.Table) -> Lexicon:
    decompress = zstandard.ZstdDecompressor().decompress
    bundles = serialized_lexicon["bundle"].to_pylist()
    word_bytes, *int_buffers = (
        b"".join(decompress(bundle[column]) for bundle in bundles)
        for column in range(4)
    )
    word_lengths, id_counts, ids = (
        np.frombuffer(buffer, np.int32) for buffer in int_buffers
    )
    hashes = _hash_words(word_bytes, word_lengths)
    order = hashes.argsort()
    return Lexicon(hashes[order], to_list_array(ids, id_counts).take(order))


def _encode(
    doc_ids: pa.Array, texts: list[bytes | None], lexicon: Lexicon, model: PieceModel
) -> Columns:
    words = model.split(texts)
    ids_per_word = lexicon.spell(words.values, model)
    original = pa.array(texts, pa.binary())
    ids = pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.offsets),
        ids_per_word.values,
        mask=original.is_null(),
    )
    return {
        "doc_id": doc_ids,
        "n_tokens": pc.list_value_length(ids).fill_null(0),
        "ids": ids,
        "round_trip": pc.equal(model.decode(ids).cast(pa.binary()), original).fill_null(
            True
        ),
    }
