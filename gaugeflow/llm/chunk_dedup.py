"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk starts at each local maximum. Boundaries
depend only on nearby bytes, so a passage is chunked the same way at any position, and an insertion
affects only the surrounding chunks. The first chunk with each digest is kept. Duplicates are found
by shuffling digests rather than chunk contents.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    length,
    lit,
    rank,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from gaugeflow.llm import corpus
from gaugeflow.llm.batches import (
    flatten_to_bytes,
    map_batches,
    positions_in_runs,
    slice_batch,
)

# The hash shifts by two bits per byte, so its 32 bits depend on the last 16 bytes.
_GEAR_TABLE = np.random.default_rng(0).integers(2**32, size=256, dtype=np.uint32)
_GEAR_SHIFT = 2
_HASH_WINDOW_BYTES = 16

# Text with no local hash maxima, such as a single repeated character, is split at this size.
_MAX_CHUNK_BYTES = 256


def remove_repeated_passages(
    documents: DataFrame, radius: int = 24, min_passage_bytes: int = 64
) -> DataFrame:
    """Return ``doc_id``, cleaned ``text``, ``removed`` spans and ``removed_bytes`` for every row.

    Chunks average twice ``radius`` bytes and start at a word boundary where possible. A chunk is a
    duplicate if it occurs in a document with a smaller id, or earlier in the same document. A run
    of duplicates is removed only if it spans at least ``min_passage_bytes``, so common phrases are
    kept. Partial chunks at either end of a passage are also kept. Spans are ``start`` and ``end``
    UTF-8 byte offsets into the original text.

    Null text is returned as an empty string. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort first. Empty input produces empty output.
    """
    texts = documents.select(
        corpus.identity().alias("identity"),
        corpus.text_or_empty().cast("binary").alias("text"),
    )
    schema = (
        f"{texts.drop('text').schema.toDDL()}, start int, size short, digest binary"
    )
    chunks = map_batches(texts, partial(_chunk_batches, radius=radius), schema)
    passages = _merge_duplicate_spans(_find_duplicate_chunks(chunks), min_passage_bytes)
    spans = coalesce("spans", array())
    return texts.join(passages.hint("shuffle_hash"), "identity", "left").select(
        "identity.doc_id",
        _remove_spans(col("text"), spans).alias("text"),
        spans.alias("removed"),
        aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("removed_bytes"),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 2) + gear[byte]`` at each byte, vectorized by window doubling."""
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < _HASH_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << (window_size * _GEAR_SHIFT)
        window_size *= 2
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the chunk boundary offsets for concatenated UTF-8 texts."""
    is_char_start = (data & 0xC0) != 0x80
    is_word_start = (np.roll(data, 1) <= ord(" ")) & (data > ord(" "))
    scores = (
        (gear_hashes(data) >> 2) | (is_word_start.astype(np.uint32) << 30)
    ) * is_char_start

    # Avoid splits where the hash window overlaps the previous text. Text boundaries score highest.
    scores = np.pad(scores, (radius, radius + _HASH_WINDOW_BYTES))
    scores[radius + text_offsets[:, None] + np.arange(_HASH_WINDOW_BYTES)] = 0
    scores[radius + text_offsets] = 2**31

    window_max = _sliding_max(scores, radius)
    center = scores[radius : radius + len(data)]
    is_peak = (center > window_max[: len(data)]) & (
        center >= window_max[radius + 1 :][: len(data)]
    )
    is_boundary = np.append(is_peak, True)
    is_boundary[text_offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    num_splits = (np.diff(boundaries) - 1) // _MAX_CHUNK_BYTES
    forced_splits = (
        np.repeat(boundaries[:-1], num_splits)
        + (positions_in_runs(num_splits) + 1) * _MAX_CHUNK_BYTES
    )
    for _ in range(3):
        forced_splits -= ~is_char_start[forced_splits]
    is_boundary[forced_splits] = True
    return np.flatnonzero(is_boundary)


def _sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.maximum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Chunk each batch. Duplicates of an earlier chunk in the same batch get a null digest."""
    for batch in batches:
        chunks = pa.concat_batches(
            [
                _chunk_texts(batch_slice, radius)
                for batch_slice in slice_batch(_deduplicate_and_sort(batch))
            ]
        )
        digest_ids = chunks["digest"].dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(digest_ids), prepend=-1) > 0
        digests = pc.if_else(is_first, chunks["digest"], None)
        yield chunks.drop_columns("digest").append_column("digest", digests)


def _deduplicate_and_sort(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per ``identity``, in Spark's sort order (ascending, nulls first)."""
    keys = pa.Table.from_struct_array(batch["identity"])
    indexed = keys.append_column("row", pa.array(np.arange(len(batch))))
    first_rows = indexed.group_by(keys.column_names, use_threads=False).aggregate(
        [("row", "min")]
    )
    order = [(name, "ascending") for name in keys.column_names]
    return batch.take(
        first_rows.sort_by(order, null_placement="at_start")["row_min"].to_numpy()
    )


def _chunk_texts(texts: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    data, text_offsets = flatten_to_bytes(texts["text"])
    boundaries = find_chunk_boundaries(data, text_offsets, radius)
    text_indices = np.searchsorted(text_offsets, boundaries[:-1], side="right") - 1
    content = data.tobytes()
    digests = [
        xxh3_128_digest(content[start:end])
        for start, end in pairwise(boundaries.tolist())
    ]
    return pa.record_batch(
        {
            "identity": texts["identity"].take(text_indices),
            "start": (boundaries[:-1] - text_offsets[text_indices]).astype(np.int32),
            "size": np.diff(boundaries).astype(np.int16),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return all chunks except the first occurrence of each digest.

    However frequent a chunk is, only one row per batch of texts retains its digest. The others are
    known duplicates and are salted by document to avoid skew.
    """
    is_known_duplicate = col("digest").isNull()
    salt = when(is_known_duplicate, F.hash("identity"))
    window = Window.partitionBy("digest", salt).orderBy("identity", "start")
    return chunks.withColumn("rank", rank().over(window)).filter(
        is_known_duplicate | (col("rank") > 1)
    )


def _merge_duplicate_spans(duplicates: DataFrame, min_bytes: int) -> DataFrame:
    """Merge adjacent duplicates into ``spans`` per document, dropping those under ``min_bytes``."""
    doc_window = Window.partitionBy("identity").orderBy("start")
    end = col("start") + col("size")
    is_run_start = coalesce(col("start") > lag(end).over(doc_window), lit(True))
    runs = (
        duplicates.withColumn("run", F.sum(is_run_start.cast("int")).over(doc_window))
        .groupBy("identity", "run")
        .agg(F.min("start").alias("start"), F.max(end).alias("end"))
        .filter(col("end") - col("start") >= min_bytes)
    )
    spans = sort_array(collect_list(struct("start", "end")))
    return runs.groupBy("identity").agg(spans.alias("spans"))


def _remove_spans(content: Column, spans: Column) -> Column:
    def get_segment_before(span_index: Column) -> Column:
        start = coalesce(get(spans, span_index - 1)["end"], lit(0))
        end = coalesce(get(spans, span_index)["start"], length(content))
        return substring(content, start + 1, end - start).cast("string")

    return array_join(transform(sequence(lit(0), size(spans)), get_segment_before), "")
