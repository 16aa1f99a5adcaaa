"""Pack tokenised documents into fixed-length sequences with little padding.

A document is split only if it exceeds the sequence length. The packing plan is computed from the
histogram of piece lengths, which has at most one row per length (see ``packing_plan``). Pieces are
then ranked by length, and the n-th piece is assigned to the n-th slot in the plan.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from gaugeflow import scratch
from gaugeflow.llm.batches import (
    map_batches,
    sizes_to_offsets,
    positions_in_runs,
    slice_batch,
)
from gaugeflow.llm.corpus import text_or_empty
from gaugeflow.llm.packing_plan import PackingPattern, plan_sequences
from gaugeflow.llm.token_ids import TokenEncoder, encoder_for
from gaugeflow.operators.numbering import with_row_number


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 4096,
    eos_id: int = 2,
    depth: int = 3,
) -> DataFrame:
    """Return one row per document piece, assigned to a sequence of at most ``window`` tokens.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with
    ``eos_id``, for a total of ``doc_tokens`` tokens. A piece covers ``length`` tokens from
    ``start`` and is placed at ``offset`` in ``sequence_id``. Sequences are numbered from 0 and
    filled contiguously. ``ids`` holds the piece's token ids as little-endian 16-bit integers, or
    32-bit if the vocabulary requires it.

    A null or empty text yields only the EOS token. Rows are not deduplicated, and null ids are
    preserved. Empty input returns an empty DataFrame.
    """
    spark = documents.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slice_batch(batch, 2**21):
                yield _tokenize_and_split(
                    texts, encoder_for(tokenizer_json.value), window, eos_id
                )

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    piece_schema = "start long, length long, doc_tokens long, ids binary"
    pieces = map_batches(
        texts, tokenize_batches, f"{texts.drop('text').schema.toDDL()}, {piece_schema}"
    )
    pieces = scratch.snapshot(pieces.withColumn("piece", monotonically_increasing_id()))

    histogram = dict(pieces.groupBy("length").count().collect())
    placements = spark.createDataFrame(
        _build_placement_table(plan_sequences(histogram, window, depth))
    )
    sort_cols = ["length", "doc_id", "start", "piece"]
    ranked = with_row_number(pieces.select(*sort_cols), sort_cols, "rank")

    slot = col("rank") - col("first_rank")
    assignments = (
        ranked.join(broadcast(placements), "length")
        .filter(slot.between(0, col("copies") * col("repeats") - 1))
        .select(
            "piece",
            (col("first_sequence") + call_function("div", slot, "copies")).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )
    return pieces.join(assignments.hint("shuffle_hash"), "piece").drop("piece")


def assemble_sequences(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """Return ``ids``, zero-padded to ``window``, and piece ``lengths`` for each ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    bytes_per_id = F.max(F.length("ids") / col("length")).cast("int")
    concatenated_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)
    )
    return pieces.groupBy("sequence_id").agg(
        rpad(concatenated_ids, bytes_per_id * window, lit(b"\0")).alias("ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def _tokenize_and_split(
    texts: pa.RecordBatch, encoder: TokenEncoder, window: int, eos_id: int
) -> pa.RecordBatch:
    eos_bytes = np.array([eos_id], encoder.dtype).tobytes()
    encoded = [encoder.encode(text) + eos_bytes for text in texts["text"].to_pylist()]
    window_bytes = window * len(eos_bytes)
    ids = [
        doc[i : i + window_bytes]
        for doc in encoded
        for i in range(0, len(doc), window_bytes)
    ]

    doc_tokens = np.array(list(map(len, encoded))) // len(eos_bytes)
    piece_counts = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
    starts = positions_in_runs(piece_counts) * window
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.minimum(doc_tokens[doc_indices] - starts, window),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.array(ids, pa.binary()),
        }
    )


def _build_placement_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and piece length, with the range of piece ranks assigned to it.

    Nearly every pattern exhausts one length, so the table size depends only on the window.
    """
    rows, sequence_id = [], 0
    for pieces, repeats in patterns:
        offset = 0
        for length, copies in pieces.items():
            rows.append((length, sequence_id, offset, copies, repeats))
            offset += length * copies
        sequence_id += repeats
    names = ["length", "first_sequence", "first_offset", "copies", "repeats"]
    columns = dict(
        zip(names, np.array(sorted(rows), np.int64).reshape(-1, 5).T, strict=True)
    )
    first_ranks = sizes_to_offsets(columns["copies"] * columns["repeats"])[:-1] + 1
    return pa.table({**columns, "first_rank": first_ranks})
