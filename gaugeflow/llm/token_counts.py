"""Count tokens with a finite-state transducer, without materialising the tokens.

Texts are split into short chunks, and all chunks in a batch run through the transducer in parallel.
Each chunk produces a state map from every possible entry state to its exit state and the number of
tokens emitted. Map composition is associative, so a parallel scan combines the maps in a number of
steps logarithmic in the length of the longest text. No shuffle is required.
"""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from gaugeflow.llm.batches import map_texts, sizes_to_offsets
from gaugeflow.llm.corpus import text_or_empty
from gaugeflow.llm.transducer import PADDING_SYMBOL, START_STATE, Transducer

# A prime, so that chunks of a periodic text start at every phase and its maps converge quickly.
CHUNK_CHARS = 251

# The state almost always depends on at most this many preceding characters.
_LOOKBEHIND_CHARS = 24

_SLICE_BYTES = 2**22
_MAX_TABLE_BYTES = 2**27
_STATE_BITS = 32


def count_tokens(
    documents: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching SentencePiece's counts.

    ``model_path`` is a BPE model with byte fallback, no normalisation and no user-defined symbols.
    It is read on the driver and broadcast. BOS and EOS tokens are not counted, and special token
    names are treated as plain text. A null or empty text has no tokens. Each row is counted
    separately, regardless of its length or of null or duplicate ids. Empty input returns an empty
    DataFrame.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        return [
            scan_counts(
                _get_cached_transducer(model.value), texts.to_pylist(), chunk_chars
            )
        ]

    texts = documents.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        text_or_empty().alias("text"),
    )
    return map_texts(texts, count_batch_tokens, "n_tokens long", _SLICE_BYTES)


def scan_counts(
    transducer: Transducer, texts: list[str], chunk_chars: int
) -> np.ndarray:
    """Count the tokens in each text by composing the state maps of its chunks."""
    if transducer.table_bytes > _MAX_TABLE_BYTES:
        transducer.forget()
    chunks, text_offsets = _split_into_chunks(transducer, texts, chunk_chars)
    entry_keys, exit_keys, counts = _build_state_maps(transducer, chunks, text_offsets)

    # Pointer jumping: each entry points to its successor in the next chunk, and an empty sentinel
    # ends every text. Each step composes every map with its successor, doubling the span covered.
    sentinel = len(entry_keys)
    successors = np.append(
        np.where(exit_keys < 0, sentinel, np.searchsorted(entry_keys, exit_keys)),
        sentinel,
    )
    counts = np.append(counts, 0)
    while (successors != sentinel).any():
        counts = counts + counts[successors]
        successors = successors[successors]
    return counts[
        np.searchsorted(entry_keys, (text_offsets[:-1] << _STATE_BITS) + START_STATE)
    ]


@lru_cache(maxsize=1)
def _get_cached_transducer(model: bytes) -> Transducer:
    """Return the worker's cached transducer, so compiled transitions are reused across tasks."""
    return Transducer(model)


def _split_into_chunks(
    transducer: Transducer, texts: list[str], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as rows of ``size`` symbols, and the row offsets that delimit each text."""
    texts = [text and transducer.text_prefix + text for text in texts]
    text_offsets = sizes_to_offsets(np.array([len(text) // size + 1 for text in texts]))
    symbols = np.full(text_offsets[-1] * size, PADDING_SYMBOL, np.uint16)
    for text, start in zip(texts, (text_offsets[:-1] * size).tolist(), strict=True):
        for offset in range(0, len(text), _SLICE_BYTES):
            part = transducer.symbols(text[offset : offset + _SLICE_BYTES])
            symbols[start + offset : start + offset + len(part)] = part
    return symbols.reshape(-1, size), text_offsets


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return three rows: sorted (chunk, state) keys, their successor keys or -1, and token counts.

    Each chunk's map starts with a state predicted from the end of the previous chunk. All exit
    states of the previous chunk are then added until a fixed point, so the result is exact.
    """
    predicted_states, _ = transducer.run(
        np.full(len(chunks), START_STATE), chunks[:, -_LOOKBEHIND_CHARS:]
    )
    predicted_states = np.roll(predicted_states, 1)
    predicted_states[text_offsets[:-1]] = START_STATE
    is_last_chunk = np.zeros(len(chunks), bool)
    is_last_chunk[text_offsets[1:] - 1] = True

    maps = np.empty((3, 0), np.int64)
    pending_keys = (np.arange(len(chunks)) << _STATE_BITS) + predicted_states
    while len(pending_keys):
        index, states = np.divmod(pending_keys, 2**_STATE_BITS)
        states, counts = transducer.run(states, chunks[index])
        exit_keys = np.where(
            is_last_chunk[index], -1, ((index + 1) << _STATE_BITS) + states
        )
        maps = np.hstack([maps, [pending_keys, exit_keys, counts]])
        pending_keys = np.unique(
            exit_keys[(exit_keys >= 0) & ~np.isin(exit_keys, maps[0])]
        )
    return maps[:, np.argsort(maps[0])]
