import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeflow.llm import corpus, queries
from gaugeflow.llm.packing import assemble_sequences, pack_documents
from gaugeflow.llm.packing_plan import (
    fit_length_combinations,
    non_negative_least_squares,
    plan_sequences,
)
from gaugeflow.llm.token_ids import TokenEncoder
from tests.llm.support import documents, edge_case_rows, random_text

TOKENIZER = corpus.get_tokenizer_path(queries.PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER)


def reference_token_ids(text: str | None) -> list[int]:
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def padding_ratio(pieces: list, window: int) -> float:
    """Return the padding ratio, asserting sequences have consecutive IDs and no gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= window
    return 1 - sum(sequence_lengths.values()) / (window * len(sequence_lengths))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(corpus.get_tokenizer_path(request.param))
    return TokenEncoder(tokenizer.to_str()), tokenizer


EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0.,;!?'sSΣİé́;7",
    "'ll",
    "<|endoftext|>",
    "word",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map("".join)
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, text):
    encoder, tokenizer = encoders
    token_ids = np.frombuffer(encoder.encode(text), encoder.dtype)
    assert token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_latin_letters_and_marks_match_reference_tokenizer():
    encoder = TokenEncoder(REFERENCE_TOKENIZER.to_str())
    text = " ".join(
        f"{char}b{char}c ab{char} a{char}." for char in map(chr, range(0x300))
    )
    assert encoder.works_on_words
    assert [
        *np.frombuffer(encoder.encode(text), encoder.dtype),
        2,
    ] == reference_token_ids(text)


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_solution_is_optimal(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((20, 60))
    target = 5 * rng.random(20)
    solution = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (solution >= 0).all() and (gradient < 1e-6).all()
    np.testing.assert_allclose(gradient[solution > 0], 0, atol=1e-6)


def test_least_squares_packing_outperforms_greedy():
    histogram = {7: 1000, 5: 1000, 4: 1000}
    assert fit_length_combinations(histogram, window=16, depth=3, bins=16) == [
        ([7, 5, 4], 1000)
    ]
    assert sum(pattern.repeats for pattern in plan_sequences(histogram, 16)) == 1000
    assert (
        sum(pattern.repeats for pattern in plan_sequences(histogram, 16, depth=1))
        > 1050
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 20) | st.integers(1, 10**11))
)
def test_plan_preserves_length_histogram(histogram):
    packed_histogram = Counter()
    for length_counts, repeats in plan_sequences(histogram, window=100, bins=32):
        assert sum(length * count for length, count in length_counts.items()) <= 100
        packed_histogram.update(
            {length: count * repeats for length, count in length_counts.items()}
        )
    assert packed_histogram == Counter(histogram)


def test_packing_round_trips_every_document(spark):
    rows = [
        *((doc_id, random_text(3 * doc_id, doc_id)) for doc_id in range(80)),
        *edge_case_rows(100),
    ]
    packed_df = pack_documents(documents(spark, rows), TOKENIZER, window=256)
    pieces = packed_df.collect()
    sequences = assemble_sequences(packed_df, window=256).collect()
    token_ids = {
        row.sequence_id: np.frombuffer(row.ids, "<u2").tolist() for row in sequences
    }
    assert {len(sequence) for sequence in token_ids.values()} == {256}
    assert padding_ratio(pieces, 256) < 0.01

    actual = [
        (
            piece.doc_id,
            piece.start,
            *token_ids[piece.sequence_id][piece.offset : piece.offset + piece.length],
        )
        for piece in pieces
    ]
    expected = [
        (doc_id, start, *doc_token_ids[start : start + 256])
        for doc_id, text in rows
        for doc_token_ids in [reference_token_ids(text)]
        for start in range(0, len(doc_token_ids), 256)
    ]
    assert Counter(actual) == Counter(expected)


def test_empty_input(spark):
    assert queries.packing_manifest(documents(spark, [])).collect() == []


def test_query_packs_every_token(spark, small_data):
    rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    token_ids = {
        row["doc_id"]: np.array(reference_token_ids(row["text"]), "<u4") for row in rows
    }
    pieces = queries.packed_pieces(spark, small_data).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert padding_ratio(pieces, 4096) < 0.03
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
