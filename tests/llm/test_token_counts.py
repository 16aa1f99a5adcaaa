from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gaugeflow.llm import corpus, queries, token_counts
from gaugeflow.llm.token_counts import count_tokens, scan_counts
from gaugeflow.llm.transducer import Transducer, Vocabulary
from tests.llm.support import documents, edge_case_rows

MODEL = corpus.get_tokenizer_path(queries.COUNTING_MODEL)
TOKENIZER = SentencePieceProcessor(model_file=MODEL)
VOCABULARY = [
    TOKENIZER.id_to_piece(index) for index in range(TOKENIZER.get_piece_size())
]


def library_count(text: str | None) -> int:
    return len(TOKENIZER.encode(text or ""))


@pytest.fixture(scope="module")
def transducer():
    return Transducer(Path(MODEL).read_bytes())


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(VOCABULARY) | st.text(max_size=3)).map("".join),
        min_size=1,
    ),
    st.sampled_from([1, 2, 7, 251]),
)
def test_counts_match_sentencepiece_for_any_text_and_chunk_size(
    transducer, texts, chunk_chars
):
    assert scan_counts(transducer, texts, chunk_chars).tolist() == list(
        map(library_count, texts)
    )


@pytest.mark.parametrize("unit", [" ", "-", "a", "ab", "=\r", ". ", "▁ "])
def test_repeated_patterns_preserve_state_across_chunks(transducer, unit):
    texts = ["x" + unit * count + "y" for count in [*range(70), 5_003]]
    assert scan_counts(transducer, texts, 31).tolist() == list(
        map(library_count, texts)
    )


def test_table_eviction_does_not_change_counts(transducer, monkeypatch):
    monkeypatch.setattr(token_counts, "_MAX_TABLE_BYTES", 0)
    text = Path(token_counts.__file__).read_text()
    assert scan_counts(transducer, [text], 251).tolist() == [library_count(text)]


def test_rejects_vocabulary_with_invalid_bpe_scores():
    with pytest.raises(ValueError, match="not a BPE vocabulary"):
        Vocabulary({"a": -9, "b": -9, "abb": -1, "ab": -2})


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*edge_case_rows(0), (99, "<s> special </s> <unk> <0x41>")]
    counts = count_tokens(documents(spark, rows), MODEL).collect()
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, counts)) == Counter(expected)
    assert count_tokens(documents(spark, []), MODEL).collect() == []


def test_query_counts_tokens_for_every_document(spark, small_data):
    rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    expected = {row["doc_id"]: library_count(row["text"]) for row in rows}
    result = queries.token_counts(spark, small_data).collect()
    assert {row.doc_id: row.n_tokens for row in result} == expected
    assert {row.doc_id for row in result if row.over_limit} == {
        doc_id for doc_id, count in expected.items() if count > 4096
    }
