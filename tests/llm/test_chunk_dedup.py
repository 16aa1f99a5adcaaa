from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.llm import chunk_dedup
from gaugeflow.llm.batches import flatten_to_bytes
from gaugeflow.llm.chunk_dedup import (
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.support import documents, edge_case_rows, random_text


def split_into_chunks(*texts: str) -> list[str]:
    data, offsets = flatten_to_bytes(pa.array(texts, pa.string()))
    boundaries = find_chunk_boundaries(data, offsets, radius=24)
    return [data[start:end].tobytes().decode() for start, end in pairwise(boundaries)]


def deduplicate_sequentially(rows: list[tuple]) -> dict[tuple, str]:
    """Deduplicate passages in document ID order, tracking seen chunks in a single set."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        output_text, duplicate_run = "", ""
        for chunk in [*split_into_chunks(text or ""), None]:
            if chunk in seen:
                duplicate_run += chunk
                continue
            output_text += (
                duplicate_run if len(duplicate_run.encode()) < 64 else ""
            ) + (chunk or "")
            duplicate_run = ""
            seen |= {chunk} - {None}
        deduplicated[doc_id, text] = output_text
    return deduplicated


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(random_text(40, 0).encode(), np.uint8)
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            (rolling_hash << 2) + int(chunk_dedup._GEAR_TABLE[byte])
        ) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.builds(lambda text, n: text * n, st.text(), st.integers(1, 90)), min_size=1
    )
)
def test_chunking_preserves_characters_and_is_independent_per_text(texts):
    assert "".join(split_into_chunks(*texts)) == "".join(texts)
    assert split_into_chunks(*texts) == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]
    assert all(len(chunk.encode()) < 260 for chunk in split_into_chunks(*texts))


def test_insertion_changes_only_nearby_chunks():
    text = random_text(2_000, 1)
    edited = f"{text[:300]} inserted words {text[300:]}"
    assert len(split_into_chunks(text)) > 200
    assert len(set(split_into_chunks(text)) - set(split_into_chunks(edited))) <= 3


def test_removes_repeated_passages_and_preserves_unique_texts(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    passages = [random_text(51, 500 + index) for index in range(20)]
    overlapping_rows = [
        (
            doc_id,
            f"{random_text(doc_id, doc_id)} {passages[doc_id % 20]} {random_text(30, 100 + doc_id)}",
        )
        for doc_id in range(60)
    ]
    unique_rows = [(doc_id, random_text(300, doc_id)) for doc_id in range(200, 220)]
    rows = [*overlapping_rows[::-1], *unique_rows, *edge_case_rows(300)]
    result = remove_repeated_passages(documents(spark, rows)).collect()

    expected = deduplicate_sequentially(rows)
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        (doc_id, expected[doc_id, text]) for doc_id, text in rows
    )
    assert {row.doc_id for row in result if row.removed} == {*range(20, 60), 304}
    input_bytes = {doc_id: len((text or "").encode()) for doc_id, text in rows}
    assert all(
        len(row.text.encode()) + row.removed_bytes == input_bytes[row.doc_id]
        for row in result
    )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
