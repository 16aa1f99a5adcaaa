"""Tests for personal data (PII) detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from gaugeflow.llm import queries
from gaugeflow.llm.personal_data import find_personal_data
from tests.llm.support import documents, edge_case_rows, random_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        if {"email": "@", "ip": "."}.get(kind, "") in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_based_spans_match_reference_regexes(spark):
    fragments = [
        *"@ . - _ + ( ) 0 7 255 256 007 a é 😀 \n".split(" "),
        *[
            " ",
            " ",
            "x@y.z",
            "1.2.3.4",
            "4111 1111-1111 1111",
            "+1 (017) 555-7713",
            "0" * 14,
        ],
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "0" * 30 + "1.2.3.4",
        "1 " * 50_000,
        "7" * 100_000,
        "a@b.cd " * 3_000,
    ]
    rows = [*enumerate(texts), *edge_case_rows(1000)]
    actual = [
        (
            row.doc_id,
            *(
                (span.kind, span.start, span.end)
                for span in row.spans
                if not span.learned
            ),
        )
        for row in find_personal_data(documents(spark, rows), max_passes=0).collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, *find_reference_spans(text)) for doc_id, text in rows
    )


def test_learned_contexts_iteratively_detect_unseen_identifiers(spark):
    local_numbers = [f"020 7946 01{number:02}" for number in range(24)]
    phrases = [
        *(f"call me on +44 20 7946 0{number}" for number in range(200, 400)),
        *(f"call me on {number}" for number in local_numbers),
        *(f"mobile: {number}" for number in [*local_numbers, "(0113) 496-0999"]),
        *(f"the order {number}" for number in range(7_000_000, 7_002_000)),
        *(f"the order user{number}@example.com" for number in range(20)),
        "call me on Tuesday",
    ]
    texts = [
        f"{random_text(3, doc_id)} {phrase} {random_text(3, doc_id + 9000)}"
        for doc_id, phrase in enumerate(phrases)
    ]
    learned_matches = {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in find_personal_data(documents(spark, enumerate(texts))).collect()
        for span in row.spans
        if span.learned
    }
    assert learned_matches == {
        ("phone", number) for number in [*local_numbers, "(0113) 496-0999"]
    }


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_query_counts_and_hashes_rule_based_spans(spark, small_data):
    rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    expected = {row["doc_id"]: find_reference_spans(row["text"]) for row in rows}
    result = queries.personal_data_spans(spark, small_data).collect()
    assert sorted(row.doc_id for row in result) == sorted(expected)
    for row in result:
        serialised = ",".join(":".join(map(str, span)) for span in expected[row.doc_id])
        kind_counts = Counter(kind for kind, _, _ in expected[row.doc_id])
        assert (row.spans, row.base_sha256) == (
            serialised,
            hashlib.sha256(serialised.encode()).hexdigest(),
        )
        assert all(row[f"n_{kind}"] == kind_counts[kind] for kind in REFERENCE_PATTERNS)
