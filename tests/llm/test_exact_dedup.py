import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from gaugeflow.llm import queries, queries_sql
from gaugeflow.llm.exact_dedup import find_exact_duplicates, sha256
from tests.llm.support import documents, edge_case_rows, fetch_sql_rows


def colliding_digest(text):
    return length(text) % 3


@pytest.mark.parametrize("digest", [sha256, colliding_digest])
def test_groups_are_exact_despite_skew_and_hash_collisions(spark, digest):
    texts = ["Hot text", "hot TEXT"] * 40 + [
        "Été",
        "été",
        "ÉTé",
        "a b",
        "a  b",
        "A b",
        "İ",
        "i",
    ]
    rows = [*enumerate(texts), *edge_case_rows(100), (None, "a b")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[A-Z]", lambda match: match[0].lower(), text or "")].append(
            doc_id
        )
    expected = [
        (doc_id, canonical_id, len(doc_ids), doc_id == canonical_id)
        for doc_ids in groups.values()
        for canonical_id in [max(set(doc_ids) - {None}, default=None)]
        for doc_id in doc_ids
    ]
    result = find_exact_duplicates(
        documents(spark, rows), digest=digest, rows_per_salt=10
    )
    assert Counter(map(tuple, result.drop("digest", "identity").collect())) == Counter(
        expected
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, small_data):
    result = sorted(map(tuple, queries.exact_copies(spark, small_data).collect()))
    assert result == fetch_sql_rows(queries_sql.EXACT_COPIES, small_data, "documents")
