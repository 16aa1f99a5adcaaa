import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeflow.llm import queries, queries_sql
from gaugeflow.llm.embedding_dedup import (
    encode,
    estimate_cosine,
    find_near_duplicate_vectors,
    standard_error,
)
from tests.builders import arrow_table
from tests.llm.support import CLASHING_COLUMNS, brute_force_components, fetch_sql_rows


def embeddings(rows: list[tuple]) -> pa.Table:
    table = arrow_table(rows, "vec_id long, embedding array<float>, label int")
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, table["label"])
    return table


def clustered_vectors(count: int, centres: int) -> np.ndarray:
    """Generate vectors of varying norm with within-cluster cosines above and below 0.98."""
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((centres, 64))[rng.zipf(1.5, count) % centres]
    vectors = (centroids + 0.145 * rng.standard_normal((count, 64))) * rng.uniform(
        1, 9, (count, 1)
    )
    return vectors.astype(np.float32)


def test_cosine_estimates_are_unbiased_and_match_standard_error():
    vector = np.eye(64)[:1]
    query = np.array([[0.98, math.sqrt(1 - 0.98**2), *[0] * 62]])
    z_scores = []
    for seed in range(400):
        codes, factors = encode(vector, seed)
        error = estimate_cosine(codes, factors, query, seed).item() - 0.98
        z_scores.append(error / standard_error(factors, 64, 0.98).item())
    assert np.mean(z_scores) == pytest.approx(0, abs=0.15)
    assert np.std(z_scores) == pytest.approx(1, abs=0.15)


def test_banded_and_tiled_search_matches_brute_force(spark):
    vectors = clustered_vectors(400, centres=60)
    vectors[300:330] = vectors[5]
    rows = [
        (vec_id or None, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    rows.append(rows[-1])

    unit_vectors = np.array([vector / np.linalg.norm(vector) for _, vector, _ in rows])
    similar_pairs = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1))
    edges = [(i, j) for i, j in similar_pairs if rows[i][2] == rows[j][2]]
    components = brute_force_components(len(rows), edges)
    expected = [
        (row[0], degree, rows[root][0], row[0] == rows[root][0])
        for row, (degree, root) in zip(rows, components, strict=True)
    ]
    embeddings_df = spark.createDataFrame(embeddings(rows))
    result = find_near_duplicate_vectors(
        embeddings_df, recall=1 - 1e-7, block_vectors=50
    )
    assert len(edges) > 1000
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_query_matches_sql_on_edge_case_vectors(spark, tmp_path):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1e-30, 0],
        [-2.0],
    ]
    vectors = [
        *clustered_vectors(60, centres=5).tolist(),
        *edge_cases,
        *edge_cases,
        [3e38, 1.0],
        [1.0, 0.0, 0.0],
        [-5.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [(100, [1.0, 2.0], None), (101, [1.0, 2.0], None), (102, vectors[0], 2)]
    pq.write_table(embeddings(rows), tmp_path / "embeddings.parquet")
    result = sorted(
        map(tuple, queries.vector_components(spark, str(tmp_path)).collect())
    )
    assert result == fetch_sql_rows(
        queries_sql.VECTOR_COMPONENTS, str(tmp_path), "embeddings"
    )


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame(embeddings([]))).collect()
        == []
    )
