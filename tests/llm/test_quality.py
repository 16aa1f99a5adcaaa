import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeflow.llm import quality, queries
from gaugeflow.llm.quality import (
    FourierFeatures,
    fit,
    isotonic_regression,
    score_quality,
)
from tests.llm.support import documents, edge_case_rows, random_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((30, 5))
    features = FourierFeatures.draw(np.zeros(5), np.ones(5), 20_000, seed=0)(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 10), atol=0.03
    )


def test_isotonic_fit_pools_violators_by_weight():
    fitted = isotonic_regression(
        np.array([0.1, 0.6, 0.8, 0.2, 0.9]), np.array([1, 1, 1, 2, 1])
    )
    assert fitted.tolist() == pytest.approx([0.1, 0.45, 0.45, 0.45, 0.9])


def test_distributed_normal_equations_match_local_fit(spark, monkeypatch):
    monkeypatch.setattr(quality, "_ROWS_PER_FIT_TASK", 100)
    inputs = np.random.default_rng(0).standard_normal(
        (300, len(quality.statistics("")))
    )
    labels = (inputs[:, 0] > 0).astype(float)
    training_df = spark.createDataFrame(
        pa.table({"statistics": list(inputs), "label": labels})
    )
    model = fit(training_df, feature_count=64, ridge=0.5, seed=0)

    design_matrix = model.features(inputs)
    gram_matrix = design_matrix.T @ design_matrix + np.eye(64) / 2
    expected = np.linalg.solve(gram_matrix, (labels - labels.mean()) @ design_matrix)
    np.testing.assert_allclose(model.weights, expected, atol=1e-8)
    assert (np.diff(model.chances) >= 0).all()
    assert model.score(inputs).mean() == pytest.approx(labels.mean(), abs=0.03)


def test_handles_edge_case_rows_and_labels(spark):
    # The spam is synthetic: a single uppercase word, repeated.
    clean_rows = [
        (doc_id, random_text(50 + 5 * doc_id, doc_id)) for doc_id in range(30)
    ]
    spam_rows = [(doc_id, f"BUY{doc_id}!!! " * doc_id) for doc_id in range(30, 45)]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(2, 43)]
    labels += [(2, 1), (3, None), (None, 0), (77, 0)]
    rows = [*clean_rows, *spam_rows, *edge_case_rows(100)]
    scored = score_quality(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored)
    assert min(scores[0], scores[1]) > 0.9
    assert max(scores[43], scores[44]) < 0.1


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    scored_df = score_quality(
        documents(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [row.score for row in scored_df.collect()] == [0.5] * len(rows)


def test_query_is_accurate_on_held_out_labels(spark, medium_data):
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    scored = queries.quality_scores(spark, medium_data).toPandas()
    held_out_ids = {
        doc_id for doc_id in scored.doc_id if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert set(scored.doc_id[scored.held_out]) == held_out_ids
    assert held_out_ids.isdisjoint(
        queries.training_labels(spark, medium_data).toPandas().doc_id
    )
    assert (scored.predicted == (scored.score >= 0.3)).all()
    eval_set = scored[scored.held_out].merge(labels, on="doc_id")
    assert (eval_set.predicted == eval_set.quality).mean() >= 0.95
