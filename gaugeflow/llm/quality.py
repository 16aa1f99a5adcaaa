"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a linear model.
The normal equations are computed per partition of the labelled documents and summed in Spark, and
the resulting small system is solved for the weights. Calibration is fitted to leave-one-out scores,
which have a closed form for ridge regression, so both steps use all labels. The amount of data
collected to the driver depends only on the number of features.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, crc32, lit, stddev_pop

from gaugeflow import scratch
from gaugeflow.llm import corpus
from gaugeflow.llm.batches import map_batches, map_texts

MIN_SCORE = 0.3

# ASCII character classes. Unlisted characters are treated as lower-case letters.
_SENTENCE_MARKS = ".,;:'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "!?",
    "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS + "!?"))),
)
_CLASS_OF_BYTE = bytes(
    next(
        (n for n, members in enumerate(_CHARACTER_CLASSES, 1) if chr(byte) in members),
        0,
    )
    for byte in range(256)
)

# Clip standardised statistics to this z-score to stay within the range the kernel has data for.
_MAX_Z_SCORE = 4.0
_ROWS_PER_FIT_TASK = 25_000
_CALIBRATION_STEPS = 200


def is_held_out(doc_id: Column) -> Column:
    """Flag a deterministic 20% of ids as the evaluation holdout. A null id is not held out."""
    return coalesce(crc32(doc_id.cast("string")) % 5 == 0, lit(False))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    feature_count: int = 256,
    ridge: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability that ``quality`` is 1) and ``identity`` per row.

    The model is trained on all of ``labels``, using only features of the text. A null text is
    scored as an empty one. Null labels are ignored, and multiple labels for one id are averaged.
    With no usable labels, every score is 0.5. Rows with null or duplicate ids are scored
    separately. Empty input returns an empty DataFrame.
    """
    doc_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    doc_stats = scratch.snapshot(_compute_text_statistics(documents))
    examples = doc_stats.select("identity.doc_id", "statistics").join(
        doc_labels.hint("merge"), "doc_id"
    )
    with scratch.temporary_snapshot(examples.drop("doc_id")) as training_data:
        model = fit(training_data, feature_count, ridge, seed)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(_statistics_matrix(batch)))
            yield batch.select(["identity"]).append_column("score", scores)

    schema = f"{doc_stats.select('identity').schema.toDDL()}, score double"
    return map_batches(doc_stats, score_batches, schema).select(
        "identity.doc_id", "score", "identity"
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``min_score``, preserving all columns."""
    scores = score_quality(documents, labels)
    return corpus.drop_rejected(documents, scores.filter(F.col("score") < min_score))


def statistics(text: str) -> list[float]:
    """Compute language-agnostic length, structure, repetition and character-class statistics."""
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line]
    word_count = max(len(words), 1)
    word_freqs = Counter(words)
    trigrams = set(zip(words, words[1:], words[2:], strict=False))
    classes = text.encode().translate(_CLASS_OF_BYTE)
    ratios = [
        max(word_freqs.values(), default=0) / word_count,
        (max(len(words) - 2, 0) - len(trigrams)) / word_count,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        *(
            classes.count(n + 1) / max(len(text), 1)
            for n in range(len(_CHARACTER_CLASSES))
        ),
    ]
    return [
        math.log1p(len(words)),
        math.log1p(len(text) / word_count),
        math.log1p(len(words) / max(len(lines), 1)),
        len(word_freqs) / word_count,
        *map(math.sqrt, ratios),
    ]


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised inputs."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(cls, mean: np.ndarray, stddev: np.ndarray, count: int, seed: int):
        """Sample ``count`` features for the kernel exp(-|x - y|^2 / 2d) on d-dimensional inputs."""
        normal = np.random.default_rng(seed).standard_normal((len(mean), count // 2))
        return cls(
            mean, np.where(stddev > 1e-9, stddev, 1.0), normal / math.sqrt(len(mean))
        )

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        standardised = np.clip(
            (inputs - self.mean) / self.deviation, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = standardised @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights fitted to centred labels, with an isotonic probability calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    mean_label: float
    ridge_scores: np.ndarray
    chances: np.ndarray

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated score for each row of ``statistics``."""
        raw_scores = self.features(inputs) @ self.weights + self.mean_label
        return np.interp(raw_scores, self.ridge_scores, self.chances).clip(0, 1)


def fit(
    examples: DataFrame, feature_count: int, ridge: float, seed: int
) -> QualityModel:
    """Fit the model on ``statistics`` and ``label``, making three passes over all rows."""
    input_cols = [F.col("statistics")[index] for index in range(len(statistics("")))]
    count, mean_label, mean, stddev = examples.agg(
        F.count("*"),
        avg("label"),
        array(*(coalesce(avg(col), lit(0.0)) for col in input_cols)),
        array(*(coalesce(stddev_pop(col), lit(0.0)) for col in input_cols)),
    ).first()
    features = FourierFeatures.draw(
        np.array(mean), np.array(stddev), feature_count, seed
    )
    dim = 2 * features.frequencies.shape[1]
    if not count:
        return QualityModel(
            features, np.zeros(dim), 0.5, np.array([0.5]), np.array([0.5])
        )

    # Each task outputs a full matrix, so coalesce to amortise that cost over many rows.
    examples = examples.coalesce(math.ceil(count / _ROWS_PER_FIT_TASK))
    equations = _normal_equations(examples, features, mean_label).reshape(dim, dim + 1)
    inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(dim))
    weights = inverse @ equations[:, -1]

    def predict_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design = features(_statistics_matrix(batch))
            labels = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", design @ inverse, design)
            residuals = (labels - mean_label - design @ weights) / (1 - leverage)
            yield pa.record_batch(
                {"raw": (labels - residuals).clip(-1, 2), "label": labels}
            )

    calibration_bins = (
        map_batches(examples, predict_leave_one_out, "raw double, label double")
        .groupBy(F.round(F.col("raw") * _CALIBRATION_STEPS) / _CALIBRATION_STEPS)
        .agg(avg("label"), F.count("*"))
    )
    ridge_scores, rates, sizes = np.array(sorted(calibration_bins.collect())).T
    return QualityModel(
        features, weights, mean_label, ridge_scores, isotonic_regression(rates, sizes)
    )


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit, using pool adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights, strict=True):
        length = 1
        while pools and pools[-1][0] > value:
            prev_value, prev_weight, prev_length = pools.pop()
            value = (value * weight + prev_value * prev_weight) / (weight + prev_weight)
            weight, length = weight + prev_weight, length + prev_length
        pools.append((value, weight, length))
    return np.repeat(
        [value for value, _, _ in pools], [length for _, _, length in pools]
    )


def _compute_text_statistics(documents: DataFrame) -> DataFrame:
    def compute_batch_statistics(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(map(statistics, texts.to_pylist()), pa.list_(pa.float64()))]

    texts = documents.select(
        corpus.identity().alias("identity"), corpus.text_or_empty().alias("text")
    )
    return map_texts(
        texts, compute_batch_statistics, "statistics array<double>", slice_bytes=2**22
    )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, mean_label: float
) -> np.ndarray:
    """Return the flattened matrix Z'[Z, y - mean_label], summed within then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1)
        for batch in batches:
            design = features(_statistics_matrix(batch))
            total = total + design.T @ np.column_stack(
                [design, batch["label"].to_numpy() - mean_label]
            )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = map_batches(examples, sum_partition, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value"))
    return sums.toArrow().sort_by("cell")["value"].to_numpy()


def _statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(len(batch), -1)
