"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of input tables. Every stage except the last returns rows of ``docs``
with all columns preserved. Null texts are treated as empty, null ids are allowed, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import scratch
from gaugeflow.llm import corpus
from gaugeflow.llm.exact_dedup import drop_exact_duplicates
from gaugeflow.llm.jaccard_join import drop_near_duplicates
from gaugeflow.llm.mixing import mix_sources, resample
from gaugeflow.llm.quality import drop_low_quality
from gaugeflow.llm.queries import packing_manifest, training_labels


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects. If none has a training label, all are kept."""
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. All blank texts are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match each source's target weight. Blank texts are dropped."""
    return resample(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row, including upsampled copies, into sequences."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("jaccard_join", dedup_near),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, materializing each stage's output as Parquet."""
    docs = corpus.load(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch.workspace() as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return scratch.snapshot(final_stage(spark, docs, sf_dir))
