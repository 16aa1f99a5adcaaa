"""Corpus table loading and document helpers shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, xxhash64

from gaugeflow import scratch
from gaugeflow.operators.skew import broadcast_if_small


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def identity() -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated.

    Rows with the same id and text are the same document. Keys sort by id, nulls first.
    """
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def join_decisions(documents: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join the narrow ``decisions`` table to ``documents`` on ``identity``.

    Each input row is nested in a ``document`` struct to avoid column name collisions. The decisions
    are counted and broadcast if small enough; otherwise the join shuffles the texts.
    """
    materialized = scratch.snapshot(decisions)
    wrapped = documents.select(
        identity().alias("identity"), struct("*").alias("document")
    )
    return wrapped.join(
        broadcast_if_small(materialized, materialized.count()), "identity", how
    )


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose ``identity`` is in ``rejected``, preserving all columns."""
    return join_decisions(documents, rejected.select("identity"), "left_anti").select(
        "document.*"
    )


def keep_representatives(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by ``decisions``, which has ``identity`` and ``kept`` for each input row.

    If a retained document has duplicate rows, only one of them is returned.
    """
    doc_stats = decisions.groupBy("identity").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    rejected_or_duplicated = scratch.snapshot(
        doc_stats.filter(~col("kept") | (col("rows") > 1))
    )
    duplicates = join_decisions(
        documents, rejected_or_duplicated.filter("kept"), "left_semi"
    )
    deduplicated = duplicates.dropDuplicates(["identity"]).select("document.*")
    return drop_rejected(documents, rejected_or_duplicated).union(deduplicated)
