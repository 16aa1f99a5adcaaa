"""Exact deduplication that handles skew when one text makes up a large part of the corpus.

Duplicates are aggregated in three stages: within each input partition, within salted digest groups,
then across salts. The full text is part of the grouping key at every stage; the digest is only used
to route rows. Only hot digests are salted, so every other text is shuffled once.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    translate,
    when,
)

from gaugeflow import scratch
from gaugeflow.llm import corpus
from gaugeflow.operators.skew import ROWS_PER_SALT_BUCKET, HotKeys


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lower-case hex."""
    return sha2(text, 256)


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    rows_per_salt: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Group documents whose texts are identical after ``normalise``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``identity`` for each
    input row. The largest id in each group is kept, and null ids sort first. Null text is treated
    as empty. Duplicate rows each count towards ``group_size`` and get the same result. Empty input
    gives empty output. The result is exact even if ``digest`` has hash collisions.
    """
    content = normalise(corpus.text_or_empty()).alias("content")
    texts = documents.select(corpus.identity().alias("identity"), content)
    texts = texts.withColumn("digest", digest(col("content")))
    members = scratch.snapshot(texts.drop("content"))
    hot_keys = HotKeys(members, ["digest"], rows_per_salt)

    # Unsalted groups are already fully aggregated, so key them by representative instead of text.
    is_salted = col("salt").isNotNull()
    partial_groups = _aggregate_by_salt(texts, hot_keys).withColumns(
        {
            "content": when(is_salted, col("content")),
            "settled": when(~is_salted, col("keeper")),
        }
    )
    groups = scratch.snapshot(
        _merge_partial_groups(partial_groups, "digest", "content", "settled")
        .select("digest", "keeper", "group_size")
        .withColumn("collides", count("*").over(Window.partitionBy("digest")) > 1)
    )

    collision_free_groups = groups.filter(~col("collides")).drop("collides")
    assignments = hot_keys.join(members, collision_free_groups, spread_by=["identity"])
    collisions = groups.filter("collides").select("digest")
    if not collisions.isEmpty():
        colliding_texts = hot_keys.join(
            texts, collisions, "left_semi", spread_by=["identity"]
        )
        assignments = assignments.unionByName(
            _match_by_content(colliding_texts, hot_keys)
        )
    return assignments.select(
        "identity.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("identity") == col("keeper")).alias("kept"),
        "digest",
        "identity",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_exact_duplicates``."""
    return corpus.keep_representatives(documents, find_exact_duplicates(documents))


def _aggregate_by_salt(texts: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Run the first two stages: Spark's map-side aggregation, then aggregation by salted key."""
    salted = hot_keys.salted(texts, "salt", spread_by=["identity"])
    singleton_groups = salted.withColumns(
        {"keeper": col("identity"), "group_size": lit(1)}
    )
    return _merge_partial_groups(singleton_groups, "digest", "salt", "content")


def _merge_partial_groups(groups: DataFrame, *keys: str) -> DataFrame:
    return groups.groupBy(*keys).agg(
        F.max("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )


def _match_by_content(texts: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Resolve digest collisions by matching each row to its group on the full text."""
    groups = _merge_partial_groups(
        _aggregate_by_salt(texts, hot_keys), "digest", "content"
    )
    candidates = hot_keys.join(
        texts, groups.withColumnRenamed("content", "theirs"), spread_by=["identity"]
    )
    return candidates.filter(col("content") == col("theirs")).drop("content", "theirs")
