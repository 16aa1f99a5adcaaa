"""A self-join of documents on the Jaccard similarity of their word shingles.

A chosen-path search over compact MinHash signatures groups similar texts into candidate clusters.
Only the candidates' texts are re-read, and pairs in each cluster are verified by exact similarity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, when

from gaugeflow import scratch
from gaugeflow.llm import corpus, links
from gaugeflow.llm.batches import map_texts
from gaugeflow.llm.chosen_path import SIGNATURE_LENGTH, ChosenPathSearch
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.shingles import pairwise_jaccard, hash_shingles, minhash_signatures
from gaugeflow.operators.skew import broadcast_if_small

# When sizing blocks, a text with up to this many shingles counts as one, a longer one as several.
_SHINGLES_PER_TEXT = 256


def find_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 5,
    search: ChosenPathSearch = ChosenPathSearch(),
    block_texts: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``kept`` and ``identity`` for each input row.

    Two rows are linked if the Jaccard similarity of their lower-cased shingle sets is at least
    ``search.threshold``. There are no false positives. A pair exactly at the threshold is found
    with at least the search's recall, and more similar pairs with higher probability. ``class_id``
    is the smallest id in the connected component, and the row with that id is marked ``kept``.

    A text shorter than ``shingle_size`` words forms a single shingle. Null or blank texts have no
    links. Duplicate rows are linked to each other and get the same result. Null ids sort first.
    Empty input gives empty output.
    """
    with scratch.workspace() as stage:
        members = stage(_compute_document_signatures(documents, shingle_size, seed))
        items = stage(links.distinct_items(members, "size", "signature", "sketch"))
        clusters = connected_components(search.candidate_edges(items, stage), stage)
        candidates = stage(_with_block_counts(items, clusters, block_texts, stage))

        def match_texts(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
            left_sets = _shingle_sets(left, shingle_size)
            right_sets = (
                left_sets if right is left else _shingle_sets(right, shingle_size)
            )
            return pairwise_jaccard(left_sets, right_sets) >= search.threshold

        texts = (
            documents.select(corpus.identity().alias("identity"), "text")
            .join(broadcast_if_small(candidates, candidates.count()), "identity")
            .dropDuplicates(["identity"])
        )
        tile_links = links.link_in_tiles(
            texts, ["component"], col("blocks"), match_texts
        )
        classes = links.assign_duplicate_classes(members, items, tile_links, stage)
    return classes.select(
        "identity.doc_id",
        col("leader.doc_id").alias("class_id"),
        "n_links",
        (col("identity") == col("leader")).alias("kept"),
        "identity",
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, per duplicate class from ``find_near_duplicates``."""
    return corpus.keep_representatives(documents, find_near_duplicates(documents))


def _compute_document_signatures(
    documents: DataFrame, shingle_size: int, seed: int
) -> DataFrame:
    def compute_signatures(texts: pa.Array) -> list[pa.Array]:
        shingle_hashes = [
            hash_shingles(text, shingle_size) for text in texts.to_pylist()
        ]
        padded_hashes = [
            hashes if len(hashes) else np.zeros(1, np.uint64)
            for hashes in shingle_hashes
        ]
        signatures = minhash_signatures(padded_hashes, SIGNATURE_LENGTH, seed)
        return [
            pa.array(map(len, shingle_hashes), pa.int64()),
            pa.array(map(bytes, signatures), pa.binary()),
            pa.array(map(bytes, signatures.astype(np.uint8)), pa.binary()),
        ]

    texts = documents.select(
        corpus.identity().alias("identity"),
        links.content_digest(corpus.text_or_empty()).alias("digest"),
        corpus.text_or_empty().alias("text"),
    )
    doc_signatures = map_texts(
        texts, compute_signatures, "size long, signature binary, sketch binary"
    )
    return doc_signatures.withColumn("digest", when(col("size") > 0, col("digest")))


def _with_block_counts(
    items: DataFrame, clusters: DataFrame, block_texts: int, stage: scratch.Stage
) -> DataFrame:
    """Return the items that belong to a cluster, with the number of ``blocks`` it needs."""
    roots = clusters.select(col("component").alias("node"), "component").distinct()
    clustered = stage(
        items.select("node", "identity", "copies", "size").join(
            clusters.unionByName(roots).hint("merge"), "node"
        )
    )
    weighted_count = F.sum(ceil(col("size") / _SHINGLES_PER_TEXT))
    return links.with_component_aggregate(
        clustered, ceil(weighted_count / block_texts).alias("blocks"), stage
    )


def _shingle_sets(block: pa.RecordBatch, shingle_size: int) -> list[np.ndarray]:
    sorted_hashes = (
        np.sort(hash_shingles(text, shingle_size)) for text in block["text"].to_pylist()
    )
    return [
        hashes[np.append(True, hashes[1:] != hashes[:-1])] for hashes in sorted_hashes
    ]
