"""Queries that run each operator with production settings on a full table in a data directory."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from gaugeflow.llm import corpus
from gaugeflow.llm.batches import map_batches
from gaugeflow.llm.chunk_dedup import remove_repeated_passages
from gaugeflow.llm.embedding_dedup import find_near_duplicate_vectors
from gaugeflow.llm.exact_dedup import find_exact_duplicates
from gaugeflow.llm.html_text import extract_main_text
from gaugeflow.llm.jaccard_join import find_near_duplicates
from gaugeflow.llm.mixing import mix_sources
from gaugeflow.llm.packing import pack_documents
from gaugeflow.llm.personal_data import PII_KINDS, find_personal_data
from gaugeflow.llm.quality import MIN_SCORE, is_held_out, score_quality
from gaugeflow.llm.token_counts import count_tokens

CONTEXT_TOKENS = 4096
COUNTING_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    documents = corpus.load(spark, data_dir, "documents")
    counts = count_tokens(documents, corpus.get_tokenizer_path(COUNTING_MODEL))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = corpus.load(spark, data_dir, "documents")
    return score_quality(documents, training_labels(spark, data_dir)).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first, and list the removed byte spans as ``start:end``."""
    deduplicated = remove_repeated_passages(corpus.load(spark, data_dir, "documents"))
    spans = transform(
        "removed", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return deduplicated.select(
        "doc_id",
        "text",
        size("removed").cast("long").alias("n_removed_spans"),
        "removed_bytes",
        array_join(spans, ",").alias("removed_spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at five-word shingle Jaccard similarity >= 0.8."""
    return find_near_duplicates(corpus.load(spark, data_dir, "documents")).drop(
        "identity"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a hash of each document's rule matches, and all spans as text."""
    detections = find_personal_data(corpus.load(spark, data_dir, "documents"))
    rule_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        kind_spans = F.filter(rule_spans, lambda span: span["kind"] == kind)
        return size(kind_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(rule_spans)).cast("long").alias("n_learned"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group (ignoring ASCII case) and the one to keep."""
    groups = find_exact_duplicates(corpus.load(spark, data_dir, "documents"))
    return groups.drop("identity").withColumnRenamed("digest", "text_sha256")


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at cosine >= 0.98."""
    return find_near_duplicate_vectors(corpus.load(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_manifest`` for all documents."""
    return packing_manifest(corpus.load(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document, with source weights cycling 1, 2, 3 and up to 3 epochs."""
    return mix_sources(corpus.load(spark, data_dir, "documents")).documents.drop(
        "identity"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(corpus.load(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return corpus.load(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with the CRC-32 of its 32-bit token ids."""
    pieces = pack_documents(
        documents, corpus.get_tokenizer_path(PACKING_TOKENIZER), CONTEXT_TOKENS
    )
    schema = f"{pieces.drop('ids').schema.toDDL()}, ids_crc32 long"
    return map_batches(pieces, _ids_to_checksums, schema).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _ids_to_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["length"].to_pylist()
        checksums = [
            zlib.crc32(np.frombuffer(ids, f"<u{len(ids) // length}").astype("<u4"))
            for ids, length in zip(batch["ids"].to_pylist(), lengths, strict=True)
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
