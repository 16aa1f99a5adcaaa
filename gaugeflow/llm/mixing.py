"""Mix sources to target weights, keeping their proportions roughly constant across the output.

Each source's documents are shuffled, concatenated and repeated as needed to reach its target, and
the resulting stream is split into blocks of a fixed word count. Each schedule slot is assigned to a
source by mapping a van der Corput sequence through the cumulative targets. A source's n-th slot
holds its n-th block. All ranks and prefix sums are distributed, so neither a large source nor a
large number of sources creates a single-task bottleneck.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    call_function,
    coalesce,
    col,
    conv,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    rpad,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from gaugeflow import scratch
from gaugeflow.llm import corpus
from gaugeflow.operators.numbering import with_row_number, with_prefix_sums
from gaugeflow.operators.skew import lookup_join, shuffle_partition_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class MixResult(NamedTuple):
    """Per-document word counts and the read schedule for a mix.

    ``documents`` has one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``,
    ``taken``, ``source`` and ``identity``. ``schedule`` defines the read order: each row takes
    ``length`` words of ``doc_id``, beginning at word ``start``, and places them at word ``offset``
    of ``slot``. ``epoch`` is the pass over the document's ``source``. Slot numbers are increasing
    but not contiguous.
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixResult:
    """Sample ``fraction`` of the corpus's words, allocated across sources by weight.

    ``weights`` are assigned to sources in code point order, cycling as needed; null counts as a
    source and sorts last. Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed by weight. Each source contributes its target, rounded to a whole word,
    so one of its documents may be truncated. The mix is deterministic for a given input and ``seed``.

    Null or blank texts have size 0 and are never sampled. Every row is treated as a separate
    document, even if its id is null or the row is a duplicate. Empty input gives empty output.
    """
    if min(weights) <= 0:
        raise ValueError("weights must be positive")
    # Wrap the source in a struct to make it a null-safe join key.
    doc_sizes = scratch.snapshot(
        documents.select(
            monotonically_increasing_id().alias("row"),
            corpus.identity().alias("identity"),
            struct("source").alias("origin"),
            regexp_count(corpus.text_or_empty(), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = _with_targets(
        _with_source_weights(doc_sizes, weights), fraction, max_epochs
    )
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn(
        "blocks", _int_div(col("quota") + (block_words - 1), block_words)
    )
    prefix_sum_cols = {"first_word": col("source_size"), "first_block": col("blocks")}
    sources = scratch.snapshot(
        with_prefix_sums(sources, ["source_number"], prefix_sum_cols)
    )

    shuffled = with_prefix_sums(
        lookup_join(doc_sizes, sources, ["origin"], spread_by=["row"]),
        ["source_number", xxhash64("identity", lit(seed)), "identity", "row"],
        {"word": col("size")},
    )
    segments = _split_at_block_boundaries(shuffled, max_epochs, block_words)
    schedule = segments.join(_assign_block_slots(sources).hint("merge"), "block")

    sampled_word_counts = schedule.groupBy("row").agg(F.sum("length").alias("taken"))
    return MixResult(
        shuffled.join(sampled_word_counts.hint("merge"), "row", "left").select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "origin.source",
            "identity",
        ),
        schedule.select(
            "slot", "offset", "source", "doc_id", "epoch", "start", "length"
        ),
    )


def resample(documents: DataFrame, mix: MixResult) -> DataFrame:
    """Return each row of ``documents``, with all its columns, as many times as ``mix`` samples it.

    Texts are never truncated: the one partial copy per source is kept in full if at least half of
    it is sampled. Copies keep their id. A single aggregation both merges duplicate rows and attaches
    their copy counts, so the texts are shuffled only once at any scale.
    """
    origin = struct("source").alias("origin")
    copies = F.round(try_divide("taken", "size")).cast("long").alias("copies")
    doc_structs = documents.select(
        corpus.identity().alias("identity"), origin, struct("*").alias("document")
    )
    copy_counts = scratch.snapshot(mix.documents.select("identity", origin, copies))
    sampled = (
        doc_structs.unionByName(copy_counts, allowMissingColumns=True)
        .groupBy("identity", "origin")
        .agg(
            any_value("document", True).alias("document"),
            F.sum("copies").alias("copies"),
        )
        .filter(isnotnull("document") & (col("copies") > 0))
    )
    return sampled.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )


def _with_source_weights(doc_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    numbered = with_row_number(
        sources, [col("origin.source").asc_nulls_last()], "source_number"
    )
    weight_index = ((col("source_number") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", get(lit([float(w) for w in weights]), weight_index)
    )


def _with_targets(sources: DataFrame, fraction: float, max_epochs: int) -> DataFrame:
    """Add each source's capped ``target``, redistributing the excess by closed-form water-filling.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assume all earlier
    sources are capped and the others split the remaining words by weight. This never overestimates
    the words per unit weight and is exact for one source, so the maximum is the solution.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    ordered = with_prefix_sums(
        sources,
        [cap / weight, "source_number"],
        {"capped_words": cap, "capped_weight": weight},
    )
    remaining_words = fraction * (total_words or 0) - col("capped_words")
    words_per_weight = ordered.agg(
        F.max(remaining_words / (lit(total_weight) - col("capped_weight")))
    ).first()[0]
    return sources.withColumn(
        "target", least(cap.cast("double"), weight * (words_per_weight or 0.0))
    )


def _assign_block_slots(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block``, where blocks are numbered consecutively in source order.

    The first 2^k van der Corput points are the bit-reversed k-bit slot numbers. Each source is
    assigned one point per block, and the slots of any remaining points are unused. Points and
    source ranges are binned into grid cells, turning the range join into a balanced equi-join.
    """
    num_sources, num_points = sources.agg(
        count("*"), coalesce(F.sum("blocks"), lit(0))
    ).first()
    cell_width = num_points // max(num_sources, shuffle_partition_count(sources)) + 1
    first_block = col("first_block")
    last_block = col("first_block") + col("blocks") - 1
    source_cells = sources.filter(col("blocks") > 0).withColumn(
        "cell",
        explode(
            sequence(
                _int_div(first_block, cell_width), _int_div(last_block, cell_width)
            )
        ),
    )
    point = col("id")
    reversed_bits = rpad(
        reverse(F.bin(point)), max((num_points - 1).bit_length(), 1), "0"
    )
    slots = (
        sources.sparkSession.range(num_points)
        .withColumn("cell", _int_div(point, cell_width))
        .join(source_cells.hint("shuffle_hash"), "cell")
        .filter(point.between(first_block, last_block))
        .select("source_number", conv(reversed_bits, 2, 10).cast("long").alias("slot"))
    )
    ranked = with_row_number(slots, ["source_number", "slot"], "rank")
    return ranked.select((col("rank") - 1).alias("block"), "slot")


def _split_at_block_boundaries(
    shuffled: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split documents at block boundaries in each epoch, truncating at the source's quota."""
    doc_start = col("epoch") * col("source_size") + col("word") - col("first_word")
    doc_end = least(doc_start + col("size"), col("quota"))
    doc_epochs = shuffled.withColumn("epoch", explode(lit(list(range(max_epochs)))))
    block_indices = sequence(
        _int_div(doc_start, block_words), _int_div(doc_end - 1, block_words)
    )
    block_start = col("nth_block") * block_words
    segment_start = greatest(doc_start, block_start)
    return (
        doc_epochs.filter(doc_start < doc_end)
        .withColumn("nth_block", explode(block_indices))
        .select(
            (col("first_block") + col("nth_block")).alias("block"),
            (segment_start - block_start).alias("offset"),
            (segment_start - doc_start).alias("start"),
            (least(doc_end, block_start + block_words) - segment_start).alias("length"),
            "origin.source",
            "identity.doc_id",
            "epoch",
            "row",
        )
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
