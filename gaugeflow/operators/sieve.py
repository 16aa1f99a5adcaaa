"""Pre-filter join inputs with a Bloom filter to avoid shuffling rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_WORDS = 100_000


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus some false positives. Key types must match.

    The Bloom filter has a fixed size, so the broadcast is bounded. Millions of keys only increase
    the false positive rate.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 18), lit(_WORDS))

    def build_bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

    mask = build_bit_mask(0).bitwiseOR(build_bit_mask(6)).bitwiseOR(build_bit_mask(12))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
