"""Look up a batch's keys in a much larger table sorted by those keys, without a full table scan."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    left,
    length,
    lit,
    pmod,
    shiftright,
)

from tellerline.functions.rules import any_of
from tellerline.functions.statistics import single_bit
from tellerline.operators.reshaping import drop_null_rows
from tellerline.operators.skew import broadcast_if_small, materialize_with_size
from tellerline.sources.scratch import materialize, materialize_with_count

# Maximum number of key ranges pushed down to a scan.
MAX_RANGES = 64
# Maximum Bloom filter size in 64-bit words. The filter is broadcast to every executor.
MAX_BLOOM_FILTER_WORDS = 2**20


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of `stored_df` whose string `key` also occurs in `batch_df`.

    Batch keys are grouped into a few narrow range predicates, which let the scan skip files and pages. An outlier, such as
    an old key, gets its own range instead of widening another.
    """
    batch_keys, size = materialize_with_size(
        drop_null_rows(batch_df, key).select(key).distinct()
    )
    range_predicates = [
        col(key).between(min_key, max_key)
        for min_key, max_key in _compute_key_ranges(batch_keys, key)
    ]
    return stored_df.filter(any_of([lit(False), *range_predicates])).join(
        broadcast_if_small(batch_keys, size), key, "left_semi"
    )


def flag_bloom_candidates(
    df: DataFrame, lookup_df: DataFrame, digest_column: str, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` marking rows whose 64-bit `digest_column` may occur in `lookup_df`.

    Probes a broadcast Bloom filter of bounded size, so `df` is not shuffled. Each digest sets four bits in one word.
    The false positive rate rises beyond a few digests per word, but there are no false negatives. The filter is built eagerly.
    """
    lookup_df, digest_count = materialize_with_count(
        lookup_df.select(digest_column), "wanted-digests"
    )
    word_index = pmod(
        shiftright(digest_column, 24),
        lit(min(digest_count // 2 + 1, MAX_BLOOM_FILTER_WORDS)),
    )
    bit_positions = (
        shiftright(digest_column, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    bitmask = reduce(
        lambda mask, bit: mask.bitwiseOR(bit), map(single_bit, bit_positions)
    )
    bloom_filter = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        ),
        "bloom-filter",
    )
    joined_df = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined_df.withColumn(
        flag_column, col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    ).drop("_word", "_bits")


def _compute_key_ranges(
    keys_df: DataFrame, key: str, suffix_length: int = 4
) -> list[tuple[str, str]]:
    """Return the min and max key per key prefix, shortening the prefix until there are at most `MAX_RANGES` ranges."""
    prefix = left(key, length(key) - suffix_length).alias("prefix")
    ranges = (
        keys_df.groupBy(prefix)
        .agg(F.min(key), F.max(key))
        .drop("prefix")
        .take(MAX_RANGES + 1)
    )
    return (
        ranges
        if len(ranges) <= MAX_RANGES
        else _compute_key_ranges(
            keys_df, key, suffix_length + max(1, suffix_length // 3)
        )
    )
