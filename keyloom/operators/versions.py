"""Deduplicate rows, keeping the latest version of each id."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

# The Bloom filter of duplicate ids has at most this many four-word rows: a 12 MB broadcast regardless of table size.
_FILTER_BLOCKS = 1 << 18
_BLOOM_FILTER_WORDS = range(4)


def keep_latest(
    rows: DataFrame, ids: Sequence[str], version: Column | str
) -> DataFrame:
    """Return the row with the highest ``version`` for each id, preserving its null values.

    Partial aggregation runs before the shuffle, so each task shuffles one row per id regardless of duplicates.
    All columns of ``rows`` are shuffled, so select the ones you need first.
    """
    row_struct = struct(*(name for name in rows.columns if name not in ids))
    latest_df = rows.groupBy(*ids).agg(max_by(row_struct, version).alias("_latest"))
    return latest_df.select(
        *(
            name if name in ids else col("_latest")[name].alias(name)
            for name in rows.columns
        )
    )


def keep_latest_with_bloom_filter(
    df: DataFrame, ids: Sequence[str], version: Column | str
) -> DataFrame:
    """Deduplicate like ``keep_latest``, using a Bloom filter to avoid shuffling rows with unique ids.

    Only the ids are shuffled to build a Bloom filter of duplicates. Matching rows are deduplicated, and the rest
    bypass the shuffle. With tens of millions of duplicate ids the filter saturates and most rows are shuffled, but
    the result is unchanged. ``df`` is scanned three times and must be deterministic, so this is best suited to wide
    rows read directly from files.
    """
    id_hash = xxhash64(*ids)
    block = pmod(id_hash, lit(_FILTER_BLOCKS))
    masks = {
        f"_word{word}": _bloom_bit_mask(id_hash, word) for word in _BLOOM_FILTER_WORDS
    }
    # A row with a null version is never selected as the latest, so it must be aggregated even if its id is unique.
    counts_df = df.groupBy(*ids).agg(
        F.sum(when(isnull(version), 2).otherwise(1)).alias("_rows")
    )
    word_aggs = (bit_or(mask).alias(name) for name, mask in masks.items())
    bloom_df = broadcast(
        counts_df.filter("_rows > 1").groupBy(block.alias("_block")).agg(*word_aggs)
    )
    might_contain = reduce(
        and_,
        (col(name).bitwiseAND(mask) != 0 for name, mask in masks.items()),
        col("_block") == block,
    )
    unique_df, candidates_df = (
        df.join(bloom_df, might_contain, how) for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(keep_latest(candidates_df, ids, version))


def _bloom_bit_mask(id_hash: Column, word: int) -> Column:
    """Return an id's bit mask for ``word``. Uses the upper 32 hash bits, since the lower bits select the block."""
    bit_index = shiftright(id_hash, 32 + 6 * word).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
