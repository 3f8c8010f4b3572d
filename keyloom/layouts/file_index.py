"""Data-skipping index that uses per-file id summaries to prune most files that do not contain a given id.

The index is a table. Each file's ids are hash-partitioned into blocks, with one row per block holding the min and
max id and an eight-word Bloom filter, in which every id sets one bit per word. Building the index takes one
aggregation, and a lookup takes one join that checks each id against a single row per file. The index uses two to four
bytes per id, with a false positive rate of at most 0.1% for absent ids within a file's min/max range.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, expr, lit, pmod, xxhash64
from pyspark.sql.types import DataType, StructType

BLOCK = "block"
# Above this many ids the Bloom filters would match nearly every file, so only min/max pruning is used.
MOST_PROBES = 1_000_000

_WORDS = range(8)
_IDS_PER_BLOCK = 32
_PROBE_THRESHOLD = 200


def compute_block_count(ids_per_file: float) -> int:
    """Return the block count, a power of two, for the estimated number of ids per file."""
    return 1 << int(ids_per_file / _IDS_PER_BLOCK).bit_length()


def _hash_ids(ids: Sequence[str], blocks: Column) -> list[Column]:
    # Offset block numbers by the block count so that summaries of different sizes can share a table.
    id_hash = xxhash64(*ids)
    return [
        (blocks + pmod(id_hash, blocks)).alias(BLOCK),
        xxhash64(id_hash).alias("bits"),
        col(ids[0]).alias("id"),
    ]


def _bit_mask(word: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))")


def summarise(
    rows: DataFrame, file: Column, ids: Sequence[str], blocks: int
) -> DataFrame:
    """Build Bloom filters and min/max statistics per ``file`` and block. Min/max covers the first column in ``ids``.

    Rows with a null id are dropped because they cannot be looked up. Write the result sorted by ``block`` so that
    small lookups read only a few pages.
    """
    hashed_df = rows.dropna(subset=list(ids)).select(
        file.alias("file"), *_hash_ids(ids, lit(blocks))
    )
    bloom_words = (bit_or(_bit_mask(word)).alias(f"word{word}") for word in _WORDS)
    return hashed_df.groupBy("file", BLOCK).agg(
        F.min("id").alias("low"), F.max("id").alias("high"), *bloom_words
    )


def summary_schema(first_id_type: DataType) -> StructType:
    """Return the output schema of ``summarise``, so that reads can avoid a Spark schema inference job."""
    words_ddl = ", ".join(f"word{word} bigint" for word in _WORDS)
    return (
        StructType.fromDDL(f"file string, {BLOCK} bigint, {words_ddl}")
        .add("low", first_id_type)
        .add("high", first_id_type)
    )


def find_candidate_files(
    index_df: DataFrame,
    lookup_df: DataFrame,
    ids: Sequence[str],
    blocks: Collection[int],
    count: int | None = None,
) -> list[str]:
    """Return the files that may contain any id in ``lookup_df``, with no false negatives.

    The id columns must match their stored data types. ``blocks`` must list every block count used to build the index.
    Pass the row count of ``lookup_df`` as ``count`` if it is already known.
    """
    count = lookup_df.count() if count is None else count
    if count > MOST_PROBES:
        min_id, max_id = (
            lookup_df.agg(agg_fn(ids[0])).scalar() for agg_fn in (F.min, F.max)
        )
        candidates_df = index_df.filter(
            (col("high") >= min_id) & (col("low") <= max_id)
        )
    else:
        exploded_df = (
            lookup_df.select(*ids)
            .distinct()
            .withColumn("_blocks", explode(lit(sorted(set(blocks)))))
        )
        probes_df = exploded_df.select(
            _hash_ids(ids, col("_blocks"))
        ).withColumnRenamed(BLOCK, "probed")
        if count <= _PROBE_THRESHOLD:
            index_df = index_df.filter(
                col(BLOCK).isin(
                    [block for (block,) in probes_df.select("probed").collect()]
                )
            )
        bloom_match = reduce(
            and_,
            (col(f"word{word}").bitwiseAND(_bit_mask(word)) != 0 for word in _WORDS),
        )
        join_condition = (
            (col(BLOCK) == col("probed"))
            & col("id").between(col("low"), col("high"))
            & bloom_match
        )
        candidates_df = index_df.join(probes_df, join_condition, "left_semi")
    # Safe to collect: these are at most the file names Spark would list anyway to scan the table.
    return sorted(row.file for row in candidates_df.select("file").distinct().collect())
