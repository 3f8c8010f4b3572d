"""Cluster near-duplicate texts by exact, tiled comparison of SimHash fingerprints.

A tile holds distinct fingerprints with the same popcount. Two tiles whose popcounts differ by more than the radius
cannot contain a match and are skipped. The rest are compared exhaustively by Hamming distance (XOR and popcount).

Popcount pruning alone would leave a third of all pairs to compare. Fingerprints are therefore split into ``radius + 1``
bands and hashed into one bin per band, and tiles are only compared within a bin. Fingerprints within the radius agree
on at least one band, so no match is lost. The number of bins grows with the corpus until a band's bits are exhausted,
at about nine billion distinct fingerprints for a radius of 2. Only beyond that does the work per fingerprint grow.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from keyloom.llm.batches import map_partition_batches, map_text_batches
from keyloom.llm.columns import utf8_bytes, document_join_key, unused_name
from keyloom.llm.components import connected_components
from keyloom.llm.spill import iter_blocks
from keyloom.operators.joins import skew_aware_join
from keyloom.sources.scratch import ScratchFolder, materialize

_SEED = 42
_VOTES_PER_BATCH = (1 << 16) - 1


@dataclass(frozen=True)
class SimHash:
    """Matches texts whose fingerprints, over shingles of ``shingle_words``, are within Hamming distance ``radius``.

    ``bin_size`` and ``tile_size`` are the target fingerprint counts per bin and tile, and do not affect the result.
    """

    shingle_words: int = 3
    radius: int = 2
    bin_size: int = 4096
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bin_size, self.tile_size) < 1
            or not 0 <= self.radius < 64
        ):
            raise ValueError(f"not usable settings: {self}")

    def fingerprint(self, text: bytes) -> int:
        """Return a signed integer with the bits that are set in more than half of the text's XXH64 shingle hashes.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
        single shingle, and a text with no words has the fingerprint 0.
        """
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = zip(
            *(islice(words, offset, None) for offset in range(width)), strict=False
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        votes = np.zeros(64, np.int64)
        for block in iter_blocks(hashes, _VOTES_PER_BATCH):
            votes += (
                np.unpackbits(block.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])

    def links(self, fingerprints: DataFrame, approx_distinct: int) -> DataFrame:
        """Return edges between ``fingerprint`` values that give the same connected components as all matching pairs."""
        tiles = materialize(
            self._tiles(
                fingerprints.select("fingerprint").distinct(),
                approx_distinct // self.bin_size + 1,
            )
        )
        tile_keys = tiles.select(col("tile").alias("left"))
        right_popcount = explode(
            sequence(col("left.ones"), col("left.ones") + self.radius)
        )
        pairs = tile_keys.select(
            "left", "left.part", "left.bin", right_popcount.alias("ones")
        ).join(
            tiles.select(
                col("tile").alias("right"), "tile.part", "tile.bin", "tile.ones"
            ),
            ["part", "bin", "ones"],
        )
        # Pair the tile keys before joining their members, so the pairs of a skewed bin are spread across all tasks.
        pairs = pairs.filter(col("left") <= col("right"))
        with_members = pairs.join(tiles.toDF("left", "lefts"), "left").join(
            tiles.toDF("right", "rights"), "right"
        )
        return map_partition_batches(
            with_members.select("lefts", "rights"),
            self._compare_tiles,
            "left bigint, right bigint",
        )

    def _tiles(self, fingerprints: DataFrame, num_bins: int) -> DataFrame:
        fingerprint = col("fingerprint")
        bounds = [64 * i // (self.radius + 1) for i in range(self.radius + 2)]
        bands = [
            shiftrightunsigned(shiftleft(fingerprint, low), 64 - high + low)
            for low, high in pairwise(bounds)
        ]
        binned = fingerprints.select(
            fingerprint,
            bit_count(fingerprint).alias("ones"),
            posexplode(
                array(*(pmod(xxhash64(band), lit(num_bins)) for band in bands))
            ).alias("part", "bin"),
        )
        group_keys = ["part", "bin", "ones"]
        tile_counts = binned.groupBy(*group_keys).agg(
            ceil(count("*") / self.tile_size).alias("slices")
        )
        tile_key = struct(
            *group_keys, pmod(F.hash(fingerprint), col("slices")).alias("slice")
        )
        return (
            skew_aware_join(binned, tile_counts, group_keys)
            .groupBy(tile_key.alias("tile"))
            .agg(collect_list(fingerprint).alias("members"))
        )

    def _compare_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for tile_pair in zip(batch["lefts"], batch["rights"], strict=True):
                left, right = (tile.values.to_numpy() for tile in tile_pair)
                within_radius = (
                    np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                    <= self.radius
                )
                left_indices, right_indices = np.divmod(
                    np.flatnonzero(within_radius), len(right)
                )
                if len(left_indices):
                    edges.append(
                        _spanning_edges(
                            np.array([left[left_indices], right[right_indices]])
                        )
                    )
            yield np.concatenate(edges, axis=1)


def _spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` to a spanning forest that links each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while ((edge_roots := roots[endpoints.reshape(2, -1)])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _with_roots(
    docs: DataFrame, label: Column, settings: SimHash, text_column: str
) -> DataFrame:
    """Return each row's ``label``, ``fingerprint`` and ``root``, the smallest fingerprint in its component."""
    spark = docs.sparkSession
    fingerprints = map_text_batches(
        spark,
        utf8_bytes(text_column),
        lambda texts: [*map(settings.fingerprint, texts)],
        "bigint",
    )
    hashed = docs.select(label.alias("label"), fingerprints.alias("fingerprint"))
    hashed, metrics = ScratchFolder(spark, "simhash").keep(
        hashed, count=approx_count_distinct("fingerprint")
    )
    roots = connected_components(
        settings.links(hashed, metrics["count"])
    ).withColumnRenamed("node", "fingerprint")
    clustered = skew_aware_join(hashed, roots, ["fingerprint"], "left")
    return materialize(clustered.withColumn("root", coalesce("root", "fingerprint")))


def group_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Identical texts share a component, as do all null, empty and blank texts. ``component_id`` is null only if every id
    in the component is null.
    """
    clustered = _with_roots(docs, col(id_column), settings, text_column)
    component_ids = clustered.groupBy("root").agg(F.min("label").alias("component_id"))
    return skew_aware_join(clustered, component_ids, ["root"]).select(
        col("label").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, with all its columns: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text and then by the remaining columns.
    """
    join_key = document_join_key(docs, id_column, text_column)
    key_column = unused_name("label")
    rank_column = unused_name("turn")
    clustered = _with_roots(docs, join_key, settings, text_column)
    representatives = clustered.groupBy("root").agg(
        F.min(struct(isnull("label.id"), "label"))["label"].alias(key_column)
    )
    tie_breaker = struct(
        *(
            f"`{name.replace('`', '``')}`"
            for name in docs.columns
            if name != text_column
        )
    ).cast("string")
    dedup_window = Window.partitionBy(key_column).orderBy(tie_breaker)
    ranked = docs.withColumn(key_column, join_key).withColumn(
        rank_column, row_number().over(dedup_window)
    )
    return (
        ranked.filter(col(rank_column) == 1)
        .join(representatives, key_column, "left_semi")
        .drop(key_column, rank_column)
    )
