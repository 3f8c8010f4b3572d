"""Assign rows to shards using consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard has virtual nodes on the ring. Keys are assigned in clockwise order, each to the first node at or after its
position whose shard has spare capacity. This gives every key a global rank and every node a contiguous range of ranks.
The range boundaries are derived from the key count per position, a table bounded by the ring size rather than the data
size. The rows themselves are shuffled once, by position, to determine their rank.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from keyloom.llm.columns import unused_name
from keyloom.sources.scratch import ScratchFolder

# A hot position holds more than 1 / _SALT_BUCKETS of all rows, so there are fewer hot positions than salt buckets.
_SALT_BUCKETS = 1024
_MIN_HOT_POSITION_ROWS = 5000


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring of ``2 ** bits`` positions, with ``virtual_nodes`` for each of the ``shards``.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. Without slack, shard sizes differ by at
    most one. Increasing the slack or the node count reduces how many rows move when a shard is added. There should be
    several times more positions than nodes.
    """

    shards: int
    slack: float = 0.0
    virtual_nodes: int = 256
    bits: int = 16

    def __post_init__(self) -> None:
        if (
            self.shards < 1
            or self.virtual_nodes < 1
            or self.slack < 0
            or not 1 <= self.bits <= 24
        ):
            raise ValueError(f"not a usable ring: {self}")

    def position(self, *key: Column | str) -> Column:
        """Hash a key to its position on the ring."""
        return shiftrightunsigned(xxhash64(*key), 64 - self.bits).cast("int")

    def capacity(self, shard: Column, total_rows: int) -> Column:
        """Return the maximum number of rows a shard may hold out of ``total_rows``."""
        if self.slack:
            return ceil(lit((1 + self.slack) * total_rows / self.shards))
        return (shard < total_rows % self.shards).cast(
            "bigint"
        ) + total_rows // self.shards


def _build_ring_layout(df: DataFrame, ring: HashRing, key: Sequence[str]) -> DataFrame:
    """Return the occupied positions and virtual nodes, with the cumulative key count at each as ``arrived``."""
    key_counts = df.groupBy(ring.position(*key).alias("position")).agg(
        count("*").alias("keys")
    )
    shard = expr(f"id DIV {ring.virtual_nodes}")
    replica = col("id") % ring.virtual_nodes
    nodes = df.sparkSession.range(
        ring.shards * ring.virtual_nodes, numPartitions=1
    ).select(
        ring.position(shard, replica).alias("position"),
        lit(0).alias("keys"),
        shard.cast("int").alias("shard"),
    )
    ring_window = Window.orderBy("position", asc_nulls_first("shard"))
    return key_counts.unionByName(nodes, allowMissingColumns=True).withColumn(
        "arrived", F.sum("keys").over(ring_window)
    )


def _compute_shard_end_ranks(
    nodes: DataFrame, ring: HashRing, total_rows: int
) -> DataFrame:
    """Return each shard's exclusive end rank: the total number of keys assigned once it has received its last key."""

    def visit_node(state: Column, node: Column) -> Column:
        num_assigned = least(node.arrived - state.placed, state.shards[node.shard].room)
        updated = struct(
            (state.shards[node.shard].room - num_assigned).alias("room"),
            (state.placed + num_assigned).alias("closes"),
        )
        shards = transform(
            state.shards,
            lambda entry, shard: when(shard == node.shard, updated).otherwise(entry),
        )
        return when(
            num_assigned > 0,
            struct(updated.closes.alias("placed"), shards.alias("shards")),
        ).otherwise(state)

    zero = lit(0).cast("bigint")
    initial_shards = transform(
        sequence(lit(0), lit(ring.shards - 1)),
        lambda shard: struct(
            ring.capacity(shard, total_rows).alias("room"), zero.alias("closes")
        ),
    )
    sorted_nodes = sort_array(
        collect_list(struct("lap", "position", "shard", "arrived"))
    )
    final_state = aggregate(
        sorted_nodes,
        struct(zero.alias("placed"), initial_shards.alias("shards")),
        visit_node,
    )
    return nodes.agg(final_state.shards.closes.alias("closes")).select(
        posexplode_outer("closes").alias("shard", "closes")
    )


def _compute_rank_ranges(
    layout: DataFrame, ring: HashRing, total_rows: int
) -> DataFrame:
    """Return each range's starting ``rank``, its ``shard``, and the offset that converts a rank to a slot."""
    # Keys still unassigned at the end of the ring wrap around for a second pass.
    nodes = layout.filter("shard IS NOT NULL").withColumn("lap", explode(lit([0, 1])))
    nodes = nodes.withColumn(
        "arrived", when(col("lap") == 0, col("arrived")).otherwise(total_rows)
    )
    sort_columns = ["lap", "position", "shard"]
    running_window = Window.orderBy(*sort_columns).rowsBetween(
        Window.unboundedPreceding, 0
    )
    nodes = nodes.join(_compute_shard_end_ranks(nodes, ring, total_rows), "shard")
    nodes = nodes.withColumn(
        "placed", F.max(least("arrived", "closes")).over(running_window)
    )
    ranges = nodes.withColumn(
        "rank", lag("placed", 1, 0).over(Window.orderBy(*sort_columns))
    ).filter("placed > rank")
    shard_load = F.sum(col("placed") - col("rank")).over(
        Window.partitionBy("shard").orderBy("rank")
    )
    return ranges.select("rank", "shard", (shard_load - col("placed")).alias("to_slot"))


def _build_shard_lookup(
    layout: DataFrame, ring: HashRing, total_rows: int
) -> DataFrame:
    """Map each ``first`` to ``last`` range of keys at a ``position`` to its ``shard`` and starting slot."""
    positions = layout.filter("shard IS NULL").select(
        "position", (col("arrived") - col("keys")).alias("rank")
    )
    boundaries = positions.withColumn("origin", col("rank")).unionByName(
        _compute_rank_ranges(layout, ring, total_rows), allowMissingColumns=True
    )
    window = Window.orderBy("rank")
    forward_filled = {
        name: last(name, ignorenulls=True).over(window)
        for name in ("position", "origin", "shard", "to_slot")
    }
    boundaries = boundaries.withColumns(
        {**forward_filled, "next": lead("rank", 1, total_rows).over(window)}
    ).filter("next > rank")
    return boundaries.select(
        "position",
        (col("rank") - col("origin")).alias("first"),
        (col("next") - col("origin") - 1).alias("last"),
        "shard",
        (col("rank") + col("to_slot")).alias("first_slot"),
    )


def _salt_shard_lookup(lookup: DataFrame, hot_rows: DataFrame) -> DataFrame:
    """Expand hot positions in the lookup per salt bucket (``lane``), with bounds relative to the bucket's first key."""
    offset = F.sum("count").over(Window.partitionBy("position").orderBy("lane")) - col(
        "count"
    )
    salt_offsets = (
        hot_rows.groupBy("position", "lane").count().withColumn("ahead", offset)
    )
    entries = lookup.join(salt_offsets, "position", "left").fillna(0, ["lane", "ahead"])
    bounds = ((col(name) - col("ahead")).alias(name) for name in ("first", "last"))
    return entries.select("position", "lane", struct(*bounds, "shard", "first_slot"))


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    *,
    key: Sequence[str] = ("doc_id",),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous 0-based index within that shard.

    The result depends only on the ``key`` and ``ties`` columns, not on the physical layout of the input. Null is
    treated as a regular key. Rows with the same key each get a slot and overflow like any other rows. Pass tie-breaker
    columns as ``ties`` to make their order deterministic and to spread a hot key across many tasks.
    """
    layout, metrics = ScratchFolder(df.sparkSession, "ring").keep(
        _build_ring_layout(df, ring, key), total=F.sum("keys")
    )
    hot_positions = layout.filter(
        col("keys") > max(metrics["total"] // _SALT_BUCKETS, _MIN_HOT_POSITION_ROWS)
    )
    position_column, salt_column, index_column, entry_column = map(
        unused_name, ("position", "lane", "turn", "entry")
    )
    is_hot = col(position_column).isin(
        hot_positions.agg(collect_list("position")).first()[0]
    )
    salted = df.withColumn(position_column, ring.position(*key))
    salted = salted.withColumn(
        salt_column,
        when(is_hot, pmod(F.hash(*key, *ties), lit(_SALT_BUCKETS))).otherwise(0),
    )
    hot_rows = (
        salted.filter(is_hot)
        .select(position_column, salt_column)
        .toDF("position", "lane")
    )
    lookup = _salt_shard_lookup(
        _build_shard_lookup(layout, ring, metrics["total"]), hot_rows
    ).toDF(position_column, salt_column, entry_column)

    entry = col(entry_column)
    salted = salted.withColumn(
        index_column,
        row_number().over(
            Window.partitionBy(position_column, salt_column).orderBy(*key, *ties)
        )
        - 1,
    )
    assigned = salted.join(lookup, [position_column, salt_column]).filter(
        col(index_column).between(entry["first"], entry["last"])
    )
    output_columns = {
        "shard": entry["shard"],
        "slot": entry["first_slot"] + col(index_column) - entry["first"],
    }
    return assigned.withColumns(output_columns).drop(
        position_column, salt_column, index_column, entry_column
    )
