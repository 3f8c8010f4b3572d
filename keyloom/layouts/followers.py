"""Aggregates over the current rows of a change table, maintained incrementally from its change feed.

An update retracts the row's old values from its previous group and adds the new ones. Unlike append-only aggregates,
the totals therefore stay correct when rows move between keys or groups.

The totals are themselves stored in a change table, with one row per source partition and group. A refresh writes only
the groups whose sums changed and checkpoints its source position in the same commit. It is therefore safe to interrupt
or retry at any point, and can run after every source batch or after any number of them.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull
from pyspark.sql.types import DataType, DecimalType, IntegralType, LongType, StructField

from keyloom.errors import ConcurrentWriteError, DeclarationError, SchemaError
from keyloom.functions.keys import KEY
from keyloom.layouts.changes import SIGN, ChangeFeed, ChangeTable
from keyloom.layouts.parts import HOME
from keyloom.operators.versions import keep_latest
from keyloom.sources.scratch import ScratchFolder

ROW_COUNT = "row_count"

_GROUP, _AS_OF = "_group", "_as_of"
_IDS = [_GROUP, KEY]
_MAX_DECIMAL_PRECISION = 38


def _sum_type(field: StructField) -> DataType:
    if isinstance(field.dataType, IntegralType):
        return LongType()
    if isinstance(field.dataType, DecimalType):
        return DecimalType(_MAX_DECIMAL_PRECISION, field.dataType.scale)
    raise SchemaError(
        f"{field.name} must be an integer or a decimal, as only those can be taken back exactly"
    )


class FollowingTotals:
    """Maintains ``row_count`` and the sums of ``measures`` over the current rows of ``source``, per ``group_by`` group.

    Each measure is a row-level expression, and nulls count as zero. ``transform`` may first filter, route or otherwise
    modify individual rows. It must be deterministic and pass through unknown columns. After changing it or the
    measures, rebuild the totals at a new path.
    """

    def __init__(
        self,
        source: ChangeTable,
        path: str,
        group_by: Sequence[str],
        measures: Mapping[str, Column],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        if (
            not group_by
            or {KEY, *group_by} & set(measures)
            or ROW_COUNT in (*group_by, *measures)
        ):
            raise DeclarationError(
                f"totals need columns to group by, and distinct names other than {ROW_COUNT}"
            )
        self.source = source
        self._by = list(group_by)
        self._amounts = measures
        self._prepare = transform
        self._names = [ROW_COUNT, *measures]
        self._stored = ChangeTable(source.spark, path, _IDS, _AS_OF, source.upkeep)

    def followed(self) -> int:
        """Return the last processed source commit, or 0 before the first refresh."""
        return self._stored.notes().get("followed", 0)

    def load(self) -> DataFrame:
        """Load the totals as of the last refresh, excluding groups with no remaining rows."""
        grouped = (
            self._stored.read().select(f"{_GROUP}.*", *self._names).groupBy(self._by)
        )
        return grouped.agg(*self._sums()).filter(col(ROW_COUNT) > 0)

    def refresh(self) -> int:
        """Apply new source commits and return the number of aggregate rows written."""
        checkpoint = self.followed()
        latest_commit = self.source.last_commit()
        if checkpoint > latest_commit:
            raise ConcurrentWriteError(
                f"the totals stand at commit {checkpoint}, but {self.source.path} only at {latest_commit}"
            )
        if checkpoint == latest_commit:
            return 0
        feed = self.source.changes_since(checkpoint)
        with ScratchFolder(self.source.spark, "gains") as scratch:
            totals_df, _ = scratch.keep(self._gains(feed))
            if checkpoint:
                previous_df = keep_latest(
                    self._stored.versions_of(totals_df), _IDS, _AS_OF
                ).drop(_AS_OF)
                totals_df = (
                    totals_df.unionByName(previous_df).groupBy(_IDS).agg(*self._sums())
                )
            return self._stored.merge(
                totals_df.withColumn(_AS_OF, lit(feed.commit)),
                {"followed": feed.commit},
            )

    def _sums(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in self._names]

    def _gains(self, feed: ChangeFeed) -> DataFrame:
        """Compute the net delta for each aggregate row that the feed changes."""
        measure_exprs = (
            expr.alias(name)
            for name, expr in {ROW_COUNT: lit(1), **self._amounts}.items()
        )
        df = self._prepare(feed.rows).select(
            struct(*self._by).alias(_GROUP), col(HOME).alias(KEY), SIGN, *measure_exprs
        )

        def apply_sign(name: str) -> Column:
            amount = zeroifnull(name).cast(_sum_type(df.schema[name]))
            return when(col(SIGN) > 0, amount).otherwise(-amount).alias(name)

        deltas_df = df.select(*_IDS, *map(apply_sign, self._names))
        if feed.restated and self._stored.is_stored():
            stale_totals_df = self._stored.read(feed.restated)
            deltas_df = deltas_df.union(
                stale_totals_df.select(*_IDS, *(-col(name) for name in self._names))
            )
        return (
            deltas_df.groupBy(_IDS)
            .agg(*self._sums())
            .filter(reduce(or_, (col(name) != 0 for name in self._names)))
        )
