"""Execute a single step: load its inputs, call its function and save its outputs, with hooks around each phase.

A step between partitioned datasets is called either once for all its keys, with a ``partition_key`` column that it
must preserve, or once ``per_key`` without that column. Either way, Spark fans out the work in one job, and each output
is then routed by its own key mapping.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from keyloom.errors import FlowError, UnmappedKeyError
from keyloom.functions.keys import KEY, UPSTREAM_KEY, has_key, lacks_key
from keyloom.operators.per_key import (
    count_per_key,
    union_partitions,
    drop_partition_key,
)
from keyloom.operators.routing import route
from keyloom.plans.catalog import Catalog
from keyloom.plans.fanout import Fanout
from keyloom.plans.flow import Step
from keyloom.plans.hooks import Hooks, call_hooks
from keyloom.plans.parameters import is_parameter, get_parameter
from keyloom.plans.threads import run_concurrently
from keyloom.sources.lookups import collect_bounded
from keyloom.sources.scratch import ScratchFolder

# The partition keys a step processes. An unpartitioned step has the single key ``None``.
Keys = Sequence[str | None]


class BoundStep:
    """A step bound to its datasets and parameters. Construction validates the bindings without reading data.

    ``terminal_outputs`` are the outputs that no downstream step will evaluate. The in-memory ones are materialized
    here, so that lazy evaluation cannot let a run succeed before its work is done.
    """

    def __init__(
        self,
        spark: SparkSession,
        step: Step,
        catalog: Catalog,
        parameters: Mapping[str, Any],
        hooks: Sequence[Hooks],
        terminal_outputs: Collection[str],
    ):
        self.spark = spark
        self.step = step
        self.catalog = catalog
        self.hooks = hooks
        self.unread = terminal_outputs
        self.fanout = Fanout.of(step, catalog)
        self.parameters = {
            name: get_parameter(parameters, name)
            for name in step.inputs
            if is_parameter(name)
        }

    def call(self, keys: Keys) -> list[dict]:
        """Run the step for ``keys`` and return its ``materialized`` and ``stranded`` (unmapped rows) events."""
        step = self.step
        input_keys = self.fanout.with_siblings(keys) if self.fanout else ()
        outputs = (
            self._compute_each(input_keys)
            if step.per_key
            else self._compute(input_keys)
        )

        # Validate every output before saving any, so that a validation error cannot cause a partial update.
        unmapped_events = [
            self._stranded(name, df, keys)
            for name, df in outputs.items()
            if self.fanout
        ]
        for name, value in outputs.items():
            call_hooks(self.hooks, "before_save", step, name, value)
        save_events = run_concurrently(
            self.spark,
            (partial(self._save, name, value, keys) for name, value in outputs.items()),
        )
        signal_events = [
            self._signals(name, keys) for name in step.outputs if name not in outputs
        ]

        metadata = {
            name: text
            for hook in self.hooks
            for name, text in hook.annotate(step).items()
        }
        base_event = {
            "event_type": "materialized",
            "step_name": step.name,
            "metadata": metadata,
        }
        return [
            base_event | event
            for events in unmapped_events + save_events + signal_events
            for event in events
        ]

    def _with_data(self, names: Sequence[str]) -> list[str]:
        return [name for name in names if not self.catalog.is_signal(name)]

    def _compute(self, keys: Collection[str]) -> dict[str, Any]:
        names = self._with_data(self.step.inputs)
        inputs = {name: self._load(name, keys) for name in names}
        call_hooks(self.hooks, "before_step", self.step, inputs)
        outputs = self._by_name(self.step.function(*(inputs[name] for name in names)))
        call_hooks(self.hooks, "after_step", self.step, outputs)
        return outputs

    def _compute_each(self, keys: Collection[str]) -> dict[str, DataFrame]:
        available_keys = (
            key
            for key in self.catalog[self.fanout.lead].available_keys()
            if key in keys
        )
        results = {key: self._compute([key]) for key in available_keys} or {
            None: self._compute([])
        }
        return {
            name: union_partitions(
                {key: outputs[name] for key, outputs in results.items()}
            )
            for name in self.fanout.mappings
        }

    def _load(self, name: str, keys: Collection[str]) -> Any:
        if name in self.parameters:
            return self.parameters[name]
        call_hooks(self.hooks, "before_load", self.step, name)
        dataset = self.catalog[name]
        input_keys = self.fanout.keys_in(name, keys) if self.fanout else None
        value = (
            dataset.load()
            if input_keys is None
            else dataset.load(input_keys.intersection(dataset.keys))
        )
        call_hooks(self.hooks, "after_load", self.step, name, value)
        return (
            drop_partition_key(value)
            if self.step.per_key and input_keys is not None
            else value
        )

    def _by_name(self, result: Any) -> dict[str, Any]:
        """Map the function's return values to output names. Keys of a returned dict may omit the namespace."""
        names = self._with_data(self.step.outputs)
        if len(names) <= 1:
            values = [result] * len(names)
        elif isinstance(result, Mapping) and len(result) == len(names):
            values = [
                result.get(name, result.get(name.rpartition(".")[2])) for name in names
            ]
        else:
            values = result if isinstance(result, tuple | list) else []
        if len(values) != len(names) or any(value is None for value in values):
            raise FlowError(f"{self.step.name} must return a value for each of {names}")
        return dict(zip(names, values, strict=True))

    def _stranded(self, name: str, df: DataFrame, keys: Keys) -> list[dict]:
        """Return an event for each key with rows but no target partition, or raise if the step may not drop them."""
        unmapped_keys = set(keys).difference(self.fanout.mappings[name].mapped)
        row_counts = (
            dict(collect_bounded(count_per_key(df.filter(has_key(unmapped_keys)))))
            if unmapped_keys
            else {}
        )
        if row_counts and self.step.on_unmapped == "error":
            raise UnmappedKeyError(
                f"{self.step.name} has rows for {sorted(row_counts)}, which have no target in {name}"
            )
        event = {"event_type": "stranded", "dataset_name": name}
        return [
            event | {"upstream_key": key, "row_count": row_count}
            for key, row_count in row_counts.items()
        ]

    def _save(self, name: str, value: Any, keys: Keys) -> list[dict]:
        dataset = self.catalog[name]
        if self.fanout:
            write_stats = self._save_routed(name, value, keys)
        elif self.catalog.is_partitioned(name):
            previous_keys = dataset.available_keys()
            write_stats = self._sizes(name, dataset.save(value))
            cleared_keys = (
                set(previous_keys).difference(dataset.available_keys())
                if previous_keys
                else ()
            )
            write_stats += [
                {"downstream_key": key, "row_count": 0} for key in cleared_keys
            ]
        elif (
            name in self.unread
            and self.catalog.is_in_memory(name)
            and isinstance(value, DataFrame)
        ):
            materialized_df, stats = ScratchFolder(self.spark, "output").keep(
                value, row_count=count("*")
            )
            dataset.save(materialized_df)
            write_stats = [stats]
        else:
            save_result = dataset.save(value)
            write_stats = [
                {"row_count": save_result if isinstance(save_result, int) else None}
            ]
        call_hooks(self.hooks, "after_save", self.step, name, value)
        return [{"dataset_name": name, **stats} for stats in write_stats]

    def _save_routed(self, name: str, df: DataFrame, keys: Keys) -> list[dict]:
        """Overwrite the target partitions of ``keys`` and return their row counts, with 0 for newly emptied ones."""
        dataset = self.catalog[name]
        target_keys = self.fanout.targets(keys)[name]
        mapping = self.fanout.mappings[name].into(target_keys)
        # Exclude keys that were loaded but do not map to these targets. Any other unmapped key was introduced by the
        # step function: it is kept without a target, which fails the write.
        excluded_keys = self.fanout.with_siblings(keys).difference(mapping.mapped)
        routed_df = route(
            df.filter(lacks_key(excluded_keys)), mapping, on_unmapped="keep"
        )
        previous_keys = set(dataset.available_keys())
        written_keys = dataset.rebuild(
            routed_df, target_keys, rebalance=not self.step.row_by_row
        )
        cleared_pairs = mapping.into(previous_keys.difference(written_keys)).pairs
        cleared_stats = [
            {"upstream_key": key, "downstream_key": target, "row_count": 0}
            for key, target in cleared_pairs
        ]
        return self._sizes(name, written_keys, UPSTREAM_KEY) + cleared_stats

    def _sizes(
        self, name: str, written_keys: Sequence[str], *extra_group_cols: str
    ) -> list[dict]:
        if not written_keys:
            return []
        counts_df = (
            self.catalog[name]
            .load(written_keys)
            .groupBy(KEY, *extra_group_cols)
            .count()
        )
        return [
            row.asDict()
            for row in collect_bounded(
                counts_df.toDF("downstream_key", *extra_group_cols, "row_count")
            )
        ]

    def _signals(self, name: str, keys: Keys) -> list[dict]:
        mappings = self.fanout.mappings.values() if self.fanout else ()
        return [
            {"dataset_name": name, "upstream_key": key, "downstream_key": target}
            for key in keys
            for target in {
                target for mapping in mappings for target in mapping.reached_from([key])
            }
            or [None]
        ]
