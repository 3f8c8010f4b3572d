"""Run the steps of a flow in dependency order and record the status of each step and key in the run log."""

import logging
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from keyloom.errors import FlowError, GateClosedError, PartitionFailureError
from keyloom.plans.catalog import Catalog
from keyloom.plans.flow import Flow, Step
from keyloom.plans.hooks import Hooks, call_hooks
from keyloom.plans.run_log import Run, serialize_error
from keyloom.plans.step_io import BoundStep, Keys
from keyloom.plans.threads import MAX_CONCURRENT, run_concurrently

LOGGER = logging.getLogger(__name__)


def run_flow(
    flow: Flow,
    catalog: Catalog,
    run: Run,
    *,
    keys: Mapping[str, Iterable[str]] | None = None,
    hooks: Sequence[Hooks] = (),
    retries: int = 0,
    isolate_keys: bool = False,
    max_concurrent: int = MAX_CONCURRENT,
) -> Catalog:
    """Execute ``flow`` and return the catalog, extended with the in-memory datasets the execution produced.

    ``keys`` maps partitioned input names to the partition keys to process; the selection propagates downstream
    through the key mappings. Work completed by earlier executions of ``run`` is skipped. A failed step is retried up
    to ``retries`` times; its error is then logged and raised once concurrently running steps have finished.

    A step or hook that raises ``PartitionFailureError`` fails only the reported keys. Any other error fails all the
    step's keys, unless ``isolate_keys`` is set: the keys are then bisected to isolate the failures, and the rest
    complete.
    """
    catalog = catalog.covering(flow.datasets)
    if missing := sorted(
        name
        for name in flow.free_inputs
        if catalog.is_in_memory(name) and not catalog[name].exists()
    ):
        raise FlowError(f"{missing} are not stored, and no selected step makes them")
    terminal_outputs = flow.producers.keys() - {
        name for step in flow for name in step.inputs
    }
    steps = {
        step.name: BoundStep(
            run.log.spark, step, catalog, run.parameters, hooks, terminal_outputs
        )
        for step in flow
    }
    execution = _FlowExecution(flow, catalog, run, steps, hooks, retries, isolate_keys)
    execution.execute(execution.chosen_keys(dict(keys or {})), max_concurrent)
    return catalog


@dataclass(frozen=True)
class _FlowExecution:
    flow: Flow
    catalog: Catalog
    run: Run
    steps: Mapping[str, BoundStep]
    hooks: Sequence[Hooks]
    retries: int
    isolate_keys: bool

    def chosen_keys(self, bound_keys: dict[str, Iterable[str]]) -> dict[str, Keys]:
        """Return the partition keys selected for each step, including those already completed."""
        fanouts = {
            name: step.fanout for name, step in self.steps.items() if step.fanout
        }
        if unused := bound_keys.keys() - {fanout.lead for fanout in fanouts.values()}:
            raise FlowError(f"no selected step runs per key of {sorted(unused)}")
        selected_keys = {name: [None] for name in self.steps}
        for name, fanout in fanouts.items():
            selected_keys[name] = self.catalog[fanout.lead].choose(
                bound_keys.get(fanout.lead)
            )
            if fanout.lead in bound_keys:
                bound_keys = fanout.targets(selected_keys[name]) | bound_keys
        return selected_keys

    def execute(self, selected_keys: Mapping[str, Keys], max_concurrent: int) -> None:
        """Run the pending work for ``selected_keys``, recording the run's start and its success or failure."""
        self.run.record(
            [
                {"event_type": "run_start", "gates": self._gates()},
                *self._resets(selected_keys),
            ]
        )
        try:
            call_hooks(self.hooks, "before_run", self.run.run_id)
            self._run_layers(self._work_left(selected_keys), max_concurrent)
            call_hooks(self.hooks, "after_run", self.run.run_id)
        except Exception as error:
            self.run.record(
                [{"event_type": "run_failure", "failure": serialize_error(error)}]
            )
            call_hooks(self.hooks, "on_run_error", self.run.run_id, error)
            raise
        self.run.record([{"event_type": "run_success"}])

    def _resets(self, selected_keys: Mapping[str, Keys]) -> Iterator[dict]:
        """Yield reset events for completed work whose inputs are about to change.

        This happens, for example, when an earlier execution processed different keys.
        """
        stale_datasets = set()
        for step in self.flow:
            completed_keys = [
                key
                for key in selected_keys[step.name]
                if self.run.has_finished(step.name, key)
            ]
            if is_stale := not stale_datasets.isdisjoint(step.inputs):
                yield from (
                    _make_event("step_reset", step, key) for key in completed_keys
                )
            if is_stale or len(completed_keys) < len(selected_keys[step.name]):
                stale_datasets.update(step.outputs)

    def _work_left(self, selected_keys: Mapping[str, Keys]) -> dict[str, Keys]:
        """Return each step's pending keys. A completed step reruns if a downstream step needs its in-memory output."""
        pending_keys, required_datasets = {}, set()
        for step in reversed(list(self.flow)):
            must_rerun = not required_datasets.isdisjoint(step.outputs)
            keys = [
                key
                for key in selected_keys[step.name]
                if must_rerun or not self.run.has_finished(step.name, key)
            ]
            # A step with no keys still runs, so that its outputs have a schema and can be loaded.
            if keys or not selected_keys[step.name]:
                pending_keys[step.name] = keys
                required_datasets.update(
                    filter(self.catalog.is_in_memory, step.dataset_inputs)
                )
        return pending_keys

    def _run_layers(
        self, pending_keys: Mapping[str, Keys], max_concurrent: int
    ) -> None:
        """Run steps layer by layer, caching in-memory DataFrames with multiple consumers until the execution ends."""
        read_counts = Counter(
            name
            for step in self.flow
            if step.name in pending_keys
            for name in step.dataset_inputs
        )
        shared = {
            name
            for name, count in read_counts.items()
            if count > 1 and self.catalog.is_in_memory(name)
        }
        cached_dfs = []
        try:
            for layer in self.flow.layers:
                pending_steps = [step for step in layer if step.name in pending_keys]
                actions = (
                    partial(self._run_step, step, pending_keys[step.name])
                    for step in pending_steps
                )
                run_concurrently(self.run.log.spark, actions, max_concurrent)
                outputs = (
                    self.catalog.load(name)
                    for step in pending_steps
                    for name in shared.intersection(step.outputs)
                )
                cached_dfs += [
                    value.persist() for value in outputs if isinstance(value, DataFrame)
                ]
        finally:
            for df in cached_dfs:
                df.unpersist()

    def _run_step(self, step: Step, keys: Keys) -> None:
        self._pass_gates(step)
        for retries_left in range(self.retries, -1, -1):
            try:
                return self._attempt(step, keys)
            except Exception as error:
                call_hooks(self.hooks, "on_step_error", step, error)
                if not retries_left:
                    raise
                LOGGER.warning("%s failed and is tried again: %s", step.name, error)
                keys = [
                    key
                    for key in keys
                    if key is None or not self.run.has_finished(step.name, key)
                ]

    def _gates(self) -> dict[str, tuple[str, Keys]]:
        """Map each signal emitted in this execution to its producer step and all the keys that step must complete."""
        return {
            name: (
                step.name,
                (
                    self.catalog[fanout.lead].keys
                    if (fanout := self.steps[step.name].fanout)
                    else [None]
                ),
            )
            for name, step in self.flow.producers.items()
            if self.catalog.is_signal(name)
        }

    def _pass_gates(self, step: Step) -> None:
        """Raise ``GateClosedError`` if the producer of an input signal has incomplete keys.

        Once any execution includes the producer, its gate applies for the rest of the run, regardless of which steps
        later executions select.
        """
        for name in filter(self.run.gates.__contains__, step.inputs):
            producer, expected_keys = self.run.gates[name]
            if pending_keys := [
                key for key in expected_keys if not self.run.has_finished(producer, key)
            ]:
                raise GateClosedError(
                    f"{step.name} waits for {name}, which {pending_keys} have not given in this run"
                )

    def _attempt(self, step: Step, keys: Keys) -> None:
        self.run.record(_make_event("step_start", step, key) for key in keys)
        if failures := self._finish_what_can_be(step, keys):
            raise PartitionFailureError(failures)

    def _finish_what_can_be(self, step: Step, keys: Keys) -> dict[str, str]:
        """Run a step for ``keys``, allowing partial success, and return the error message for each failed key."""
        try:
            output_events = self.steps[step.name].call(keys)
        except Exception as error:
            return self._go_on_after(error, step, keys)
        # Write output and success events to one file, so a logged partition is never rewritten and logged twice.
        success_events = [_make_event("step_success", step, key) for key in keys]
        self.run.record(
            success_events
            if self.run.has_finished(step.name)
            else output_events + success_events
        )
        return {}

    def _go_on_after(self, error: Exception, step: Step, keys: Keys) -> dict[str, str]:
        """Isolate the keys that caused ``error`` and run the rest, or re-raise it if they cannot be isolated."""
        fanout = self.steps[step.name].fanout
        reported = (
            error.failures
            if fanout and isinstance(error, PartitionFailureError)
            else {}
        )
        if reported and (
            failed_keys := fanout.with_siblings(reported).intersection(keys)
        ):
            failures = self._fail(
                step,
                error,
                {
                    key: reported.get(key, str(error))
                    for key in keys
                    if key in failed_keys
                },
            )
            remaining_keys = [key for key in keys if key not in failed_keys]
            return failures | (
                self._finish_what_can_be(step, remaining_keys) if remaining_keys else {}
            )

        if not (self.isolate_keys and fanout and keys):
            self._fail(step, error, dict.fromkeys(keys, str(error)))
            raise error
        if len(keys) == 1:
            return self._fail(step, error, {keys[0]: str(error)})
        midpoint = len(keys) // 2
        return self._finish_what_can_be(
            step, keys[:midpoint]
        ) | self._finish_what_can_be(step, keys[midpoint:])

    def _fail(
        self, step: Step, error: Exception, failures: dict[str, str]
    ) -> dict[str, str]:
        self.run.record(
            _make_event(
                "step_failure", step, key, failure=serialize_error(error, failures[key])
            )
            for key in failures
        )
        return failures


def _make_event(event_type: str, step: Step, key: str | None, **fields: object) -> dict:
    return {
        "event_type": event_type,
        "step_name": step.name,
        "upstream_key": key,
        **fields,
    }
