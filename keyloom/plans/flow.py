"""Steps and flows, with dependencies inferred from input and output names."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from graphlib import CycleError, TopologicalSorter
from typing import Any, Literal, Self

from keyloom.errors import FlowError
from keyloom.plans.parameters import is_parameter
from keyloom.plans.reach import shortest_path_lengths, build_adjacency_list

Names = Collection[str] | None


def pass_on(value: Any) -> Any:
    """Return ``value`` unchanged, for steps that only copy data between datasets, formats or partition keys."""
    return value


@dataclass(frozen=True)
class Step:
    """A function with named inputs and outputs.

    The function receives its inputs in order, excluding signals. It returns a single value for one data output, or
    for multiple outputs either a tuple in output order or a dict keyed by name.

    The remaining options apply to steps with partitioned inputs and outputs:

    - ``per_key`` calls the function once per non-empty key with plain DataFrames, so it need not handle partitioning.
    - ``whole_inputs`` lists partitioned inputs to read in full. Others are pruned to the keys being processed.
    - ``on_unmapped`` handles rows whose key has no target: raise an ``error``, or ``drop`` them and log the count.
    - ``row_by_row`` declares that the function does not shuffle, so its result can be written without repartitioning.
    """

    name: str
    function: Callable[..., Any]
    inputs: Sequence[str] = ()
    outputs: Sequence[str] = ()
    tags: Sequence[str] = ()
    flow_name: str = "default"
    per_key: bool = False
    whole_inputs: Sequence[str] = ()
    on_unmapped: Literal["error", "drop"] = "error"
    row_by_row: bool = False

    def __post_init__(self):
        if any(
            isinstance(names, str)
            for names in (self.inputs, self.outputs, self.tags, self.whole_inputs)
        ):
            raise FlowError(
                f"the inputs, outputs and tags of {self.name} must be lists of names"
            )
        if self.on_unmapped not in ("error", "drop"):
            raise FlowError(
                f"on_unmapped of {self.name} must be 'error' or 'drop', not {self.on_unmapped!r}"
            )

    @property
    def dataset_inputs(self) -> list[str]:
        """The inputs that are not parameters."""
        return [name for name in self.inputs if not is_parameter(name)]

    @property
    def namespace(self) -> str:
        """The part of the step name before the last dot."""
        return self.name.rpartition(".")[0]


class Flow:
    """A directed acyclic graph (DAG) of steps with unique names and outputs."""

    def __init__(self, steps: Iterable[Step]):
        steps = list(steps)
        _check_no_duplicates("steps are named", (step.name for step in steps))
        _check_no_duplicates(
            "steps write", (name for step in steps for name in step.outputs)
        )
        self.steps = {step.name: step for step in steps}
        self.producers = {name: step for step in steps for name in step.outputs}
        self._needs = {
            s.name: [self.producers[n].name for n in s.inputs if n in self.producers]
            for s in steps
        }
        self.layers = self._layers()

    def __iter__(self) -> Iterator[Step]:
        """Iterate over the steps in topological order."""
        return (step for layer in self.layers for step in layer)

    def __add__(self, other: Self) -> Self:
        return type(self)([*self, *other])

    @property
    def free_inputs(self) -> set[str]:
        """The datasets that the flow reads but does not write."""
        return {
            name
            for step in self
            for name in step.dataset_inputs
            if name not in self.producers
        }

    @property
    def datasets(self) -> set[str]:
        """The datasets that the flow reads or writes."""
        return self.free_inputs | self.producers.keys()

    def namespaced(self, namespace: str, tags: Sequence[str] = ()) -> Self:
        """Return a copy with steps and outputs prefixed by ``namespace`` and ``tags`` added. Free inputs are shared."""

        def add_namespace(names: Sequence[str]) -> list[str]:
            return [
                f"{namespace}.{name}" if name in self.producers else name
                for name in names
            ]

        return type(self)(
            replace(
                step,
                name=f"{namespace}.{step.name}",
                inputs=add_namespace(step.inputs),
                outputs=add_namespace(step.outputs),
                whole_inputs=add_namespace(step.whole_inputs),
                tags=[*step.tags, *tags],
            )
            for step in self
        )

    def select(
        self,
        *,
        flows: Names = None,
        names: Names = None,
        tags: Names = None,
        namespaces: Names = None,
        from_steps: Names = None,
        to_steps: Names = None,
        from_inputs: Names = None,
        to_outputs: Names = None,
    ) -> Self:
        """Return a flow of the steps that match at least one value of every given criterion.

        ``from_*`` also selects all downstream steps, and ``to_*`` all upstream steps. A value that matches no step
        raises ``FlowError``, as does an empty selection, since both are usually mistakes.
        """
        downstream = build_adjacency_list(
            (dep, name) for name, deps in self._needs.items() for dep in deps
        )
        criteria = [
            (flows, lambda step, value: step.flow_name == value, {}),
            (names, lambda step, value: step.name == value, {}),
            (tags, lambda step, value: value in step.tags, {}),
            (namespaces, lambda step, value: step.name.startswith(f"{value}."), {}),
            (from_steps, lambda step, value: step.name == value, downstream),
            (to_steps, lambda step, value: step.name == value, self._needs),
            (from_inputs, lambda step, value: value in step.inputs, downstream),
            (to_outputs, lambda step, value: value in step.outputs, self._needs),
        ]
        selected = set(self.steps)
        for values, predicate, adjacency in criteria:
            if values is not None:
                selected &= shortest_path_lengths(
                    self._matching(values, predicate), adjacency
                ).keys()
        if not selected:
            raise FlowError("no step meets all the criteria of the selection")
        return type(self)(step for step in self if step.name in selected)

    def _matching(
        self, values: Collection[str], predicate: Callable[[Step, str], bool]
    ) -> list[str]:
        names = []
        for value in [values] if isinstance(values, str) else values:
            matches = [step.name for step in self if predicate(step, value)]
            if not matches:
                raise FlowError(f"no step matches {value!r}")
            names += matches
        return names

    def _layers(self) -> list[list[Step]]:
        sorter = TopologicalSorter(self._needs)
        try:
            sorter.prepare()
        except CycleError as error:
            raise FlowError(
                f"these steps depend on each other: {error.args[1]}"
            ) from None
        layers = []
        while ready := sorter.get_ready():
            layers.append([self.steps[name] for name in ready])
            sorter.done(*ready)
        return layers


def _check_no_duplicates(description: str, names: Iterable[str]) -> None:
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise FlowError(f"several {description} {duplicates}")
