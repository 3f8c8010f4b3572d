"""Resolve the partition keys to read and write for a step with partitioned inputs and outputs."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import Self

from keyloom.errors import FlowError
from keyloom.operators.routing import KeyMapping
from keyloom.plans.catalog import Catalog
from keyloom.plans.flow import Step


@dataclass(frozen=True)
class Fanout:
    """A step's primary input (``lead``), whose keys it runs for, and the key mapping to each partitioned output.

    ``companions`` holds the secondary inputs that are read by key, each with its explicit mappings to the outputs.
    """

    lead: str
    mappings: Mapping[str, KeyMapping]
    companions: Mapping[str, Mapping[str, KeyMapping]]

    @classmethod
    def of(cls, step: Step, catalog: Catalog) -> Self | None:
        """Build the fan-out of ``step`` over its first partitioned input, or return ``None`` if it runs unpartitioned.

        Mixing partitioned and unpartitioned outputs is rejected: a launch for a subset of keys could not write both.
        """
        outputs = [name for name in step.outputs if not catalog.is_signal(name)]
        partitioned = [name for name in outputs if catalog.is_partitioned(name)]
        if partitioned and partitioned != outputs:
            raise FlowError(
                f"{step.name} mixes the partitioned outputs {partitioned} with plain ones"
            )
        keyed_inputs = [
            name
            for name in step.inputs
            if catalog.is_partitioned(name) and name not in step.whole_inputs
        ]
        if not keyed_inputs or not partitioned:
            if step.per_key:
                raise FlowError(
                    f"{step.name} can only run per key between partitioned datasets"
                )
            return None
        primary_input, *secondary_inputs = dict.fromkeys(keyed_inputs)
        secondary_mappings = {
            source: {
                name: catalog.mapping(source, name)
                for name in partitioned
                if catalog.has_mapping(source, name)
            }
            for source in secondary_inputs
        }
        return cls(
            primary_input,
            {name: catalog.mapping(primary_input, name) for name in partitioned},
            secondary_mappings,
        )

    def keys_in(self, name: str, keys: Collection[str]) -> set[str] | None:
        """Return the keys to read from input ``name`` for the primary input's ``keys``, or ``None`` for a full read.

        An input with explicit mappings uses the keys that map to the same targets; otherwise it uses ``keys`` as is.
        """
        if name != self.lead and name not in self.companions:
            return None
        if not (input_mappings := self.companions.get(name)):
            return set(keys)
        targets = self.targets(keys)
        return {
            key
            for output, mapping in input_mappings.items()
            for key in mapping.into(targets[output]).mapped
        }

    def targets(self, keys: Collection[str]) -> dict[str, list[str]]:
        """Return the partition keys overwritten in each output when the step runs for ``keys``."""
        return {
            name: mapping.reached_from(keys) for name, mapping in self.mappings.items()
        }

    def with_siblings(self, keys: Iterable[str]) -> set[str]:
        """Expand ``keys`` with all keys that share a target, since rebuilding a partition requires all its sources."""
        keys = set(keys)
        return keys.union(
            *(
                self.mappings[name].into(targets).mapped
                for name, targets in self.targets(keys).items()
            )
        )
