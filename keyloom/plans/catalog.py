"""Data catalog that resolves the dataset names used in a flow."""

from collections.abc import Iterable, Mapping
from typing import Any, Self

from keyloom.errors import DeclarationError
from keyloom.operators.routing import KeyMapping
from keyloom.sources.datasets import Dataset, MemoryDataset, Signal
from keyloom.sources.partitioned import DeclaredKeyDataset


class Catalog:
    """Registry of datasets by name and key mappings by ``(upstream, downstream)`` name pair."""

    def __init__(
        self,
        datasets: Mapping[str, Dataset],
        mappings: Mapping[tuple[str, str], KeyMapping] | None = None,
    ):
        self._datasets = dict(datasets)
        self._mappings = dict(mappings or {})
        if invalid_pairs := [
            pair
            for pair, mapping in self._mappings.items()
            if not isinstance(mapping, KeyMapping)
        ]:
            raise DeclarationError(
                f"the mappings of {invalid_pairs} must list their keys, as a KeyMapping"
            )

    def __getitem__(self, name: str) -> Dataset:
        return self._datasets[name]

    def load(self, name: str) -> Any:
        """Load a dataset by name."""
        return self[name].load()

    def covering(self, names: Iterable[str]) -> Self:
        """Return a copy with a new in-memory dataset for each unregistered name in ``names``."""
        return type(self)(
            {name: MemoryDataset() for name in names} | self._datasets, self._mappings
        )

    def mapping(self, upstream: str, downstream: str) -> KeyMapping:
        """Return the key mapping between two partitioned datasets, defaulting to the identity mapping."""
        explicit_mapping = self._mappings.get((upstream, downstream))
        return explicit_mapping or KeyMapping.between(
            self[upstream].keys, self[downstream].keys
        )

    def has_mapping(self, upstream: str, downstream: str) -> bool:
        """Return whether a pair of datasets has an explicit key mapping."""
        return (upstream, downstream) in self._mappings

    def is_partitioned(self, name: str) -> bool:
        """Return whether a dataset has declared partition keys."""
        return isinstance(self._datasets.get(name), DeclaredKeyDataset)

    def is_signal(self, name: str) -> bool:
        """Return whether a dataset is a signal, which carries no data."""
        return isinstance(self._datasets.get(name), Signal)

    def is_in_memory(self, name: str) -> bool:
        """Return whether a dataset is held only in memory."""
        return isinstance(self._datasets.get(name), MemoryDataset)
