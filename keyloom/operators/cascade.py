"""Resolve a dataset's downstream partitions and their build order from chained key mappings."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from graphlib import CycleError, TopologicalSorter

from keyloom.errors import FlowError
from keyloom.operators.routing import KeyMapping
from keyloom.plans.reach import shortest_path_lengths, build_adjacency_list

Partition = tuple[str, str]


def _group_by_dataset(partitions: Iterable[Partition]) -> dict[str, list[str]]:
    keys_by_dataset = defaultdict(list)
    for dataset, key in sorted(partitions):
        keys_by_dataset[dataset].append(key)
    return dict(keys_by_dataset)


class DownstreamPartitions:
    """Dependency graph of the partitions derived from the ``keys`` of ``source`` through ``mappings`` between datasets.

    The graph is built from configuration alone. Cyclic partition dependencies raise ``FlowError``.
    """

    def __init__(
        self,
        source: str,
        keys: Iterable[str],
        mappings: Mapping[tuple[str, str], KeyMapping],
    ):
        self.source, self._keys = source, list(keys)
        self._feeds = build_adjacency_list(
            ((upstream, key), (downstream, target_key))
            for (upstream, downstream), mapping in mappings.items()
            for key, target_key in mapping.pairs
        )
        reachable = shortest_path_lengths(
            ((source, key) for key in self._keys), self._feeds
        )
        self._feeders = build_adjacency_list(
            (child, parent)
            for parent in reachable
            for child in self._feeds.get(parent, ())
        )
        try:
            build_order = list(TopologicalSorter(self._feeders).static_order())
        except CycleError as error:
            raise FlowError(
                f"these partitions feed each other in a circle: {error.args[1]}"
            ) from None
        self._levels: dict[Partition, int] = {}
        for partition in build_order:
            self._levels[partition] = max(
                (
                    self._levels[parent] + 1
                    for parent in self._feeders.get(partition, ())
                ),
                default=0,
            )

    def reached_from(self, keys: Iterable[str] | None = None) -> dict[str, list[str]]:
        """Return the keys downstream of the given source ``keys`` (all by default), grouped by dataset."""
        return _group_by_dataset(self._reached(keys))

    def waves(self, keys: Iterable[str] | None = None) -> list[dict[str, list[str]]]:
        """Group the downstream partitions into topological levels. Partitions in a level can be built in parallel."""
        by_level = build_adjacency_list(
            (self._levels[partition], partition) for partition in self._reached(keys)
        )
        return [_group_by_dataset(by_level[level]) for level in sorted(by_level)]

    def feeders(self, dataset: str, keys: Iterable[str]) -> dict[str, KeyMapping]:
        """Return the key mapping from each direct upstream dataset, restricted to the given ``keys`` of ``dataset``."""
        targets_by_upstream = defaultdict(lambda: defaultdict(tuple))
        for key in keys:
            for upstream, upstream_key in self._feeders[dataset, key]:
                targets_by_upstream[upstream][upstream_key] += (key,)
        return {
            upstream: KeyMapping(dict(targets))
            for upstream, targets in targets_by_upstream.items()
        }

    def _reached(self, keys: Iterable[str] | None) -> list[Partition]:
        source_partitions = (
            (self.source, key) for key in (self._keys if keys is None else keys)
        )
        return [
            partition
            for partition in shortest_path_lengths(source_partitions, self._feeds)
            if partition in self._feeders
        ]
