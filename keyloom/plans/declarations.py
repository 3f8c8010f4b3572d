"""Configuration shared by all sites: datasets, partition keys, key mappings and steps."""

from collections import defaultdict
from functools import cached_property, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from keyloom.errors import DeclarationError
from keyloom.operators.routing import KeyMapping
from keyloom.plans.parameters import is_parameter
from keyloom.sources.lookups import collect_bounded
from keyloom.sources.tables import CONFIGURATION_TABLES

OPTIONAL_COLUMNS = {"base_path", "filename_suffix", "group_name"}
FETCHED_WHOLE = 20_000


class Gate(NamedTuple):
    """A signal dataset, its producing steps and the sorted partition keys it waits for."""

    name: str
    producers: list[str]
    keys: list[str]


class ConfigTables:
    """Lazily loaded, cached access to the configuration tables in a directory.

    Collecting them to the driver lets jobs prune partitions and build filters before reading any data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._samples: dict[str, list[Row]] = {}
        self._fetched: dict[tuple, list[Row]] = {}

    def table(self, name: str) -> DataFrame:
        """Read a raw configuration table."""
        return self._spark.read.schema(CONFIGURATION_TABLES[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def _fetch(self, table: str, **filters: str) -> list[Row]:
        """Return the rows matching ``filters``. Large tables are filtered in Spark to avoid collecting every row."""
        if table not in self._samples:
            self._samples[table] = self.table(table).limit(FETCHED_WHOLE + 1).collect()
        if (cache_key := (table, *filters.items())) not in self._fetched:
            if len(self._samples[table]) <= FETCHED_WHOLE:
                rows = [
                    row
                    for row in self._samples[table]
                    if all(row[name] == filters[name] for name in filters)
                ]
            else:
                predicates = (col(name) == value for name, value in filters.items())
                rows = collect_bounded(
                    self.table(table).filter(reduce(and_, predicates, lit(True)))
                )
            null_columns = {
                name
                for row in rows
                for name, value in row.asDict().items()
                if value is None
            }
            if missing_required := sorted(null_columns - OPTIONAL_COLUMNS):
                raise DeclarationError(
                    f"every row of {table} needs a value for {missing_required}"
                )
            self._fetched[cache_key] = rows
        return self._fetched[cache_key]

    @cached_property
    def entries(self) -> dict[str, Row]:
        """Catalog entries by dataset name."""
        return {row.dataset_name: row for row in self._fetch("catalog_entries")}

    @cached_property
    def steps(self) -> list[Row]:
        """The configured steps, sorted by name."""
        return sorted(self._fetch("flow_steps"), key=lambda row: row.step_name)

    @cached_property
    def keys_by_dataset(self) -> dict[str, list[str]]:
        """Partition keys by dataset name, in declared order. Datasets without keys are omitted."""
        keys = defaultdict(list)
        for row in sorted(self._fetch("declared_keys"), key=lambda row: row.key_no):
            keys[row.dataset_name].append(row.partition_key)
        return dict(keys)

    def keys(self, dataset: str) -> list[str]:
        """Return a dataset's partition keys in declared order."""
        return [
            row.partition_key
            for row in sorted(self._fetch("declared_keys", dataset_name=dataset))
        ]

    def entries_between(
        self, upstream: str, downstream: str
    ) -> dict[str, list[str | None]] | None:
        """Return the raw downstream keys for each upstream key, or ``None`` if the datasets have no mapping."""
        rows = self._fetch(
            "key_mappings", upstream_dataset=upstream, downstream_dataset=downstream
        )
        return {row.upstream_key: row.downstream_keys for row in rows} or None

    def mapping(self, upstream: str, downstream: str) -> KeyMapping:
        """Return the key mapping between two datasets, defaulting to the identity mapping."""
        return KeyMapping.between(
            self.keys(upstream),
            self.keys(downstream),
            self.entries_between(upstream, downstream),
        )

    def links(self) -> list[tuple[str, str, str]]:
        """Return all lineage edges as ``(step name, input dataset, output dataset)`` tuples."""

        def get_dataset_names(names: list[str | None]) -> list[str]:
            return [
                name
                for name in dict.fromkeys(names)
                if name is not None and not is_parameter(name)
            ]

        return [
            (step.step_name, source, target)
            for step in self.steps
            for source in get_dataset_names(step.inputs)
            for target in get_dataset_names(step.outputs)
        ]

    def dataset_pairs(self) -> list[tuple[str, str]]:
        """Return the distinct ``(upstream, downstream)`` dataset pairs connected by a step."""
        return list(
            dict.fromkeys((source, target) for _, source, target in self.links())
        )

    def gates(self) -> list[Gate]:
        """Return the signals that wait for keys. Each waits for the declared keys of all its producers' outputs."""
        gates = []
        for name, entry in self.entries.items():
            if entry.dataset_kind == "nothing":
                producers = [step for step in self.steps if name in step.outputs]
                keys = {
                    key
                    for step in producers
                    for output in step.outputs
                    for key in self.keys(output)
                }
                gates.append(
                    Gate(name, [step.step_name for step in producers], sorted(keys))
                )
        return [gate for gate in gates if gate.keys]

    def groups(self) -> dict[str, str]:
        """Return each dataset's group, defaulting to the namespace and flow name of its first producing step."""
        groups = {
            name: entry.group_name
            for name, entry in self.entries.items()
            if entry.group_name is not None
        }
        for step in self.steps:
            *namespaces, _ = step.step_name.split(".")
            for output in step.outputs:
                groups.setdefault(output, "__".join([*namespaces, step.flow_name]))
        return groups
