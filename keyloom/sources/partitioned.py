"""Datasets that declare their partition keys up front and validate writes against them."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from typing import Literal, get_args

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from keyloom.errors import (
    DeclarationError,
    EmptySaveError,
    UndeclaredKeyError,
    PartitionKeyMismatchError,
)
from keyloom.functions.keys import KEY, UPSTREAM_KEY, has_key, lacks_key
from keyloom.sources import storage
from keyloom.sources.formats import PARQUET, FileFormat
from keyloom.sources.keyed_table import KeyedTable, folder_name
from keyloom.sources.lookups import collect_bounded

OnUndeclared = Literal["error", "drop", "set_aside"]

_REJECTED_ROW_PREFIX = "keyloom refuses a row with "
_MAX_LITERAL_MAP_SIZE = 200


class DeclaredKeyDataset(ABC):
    """A dataset with one table per declared key, loaded as a single DataFrame with a ``partition_key`` column."""

    def __init__(self, keys: Sequence[str]):
        if (
            isinstance(keys, str)
            or not isinstance(keys, Sequence)
            or not all(isinstance(key, str) for key in keys)
        ):
            raise DeclarationError(
                f"partition keys must be a fixed list of texts, not {keys!r}"
            )
        if len(set(keys)) < len(keys):
            raise DeclarationError(f"partition keys must be distinct: {keys!r}")
        self.keys = tuple(keys)

    @abstractmethod
    def load(self, keys: Iterable[str] | None = None) -> DataFrame:
        """Load the rows for the given declared keys (default: all). Keys without a partition produce no rows."""

    @abstractmethod
    def available_keys(self) -> list[str]:
        """Return the declared keys that have a partition, in declaration order."""

    def missing_keys(self) -> list[str]:
        """Return the declared keys that have no partition, in declaration order."""
        available = set(self.available_keys())
        return [key for key in self.keys if key not in available]

    def exists(self) -> bool:
        """Return whether any declared key has a partition."""
        return bool(self.available_keys())

    def choose(self, keys: Iterable[str] | None) -> tuple[str, ...]:
        """Return ``keys`` in declaration order, or all keys if ``None``. Undeclared keys raise an error."""
        if keys is None:
            return self.keys
        selected_keys = {keys} if isinstance(keys, str) else set(keys)
        if undeclared_keys := selected_keys.difference(self.keys):
            raise UndeclaredKeyError(
                f"{self!r} does not declare {sorted(undeclared_keys, key=str)}"
            )
        return tuple(key for key in self.keys if key in selected_keys)

    def key_range(self, first: str, last: str) -> tuple[str, ...]:
        """Return keys from ``first`` to ``last`` inclusive, in declaration order; empty if either is undeclared."""
        if first not in self.keys or last not in self.keys:
            return ()
        return self.keys[self.keys.index(first) : self.keys.index(last) + 1]


class KeyedView(DeclaredKeyDataset):
    """A read-only partitioned view of a table not stored by key. ``rows`` returns the table with its key column."""

    def __init__(self, rows: Callable[[], DataFrame], keys: Sequence[str]):
        super().__init__(keys)
        self._rows = rows

    def __repr__(self) -> str:
        return f"KeyedView({len(self.keys)} keys)"

    def load(self, keys: Iterable[str] | None = None) -> DataFrame:
        """Load the rows for the given declared keys (default: all)."""
        return self._rows().filter(has_key(self.choose(keys)))

    def available_keys(self) -> list[str]:
        """Return the declared keys that have rows, in declaration order."""
        return list(
            self.choose(
                row[KEY] for row in collect_bounded(self.load().select(KEY).distinct())
            )
        )


class PartitionedDataset(KeyedTable, DeclaredKeyDataset):
    """A stored dataset with one partition folder per declared key.

    ``on_undeclared`` controls how ``save`` handles rows with undeclared keys. With ``overwrite_all``, a save overwrites
    the entire dataset; otherwise it overwrites only the partitions present in the input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        file_format: FileFormat = PARQUET,
        *,
        on_undeclared: OnUndeclared = "error",
        overwrite_all: bool = False,
    ):
        KeyedTable.__init__(self, spark, path, schema, file_format)
        DeclaredKeyDataset.__init__(self, keys)
        if on_undeclared not in get_args(OnUndeclared):
            raise DeclarationError(
                f"on_undeclared must be one of {get_args(OnUndeclared)}, not {on_undeclared!r}"
            )
        self.key_count = len(self.keys)
        self.on_undeclared = on_undeclared
        self.overwrite_all = overwrite_all

    def __repr__(self) -> str:
        return f"PartitionedDataset({self.path!r}, {len(self.keys)} keys, {self.file_format.name})"

    def home(self) -> Column:
        """Return each row's key if declared, else null to quarantine the row. The key column itself is unchanged."""
        return when(has_key(self.keys), col(KEY))

    def available_keys(self) -> list[str]:
        """Return the declared keys that have rows, in declaration order. Lists folders without opening any files."""
        folders = self.stored_folders()
        return [
            key
            for key in self.keys
            if (path := self.folder(key)) in folders
            and storage.has_data(self.spark, path)
        ]

    def load(self, keys: Iterable[str] | None = None) -> DataFrame:
        """Load the rows for the given declared keys (default: all), without accessing other partitions."""
        return self.read(self.choose(keys))

    def path_of(self, key: str) -> str:
        """Return the partition path for a declared key, for use by external tools."""
        return self.folder(*self.choose([key]))

    def load_set_aside(self) -> DataFrame:
        """Load the rows that were quarantined because their key was null or undeclared."""
        return self.read([None])

    def save(self, rows: DataFrame) -> list[str]:
        """Write rows partitioned by key and return the declared keys written.

        If no row has a declared key, the save fails and leaves the data unchanged. Quarantined rows replace those
        from the previous save.
        """
        rows = self._conform(rows)
        if self.on_undeclared == "drop":
            rows = rows.filter(has_key(self.keys))

        if self.overwrite_all:
            self._check_before_writing(rows)
            self.overwrite(rows)
            written_keys = set(self.available_keys())
        elif self.on_undeclared == "set_aside":
            self._check_before_writing(rows)
            written_keys = self.replace(rows, [None])
        else:
            written_keys = self._replace_guarded(rows, self.keys, UndeclaredKeyError)
        if not written_keys:
            raise EmptySaveError(f"no row has a key that {self!r} declares")
        return [key for key in self.keys if key in written_keys]

    def rebuild(
        self,
        rows: DataFrame,
        keys: Iterable[str] | None = None,
        *,
        rebalance: bool = True,
    ) -> list[str]:
        """Replace all data for ``keys`` (default: all) with ``rows`` and return the keys that received rows.

        A row with any other key fails the write. Other partitions are never modified.
        """
        rows = self._conform(rows)
        target_keys = self.choose(keys)
        written_keys = self._replace_guarded(
            rows,
            target_keys,
            PartitionKeyMismatchError,
            emptying=target_keys,
            rebalance=rebalance,
        )
        return [key for key in target_keys if key in written_keys]

    def _folder_of(self, partition_key: Column) -> Column:
        # Spark map lookups are linear scans, so they are only faster than hashing each row's key for small maps.
        encoded_names = {
            key: name for key in self.keys if (name := folder_name(key)) != key
        }
        if len(encoded_names) > _MAX_LITERAL_MAP_SIZE:
            return super()._folder_of(partition_key)
        name_map = create_map(
            *(lit(text) for entry in encoded_names.items() for text in entry)
        ).cast("map<string,string>")
        return coalesce(name_map[partition_key], partition_key, lit(folder_name(None)))

    def _check_before_writing(self, rows: DataFrame) -> None:
        keys_df = rows.select(KEY)
        if self.on_undeclared == "error" and (
            invalid_row := keys_df.filter(lacks_key(self.keys)).first()
        ):
            raise UndeclaredKeyError(
                f"{self!r} may not be given the key {invalid_row[KEY]!r}"
            )
        if keys_df.filter(has_key(self.keys)).isEmpty():
            raise EmptySaveError(f"no row has a key that {self!r} declares")

    def _replace_guarded(
        self,
        rows: DataFrame,
        allowed_keys: Sequence[str],
        error_type: type[Exception],
        *,
        emptying: Sequence[str] = (),
        rebalance: bool = True,
    ) -> set[str | None]:
        # Validate keys during the write to avoid an extra pass over the data: an invalid key fails the Spark job
        # before anything is committed.
        key_struct = struct(
            *(name for name in (KEY, UPSTREAM_KEY) if name in rows.columns)
        )
        message = concat(
            lit(_REJECTED_ROW_PREFIX),
            to_json(key_struct, {"ignoreNullFields": "false"}),
        )
        validated_df = rows.withColumn(
            KEY, when(has_key(allowed_keys), col(KEY)).otherwise(raise_error(message))
        )
        try:
            return self.replace(validated_df, emptying, rebalance=rebalance)
        except (PySparkException, Py4JJavaError) as error:
            _, marker, details = str(error).partition(
                f"[USER_RAISED_EXCEPTION] {_REJECTED_ROW_PREFIX}"
            )
            if not marker:
                raise
            raise error_type(
                f"{self!r} may not be given a row with {details.partition(' SQLSTATE')[0]}"
            ) from None
