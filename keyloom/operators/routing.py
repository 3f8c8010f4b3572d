"""Route rows from upstream partition keys to downstream partition keys."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, Self, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from keyloom.errors import DeclarationError, UnmappedKeyError
from keyloom.functions.keys import KEY, UPSTREAM_KEY, has_key, lacks_key
from keyloom.sources.lookups import create_lookup_table

OnUnmapped = Literal["error", "drop", "keep"]


@dataclass(frozen=True)
class KeyMapping:
    """A mapping from each declared upstream key to its downstream keys, both in declaration order."""

    targets: Mapping[str, tuple[str, ...]]

    @classmethod
    def between(
        cls,
        upstream_keys: Iterable[str],
        downstream_keys: Iterable[str],
        entries: Mapping[str, str | Sequence[str | None]] | None = None,
    ) -> Self:
        """Resolve the configured ``entries`` against the declared keys, defaulting to an identity mapping.

        Each entry is a single key or a list of keys. Duplicate and undeclared targets are ignored.
        """
        declared = set(downstream_keys)

        def resolve_targets(key: str) -> tuple[str, ...]:
            entry = key if entries is None else entries.get(key, ())
            candidates = [entry] if isinstance(entry, str) else entry
            return tuple(
                target for target in dict.fromkeys(candidates) if target in declared
            )

        return cls({key: resolve_targets(key) for key in upstream_keys})

    @property
    def pairs(self) -> list[tuple[str, str]]:
        """All (upstream key, downstream key) pairs."""
        return [
            (key, target) for key, targets in self.targets.items() for target in targets
        ]

    @property
    def mapped(self) -> list[str]:
        """The upstream keys that have a target."""
        return [key for key, targets in self.targets.items() if targets]

    @property
    def unmapped(self) -> list[str]:
        """The upstream keys that have no target."""
        return [key for key, targets in self.targets.items() if not targets]

    def first_only(self) -> Self:
        """Return a mapping with only the first target of each key, so no rows are duplicated."""
        return type(self)({key: targets[:1] for key, targets in self.targets.items()})

    def into(self, downstream_keys: Iterable[str]) -> Self:
        """Return the mapping restricted to ``downstream_keys``. Its ``mapped`` keys are their upstream dependencies."""
        selected = set(downstream_keys)
        return type(self)(
            {
                key: tuple(t for t in targets if t in selected)
                for key, targets in self.targets.items()
            }
        )

    def reached_from(self, upstream_keys: Iterable[str]) -> list[str]:
        """Return the distinct targets of the given upstream keys."""
        return list(
            dict.fromkeys(
                target for key in upstream_keys for target in self.targets.get(key, ())
            )
        )


def route(
    df: DataFrame, mapping: KeyMapping, *, on_unmapped: OnUnmapped = "error"
) -> DataFrame:
    """Fan out each row to its downstream keys, preserving the original key in ``upstream_key``.

    Rows from keys that share a target are combined, never overwritten. ``on_unmapped`` controls rows with no target:
    ``error`` raises, ``drop`` discards them, and ``keep`` retains them with a null key. No shuffle is required.
    """
    if on_unmapped not in get_args(OnUnmapped):
        raise DeclarationError(
            f"on_unmapped must be one of {get_args(OnUnmapped)}, not {on_unmapped!r}"
        )
    if on_unmapped == "error" and (
        unmapped_row := df.filter(lacks_key(mapping.mapped)).select(KEY).first()
    ):
        raise UnmappedKeyError(
            f"the key {unmapped_row[KEY]!r} has rows but no downstream key"
        )

    is_mapped = has_key(mapping.mapped)
    keep_unmapped = on_unmapped == "keep"
    source = (df if keep_unmapped else df.filter(is_mapped)).withColumn(
        UPSTREAM_KEY, col(KEY)
    )
    if all(key == target for key, target in mapping.pairs):
        return (
            source.withColumn(KEY, when(is_mapped, col(KEY)))
            if keep_unmapped
            else source
        )
    lookup = create_lookup_table(
        df.sparkSession, mapping.pairs, f"{UPSTREAM_KEY} string, {KEY} string"
    )
    return (
        source.drop(KEY)
        .join(lookup, UPSTREAM_KEY, "left" if keep_unmapped else "inner")
        .select(source.columns)
    )
