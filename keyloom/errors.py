"""Exceptions raised by the library."""

from collections.abc import Mapping


class KeyloomError(Exception):
    """Base class for all keyloom exceptions."""


class DeclarationError(KeyloomError, ValueError):
    """A key, mapping or catalog entry declaration is invalid."""


class SchemaError(KeyloomError, ValueError):
    """A declared column is missing from a table or has the wrong type."""


class MissingDatasetError(KeyloomError, LookupError):
    """A dataset was loaded before anything was saved to it."""


class UndeclaredKeyError(KeyloomError, ValueError):
    """A partition key is not declared for the dataset."""


class PartitionKeyMismatchError(KeyloomError, ValueError):
    """A write contains a row outside its target partitions."""


class EmptySaveError(KeyloomError, ValueError):
    """The data being saved has no rows for any declared key."""


class ConcurrentWriteError(KeyloomError):
    """Another writer modified the dataset after this writer read it."""


class TooLargeError(KeyloomError):
    """The rows a step must load into memory at once exceed its size limit."""


class UnmappedKeyError(KeyloomError, ValueError):
    """Rows being routed have a key with no downstream mapping."""


class ParameterError(KeyloomError, ValueError):
    """A run parameter has the wrong type or is out of range."""


class FlowError(KeyloomError, ValueError):
    """A flow, or a selection of its steps, cannot run as defined."""


class CheckFailedError(KeyloomError):
    """A required data quality check failed."""


class GateClosedError(KeyloomError):
    """A step is blocked because a required signal is missing for some keys."""


class PartitionFailureError(KeyloomError):
    """A step failed for a subset of partitions; ``failures`` maps each failed key to its reason."""

    def __init__(self, failures: Mapping[str, str]):
        self.failures = dict(failures)
        super().__init__(
            "; ".join(f"{key!r}: {reason}" for key, reason in self.failures.items())
        )
