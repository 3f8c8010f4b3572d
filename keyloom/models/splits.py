"""Deterministic, hash-based train/test splitting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from keyloom.errors import ParameterError
from keyloom.functions.sampling import BUCKETS, hash_bucket


@dataclass(frozen=True)
class HashSplit:
    """Holds out a ``test_size`` fraction of rows, selected by hashing their id with ``random_state``.

    Both splits are filters, so no shuffle is needed, and adding rows never reassigns existing ones.
    """

    id_column: str
    test_size: float = 0.2
    random_state: int = 42

    def __post_init__(self):
        if not 0 <= self.test_size <= 1:
            raise ParameterError(
                f"test_size must lie between 0 and 1, not {self.test_size}"
            )

    def bucket(self) -> Column:
        """Return each row's hash bucket. The lowest buckets form the test set."""
        return hash_bucket(col(self.id_column), self.random_state)

    def is_test(self) -> Column:
        """Return whether a row belongs to the test set."""
        return self._in_lowest(self.test_size)

    def is_validation(self, validation_size: float) -> Column:
        """Return whether a training row is in the validation buckets, which directly follow the test buckets."""
        return self._in_lowest(self.test_size + validation_size)

    def sides(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into training and test sets."""
        return df.filter(~self.is_test()), df.filter(self.is_test())

    def features_and_targets(
        self, df: DataFrame, features: Sequence[str], target: str
    ) -> list[DataFrame]:
        """Return training features, test features, training targets and test targets, each with the id column."""
        return [
            split.select(self.id_column, *names)
            for names in (features, [target])
            for split in self.sides(df)
        ]

    def _in_lowest(self, fraction: float) -> Column:
        # Allow for floating-point error: 0.07 * 100 is slightly above 7, which would include an extra bucket.
        return self.bucket() < fraction * BUCKETS - 1e-9
