"""Versioned storage for regressors."""

from dataclasses import asdict

from keyloom.models.regression import Regressor
from keyloom.sources.datasets import DocumentDataset


class RegressorDataset(DocumentDataset):
    """A regressor stored as a JSON document. Previous versions are retained to allow rollback."""

    def load(self, version: int | None = None) -> Regressor:
        """Load the given 1-based version, or the latest by default."""
        return Regressor(**super().load(version))

    def save(self, value: Regressor) -> None:
        """Save the regressor as a new version."""
        super().save(asdict(value))
