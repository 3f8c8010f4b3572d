"""Persistent, resumable hyperparameter search for a regressor's penalty."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from math import ceil, inf

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyloom.sources import storage

TRIAL_SCHEMA = (
    "trial_no int, penalty double, fit_rows bigint, validation_rows bigint, rmse double"
)


@dataclass(frozen=True)
class Trial:
    """A penalty and its validation RMSE, which is ``None`` if there was nothing to evaluate."""

    trial_no: int
    penalty: float
    fit_rows: int
    validation_rows: int
    rmse: float | None

    @property
    def rank(self) -> tuple[float, int]:
        """The sort key: lowest RMSE first, with ties broken by trial number."""
        return inf if self.rmse is None else self.rmse, self.trial_no


@dataclass(frozen=True)
class PenaltySampler:
    """Samples penalties on a log scale, based on the Parzen estimator of Bergstra et al. (2011).

    The initial trials are random. Later ones sample candidates near the best 25% of trials and pick the candidate with
    the highest density ratio between those trials and the rest. Proposals depend only on the seed and the trial
    history, so a resumed study gives the same results as an uninterrupted one.
    """

    low: float = 1e-4
    high: float = 100.0
    random_trials: int = 2
    candidates: int = 5
    seed: int = 0

    def propose(self, history: Sequence[Trial]) -> float:
        """Return the next penalty to evaluate."""
        rng = np.random.default_rng([abs(self.seed), len(history)])
        if len(history) < max(self.random_trials, 2):
            return self._penalty(rng.uniform())

        ranked = [
            trial.penalty for trial in sorted(history, key=lambda trial: trial.rank)
        ]
        positions = np.log(np.array(ranked) / self.low) / np.log(self.high / self.low)
        good, rest = np.split(positions, [ceil(len(positions) / 4)])
        bandwidth = 1 / (len(positions) + 2)
        samples = rng.normal(rng.choice(good, self.candidates), bandwidth)
        # Reflect out-of-range samples; clipping them would repeatedly propose the boundary value.
        samples = np.abs((samples + 1) % 2 - 1)

        def kernel_density(observations: np.ndarray) -> np.ndarray:
            return np.exp(
                -0.5 * (np.subtract.outer(samples, observations) / bandwidth) ** 2
            ).mean(axis=1)

        return self._penalty(
            samples[
                np.argmax(kernel_density(good) / (kernel_density(rest) + bandwidth))
            ]
        )

    def _penalty(self, position: float) -> float:
        return float(self.low * (self.high / self.low) ** position)


class Study:
    """A hyperparameter search that stores each completed trial in its own small file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def trials(self) -> list[Trial]:
        """Load the completed trials in order."""
        return [
            Trial(**record) for record in storage.read_records(self.spark, self.path)
        ]

    def best(self) -> Trial:
        """Return the trial with the lowest RMSE."""
        return min(self.trials(), key=lambda trial: trial.rank)

    def search(
        self,
        run_trial: Callable[[int, float], Trial],
        sampler: PenaltySampler,
        trial_count: int,
    ) -> None:
        """Call ``run_trial`` with a trial number and a penalty until ``trial_count`` trials are stored."""
        trials = self.trials()
        while len(trials) < trial_count:
            trial = run_trial(len(trials), sampler.propose(trials))
            storage.append_records(
                self.spark, self.path, f"{trial.trial_no:06d}", [asdict(trial)]
            )
            trials.append(trial)

    def table(self) -> DataFrame:
        """Return the trials as a DataFrame, with ``is_best`` flagging the best one."""
        trials = self.spark.read.schema(TRIAL_SCHEMA).json(self.path)
        return trials.withColumn("is_best", col("trial_no") == self.best().trial_no)
