"""Train, evaluate and track the price and rating regression models."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from keyloom.errors import ParameterError
from keyloom.jobs import preparation
from keyloom.jobs.preparation import DATA_PROCESSING, FEATURES
from keyloom.models.regression import SCORE_SCHEMA, Moments, Regressor, Score, evaluate
from keyloom.models.splits import HashSplit
from keyloom.models.store import RegressorDataset
from keyloom.models.tracking import Tracker, Tracking
from keyloom.plans.catalog import Catalog
from keyloom.plans.flow import Flow, Step
from keyloom.plans.parameters import resolve_parameters
from keyloom.sources.datasets import Dataset
from keyloom.sources.lookups import create_small_table
from keyloom.workspace import Workspace, entry_point

LOGGER = logging.getLogger(__name__)

MODEL_OPTIONS = {"test_size": 0.2, "random_state": 42}
PARAMETERS = {"model_options": MODEL_OPTIONS}

# Target column per namespace, feature columns per variant, and enabled variants per environment.
TARGETS = {"price_predictor": "price", "reviews_predictor": "rating"}
VARIANT_FEATURES = {
    "base": FEATURES,
    "candidate1": ["passenger_capacity", "engines", "crew"],
    "test1": ["passenger_capacity"],
}
ENVIRONMENTS = {
    "local": {
        "price_predictor": ["base", "candidate1", "test1"],
        "reviews_predictor": ["base", "candidate1"],
    },
    "dev": {"price_predictor": ["test1"]},
    "staging": {"price_predictor": ["candidate1"], "reviews_predictor": ["candidate1"]},
    "prod": {"price_predictor": ["base"], "reviews_predictor": ["base"]},
}


@dataclass(frozen=True)
class ModelVariant:
    """A model configuration: ``namespace`` selects the target and ``name`` selects the feature set."""

    namespace: str
    name: str

    def __post_init__(self):
        if self.namespace not in TARGETS or self.name not in VARIANT_FEATURES:
            raise ParameterError(f"there is no model {self}")

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def columns(self) -> list[str]:
        """The feature columns followed by the target column."""
        return [*VARIANT_FEATURES[self.name], TARGETS[self.namespace]]

    def fit(self, moments: Moments, penalty: float = 0.0) -> Regressor:
        """Fit this variant from the precomputed moments of the training data."""
        return moments.fit(
            TARGETS[self.namespace], VARIANT_FEATURES[self.name], penalty
        )

    def regressor(self, workspace: Workspace) -> RegressorDataset:
        """Return the dataset that stores the fitted model."""
        return RegressorDataset(workspace.spark, workspace.path(f"{self}.regressor"))


PRICE_MODEL = ModelVariant("price_predictor", "base")


def get_enabled_variants(env: str) -> list[ModelVariant]:
    """Return the model variants enabled in an environment."""
    if env not in ENVIRONMENTS:
        raise ParameterError(
            f"the environment must be one of {list(ENVIRONMENTS)}, not {env!r}"
        )
    return [
        ModelVariant(namespace, name)
        for namespace, names in ENVIRONMENTS[env].items()
        for name in names
    ]


def build_review_split(options: Mapping[str, Any] = MODEL_OPTIONS) -> HashSplit:
    """Build the train/test split for the model input table from the given model options."""
    return HashSplit("review_id", options["test_size"], options["random_state"])


def build_training_flow(
    variants: Sequence[ModelVariant],
    model_input: str = "model_input_table",
    prefix: str = "",
) -> Flow:
    """Build the split, train and evaluate flow. All variants share one scan for fitting and one for scoring."""
    columns = list(
        dict.fromkeys(column for variant in variants for column in variant.columns)
    )
    regressor_names = [f"{variant}.regressor" for variant in variants]
    train, test, moments = (
        prefix + name for name in ("train_rows", "test_rows", "train_moments")
    )

    def split_data(
        df: DataFrame, options: Mapping[str, Any]
    ) -> tuple[DataFrame, DataFrame]:
        return build_review_split(options).sides(df)

    def evaluate_models(test_df: DataFrame, *models: Regressor) -> dict[str, Score]:
        scores = evaluate(test_df, dict(zip(map(str, variants), models, strict=True)))
        for name, result in scores.items():
            LOGGER.info(
                "%s has r2 %s and rmse %s on %d test rows",
                name,
                result.r2,
                result.rmse,
                result.test_rows,
            )
        return scores

    step_specs = [
        (
            f"{prefix}split_data",
            split_data,
            [model_input, "params:model_options"],
            [train, test],
        ),
        (
            f"{prefix}measure_data",
            lambda df: Moments.of(df, columns),
            [train],
            [moments],
        ),
        *(
            (f"{variant}.train_model", variant.fit, [moments], [f"{variant}.regressor"])
            for variant in variants
        ),
        (
            f"{prefix}evaluate_model",
            evaluate_models,
            [test, *regressor_names],
            [f"{prefix}scores"],
        ),
    ]
    tags = [variant.name for variant in variants]
    return Flow(Step(*spec, tags=tags, flow_name="data_science") for spec in step_specs)


def _datasets(
    workspace: Workspace, variants: Sequence[ModelVariant], prefix: str = ""
) -> dict[str, Dataset]:
    regressors = {
        f"{variant}.regressor": variant.regressor(workspace) for variant in variants
    }
    return preparation.datasets(workspace, prefix) | regressors


@entry_point
def run_project(
    workspace: Workspace,
    overrides: Mapping[str, Any] | None = None,
    run_id: int | None = None,
) -> Catalog:
    """Prepare the raw tables, then train, save and evaluate the price model. Pass ``run_id`` to resume a run."""
    flow = DATA_PROCESSING + build_training_flow([PRICE_MODEL])
    catalog = Catalog(_datasets(workspace, [PRICE_MODEL]))
    return workspace.launch(
        "default", flow, catalog, resolve_parameters(PARAMETERS, overrides), run_id
    )


@entry_point
def train_price_model(
    workspace: Workspace, test_size: float = 0.2, random_state: int = 42
) -> Catalog:
    """Train, save and evaluate the price model. The model input table must already exist."""
    parameters = resolve_parameters(
        PARAMETERS,
        {"model_options": {"test_size": test_size, "random_state": random_state}},
    )
    catalog = Catalog(_datasets(workspace, [PRICE_MODEL]))
    return workspace.launch(
        "data_science", build_training_flow([PRICE_MODEL]), catalog, parameters
    )


@entry_point
def run_predictors(
    workspace: Workspace,
    namespaces: Sequence[str] | None = None,
    tags: Sequence[str] | None = None,
    flows: Sequence[str] | None = None,
) -> Catalog:
    """Run the environment's namespaces, each on its own copy of the data.

    ``tags`` filters by variant name, and ``flows`` accepts ``data_processing`` and ``data_science``.
    """
    variants = get_enabled_variants(workspace.env)
    flow, datasets = Flow([]), {}
    for namespace, variant_names in ENVIRONMENTS[workspace.env].items():
        flow += DATA_PROCESSING.namespaced(namespace, tags=variant_names)
        datasets |= _datasets(workspace, variants, f"{namespace}.")
    for variant in variants:
        flow += build_training_flow(
            [variant], f"{variant.namespace}.model_input_table", f"{variant}."
        )
    selected_flow = flow.select(namespaces=namespaces, tags=tags, flows=flows)
    return workspace.launch("predictors", selected_flow, Catalog(datasets), PARAMETERS)


def get_experiment_tracker(workspace: Workspace) -> Tracker:
    """Return the experiment tracker for the workspace's environment."""
    return Tracker(
        workspace.spark, f"{workspace.output_dir}/experiments", workspace.env
    )


@entry_point
def train_variants(
    workspace: Workspace,
    overrides: Mapping[str, Any] | None = None,
    track: bool = False,
) -> Catalog:
    """Prepare the data once, then train and compare every variant enabled in the environment."""
    variants = get_enabled_variants(workspace.env)
    parameters = resolve_parameters(PARAMETERS, overrides)
    hooks = (
        [Tracking(get_experiment_tracker(workspace), parameters["model_options"])]
        if track
        else []
    )
    flow = DATA_PROCESSING + build_training_flow(variants)
    catalog = Catalog(_datasets(workspace, variants))
    return workspace.launch("variants", flow, catalog, parameters, hooks=hooks)


def default_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the output tables' row counts and the price model's metrics."""
    catalog = run_project(Workspace.scratch(spark, data_dir))
    tables = {
        "company_rows": "preprocessed_companies",
        "shuttle_rows": "preprocessed_shuttles",
        "model_rows": "model_input_table",
    }
    row_counts = (
        catalog.load(table).agg(count("*")).scalar().alias(name)
        for name, table in tables.items()
    )
    return create_small_table(
        spark, catalog.load("scores").values(), SCORE_SCHEMA
    ).select(*row_counts, "*")


def data_science_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the saved model input table, then reload the model and return its test set predictions."""
    workspace = Workspace.scratch(spark, data_dir)
    preparation.prepare(workspace)
    test_df = train_price_model(workspace).load("test_rows")
    prediction = PRICE_MODEL.regressor(workspace).load().prediction()
    return test_df.select("review_id", "price", prediction.alias("predicted_price"))


def reviews_predictor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production rating model and compare mean actual and predicted test set ratings per company."""
    variant = ModelVariant("reviews_predictor", "base")
    catalog = run_predictors(
        Workspace.scratch(spark, data_dir, "prod"), [variant.namespace], [variant.name]
    )
    return (
        catalog.load(f"{variant}.test_rows")
        .groupBy("company_id")
        .agg(
            count("*").alias("test_rows"),
            avg("rating").alias("mean_rating"),
            avg(catalog.load(f"{variant}.regressor").prediction()).alias(
                "mean_predicted"
            ),
        )
    )


def environment_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set metrics for every variant in the local environment."""
    scores = train_variants(Workspace.scratch(spark, data_dir)).load("scores")
    rows = ((*name.split("."), *score) for name, score in scores.items())
    return create_small_table(
        spark, rows, f"model_namespace string, variant_name string, {SCORE_SCHEMA}"
    )


def tracked_model_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all variants with tracking and join each materialization to its run, model version and metrics.

    Datasets shared across variants belong to the parent run, which has an empty name.
    """
    workspace = Workspace.scratch(spark, data_dir)
    train_variants(workspace, track=True)
    materializations_df = workspace.log.materializations().select(
        "asset_key", col("metadata.tracked_run_id")
    )
    return materializations_df.join(
        get_experiment_tracker(workspace).runs(), "tracked_run_id"
    ).select(
        "asset_key",
        "run_name",
        "status",
        "model_version",
        col("metrics.train_rows").cast("bigint").alias("train_rows"),
        col("metrics.test_rows").cast("bigint").alias("test_rows"),
        "metrics.rmse",
        "metrics.r2",
    )
