"""Price regressor jobs: train/test split, coefficients, tuning, per-market regressions and batch scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keyloom.functions.keys import KEY
from keyloom.jobs.preparation import FEATURES, prepare
from keyloom.jobs.training import PRICE_MODEL, ModelVariant, build_review_split
from keyloom.models.per_key import evaluate_linear_models, fit_linear_models
from keyloom.models.regression import Moments
from keyloom.models.splits import HashSplit
from keyloom.models.store import RegressorDataset
from keyloom.models.tuning import PenaltySampler, Study, Trial
from keyloom.operators.per_key import join_key_summaries, keyed
from keyloom.plans.threads import run_concurrently
from keyloom.sources.lookups import create_small_table
from keyloom.workspace import Workspace, entry_point

VALIDATION_SIZE = 0.2


def _prepare_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.scratch(spark, data_dir)
    prepare(workspace)
    return workspace


def _load_model_input(workspace: Workspace) -> DataFrame:
    return workspace.file("model_input_table").load()


def split_model_input(
    workspace: Workspace, test_size: float = 0.2, random_state: int = 42
) -> list[DataFrame]:
    """Return training features, test features, training prices and test prices, each with ``review_id``."""
    split = build_review_split({"test_size": test_size, "random_state": random_state})
    return split.features_and_targets(_load_model_input(workspace), FEATURES, "price")


@entry_point
def fit_price_model(workspace: Workspace) -> None:
    """Fit the price regressor on the stored model input's training split and save it without evaluation."""
    train_df, _ = build_review_split().sides(_load_model_input(workspace))
    PRICE_MODEL.regressor(workspace).save(
        PRICE_MODEL.fit(Moments.of(train_df, PRICE_MODEL.columns))
    )


@entry_point
def score_fleet(workspace: Workspace) -> DataFrame:
    """Predict a price for every cleaned shuttle with the saved regressor and write the predictions.

    Both join inputs are stored tables, so adaptive query execution handles the skew from a company with many shuttles.
    """
    companies = workspace.file("preprocessed_companies").load()
    fleet = (
        workspace.file("preprocessed_shuttles")
        .load()
        .join(companies, "company_id", "left")
    )
    prediction = PRICE_MODEL.regressor(workspace).load().prediction()
    predictions_dataset = workspace.file("price_predictions")
    predictions_dataset.save(
        fleet.select("shuttle_id", "price", prediction.alias("predicted_price"))
    )
    return predictions_dataset.load()


@entry_point
def fit_market_lines(workspace: Workspace) -> DataFrame:
    """Fit and save a linear regression of price on capacity per declared market, and evaluate each on its test set."""
    markets = workspace.declarations.keys("shuttles_by_market")
    train_df, test_df = build_review_split().sides(
        keyed(_load_model_input(workspace), "market", markets)
    )
    models_dataset = workspace.file("price_predictor.market_lines")
    models_dataset.save(fit_linear_models(train_df, "price", "passenger_capacity"))
    models_df = models_dataset.load()
    return (
        join_key_summaries(
            markets,
            models_df,
            evaluate_linear_models(test_df, models_df, "price", "passenger_capacity"),
        )
        .fillna(0, ["train_rows", "test_rows"])
        .select(KEY, "train_rows", "test_rows", "slope", "intercept", "rmse", "r2")
    )


def tune_penalty(
    workspace: Workspace,
    variant: ModelVariant,
    train_df: DataFrame,
    split: HashSplit,
    trial_count: int,
) -> Study:
    """Run a variant's study until it has ``trial_count`` trials and save the best trial's regressor.

    Moments of the training and validation sets are computed once. Trials reuse them without rescanning the data.
    """
    is_validation = split.is_validation(VALIDATION_SIZE)
    train_moments, val_moments = run_concurrently(
        workspace.spark,
        [
            lambda: Moments.of(train_df.filter(~is_validation), variant.columns),
            lambda: Moments.of(train_df.filter(is_validation), variant.columns),
        ],
    )

    def run_trial(trial_no: int, penalty: float) -> Trial:
        return Trial(
            trial_no,
            penalty,
            train_moments.count,
            val_moments.count,
            val_moments.rmse(variant.fit(train_moments, penalty)),
        )

    study = Study(workspace.spark, workspace.path(f"{variant}.trials"))
    study.search(run_trial, PenaltySampler(), trial_count)
    regressor_dataset = RegressorDataset(
        workspace.spark, workspace.path(f"{variant}.tuned_regressor")
    )
    regressor_dataset.save(variant.fit(train_moments, study.best().penalty))
    return study


@entry_point
def tune(
    workspace: Workspace,
    namespace: str = "price_predictor",
    variant: str = "base",
    trials: int = 12,
) -> DataFrame:
    """Tune a model's regularisation penalty on the stored model input table, resuming from any saved trials."""
    split = build_review_split()
    train_df, _ = split.sides(_load_model_input(workspace))
    return tune_penalty(
        workspace, ModelVariant(namespace, variant), train_df, split, trials
    ).table()


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash bucket, train/test assignment and price of every model input row."""
    _, _, train_prices, test_prices = split_model_input(
        _prepare_workspace(spark, data_dir)
    )
    prices = train_prices.withColumn("side", lit("train")).union(
        test_prices.withColumn("side", lit("test"))
    )
    return prices.select(
        "review_id", build_review_split().bucket().alias("bucket"), "side", "price"
    )


def price_regressor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price regressor and return its intercept and coefficients."""
    workspace = _prepare_workspace(spark, data_dir)
    fit_price_model(workspace)
    model = PRICE_MODEL.regressor(workspace).load()
    terms = {"intercept": model.intercept, **model.weights}
    rows = (
        (term, coefficient, model.train_rows) for term, coefficient in terms.items()
    )
    return create_small_table(
        spark, rows, "term string, coefficient double, train_rows bigint"
    )


def batch_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted price of every shuttle, including those with no reviews or no parseable price."""
    workspace = _prepare_workspace(spark, data_dir)
    fit_price_model(workspace)
    return score_fleet(workspace)


def regressor_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each declared market's price regression coefficients and test metrics."""
    return fit_market_lines(_prepare_workspace(spark, data_dir))


def model_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the price regressor's regularisation penalty and return the twelve trials."""
    return tune(_prepare_workspace(spark, data_dir))
