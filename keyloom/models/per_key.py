"""Fit and evaluate a simple linear regression per partition key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_slope, when

from keyloom.functions.keys import KEY
from keyloom.models.regression import regression_metrics


def fit_linear_models(train_df: DataFrame, target: str, feature: str) -> DataFrame:
    """Return ``train_rows``, ``slope`` and ``intercept`` per key. Coefficients are null if the feature is constant."""
    y = col(target).cast("double")
    x = col(feature).cast("double")
    has_variance = F.min(x) < F.max(x)
    return train_df.groupBy(KEY).agg(
        count("*").alias("train_rows"),
        when(has_variance, regr_slope(y, x)).alias("slope"),
        when(has_variance, regr_intercept(y, x)).alias("intercept"),
    )


def evaluate_linear_models(
    test_df: DataFrame, models_df: DataFrame, target: str, feature: str
) -> DataFrame:
    """Return ``test_rows``, ``rmse`` and ``r2`` per key, using that key's coefficients from ``models_df``."""
    prediction = col("intercept") + col("slope") * col(feature)
    joined_df = test_df.join(models_df.select(KEY, "slope", "intercept"), KEY, "left")
    return joined_df.groupBy(KEY).agg(
        count("*").alias("test_rows"), *regression_metrics(target, prediction)
    )
