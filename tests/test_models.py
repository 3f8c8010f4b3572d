"""Tests for model fitting, scoring and tuning against a NumPy least-squares reference fitted on all rows."""

import numpy as np
import pandas as pd
import pytest

from keyloom.errors import ParameterError
from keyloom.jobs import preparation_sql, pricing, pricing_sql, training
from keyloom.jobs.preparation import FEATURES
from keyloom.models.regression import Moments, evaluate
from keyloom.models.splits import HashSplit
from keyloom.models.tuning import PenaltySampler, Study, Trial
from keyloom.sources.lookups import create_small_table
from tests.helpers import connect, collect_rows

parametrize_nonempty_tables = pytest.mark.parametrize("tables", ["sample", "awkward"])


def design_matrix(pdf: pd.DataFrame, features=FEATURES) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(pdf)),
            pdf[features].astype("Float64").to_numpy(float, na_value=np.nan),
        ]
    )


def least_squares(
    pdf: pd.DataFrame, target="price", features=FEATURES, penalty=0.0
) -> np.ndarray:
    ridge_rows = np.sqrt(penalty * len(pdf)) * np.eye(len(features) + 1)[1:]
    targets = np.concatenate([pdf[target].astype(float), np.zeros(len(features))])
    return np.linalg.lstsq(
        np.vstack([design_matrix(pdf, features), ridge_rows]), targets, rcond=None
    )[0]


def scores(
    coefficients: np.ndarray, pdf: pd.DataFrame, target="price", features=FEATURES
) -> list[float]:
    mse = np.mean((pdf[target] - design_matrix(pdf, features) @ coefficients) ** 2)
    return [np.sqrt(mse), 1 - mse / np.var(pdf[target])]


@pytest.fixture
def sides(folders, tables):
    pdf = (
        connect(folders[tables])
        .sql(pricing_sql.BUCKETED_MODEL_INPUT)
        .df()
        .sort_values("review_id")
    )
    return pdf[pdf.bucket >= 20], pdf[pdf.bucket < 20]


@parametrize_nonempty_tables
@pytest.mark.parametrize("report", [pricing.price_regressor_fit])
def test_coefficients(result_of, sides, report, tables):
    terms = (
        result_of(report, tables)
        .to_pandas()
        .set_index("term")
        .loc[["intercept", *FEATURES]]
    )
    assert terms.coefficient.tolist() == pytest.approx(least_squares(sides[0]))
    assert set(terms.train_rows) == {len(sides[0])}


@parametrize_nonempty_tables
@pytest.mark.parametrize("report", [training.default_job])
def test_project_end_to_end(result_of, folders, sides, report, tables):
    train, test = sides
    queries = (
        preparation_sql.CLEAN_COMPANIES,
        preparation_sql.CLEAN_SHUTTLES,
        preparation_sql.MODEL_INPUT,
    )
    row_counts = [len(connect(folders[tables]).sql(query).df()) for query in queries]
    [row] = result_of(report, tables).to_pylist()
    assert list(row.values()) == pytest.approx(
        [*row_counts, len(train), len(test), *scores(least_squares(train), test)]
    )


@parametrize_nonempty_tables
@pytest.mark.parametrize("report", [training.data_science_job])
def test_held_out_predictions(result_of, sides, report, tables):
    train, test = sides
    predictions = result_of(report, tables).sort_by("review_id")
    assert predictions["review_id"].to_pylist() == test.review_id.tolist()
    assert predictions["predicted_price"].to_pylist() == pytest.approx(
        design_matrix(test) @ least_squares(train)
    )


@parametrize_nonempty_tables
@pytest.mark.parametrize("report", [training.reviews_predictor_job])
def test_predicted_ratings_per_company(result_of, sides, report, tables):
    train, test = sides
    by_company = test.assign(
        predicted=design_matrix(test) @ least_squares(train, "rating")
    ).groupby("company_id")
    expected = by_company.agg(
        test_rows=("rating", "size"),
        mean_rating=("rating", "mean"),
        mean_predicted=("predicted", "mean"),
    )
    pd.testing.assert_frame_equal(
        result_of(report, tables).sort_by("company_id").to_pandas(),
        expected.reset_index(),
    )


@parametrize_nonempty_tables
@pytest.mark.parametrize("report", [training.environment_variants_job])
def test_variant_scores_match_independent_fits(result_of, sides, report, tables):
    train, test = sides
    rows = [tuple(row.values()) for row in result_of(report, tables).to_pylist()]
    assert len({row[:2] for row in rows}) == 5
    for namespace, variant, *metrics in rows:
        spec = training.TARGETS[namespace], training.VARIANT_FEATURES[variant]
        assert metrics == pytest.approx(
            [len(train), len(test), *scores(least_squares(train, *spec), test, *spec)]
        )


@parametrize_nonempty_tables
@pytest.mark.parametrize("report", [training.tracked_model_registration])
def test_materializations_link_to_their_tracked_runs(result_of, sides, report, tables):
    train, test = sides
    rows_by_asset = {
        row["asset_key"]: row for row in result_of(report, tables).to_pylist()
    }
    assert rows_by_asset["local/model_input_table"]["run_name"] == ""
    assert [
        row["model_version"]
        for key, row in rows_by_asset.items()
        if key.endswith("/regressor")
    ] == [1] * 5
    base = rows_by_asset["local/price_predictor/base/regressor"]
    assert (base["run_name"], base["status"], base["train_rows"]) == (
        "price_predictor.base",
        "finished",
        len(train),
    )
    assert [base["rmse"], base["r2"]] == pytest.approx(
        scores(least_squares(train), test)
    )


@parametrize_nonempty_tables
@pytest.mark.parametrize("report", [pricing.batch_price_scoring])
def test_batch_scoring_covers_every_shuttle(result_of, folders, sides, report, tables):
    join_sql = f"({preparation_sql.CLEAN_SHUTTLES}) LEFT JOIN ({preparation_sql.CLEAN_COMPANIES}) USING (company_id)"
    fleet = connect(folders[tables]).sql(f"FROM {join_sql} ORDER BY shuttle_id").df()
    predictions = result_of(report, tables).sort_by("shuttle_id").to_pandas()
    assert predictions.shuttle_id.tolist() == fleet.shuttle_id.tolist()
    assert predictions.predicted_price.tolist() == pytest.approx(
        design_matrix(fleet) @ least_squares(sides[0]), nan_ok=True
    )


@parametrize_nonempty_tables
@pytest.mark.parametrize("report", [pricing.model_tuning_job])
def test_trial_rmse_matches_ridge_fit_with_same_penalty(
    result_of, sides, report, tables
):
    train = sides[0].query("bucket >= 40")
    validation = sides[0].query("bucket < 40")
    trials = result_of(report, tables).sort_by("trial_no").to_pandas()
    assert trials.trial_no.tolist() == list(range(12))
    assert trials.penalty.is_unique and trials.penalty.between(1e-4, 100).all()
    assert set(zip(trials.fit_rows, trials.validation_rows, strict=True)) == {
        (len(train), len(validation))
    }
    expected = [
        scores(least_squares(train, penalty=penalty), validation)[0]
        for penalty in trials.penalty
    ]
    assert trials.rmse.tolist() == pytest.approx(expected, rel=1e-9)
    assert trials.trial_no[trials.is_best].tolist() == [trials.rmse.idxmin()]


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    ("report", "row_count", "null_column"),
    [
        (training.default_job, 1, "rmse"),
        (training.data_science_job, 0, "predicted_price"),
        (training.reviews_predictor_job, 0, "mean_predicted"),
        (training.environment_variants_job, 5, "r2"),
        (pricing.price_regressor_fit, 7, "coefficient"),
        (pricing.batch_price_scoring, 0, "predicted_price"),
        (pricing.model_tuning_job, 12, "rmse"),
    ],
)
def test_empty_input_produces_no_model(
    result_of, report, tables, row_count, null_column
):
    result = result_of(report, tables)
    assert result.num_rows == result[null_column].null_count == row_count


def test_fit_handles_collinear_constant_and_large_offset_features(spark):
    rows = [(x, 3.0 * x, 0.93, 2e9 + x * x, 5.0 + 2 * x - x * x) for x in range(9)] + [
        (None, 1.0, 0.5, 0.0, 7.0)
    ]
    df = create_small_table(
        spark, rows, "x int, tripled double, constant double, distant double, y double"
    )
    model = Moments.of(df, df.columns).fit("y", ["x", "tripled", "constant", "distant"])
    assert (model.train_rows, model.weights["constant"]) == (9, pytest.approx(0))
    assert evaluate(df.dropna(), {"model": model})["model"] == pytest.approx(
        (9, 9, 0, 1), abs=1e-5
    )


@pytest.mark.parametrize("placeholder_at", [0, 7])
def test_fit_distinguishes_features_sharing_a_large_sentinel_value(
    spark, placeholder_at
):
    points = [(a, a * a % 7) for a in range(40)]
    points[placeholder_at] = (2**31 - 1, 2**31 - 1)
    df = create_small_table(
        spark,
        [(a, b, 10.0 + 3 * a - 3 * b) for a, b in points],
        "a int, b int, y double",
    )
    model = Moments.of(df, df.columns).fit("y", ["a", "b"])
    assert [model.intercept, *model.weights.values()] == pytest.approx([10, 3, -3])


def test_fit_is_exact_with_fewer_rows_than_features(spark):
    points = [(1, 5, True, 0.3, 9.0), (2, 3, False, 0.7, 4.0)]
    df = create_small_table(
        spark, points, "a int, b int, c boolean, d double, y double"
    )
    for train_df in (df, df.limit(1)):
        moments = Moments.of(train_df, df.columns)
        model = moments.fit("y", ["a", "b", "c", "d"])
        assert (
            moments.rmse(model) == pytest.approx(0, abs=1e-9)
            and max(map(abs, model.weights.values())) < 10
        )


def test_constant_target_has_zero_rmse_and_undefined_r2(spark):
    df = create_small_table(spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "x int, y double")
    score = evaluate(df, {"model": Moments.of(df, df.columns).fit("y", ["x"])})["model"]
    assert (score.rmse, score.r2) == (0, None)


def test_hash_split_is_independent_of_partitioning_and_other_rows(spark):
    split = HashSplit("id", 0.07, 3)
    df = spark.range(2000).selectExpr("id", "id * 2 AS x", "id * 3 AS y")
    train_x, test_x, train_y, test_y = split.features_and_targets(
        df.repartition(5), ["x"], "y"
    )
    assert (train_x.columns, test_y.columns) == (["id", "x"], ["id", "y"])
    assert (
        collect_rows(train_x, "id") == collect_rows(train_y, "id")
        and train_x.count() + test_x.count() == 2000
    )
    assert collect_rows(test_x.select(split.bucket()).distinct()) == [
        (bucket,) for bucket in range(7)
    ]
    assert collect_rows(split.sides(spark.range(500))[1]) == collect_rows(
        test_y.where("id < 500"), "id"
    )
    with pytest.raises(ParameterError):
        HashSplit("id", 1.5)


def test_resumed_study_matches_uninterrupted_study(spark, tmp_path):
    executed_trials = []

    def run_trial(trial_no, penalty):
        executed_trials.append(trial_no)
        return Trial(trial_no, penalty, 1, 1, abs(np.log(penalty)).item())

    for name, trial_count in [("stopped", 4), ("stopped", 9), ("whole", 9)]:
        Study(spark, str(tmp_path / name)).search(
            run_trial, PenaltySampler(), trial_count
        )
    assert executed_trials == [*range(9), *range(9)]
    assert (
        Study(spark, str(tmp_path / "stopped")).trials()
        == Study(spark, str(tmp_path / "whole")).trials()
    )


def test_guided_search_outperforms_random_search():
    def find_best_rmse(sampler):
        trials = []
        for trial_no in range(12):
            penalty = sampler.propose(trials)
            trials.append(Trial(trial_no, penalty, 1, 1, abs(np.log(penalty / 0.5))))
        return min(trial.rmse for trial in trials)

    guided_rmse = np.median(
        [find_best_rmse(PenaltySampler(seed=seed)) for seed in range(100)]
    )
    assert (
        guided_rmse
        < np.median(
            [
                find_best_rmse(PenaltySampler(random_trials=12, seed=seed))
                for seed in range(100)
            ]
        )
        / 2
    )
