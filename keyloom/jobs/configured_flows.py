"""Run the flows defined in the ``flow_steps`` table, binding each step to its business logic."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from keyloom.deliveries import bodies, paths
from keyloom.functions.keys import KEY, UPSTREAM_KEY, day_key, month_key
from keyloom.functions.measures import total
from keyloom.jobs import company_files, markets, preparation, pricing, reviews, training
from keyloom.jobs.flight_files import FLIGHT_COLUMNS, parse_flight_lines
from keyloom.models.regression import Moments, Regressor, evaluate
from keyloom.operators.per_key import keyed, union_all
from keyloom.operators.routing import KeyMapping, route
from keyloom.operators.sinks import deliver
from keyloom.plans.configured import build_catalog, build_flow
from keyloom.plans.flow import pass_on
from keyloom.plans.parameters import resolve_parameters
from keyloom.plans.runner import run_flow
from keyloom.sources.datasets import Dataset
from keyloom.sources.partitioned import KeyedView
from keyloom.workspace import Workspace, entry_point

LOGGER = logging.getLogger(__name__)

PARAMETERS = {**training.PARAMETERS, "min_rating": 60, "trials": 12}
FLIGHT_DATASETS = (
    "daily_flights",
    "regional_flights",
    "archived_flights",
    "charter_flights",
)


def _summarise(rows: DataFrame) -> DataFrame:
    return rows.groupBy(KEY).agg(*reviews.count_and_fare_aggregates())


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(KEY).agg(
        *(F.sum(name).alias(name) for name in ("row_count", "fare_total"))
    )


def _summarise_quarter(
    to_quarters: KeyMapping, rows: DataFrame, outlook: DataFrame
) -> DataFrame:
    quarterly_outlook = _merge_summaries(
        route(outlook, to_quarters, on_unmapped="drop")
    )
    return _summarise(rows).join(
        quarterly_outlook.toDF(KEY, "outlook_rows", "outlook_fares"), KEY, "left"
    )


def _summarise_flights(flights: DataFrame) -> DataFrame:
    return flights.groupBy(KEY).agg(
        count("*").alias("flights"), total("passengers").alias("passenger_total")
    )


def _report_regions(companies: DataFrame, flights: DataFrame) -> DataFrame:
    return company_files.summarise_regions(companies).join(
        _summarise_flights(flights), KEY, "full"
    )


def _report_flights(
    monthly: DataFrame, archived: DataFrame, charter: DataFrame
) -> DataFrame:
    # A week that spans two months is routed to both, so filter by flight month to avoid double counting.
    matches_month = month_key(col("flown_on").try_cast("date")) == col(KEY)
    by_kind = {
        "monthly": monthly.filter(matches_month),
        "archived": archived,
        "charter": charter,
    }
    return union_all(
        _summarise_flights(flights).withColumn("kind", lit(kind))
        for kind, flights in by_kind.items()
    )


def _align_fleet(
    fleet: DataFrame, checked: DataFrame, companies: DataFrame
) -> DataFrame:
    return markets.reconcile_fleet_with_reviews(
        fleet.join(companies, "company_id", "left_semi"), checked
    )


def _build_model_functions(
    workspace: Workspace, variant: training.ModelVariant
) -> dict[str, Callable[..., Any]]:
    # Keep the target column with the features to avoid a join when fitting or scoring.
    def split_data(rows: DataFrame, options: Mapping[str, Any]) -> list[DataFrame]:
        return training.build_review_split(options).features_and_targets(
            rows, variant.columns, variant.columns[-1]
        )

    def log_score(regressor: Regressor, test_df: DataFrame, _: DataFrame) -> None:
        LOGGER.info("%s", evaluate(test_df, {str(variant): regressor}))

    def tune_model(
        train_df: DataFrame, _: DataFrame, parameters: Mapping[str, Any]
    ) -> DataFrame:
        validation_split = training.build_review_split(parameters["model_options"])
        return pricing.tune_penalty(
            workspace, variant, train_df, validation_split, parameters["trials"]
        ).table()

    return {
        f"{variant}.split_data": split_data,
        f"{variant}.train_model": lambda train_df, _: variant.fit(
            Moments.of(train_df, variant.columns)
        ),
        f"{variant}.evaluate_model": log_score,
        f"{variant}.tune_model": tune_model,
    }


def build_step_functions(workspace: Workspace) -> dict[str, Callable[..., Any]]:
    """Return the function for each configured step, excluding drafts. Pass-through steps rely on the key mapping."""
    to_quarters = workspace.declarations.mapping("month_outlook", "quarter_summary")
    functions = {
        "preprocess_companies": partial(preparation.typed_companies, within=[KEY]),
        "preprocess_shuttles": preparation.clean_shuttles,
        "collect_companies": lambda rows: preparation.get_latest_exports(
            rows.drop(KEY, UPSTREAM_KEY), "company_id"
        ),
        "create_model_input": preparation.model_input,
        "split_regions": partial(keyed, key=company_files.region_key()),
        "process_region": pass_on,
        "report_regions": _report_regions,
        "scatter_markets": partial(keyed, key="market"),
        "check_market": lambda rows, min_rating: rows.filter(
            col("rating").between(min_rating, 100)
        ),
        "recode_market": pass_on,
        "merge_zones": pass_on,
        "assign_desks": pass_on,
        "scatter_fleet": partial(keyed, key="market"),
        "align_fleet": _align_fleet,
        "summarise_zone": _summarise,
        "report_zones": pass_on,
        "send_report": lambda report, _: deliver(
            report, workspace.file("sent_zone_report")
        ),
        "tidy([report_sent]) -> None": lambda: LOGGER.info("the zone report is out"),
        "scatter_days": partial(keyed, key=day_key("reviewed_at")),
        "roll_days": lambda rows: (rows, rows),
        "summarise_week": _summarise,
        "roll_months": pass_on,
        "project_month": pass_on,
        "summarise_quarter": partial(_summarise_quarter, to_quarters),
        "summarise_year": pass_on,
        "clean_flight_day": lambda flights: flights.filter(col("flown_on") == col(KEY)),
        "roll_flight_days": pass_on,
        "roll_flight_weeks": pass_on,
        "report_flights": _report_flights,
    }
    for variant in training.get_enabled_variants("local"):
        functions |= _build_model_functions(workspace, variant)
    return functions


def _build_custom_datasets(workspace: Workspace) -> dict[str, Dataset]:
    """Build the raw datasets (views of the input tables) and the non-tabular regressor datasets."""
    keys = workspace.declarations.keys

    def read_flights(name: str) -> DataFrame:
        files = workspace.table("landed_files").filter(col("dataset_name") == name)
        lines = parse_flight_lines(
            paths.resolve_files_with_bodies(files, workspace.declarations)
        )
        return lines.filter(bodies.is_record()).select("site_id", KEY, *FLIGHT_COLUMNS)

    return {
        "companies": KeyedView(
            lambda: keyed(workspace.table("companies"), "source_file"),
            keys("companies"),
        ),
        "shuttles": workspace.source("shuttles"),
        "reviews": workspace.source("reviews"),
        **{
            name: KeyedView(partial(read_flights, name), keys(name))
            for name in FLIGHT_DATASETS
        },
        **{
            f"{variant}.regressor": variant.regressor(workspace)
            for variant in training.get_enabled_variants("local")
        },
    }


@entry_point
def run_configured(
    workspace: Workspace,
    overrides: Mapping[str, Any] | None = None,
    keys: Mapping[str, Sequence[str]] | None = None,
    retries: int = 1,
    run_id: int | None = None,
    all_targets: bool = True,
    on_unmapped: Literal["error", "drop"] = "error",
    **selection: Sequence[str],
) -> DataFrame:
    """Run configured steps, selected by ``flows``, ``tags``, ``names``, ``namespaces`` or their start and end points.

    Returns the run's materializations, with one row per step, dataset and partition key. Rows with an unmapped key
    fail their step, unless ``on_unmapped="drop"``, which drops them and logs the count.
    """
    flow = build_flow(
        workspace.declarations,
        build_step_functions(workspace),
        on_unmapped=on_unmapped,
        **selection,
    )
    catalog = build_catalog(
        workspace.spark,
        workspace.declarations,
        flow,
        workspace.root,
        _build_custom_datasets(workspace),
        all_targets=all_targets,
    )
    run = workspace.log.open(
        "configured", resolve_parameters(PARAMETERS, overrides), run_id
    )
    run_flow(flow, catalog, run, keys=keys, retries=retries)
    materializations = workspace.log.materializations().filter(
        col("run_id") == run.run_id
    )
    return materializations.select(
        "step_name", "dataset_name", UPSTREAM_KEY, "downstream_key", "row_count"
    )


def configured_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every step the zone report needs: fan-out, partition merge, readiness check, fan-in and sink."""
    workspace = Workspace.scratch(spark, data_dir)
    flows = ["market_routing", "zone_reporting"]
    return run_configured(
        workspace, on_unmapped="drop", flows=flows, to_outputs=["report_sent"]
    )
