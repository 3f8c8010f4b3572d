"""Clean the raw exports and build the model input table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from keyloom.functions.cells import parse_flag, parse_money, parse_percentage
from keyloom.jobs import reviews
from keyloom.operators.joins import find_hot_keys, salted_join
from keyloom.operators.per_key import union_all
from keyloom.operators.versions import keep_latest
from keyloom.plans.catalog import Catalog
from keyloom.plans.flow import Flow, Step
from keyloom.sources.datasets import Dataset
from keyloom.workspace import Workspace, entry_point

COMPANY_COLUMNS = [
    "company_id",
    "company_name",
    "region_code",
    "company_rating",
    "fleet_size",
    "approved",
]
COMPANY_PARSERS = {"company_rating": parse_percentage, "approved": parse_flag}
SHUTTLE_PARSERS = {"inspected": parse_flag, "price": parse_money}
FEATURES = [
    "engines",
    "passenger_capacity",
    "crew",
    "inspected",
    "approved",
    "company_rating",
]


def get_latest_exports(
    raw: DataFrame, id_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest exported row per ID in each ``within`` group, dropping rows with a null ID."""
    return keep_latest(
        raw.filter(col(id_column).isNotNull()), [*within, id_column], "export_seq"
    )


def typed_companies(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each company's latest export with its rating and approval flag parsed and other columns unchanged."""
    parsed_columns = {name: parse(name) for name, parse in COMPANY_PARSERS.items()}
    return get_latest_exports(raw, "company_id", within).withColumns(parsed_columns)


def clean_companies(raw: DataFrame) -> DataFrame:
    """Return one typed row per company."""
    return typed_companies(raw).select(COMPANY_COLUMNS)


def clean_shuttles(raw: DataFrame) -> DataFrame:
    """Return one typed row per shuttle, with the price parsed as a decimal."""
    parsed_columns = {name: parse(name) for name, parse in SHUTTLE_PARSERS.items()}
    return (
        get_latest_exports(raw, "shuttle_id")
        .withColumns(parsed_columns)
        .drop("export_seq")
    )


def model_input(
    companies: DataFrame, shuttles: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Return one row per current review that has a valid rating and a shuttle with non-null price and features.

    Shuttles and companies are joined first so the much larger reviews table is joined only once. Both should be
    stored tables so Spark has size statistics: it broadcasts them while they are small, and otherwise adaptive query
    execution (AQE) handles the skew from a company that owns a large share of the shuttles.
    """
    fleet = shuttles.join(companies, "company_id").dropna(subset=[*FEATURES, "price"])
    revisions = raw_reviews.select("review_id", "revision", "shuttle_id", "rating")
    valid_reviews = reviews.get_latest_revisions(revisions).filter(
        reviews.RATING_IN_RANGE.holds()
    )
    joined_df = salted_join(
        valid_reviews, fleet, "shuttle_id", hot=find_hot_keys(raw_reviews, "shuttle_id")
    )
    return joined_df.select(
        "review_id", "shuttle_id", "company_id", "market", *FEATURES, "rating", "price"
    )


DATA_PROCESSING = Flow(
    Step(*step_args, flow_name="data_processing")
    for step_args in [
        (
            "preprocess_companies",
            clean_companies,
            ["companies"],
            ["preprocessed_companies"],
        ),
        (
            "preprocess_shuttles",
            clean_shuttles,
            ["shuttles"],
            ["preprocessed_shuttles"],
        ),
        (
            "create_model_input",
            model_input,
            ["preprocessed_companies", "preprocessed_shuttles", "reviews"],
            ["model_input_table"],
        ),
    ]
)


def datasets(workspace: Workspace, prefix: str = "") -> dict[str, Dataset]:
    """Return the flow's raw inputs and three output datasets, with ``prefix`` prepended to the output names."""
    inputs = {name: workspace.source(name) for name in DATA_PROCESSING.free_inputs}
    return inputs | {
        prefix + name: workspace.file(prefix + name)
        for name in DATA_PROCESSING.producers
    }


@entry_point
def prepare(workspace: Workspace, steps: Sequence[str] | None = None) -> Catalog:
    """Clean companies and shuttles and write the model input table, or run only the given ``steps``."""
    return workspace.launch(
        "data_processing",
        DATA_PROCESSING.select(names=steps),
        Catalog(datasets(workspace)),
    )


def preprocess_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the company preprocessing step and return its stored output."""
    return prepare(Workspace.scratch(spark, data_dir), ["preprocess_companies"]).load(
        "preprocessed_companies"
    )


def preprocess_shuttles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the shuttle preprocessing step and return its stored output."""
    return prepare(Workspace.scratch(spark, data_dir), ["preprocess_shuttles"]).load(
        "preprocessed_shuttles"
    )


def data_processing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full data processing flow and return the stored model input table."""
    return prepare(Workspace.scratch(spark, data_dir)).load("model_input_table")


def _reconcile_row_counts(
    dataset_name: str,
    raw: DataFrame,
    output_df: DataFrame,
    id_column: str,
    parsed_columns: Sequence[str],
) -> DataFrame:
    non_null_count = sum(count(column) for column in parsed_columns).alias("cells")
    input_counts = raw.agg(
        count("*").alias("rows_read"),
        count_if(col(id_column).isNull()).alias("rows_without_id"),
    )
    rows_written = output_df.agg(count("*")).scalar()
    latest_df = get_latest_exports(
        raw.select(id_column, "export_seq", *parsed_columns), id_column
    )
    parse_failure_count = (
        latest_df.agg(non_null_count).scalar() - output_df.agg(non_null_count).scalar()
    )
    return input_counts.select(
        lit(dataset_name).alias("dataset_name"),
        "rows_read",
        "rows_without_id",
        (col("rows_read") - col("rows_without_id") - rows_written).alias(
            "rows_superseded"
        ),
        rows_written.alias("rows_written"),
        parse_failure_count.alias("values_lost"),
    )


def parallel_preprocessing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both preprocessing steps in parallel, then reconcile row counts and count values that failed to parse."""
    catalog = prepare(
        Workspace.scratch(spark, data_dir),
        ["preprocess_companies", "preprocess_shuttles"],
    )
    return union_all(
        _reconcile_row_counts(
            output, catalog.load(source), catalog.load(output), id_column, list(parsers)
        )
        for source, output, id_column, parsers in [
            ("companies", "preprocessed_companies", "company_id", COMPANY_PARSERS),
            ("shuttles", "preprocessed_shuttles", "shuttle_id", SHUTTLE_PARSERS),
        ]
    )
