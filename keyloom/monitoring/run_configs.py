"""Resolve each run's effective parameters from the JSON overrides in the log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    json_object_keys,
    lit,
    md5,
    schema_of_variant,
    struct,
    transform,
    when,
)

from keyloom.operators.sequences import BucketedWindow

Defaults = Mapping[str, float | int | bool | str]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Maps a default's Python type to its Spark type and a regex matching the JSON value types allowed to override it.
_TYPES = {
    float: ("double", "BIGINT|DOUBLE|DECIMAL"),
    int: ("bigint", "BIGINT"),
    bool: ("boolean", "BOOLEAN"),
    str: ("string", "STRING"),
}


def _parse_strict_json_object(json_text: Column, fields_ddl: str) -> Column:
    """Parse ``json_text`` into a single-element array holding a struct with the schema ``fields_ddl``.

    The element is null unless the text is exactly one JSON object matching that schema.
    """
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the text in an array and
    # append a sentinel that the text cannot contain. The sentinel comes second only if the text is one complete value.
    wrapped_json = concat(
        lit('{"entries": ['),
        json_text,
        lit(', {"_seal": "'),
        md5(json_text),
        lit('"}]}'),
    )
    parsed = from_json(
        wrapped_json,
        f"entries array<struct<{fields_ddl}, _seal: string>>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        is_valid = wrapper["fault"].isNull() & (
            get(wrapper["entries"], 1)["_seal"] == md5(json_text)
        )
        return when(is_valid, get(wrapper["entries"], 0))

    return transform(array(parsed), unwrap_if_valid)


def resolve_parameters(runs: DataFrame, section: str, defaults: Defaults) -> DataFrame:
    """Add ``is_valid`` and a column per default, applying overrides from the ``section`` field of ``run_config``.

    A config is invalid if it is not a single JSON object, or if the section or a parameter has the wrong type.
    Invalid configs yield null parameters. Unknown fields are ignored.
    """
    json_text = coalesce("run_config", lit("{}"))
    overrides = col("_config")[section]
    is_section_missing = ~array_contains(json_object_keys(json_text), section)
    is_valid = col("_config").isNotNull() & (overrides.isNotNull() | is_section_missing)
    param_columns = {}
    for name, default in defaults.items():
        spark_type, type_pattern = _TYPES[type(default)]
        is_valid &= overrides[name].isNull() | schema_of_variant(overrides[name]).rlike(
            f"^(?:{type_pattern})"
        )
        param_columns[name] = when(
            col("is_valid"),
            coalesce(overrides[name].try_cast(spark_type), lit(default)),
        )

    # explode blocks predicate pushdown, which would otherwise re-parse the JSON for each reference in a later filter.
    fields_ddl = ", ".join(f"`{name}`: variant" for name in defaults)
    parsed = runs.withColumn(
        "_config",
        explode(
            _parse_strict_json_object(json_text, f"`{section}`: struct<{fields_ddl}>")
        ),
    )
    return (
        parsed.withColumn("is_valid", is_valid)
        .withColumns(param_columns)
        .drop("_config")
    )


def changes(runs: DataFrame, section: str, defaults: Defaults) -> DataFrame:
    """Return valid runs whose parameters differ from the previous valid run for the same site, environment and job."""
    window = BucketedWindow(
        group=["site_id", "env", "job_name"], order=["created_at", "run_id"]
    )
    valid_runs = resolve_parameters(window.banded(runs), section, defaults).filter(
        "is_valid"
    )
    runs_with_previous = window.with_previous(
        valid_runs.withColumn("values", struct(*defaults)), ["run_id", "values"]
    )
    columns_by_prefix = {"old": "previous.values", "new": "values"}
    return runs_with_previous.filter(col("values") != col("previous.values")).select(
        "run_id",
        col("previous.run_id").alias("previous_run_id"),
        *(
            col(column)[name].alias(f"{prefix}_{name}")
            for name in defaults
            for prefix, column in columns_by_prefix.items()
        ),
    )
