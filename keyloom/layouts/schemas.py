"""Schema evolution: merge schemas and cast DataFrames to the result, matching columns and fields by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from keyloom.errors import SchemaError

# Lossless promotions for each type, narrowest first.
_TYPE_PROMOTIONS = {
    ByteType: (ShortType, IntegerType, LongType, FloatType, DoubleType),
    ShortType: (IntegerType, LongType, FloatType, DoubleType),
    IntegerType: (LongType, DoubleType),
    FloatType: (DoubleType,),
    DateType: (TimestampNTZType,),
}
# Decimal precision required by each integer type.
_INTEGER_PRECISION = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}
_MAX_DECIMAL_PRECISION = 38


def widen(old: DataType, new: DataType, path: str = "") -> DataType:
    """Return the narrowest lossless common type. Struct fields are merged, with those of ``old`` first.

    Raises a ``SchemaError`` naming the column or field if the types are incompatible.
    """
    match old, new:
        case StructType(), StructType():
            return _widen_fields(old, new, f"{path}." if path else "")
        case ArrayType(), ArrayType():
            return ArrayType(widen(old.elementType, new.elementType, f"{path}[]"))
        case MapType(), MapType():
            key_type = widen(old.keyType, new.keyType, f"{path}.key")
            return MapType(
                key_type, widen(old.valueType, new.valueType, f"{path}.value")
            )
    if common_type := _widen_primitive(old, new):
        return common_type
    raise SchemaError(
        f"the column {path} holds {old.simpleString()}, and cannot take {new.simpleString()}"
    )


def _widen_fields(old: StructType, new: StructType, prefix: str) -> StructType:
    types = {field.name: field.dataType for field in old}
    for field in new:
        if field.name in types:
            types[field.name] = widen(
                types[field.name], field.dataType, prefix + field.name
            )
        elif field.name.lower() in map(str.lower, types):
            raise SchemaError(
                f"the column {prefix}{field.name} differs from a stored one only in case"
            )
        else:
            types[field.name] = field.dataType
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    ).toNullable()


def _widen_primitive(old: DataType, new: DataType) -> DataType | None:
    if old == new:
        return old
    if isinstance(old, DecimalType) or isinstance(new, DecimalType):
        types = [
            (
                DecimalType(_INTEGER_PRECISION[type(dtype)])
                if type(dtype) in _INTEGER_PRECISION
                else dtype
            )
            for dtype in (old, new)
        ]
        if not all(isinstance(dtype, DecimalType) for dtype in types):
            return None
        integer_digits = max(dtype.precision - dtype.scale for dtype in types)
        scale = max(dtype.scale for dtype in types)
        return (
            DecimalType(integer_digits + scale, scale)
            if integer_digits + scale <= _MAX_DECIMAL_PRECISION
            else None
        )
    old_candidates, new_candidates = (
        [dtype, *(wider() for wider in _TYPE_PROMOTIONS.get(type(dtype), ()))]
        for dtype in (old, new)
    )
    return next(
        (candidate for candidate in old_candidates if candidate in new_candidates), None
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, a widened version of its own. Missing columns and fields are filled with nulls."""
    return df.select(_cast_fields(struct("*"), df.schema, schema))


def _cast_fields(
    value: Column, source_type: StructType, target_type: StructType
) -> list[Column]:
    def cast_field(field: StructField) -> Column:
        if field.name not in source_type.names:
            return lit(None).cast(field.dataType)
        return _cast_value(
            value[field.name], source_type[field.name].dataType, field.dataType
        )

    return [cast_field(field).alias(field.name) for field in target_type]


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type.simpleString() == target_type.simpleString():
        return value
    match target_type:
        case StructType():
            return when(
                value.isNotNull(),
                struct(*_cast_fields(value, source_type, target_type)),
            )
        case ArrayType():
            return transform(
                value,
                lambda element: _cast_value(
                    element, source_type.elementType, target_type.elementType
                ),
            )
        case MapType():
            with_cast_keys = transform_keys(
                value,
                lambda key, _: _cast_value(
                    key, source_type.keyType, target_type.keyType
                ),
            )
            return transform_values(
                with_cast_keys,
                lambda _, map_value: _cast_value(
                    map_value, source_type.valueType, target_type.valueType
                ),
            )
    return value.cast(target_type)
