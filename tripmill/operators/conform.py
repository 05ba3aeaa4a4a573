"""Conform an upload's column names, order and types to the Bronze schema."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StructField,
    StructType,
)

from tripmill.schema import SOURCE_SCHEMA


class SchemaError(ValueError):
    """Raised when an upload's columns can't be conformed to the target schema."""


def conform(
    df: DataFrame,
    target_schema: StructType = SOURCE_SCHEMA,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Select and cast the target schema's columns, matched case-insensitively by name, then append those in ``keep``.

    A missing column or an uncastable value raises an error, whether or not ANSI mode is enabled.
    """
    return _select_or_raise(
        df,
        [
            *(
                _strict_cast(source, target)
                for source, target in _match_fields(df.schema, target_schema)
            ),
            *keep,
        ],
    )


def try_conform(
    df: DataFrame,
    target_schema: StructType = SOURCE_SCHEMA,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Like ``conform``, but set uncastable values to null and report each row's first one in a ``failure`` column."""
    field_pairs = _match_fields(df.schema, target_schema)
    casts = [
        F.expr(
            f"TRY_CAST(`{source.name}` AS {target.dataType.simpleString()}) AS `{target.name}`"
        )
        for source, target in field_pairs
    ]
    failures = [
        F.when(_cast_fails(source, target), f"uncastable value in {target.name}")
        for source, target in field_pairs
        if not _is_safe_cast(source.dataType, target.dataType)
    ]
    return _select_or_raise(
        df,
        [
            *casts,
            *keep,
            F.coalesce(*failures, F.lit(None).cast("string")).alias("failure"),
        ],
    )


def _select_or_raise(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    try:
        return df.select(*columns)
    except AnalysisException as error:
        raise SchemaError(
            f"Can't cast {df.schema.simpleString()}: {error.getMessage()}"
        ) from error


def _match_fields(
    source_schema: StructType, target_schema: StructType
) -> list[tuple[StructField, StructField]]:
    matches = {
        target: [
            field
            for field in source_schema
            if field.name.lower() == target.name.lower()
        ]
        for target in target_schema
    }
    if missing := [target.name for target, fields in matches.items() if not fields]:
        raise SchemaError(f"Missing columns: {', '.join(missing)}")
    if duplicates := [
        target.name for target, fields in matches.items() if len(fields) > 1
    ]:
        raise SchemaError(f"Columns that occur more than once: {', '.join(duplicates)}")
    return [(fields[0], target) for target, fields in matches.items()]


def _is_safe_cast(source_type: DataType, target_type: DataType) -> bool:
    return (
        source_type == target_type
        or (
            isinstance(target_type, DoubleType) and isinstance(source_type, NumericType)
        )
        or (isinstance(target_type, LongType) and isinstance(source_type, IntegralType))
    )


def _cast_fails(source: StructField, target: StructField) -> Column:
    return (
        F.col(source.name).isNotNull()
        & F.col(source.name).try_cast(target.dataType).isNull()
    )


def _strict_cast(source: StructField, target: StructField) -> Column:
    type_name = target.dataType.simpleString()
    if _is_safe_cast(source.dataType, target.dataType):
        return F.expr(f"CAST(`{source.name}` AS {type_name}) AS `{target.name}`")
    value = F.col(source.name)
    error_message = F.concat(
        F.lit(f"{target.name} must be {type_name}, not "), value.cast("string")
    )
    checked_cast = F.when(
        _cast_fails(source, target), F.raise_error(error_message)
    ).otherwise(value.try_cast(type_name))
    return checked_cast.alias(target.name)
