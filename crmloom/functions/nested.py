"""Transformations for nested records. Each traverses the schema once to build one projection."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, transform, transform_values, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from crmloom.functions.columns import make_names_unique

# The metadata field that the service attaches to every record and nested parent.
METADATA_FIELD = "attributes"


def strip_metadata(df: DataFrame) -> DataFrame:
    """Recursively remove service metadata, including from structs inside arrays and maps.

    Null structs stay null. Fields that contain only metadata are dropped.
    """
    return df.select(*_iter_data_fields(struct("*"), df.schema))


def flatten(
    df: DataFrame, separator: str = ".", number_clashes: bool = False
) -> DataFrame:
    """Flatten structs into one column per leaf field, named by its path. Arrays are left intact.

    Raises ``ValueError`` on a column name collision rather than losing a column. With
    ``number_clashes``, colliding names get a numeric suffix instead, as do names that differ only
    in case.
    """
    leaves = list(_iter_leaf_columns((), struct("*"), df.schema))
    names = [separator.join(path) for path, _ in leaves]
    if number_clashes:
        names = make_names_unique(names)
    if duplicate_names := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"Several nested fields flatten to the same name: {', '.join(duplicate_names)}"
        )
    return df.select(*(value for _, value in leaves)).toDF(*names)


def _iter_struct_fields(
    value: Column, schema: StructType
) -> Iterator[tuple[StructField, Column]]:
    names = make_names_unique(schema.names)
    if names != schema.names:
        # JSON keys may differ only in case, which is ambiguous for Spark's field resolution.
        types = (field.dataType for field in schema)
        value = value.cast(StructType(list(map(StructField, names, types))))
    return zip(schema, map(value.getField, names), strict=True)


def _iter_data_fields(value: Column, schema: StructType) -> Iterator[Column]:
    for field, field_value in _iter_struct_fields(value, schema):
        if _is_data_field(field):
            yield _strip_nested_metadata(field_value, field.dataType).alias(field.name)


def _is_data_field(field: StructField) -> bool:
    return field.name != METADATA_FIELD and _has_data_fields(field.dataType)


def _has_data_fields(data_type: DataType) -> bool:
    match data_type:
        case StructType():
            return any(map(_is_data_field, data_type))
        case ArrayType():
            return _has_data_fields(data_type.elementType)
        case MapType():
            return _has_data_fields(data_type.valueType)
    return True


def _strip_nested_metadata(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            return when(value.isNotNull(), struct(*_iter_data_fields(value, data_type)))
        case ArrayType() if _is_nested(data_type.elementType):
            return transform(
                value, lambda item: _strip_nested_metadata(item, data_type.elementType)
            )
        case MapType() if _is_nested(data_type.valueType):
            return transform_values(
                value, lambda _, item: _strip_nested_metadata(item, data_type.valueType)
            )
    return value


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, StructType | ArrayType | MapType)


def _iter_leaf_columns(
    path: tuple[str, ...], value: Column, data_type: DataType
) -> Iterator[tuple[tuple[str, ...], Column]]:
    if isinstance(data_type, StructType):
        for field, field_value in _iter_struct_fields(value, data_type):
            yield from _iter_leaf_columns(
                (*path, field.name), field_value, field.dataType
            )
    else:
        yield path, value
