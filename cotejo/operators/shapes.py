"""Helpers for the declared schemas of nested columns, represented as Spark types."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType


def is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (StructType, ArrayType))


def merge_shapes(first: DataType, second: DataType) -> DataType:
    """Merge two schemas recursively. ``first`` takes precedence in field order and on type conflicts."""
    if isinstance(first, ArrayType) and isinstance(second, ArrayType):
        return ArrayType(merge_shapes(first.elementType, second.elementType))
    if not (isinstance(first, StructType) and isinstance(second, StructType)):
        return first
    field_types = {field.name: field.dataType for field in first}
    for field in second:
        field_types[field.name] = merge_shapes(
            field_types.get(field.name, field.dataType), field.dataType
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def with_string_leaves(data_type: DataType) -> DataType:
    """Return the schema with every scalar type replaced by ``StringType``."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(with_string_leaves(data_type.elementType))
    return StringType()
