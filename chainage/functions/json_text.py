"""Strict JSON parsing and canonical JSON serialization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def parse_strict_json_object(text: str, fields: Sequence[str]) -> str:
    """Parse ``fields`` as variants to preserve their JSON types; null unless ``text`` is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with a sentinel, which must then be parsed as the second element.
    """
    fields_ddl = ", ".join(f"{name} VARIANT" for name in fields)
    wrapped_json = f"""'[' || {text} || ',{{"_end":' || xxhash64({text}) || '}}]'"""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    parsed_array = f"from_json({wrapped_json}, 'ARRAY<STRUCT<{fields_ddl}, _end BIGINT>>', {strict_options})"
    return f"transform(array({parsed_array}), items -> IF(get(items, 1)._end = xxhash64({text}), items[0], NULL))[0]"


def variant_as_type(variant: str, data_type: str) -> str:
    """Return a variant's value if its type is exactly ``data_type``, otherwise null. No coercion is applied."""
    return f"IF(schema_of_variant({variant}) = '{data_type}', try_cast({variant} AS {data_type}), NULL)"


def variant_as_double(variant: str) -> str:
    """Cast a variant of any numeric type to a double. Non-numeric variants yield null."""
    return f"IF(schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', try_cast({variant} AS DOUBLE), NULL)"


def to_sorted_json(value: Column, data_type: DataType) -> Column:
    """Serialize to compact JSON, sorting keys recursively and including null fields."""
    return F.to_json(
        _with_sorted_keys(value, data_type),
        {"ignoreNullFields": "false", "timeZone": "UTC"},
    )


def _with_sorted_keys(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _with_sorted_keys(value[name], data_type[name].dataType).alias(name)
            for name in sorted(data_type.names)
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, MapType):
        keys = F.array_sort(F.map_keys(value))
        values = F.transform(
            keys, lambda key: _with_sorted_keys(value[key], data_type.valueType)
        )
        return F.map_from_arrays(keys, values)
    if isinstance(data_type, ArrayType) and is_nested(data_type.elementType):
        return F.transform(
            value, lambda element: _with_sorted_keys(element, data_type.elementType)
        )
    return value


def is_nested(data_type: DataType) -> bool:
    """Return whether ``data_type`` is a struct, array or map."""
    return isinstance(data_type, StructType | ArrayType | MapType)
