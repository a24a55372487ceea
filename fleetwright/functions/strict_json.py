"""Strict JSON parsing against a declared schema.

``from_json`` is too permissive for service responses: it accepts single quotes, ignores trailing
content and coerces numbers and objects to strings. This module parses each document once into a
variant, and a field of the wrong type becomes null without affecting the other fields.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    schema_of_variant,
    struct,
    to_json,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)
from pyspark.sql.pandas.types import to_arrow_type

from fleetwright.functions.columns import ColumnOrName, as_column
from fleetwright.functions.json_reader import read_json
from fleetwright.session import add_package_to_worker_path


def parse_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse ``text`` as the DDL type ``schema``, returning null unless it is exactly one JSON value of that type.

    Leaf types may be strings, integers, or ``variant`` for fields whose type varies.
    """
    declared = DataType.fromDDL(schema)
    text = as_column(text)
    # The parser stops after one value, so wrap the input in an array with its own hash as a sentinel.
    # The input is a single complete value if and only if the sentinel is parsed as the second element.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return when(
            is_single_value, try_variant_get(parsed, "$[0]", _cast_target(declared))
        )

    value = _evaluate_once(wrapped, unwrap)
    return _evaluate_once(
        value,
        lambda root: _map_leaves(root, declared, IntegralType, _variant_to_integer),
    ).cast(schema)


def with_parsed_object(
    df: DataFrame, output_col: str, text: Column, fields: str
) -> DataFrame:
    """Parse ``text`` into a struct ``output_col`` with the DDL ``fields``; null unless it is exactly one JSON object.

    Spark's parser rejects duplicate keys, deep nesting and very long strings, keys or numbers, all of which are
    valid JSON. Rejected input that is enclosed in braces therefore falls back to ``json_reader`` in the same task.
    No other input is sent to Python.
    """
    declared = DataType.fromDDL(f"struct<{fields}>")
    udf_schema = _replace_leaf_types(
        declared, lambda leaf: StringType() if isinstance(leaf, VariantType) else leaf
    )

    def parse_fallback(batch: pa.Array) -> pa.Array:
        if batch.null_count == len(batch):
            return pa.nulls(len(batch), to_arrow_type(udf_schema))
        return pa.array(
            [text and read_json(text, declared) for text in batch.to_pylist()],
            to_arrow_type(udf_schema),
        )

    add_package_to_worker_path(df.sparkSession)
    trimmed = trim(text, lit(" \t\n\r"))
    rejected_json = when(
        col(output_col).isNull() & trimmed.startswith("{") & trimmed.endswith("}"),
        make_valid_utf8(text),
    )
    fallback_value = _map_leaves(
        col("_reread"), declared, VariantType, lambda leaf, _: try_parse_json(leaf)
    )
    # Wrap the parse in a generator so it runs once; as a plain column, every filter on it would re-evaluate it.
    return (
        df.withColumn(
            output_col, explode(array(parse_strict(text, f"struct<{fields}>")))
        )
        .withColumn("_reread", arrow_udf(parse_fallback, udf_schema)(rejected_json))
        .withColumn(output_col, explode(array(coalesce(output_col, fallback_value))))
        .drop("_reread")
    )


def json_text(value: Column) -> Column:
    """Cast a variant to a string if it is a JSON string, otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column, number_type: str) -> Column:
    """Cast a variant to ``number_type`` if it is a JSON number within range, otherwise return null."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast(number_type),
    )


def json_object(*fields: ColumnOrName) -> Column:
    """Serialize the given columns as a JSON object, omitting null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "true"})


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return transform(array(value), func)[0]


def _cast_target(declared: DataType) -> str:
    """Return the DDL type to cast a variant to. Only JSON strings cast to binary; numbers are validated later."""
    if isinstance(declared, StructType):
        fields = ",".join(
            f"`{field.name}`:{_cast_target(field.dataType)}" for field in declared
        )
        return f"struct<{fields}>"
    if isinstance(declared, ArrayType):
        return f"array<{_cast_target(declared.elementType)}>"
    if isinstance(declared, StringType):
        return "binary"
    if isinstance(declared, IntegralType | VariantType):
        return "variant"
    raise TypeError(f"JSON has no {declared.simpleString()} values")


def _replace_leaf_types(
    declared: DataType, replace: Callable[[DataType], DataType]
) -> DataType:
    if isinstance(declared, StructType):
        return StructType(
            [
                StructField(field.name, _replace_leaf_types(field.dataType, replace))
                for field in declared
            ]
        )
    if isinstance(declared, ArrayType):
        return ArrayType(_replace_leaf_types(declared.elementType, replace))
    return replace(declared)


def _has_leaf(declared: DataType, leaf_type: type) -> bool:
    if isinstance(declared, StructType):
        return any(_has_leaf(field.dataType, leaf_type) for field in declared)
    if isinstance(declared, ArrayType):
        return _has_leaf(declared.elementType, leaf_type)
    return isinstance(declared, leaf_type)


def _map_leaves(
    value: Column,
    declared: DataType,
    leaf_type: type,
    convert: Callable[[Column, DataType], Column],
) -> Column:
    """Apply ``convert`` to every leaf of ``value`` whose declared type is a ``leaf_type``."""
    if not _has_leaf(declared, leaf_type):
        return value
    if isinstance(declared, StructType):
        fields = [
            _map_leaves(value[field.name], field.dataType, leaf_type, convert).alias(
                field.name
            )
            for field in declared
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(declared, ArrayType):
        return transform(
            value,
            lambda element: _map_leaves(
                element, declared.elementType, leaf_type, convert
            ),
        )
    return convert(value, declared)


def _variant_to_integer(value: Column, declared: DataType) -> Column:
    return when(
        schema_of_variant(value) == "BIGINT", value.try_cast(declared.simpleString())
    )
