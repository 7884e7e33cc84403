"""Strict JSON parsing.

`from_json` is lenient enough to parse an error response as valid data: it accepts a single object in place of an
array, ignores trailing content after the first value, and coerces numbers and objects into string fields.
"""

import json
from functools import reduce
from operator import and_
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    The optimizer inlines a projected expression into every filter that references it, but it cannot push a
    filter below the generator that produces its input.
    """
    return explode(array(expr))


def parse_json_strict(body: Column, schema: ArrayType | StructType) -> Column:
    """Parse `body`, returning null unless it is exactly one JSON value that matches `schema`.

    Fields may be missing or null and unknown keys are ignored, but array elements must not be null. The first field
    of the schema must be a string.
    """
    # Parse the body as the first element of an array, where a single object is not coerced to an array. The body is
    # exactly one value only if the sentinel parses as the second. The key and token are random to prevent spoofing.
    key, token = f"k{token_hex(16)}", token_hex(16)
    envelope_schema = (
        StructType()
        .add(key, ArrayType(_strings_to_variants(schema)))
        .add("corrupt", StringType())
    )
    wrapped_json = concat(
        lit(f'{{"{key}":['),
        body,
        lit(f",{json.dumps(_build_minimal_value(schema, token))}]}}"),
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        document = get(parsed[key], 0)
        sentinel = get(parsed[key], 1)
        is_single_value = parsed["corrupt"].isNull() & (
            _get_first_string(sentinel, schema).cast("string") == token
        )
        return when(
            is_single_value & _conforms_to_schema(document, schema),
            document.cast(schema),
        )

    return transform(
        array(from_json(wrapped_json, envelope_schema, _JSON_OPTIONS)),
        validate_and_unwrap,
    )[0]


def _build_minimal_value(schema: DataType, text: str) -> dict | list | str:
    """Build the smallest value that matches `schema` and has `text` in its first field."""
    if isinstance(schema, StructType):
        return {schema[0].name: _build_minimal_value(schema[0].dataType, text)}
    if isinstance(schema, ArrayType):
        return [_build_minimal_value(schema.elementType, text)]
    if not isinstance(schema, StringType):
        raise ValueError(
            f"the first field of a document has to be text, not {schema.simpleString()}"
        )
    return text


def _get_first_string(value: Column, schema: DataType) -> Column:
    if isinstance(schema, StructType):
        return _get_first_string(value[schema[0].name], schema[0].dataType)
    return (
        _get_first_string(get(value, 0), schema.elementType)
        if isinstance(schema, ArrayType)
        else value
    )


def _strings_to_variants(schema: DataType) -> DataType:
    """Replace the string types in `schema` with variants, which preserve the original JSON type."""
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(field.name, _strings_to_variants(field.dataType))
                for field in schema
            ]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_strings_to_variants(schema.elementType))
    return VariantType() if isinstance(schema, StringType) else schema


def _conforms_to_schema(value: Column, schema: DataType) -> Column:
    """Apply the checks the parser skips: non-null string fields hold JSON strings, and no array element is null."""
    if isinstance(schema, StructType):
        return reduce(
            and_,
            (
                _conforms_to_schema(value[field.name], field.dataType)
                for field in schema
            ),
        )
    if isinstance(schema, ArrayType):
        return value.isNull() | forall(
            value,
            lambda element: element.isNotNull()
            & _conforms_to_schema(element, schema.elementType),
        )
    if isinstance(schema, StringType):
        return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")
    return lit(True)
