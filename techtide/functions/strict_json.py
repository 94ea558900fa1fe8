"""Strict ``from_json`` wrappers that detect malformed documents.

Plain ``from_json`` returns the same all-null row for ``{}`` and for malformed input, accepts a
single object where an array is expected, and ignores trailing content. To detect all three cases,
the document is parsed as the first element of a wrapper array, whose second and final element
must be a random sentinel that the input cannot forge.
"""

import json
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from techtide.functions.columns import ColumnOrName

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# The nonce is numeric so it parses as either a string or a number. It is also part of the wrapper
# array's field name, so the input cannot inject a duplicate key to redefine that array.
_NONCE = secrets.randbits(62)
_VALUES_FIELD = f"values{_NONCE}"


def _build_sentinel(data_type: DataType, value: Column) -> tuple[object, Column]:
    """Return a ``data_type`` sentinel and the expression that extracts its nonce from ``value``."""
    match data_type:
        case StructType(fields=[field, *_]):
            sentinel, nonce_col = _build_sentinel(field.dataType, value[field.name])
            return {field.name: sentinel}, nonce_col
        case ArrayType():
            sentinel, nonce_col = _build_sentinel(data_type.elementType, get(value, 0))
            return [sentinel], nonce_col
        case MapType():
            sentinel, nonce_col = _build_sentinel(data_type.valueType, value["seal"])
            return {"seal": sentinel}, nonce_col
    return _NONCE, value


def parse_value(text: ColumnOrName, data_type: str) -> Column:
    """Parse JSON as ``data_type``, returning null unless it is one well-formed value of that type.

    A field with a type mismatch becomes null without affecting other fields. Only records flagged
    as corrupt are parsed a second time, to distinguish type mismatches from syntax errors.
    """
    schema = DataType.fromDDL(data_type)
    suffix = f",{json.dumps(_build_sentinel(schema, lit(None))[0])}]}}"
    document = concat(lit(f'{{"{_VALUES_FIELD}":['), text, lit(suffix))

    def parse_wrapped(element_type: str) -> Column:
        return from_json(
            document, f"{_VALUES_FIELD} ARRAY<{element_type}>, flawed STRING", _OPTIONS
        )

    def extract_valid_value(parsed: Column) -> Column:
        values = parsed[_VALUES_FIELD]
        has_sentinel = _build_sentinel(schema, get(values, 1))[1].cast("string") == str(
            _NONCE
        )
        is_well_formed = (
            parsed["flawed"].isNull() | parse_wrapped("STRING")["flawed"].isNull()
        )
        return when((size(values) == 2) & has_sentinel & is_well_formed, values[0])

    return transform(array(parse_wrapped(data_type)), extract_valid_value)[0]


def parse_object(text: ColumnOrName, fields: str) -> Column:
    """Parse a JSON object into a struct of ``fields``, returning null for any other input."""
    return parse_value(text, f"STRUCT<{fields}>")


def parse_object_array(text: ColumnOrName, fields: str) -> Column:
    """Parse a JSON array into structs of ``fields``, returning null for any other input.

    Non-object elements keep their position, with all fields set to null.
    """
    parsed_elements = transform(
        parse_value(text, "ARRAY<STRING>"), lambda element: from_json(element, fields)
    )
    return coalesce(parse_value(text, f"ARRAY<STRUCT<{fields}>>"), parsed_elements)
