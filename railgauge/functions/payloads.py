"""Strict parsing of raw JSON payloads.

Plain ``from_json`` is both too lenient and too strict for these feeds. It accepts an object as a
single-element array and ignores trailing text, yet rejects a whole array if one element has the
wrong type. Each payload is therefore parsed as an array element between two sentinels, which end
up adjacent to it only if it is exactly one complete value. The sentinels contain a hash of the
payload, so the payload cannot spoof them.

The few payloads that fail these checks are reparsed as a variant. Variant parsing enforces valid
syntax and tolerates schema mismatches, but is too slow to use on every payload.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from railgauge.functions.columns import ColumnOrName, evaluate_once
from railgauge.schemas import STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed_text",
}
_SENTINEL_FIELD = "frame_mark"


def with_parsed_json(
    df: DataFrame, output_col: str, text: ColumnOrName, data_type: DataType
) -> DataFrame:
    """Parse ``text`` as a struct or an array of structs and add it as ``output_col``.

    The result is null unless the text is well-formed JSON of the expected top-level type. Missing
    or mistyped fields and elements become null, and extra fields are ignored. Objects and arrays
    are not coerced to strings, and integer fields accept only whole numbers.
    """
    is_array = isinstance(data_type, ArrayType)
    record_schema = build_schema(
        data_type.elementType if is_array else data_type, **{_SENTINEL_FIELD: STRING}
    )
    wrapper_schema = build_schema(
        values=ArrayType(ArrayType(record_schema) if is_array else record_schema),
        flawed_text=STRING,
    )
    opening, closing = ("[{", "}]") if is_array else ("{", "}")
    sentinel = F.concat(
        F.lit(f'{opening}"{_SENTINEL_FIELD}":"'), _SENTINEL_FIELD, F.lit(f'"{closing}')
    )
    wrapped_json = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    parsed = F.col(output_col)
    before, value, after = (F.get(parsed["values"], index) for index in range(3))
    digests = [
        (F.get(element, 0) if is_array else element)[_SENTINEL_FIELD]
        for element in (before, after)
    ]
    is_valid = (
        parsed["flawed_text"].isNull()
        & (digests[0] == digests[1])
        & (digests[0] == F.col(_SENTINEL_FIELD))
    )
    is_valid &= ~_may_be_nested(value, data_type).eqNullSafe(True)
    payload = F.transform(value, _drop_sentinel) if is_array else _drop_sentinel(value)
    result = F.coalesce(output_col, _cast_variant(F.col("_variant"), data_type))
    return (
        df.withColumn(_SENTINEL_FIELD, F.md5(text))
        .withColumn(
            output_col, F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(output_col, F.when(is_valid, payload))
        .withColumn(
            "_variant", F.when(F.col(output_col).isNull(), _parse_with_sentinel(text))
        )
        .withColumn(
            "_variant", _unwrap_payload(F.col("_variant"), F.col(_SENTINEL_FIELD))
        )
        .withColumn(output_col, evaluate_once(result))
        .drop(_SENTINEL_FIELD, "_variant")
    )


def json_bracket(text: ColumnOrName) -> Column:
    """Return ``[`` for a well-formed JSON array, ``{`` for a well-formed object, otherwise null."""
    first_char = F.btrim(text, F.lit(" \t\r\n")).substr(1, 1)
    is_single_value = _has_sentinel(_parse_with_sentinel(text), F.md5(text))
    return F.when(first_char.isin("[", "{") & is_single_value, first_char)


def _drop_sentinel(value: Column) -> Column:
    return value.dropFields(_SENTINEL_FIELD)


def _parse_with_sentinel(text: ColumnOrName) -> Column:
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))
    )


def _has_sentinel(wrapper: Column, digest: Column) -> Column:
    return F.try_variant_get(wrapper, "$[1]", "string") == digest


def _unwrap_payload(wrapper: Column, digest: Column) -> Column:
    return F.when(
        _has_sentinel(wrapper, digest), F.try_variant_get(wrapper, "$[0]", "variant")
    )


def _may_be_nested(value: Column, data_type: DataType) -> Column:
    """Check whether ``from_json`` may have coerced an object or array into a string field."""
    if isinstance(data_type, ArrayType):
        return F.exists(
            value, lambda element: _may_be_nested(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        return reduce(
            or_, [_may_be_nested(value[f.name], f.dataType) for f in data_type]
        )
    return (
        value.startswith("{") | value.startswith("[")
        if data_type == STRING
        else F.lit(False)
    )


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        return F.transform(
            elements, lambda element: _cast_variant(element, data_type.elementType)
        )
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    if isinstance(data_type, StructType):
        field_variants = {
            f: F.try_variant_get(value, f"$.{f.name}", "variant") for f in data_type
        }
        fields = [
            _cast_variant(variant, f.dataType).alias(f.name)
            for f, variant in field_variants.items()
        ]
        return F.when(variant_type == "OBJECT", F.struct(*fields))
    is_compatible = (
        ~variant_type.isin("OBJECT", "ARRAY")
        if data_type == STRING
        else variant_type == "BIGINT"
    )
    return F.when(is_compatible, value.try_cast(data_type))
