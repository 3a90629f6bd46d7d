"""Strict JSON parsing and serialization for event payloads."""

import json
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    expr,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    to_json,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from matchflow.schema import LOCATION_FIELDS

JSON_WHITESPACE = r"[ \t\r\n]*+"
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_NUMBER_ARRAY_PATTERN = rf"\A\[{JSON_NUMBER}(?:, ?{JSON_NUMBER})*+\]\z"
# Matches from the end of the previous match through the next NaN outside a string literal.
_BARE_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'

_SENTINEL = f"s{uuid.uuid4().hex[-15:]}"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": ISO_TIMESTAMP_FORMAT,
}


class StrictJsonParser:
    """Parser for exactly one JSON value of type ``kind``: a struct, a string array, or a string to accept any value.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text is wrapped in an
    array with a random sentinel as its second element. The input cannot predict the sentinel, so it only appears at
    that index if the text is complete, has no trailing content and does not close the array. This avoids a second pass.
    """

    def __init__(self, kind: DataType):
        self._kind = kind
        if isinstance(kind, StructType):
            self._item = StructType(list(kind)).add(_SENTINEL, "string")
            self._seal = {_SENTINEL: _SENTINEL}
        else:
            self._item = kind
            self._seal = [_SENTINEL] if isinstance(kind, ArrayType) else _SENTINEL

    def parse(self, json_col: Column | str) -> Column:
        """Parse JSON into an intermediate struct to pass to :meth:`value` and :meth:`has_flaw`."""
        wrapped = concat(
            lit(f'{{"{_SENTINEL}":['), json_col, lit(f",{json.dumps(self._seal)}]}}")
        )
        return from_json(
            wrapped,
            StructType().add(_SENTINEL, ArrayType(self._item)).add("flaw", "string"),
            _READ_OPTIONS,
        )

    def value(self, parsed: Column) -> Column:
        """Return the parsed value, or null if the input was not exactly one complete value of the expected type."""
        sentinel = get(parsed[_SENTINEL], 1)
        if isinstance(self._kind, StructType):
            sentinel = sentinel[_SENTINEL]
        elif isinstance(self._kind, ArrayType):
            sentinel = get(sentinel, 0)
        return when(sentinel == _SENTINEL, get(parsed[_SENTINEL], 0))

    @staticmethod
    def own_fields(value: Column) -> Column:
        """Drop the null sentinel field from a struct returned by :meth:`value`."""
        return value.dropFields(_SENTINEL)

    @staticmethod
    def has_flaw(parsed: Column) -> Column:
        """Check whether parsing encountered malformed JSON or a type mismatch."""
        return parsed["flaw"].isNotNull()


def may_contain_word(json_col: str, word: str) -> Column:
    """Return false only if the JSON cannot contain the string ``word`` (ASCII letters only), even in escaped form."""
    escape_prefixes = sorted({f"\\u{ord(letter):04x}"[:-1] for letter in word})
    return reduce(
        or_,
        (
            col(json_col).contains(substring)
            for substring in (f'"{word}"', *escape_prefixes)
        ),
    )


def replace_bare_nan(json_col: str) -> Column:
    """Replace non-standard ``NaN`` tokens with ``null``, leaving string literals unchanged."""
    column = col(json_col)
    return when(
        column.contains("NaN"), regexp_replace(column, _BARE_NAN_PATTERN, "$1null")
    ).otherwise(column)


def _location_to_json(name: str) -> Column:
    """Serialize a location column as JSON, preserving valid arrays and encoding any other text as a string."""
    text = col(name)
    parser = StrictJsonParser(StringType())
    is_valid_json = exists(
        array(parser.parse(text)),
        lambda x: ~parser.has_flaw(x) & parser.value(x).isNotNull(),
    )
    is_array = text.rlike(rf"\A{JSON_WHITESPACE}\[") & is_valid_json
    return (
        when(text.isNull(), "null")
        .when(text.rlike(_NUMBER_ARRAY_PATTERN), text)
        .when(is_array, translate(text, "\r\n", "  "))
        .otherwise(regexp_extract(to_json(array(text)), r"(?s)\A\[(.*)\]\z", 1))
    )


def encode_json(schema: StructType) -> Column:
    """Serialize the columns in ``schema`` as a single line of strictly valid JSON.

    All keys are included. Nulls and non-finite numbers are written as ``null``, timestamps as ISO 8601 strings
    in UTC, and locations as arrays.
    """
    field_exprs = [
        (
            f"if(abs(`{field.name}`) < double('Infinity'), `{field.name}`, NULL) AS `{field.name}`"
            if field.dataType == DoubleType()
            else f"`{field.name}`"
        )
        for field in schema
        if field.name not in LOCATION_FIELDS
    ]
    encoded = to_json(expr(f"struct({', '.join(field_exprs)})"), _WRITE_OPTIONS)
    location_parts = [
        part
        for name in schema.names
        if name in LOCATION_FIELDS
        for part in (lit(f'"{name}":'), _location_to_json(name), lit(","))
    ]
    return (
        concat(lit("{"), *location_parts, substr(encoded, lit(2)))
        if location_parts
        else encoded
    )
