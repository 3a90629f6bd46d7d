"""Map source JSON keys to event schema fields."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct
from pyspark.sql.types import DataType, StructField, StructType

from matchflow.schema import EVENT

type _Path = tuple[str, ...]


class FieldMapping:
    """Mapping from each event field to its source keys in priority order. The first valid value is used.

    Write nested keys as ``"shot.xg"``, or as ``["shot", "xg"]`` if a name contains a dot. Missing, null, NaN and
    wrongly typed values are skipped. Unmapped fields are read from the key of the same name.
    """

    def __init__(self, source_keys: Mapping[str, Sequence[str | Sequence[str]]]):
        if unknown_fields := sorted(set(source_keys).difference(EVENT.names)):
            raise ValueError(
                f"the mapping names fields that events do not have: {', '.join(unknown_fields)}"
            )
        if any(isinstance(keys, str) for keys in source_keys.values()):
            raise ValueError("the mapping must give a list of keys for each field")
        self._paths = {
            name: [
                tuple(key.split(".") if isinstance(key, str) else key) for key in keys
            ]
            for name, keys in source_keys.items()
        }
        self.wire_schema(EVENT)

    @classmethod
    def from_json(cls, text: str) -> "FieldMapping":
        return cls(json.loads(text))

    def wire_schema(self, schema: StructType) -> StructType:
        """Build the source schema for the target ``schema``, giving each key the type of its target field."""
        return _build_nested_schema(
            [
                (path, field.dataType)
                for field in schema
                for path in self._paths_of(field.name)
            ]
        )

    def event(self, parsed: Column, schema: StructType) -> Column:
        """Convert a struct parsed with :meth:`wire_schema` to the target ``schema``."""
        if not self._paths:
            return parsed
        source_schema = self.wire_schema(schema)
        # Access fields by position: Spark resolves names case-insensitively, but JSON keys are case-sensitive.
        positional = parsed.cast(_to_positional_schema(source_schema))

        def resolve_path(path: _Path) -> Column:
            value, data_type = positional, source_schema
            for key in path:
                value = value[f"_{data_type.names.index(key)}"]
                data_type = data_type[key].dataType
            return value

        def coalesce_sources(field: StructField) -> Column:
            return coalesce(
                *map(resolve_path, self._paths_of(field.name)),
                lit(None).cast(field.dataType),
            )

        return struct(*(coalesce_sources(field).alias(field.name) for field in schema))

    def _paths_of(self, name: str) -> list[_Path]:
        return self._paths.get(name, [(name,)])


def _build_nested_schema(leaves: list[tuple[_Path, DataType]]) -> StructType:
    schema = StructType()
    for key in dict.fromkeys(path[0] for path, _ in leaves):
        children = [
            (path[1:], data_type) for path, data_type in leaves if path[0] == key
        ]
        is_object = all(subpath for subpath, _ in children)
        if not is_object and len(set(children)) > 1:
            raise ValueError(
                f"the mapping reads the key {key} as values of different types"
            )
        schema.add(key, _build_nested_schema(children) if is_object else children[0][1])
    return schema


def _to_positional_schema(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(f"_{i}", _to_positional_schema(field.dataType))
            for i, field in enumerate(data_type)
        ]
    )


IDENTITY_MAPPING = FieldMapping({})
