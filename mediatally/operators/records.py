"""Flatten nested records: typed structs with a known schema, and JSON whose schema is not known in advance."""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from mediatally.batches import expand_rows
from mediatally.schema import SchemaError, quote, quote_names

_LEAF_SCHEMA = "struct<field_name: string, field_type: string, field_value: string>"
_RECORD_SCHEMA = f"record_index int, leaves array<{_LEAF_SCHEMA}>, reason string"


def flatten_structs(df: DataFrame, lists_as_json: bool = False) -> DataFrame:
    """Flatten each struct leaf into a column named by its path joined with ``_``. Arrays and maps are not flattened."""
    leaves = list(_iter_struct_leaves(df.schema, ()))
    name_counts = Counter("_".join(path).lower() for path, _ in leaves)
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise SchemaError(
            f"flattening would give several columns the names {duplicates}"
        )
    select_exprs = []
    for path, data_type in leaves:
        value = ".".join(quote_names(path))
        if lists_as_json and isinstance(data_type, ArrayType | MapType):
            value = f"to_json({value}, map('ignoreNullFields', 'false'))"
        select_exprs.append(f"{value} AS {quote('_'.join(path))}")
    return df.selectExpr(*select_exprs)


def flatten_json(df: DataFrame, keys: Sequence[str], payload: str) -> DataFrame:
    """Return one row per record in each JSON payload, with its ``record_index`` and ``leaves``.

    Records are the objects with an id in the payload's ``value`` array, or the payload itself. An invalid payload, or
    a record with duplicate leaf names (e.g. from a repeated key), gets a ``reason`` instead of leaves. The JSON is
    parsed in Python because Spark's built-in parsers reformat numbers.
    """
    return expand_rows(df, keys, [payload], _flatten_payload, _RECORD_SCHEMA)


def to_long_format(records: DataFrame) -> DataFrame:
    """Explode the output of ``flatten_json`` to one row per record and leaf."""
    return records.select(
        *quote_names(records.drop("leaves", "reason").columns), F.inline("leaves")
    )


def to_wide_format(
    records: DataFrame, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Pivot the output of ``flatten_json`` to one row per record and one string column per field name.

    Without ``field_names``, every field in the data gets a column, which requires reading the records twice. A name
    that differs from an earlier column only in case gets the suffix ``#2``, ``#3`` and so on.
    """
    keys = records.drop("leaves", "reason").columns
    if field_names is None:
        field_names = sorted(
            row.field_name
            for row in to_long_format(records).select("field_name").distinct().collect()
        )
    names_array = F.from_json(F.lit(json.dumps(list(field_names))), "array<string>")
    select_exprs = [
        f"_values[{index}] AS {quote(alias)}"
        for index, alias in enumerate(_deduplicate_column_names(field_names, keys))
    ]
    wrapped_map = F.array(F.map_from_arrays("leaves.field_name", "leaves.field_value"))
    # Wrapping the map in a single-element array builds it once per record instead of once per field name.
    values = F.transform(
        wrapped_map,
        lambda field_map: F.transform(names_array, lambda name: field_map[name]),
    )[0]
    return (
        records.filter("reason IS NULL")
        .withColumn("_values", values)
        .selectExpr(*quote_names(keys), *select_exprs)
    )


def _deduplicate_column_names(
    names: Sequence[str], reserved_names: Sequence[str]
) -> Iterator[str]:
    used_names = {name.lower() for name in reserved_names}
    for name in names:
        alias, suffix = name, 1
        while not alias or alias.lower() in used_names:
            suffix += 1
            alias = f"{name}#{suffix}"
        used_names.add(alias.lower())
        yield alias


def _iter_struct_leaves(
    struct: StructType, path: tuple[str, ...]
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in struct:
        if isinstance(field.dataType, StructType):
            yield from _iter_struct_leaves(field.dataType, (*path, field.name))
        else:
            yield (*path, field.name), field.dataType


class _JsonNumber(str):
    """A JSON number that preserves its original text."""


class _JsonObject(dict):
    """A JSON object that preserves duplicate keys. Lookups return the last value, while ``items`` returns all pairs."""

    def __init__(self, pairs: list[tuple[str, Any]]) -> None:
        self.update(pairs)
        self._pairs = pairs

    def items(self) -> list[tuple[str, Any]]:
        return self._pairs


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _flatten_payload(payload: str | None) -> list[tuple]:
    try:
        number_parsers = {
            "parse_int": _JsonNumber,
            "parse_float": _JsonNumber,
            "parse_constant": _reject_json_constant,
        }
        response = json.loads(
            payload or "", object_pairs_hook=_JsonObject, **number_parsers
        )
        if not isinstance(response, dict):
            return [(None, None, "not a JSON object")]
        records = list(_iter_records(response))
    except (ValueError, RecursionError):
        return [(None, None, "not JSON")]
    return (
        [(None, None, "error answer")]
        if "error" in response and not records
        else records
    )


def _iter_records(response: dict[str, Any]) -> Iterator[tuple]:
    records = (
        response["value"] if isinstance(response.get("value"), list) else [response]
    )
    for index, record in enumerate(records):
        if isinstance(record, dict) and record.get("id") is not None:
            leaves = list(_iter_json_leaves(record, ""))
            unique_names = {name for name, _, _ in leaves}
            yield (
                (index, leaves, None)
                if len(unique_names) == len(leaves)
                else (index, None, "clashing field names")
            )


def _iter_json_leaves(
    record: dict[str, Any], prefix: str
) -> Iterator[tuple[str, str, str | None]]:
    for key, value in record.items():
        name = prefix + _replace_lone_surrogates(key)
        if isinstance(value, str):
            yield name, (
                "number" if isinstance(value, _JsonNumber) else "string"
            ), _replace_lone_surrogates(value)
        elif isinstance(value, dict):
            yield from _iter_json_leaves(value, name + "_")
        elif value is None:
            yield name, "null", None
        else:
            yield name, (
                "array" if isinstance(value, list) else "boolean"
            ), _replace_lone_surrogates(_to_compact_json(value))


def _to_compact_json(value: Any) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_to_compact_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    return (
        value
        if isinstance(value, _JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``, as Spark does. JSON can escape them, but UTF-8 cannot encode them."""
    return text if text.isascii() else text.encode(errors="replace").decode()
