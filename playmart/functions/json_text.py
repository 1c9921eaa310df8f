"""Strict, lossless handling of JSON object strings using only built-in expressions.

Spark's parsers ignore trailing content after the first value, so ``{} junk`` would be accepted as
an object. To detect this, input is wrapped as ``{"<sentinel>": [<text>, {"<sentinel>": true}]}``,
using a random sentinel key that source data cannot predict. This parses to two objects, with the
sentinel in the second, only if the entire input is exactly one object.

All functions take and return Spark SQL expression strings.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping

from playmart.functions import json_tags
from playmart.schema import quoted, quote_sql_string

SENTINEL_KEY = f"seal{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false',
                 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'broken')"""
_WHITESPACE = r" \t\r\n"


def parse_fields(text: str, fields: Mapping[str, str]) -> str:
    """Parse ``text`` once into a struct for use with ``is_complete`` and ``field``.

    ``fields`` maps each key to its SQL type. Keys are matched exactly, and duplicate keys use the
    last value.
    """

    def build_schema(sentinel: str, names: Iterable[str]) -> str:
        fields_ddl = "".join(
            f", {quoted(name)}: {sql_type}"
            for name, sql_type in zip(names, fields.values())
        )
        return f"struct<{sentinel}: array<struct<{sentinel}: boolean{fields_ddl}>>, broken: string>"

    parsed = f"from_json({_wrap_with_sentinel(text)}, {quote_sql_string(build_schema(SENTINEL_KEY, fields))}, {_STRICT_JSON_OPTIONS})"
    # Rename fields by position because Spark resolves field names case-insensitively.
    return f"CAST({parsed} AS {build_schema('sealed', (f'_{index}' for index in range(len(fields))))})"


def is_complete(parsed: str) -> str:
    """Check whether ``parse_fields`` parsed its entire input as a single object."""
    objects = f"{parsed}.sealed"
    return f"""({parsed}.broken IS NULL AND size({objects}) = 2
                AND get({objects}, 0) IS NOT NULL AND get({objects}, 1).sealed) IS TRUE"""


def field(parsed: str, index: int) -> str:
    """Return the value of the field at ``index`` in a ``parse_fields`` result."""
    return f"get({parsed}.sealed, 0)._{index}"


def is_object(text: str) -> str:
    """Check whether ``text`` is exactly one JSON object."""
    return json_tags.let("parsed", parse_fields(text, {}), is_complete("parsed"))


def as_object(text: str) -> str:
    """Return ``text`` if it is exactly one object, else null. Duplicate keys keep the last value."""
    # Fast path for nearly all rows: the variant parser is the fastest and rejects duplicate keys.
    variant = f"""try_parse_json(concat('[', {text}, ',{{"{SENTINEL_KEY}":0}}]'))"""
    trimmed = f"trim(LEADING '{_WHITESPACE}' FROM {text})"
    starts_with_brace = f"startswith({text}, '{{') OR startswith({trimmed}, '{{')"
    is_fast_path = f"({starts_with_brace}) AND variant_get({variant}, '$[1].{SENTINEL_KEY}') IS NOT NULL"
    return f"""CASE WHEN {is_fast_path} THEN {text}
                    WHEN NOT {is_object(text)} THEN NULL
                    WHEN {key_count(text)} = size(json_object_keys({text})) THEN {text}
                    ELSE {json_tags.deduplicate_keys(text)} END"""


def shape(text: str) -> str:
    """Return a schema signature that only objects with the same keys and types can share."""
    schema = f"""schema_of_variant(try_parse_json(concat('{{"text":', {text}, ',"{SENTINEL_KEY}":0}}')))"""
    return json_tags.let(
        "schema", schema, f"IF(contains(schema, '{SENTINEL_KEY}'), schema, {text})"
    )


def key_count(text: str) -> str:
    """Count the distinct top-level keys of an object."""
    return f"size(array_distinct(json_object_keys({text})))"


def remove_line_breaks(text: str) -> str:
    """Remove line breaks from valid JSON, where they can only occur between tokens."""
    has_breaks = rf"contains({text}, '\n') OR contains({text}, '\r')"
    return rf"IF({has_breaks}, regexp_replace({text}, '[\r\n][{_WHITESPACE}]*', ''), {text})"


def append_members(text: str, columns: Iterable[str]) -> str:
    """Append ``columns`` to a JSON object, overriding earlier members with the same keys.

    Input that is not a valid object remains invalid.
    """
    is_empty = f"startswith(trim(LEADING '{{{_WHITESPACE}' FROM {text}), '}}')"
    has_key = f"""startswith({text}, '{{"') OR NOT {is_empty}"""
    columns_json = f"to_json(struct({', '.join(columns)}))"
    suffix = f"concat(IF({has_key}, ',', ''), substr({columns_json}, 2))"
    trimmed = f"IF(endswith({text}, '}}'), {text}, trim(TRAILING '{_WHITESPACE}' FROM {text}))"
    # Slice by bytes to drop the closing brace without counting the preceding characters.
    prefix = f"string(substr(binary({trimmed}), 1, octet_length({trimmed}) - 1))"
    return f"IF(endswith({trimmed}, '}}'), concat({prefix}, {suffix}), {text})"


def _wrap_with_sentinel(text: str) -> str:
    return (
        f"""concat('{{"{SENTINEL_KEY}":[', {text}, ',{{"{SENTINEL_KEY}":true}}]}}')"""
    )
