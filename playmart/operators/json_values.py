"""Lossless JSON value extraction with a fast path for unambiguous rows.

Each JSON string first gets a plain parse. If a value is ambiguous, such as ``true`` that may have
been ``"true"`` or a number that was converted to a double, the string is reparsed with type tags.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from playmart.functions import json_tags, json_text
from playmart.functions.casts import normalize_number
from playmart.schema import quote_sql_string

# SQL literal for the sentinel that marks a type mismatch. It cannot occur in input data.
WRONG_TYPE = quote_sql_string(json_text.SENTINEL_KEY)


@dataclass(frozen=True)
class JsonReadSpec:
    """Spark SQL expressions that define how to extract a JSON value.

    The plain parse reads the value as type ``parsed_as``, and its result replaces ``{0}`` in the
    ``plain`` and ``evidence`` templates. If the regex ``doubtful`` matches the start of the
    evidence, ``tagged`` is used instead of ``plain``. In ``tagged``, ``value`` refers to the tagged
    value at path ``steps``.
    """

    parsed_as: str
    plain: str
    evidence: str
    doubtful: str
    tagged: str
    steps: tuple[str | int, ...] = ()

    def below(self, path: Sequence[str | int]) -> JsonReadSpec:
        """Return the equivalent spec for a nested ``path`` of object keys and array indices."""
        if not path:
            return self
        return JsonReadSpec("string", "NULL", "{0}", r"[\[{]", self.tagged, tuple(path))


# Reads a string or number verbatim. A plain parse reformats decimals and turns -0 into 0.
TEXT = JsonReadSpec(
    parsed_as="string",
    plain="{0}",
    evidence="{0}",
    doubtful=r'[\[{]|-?[0-9]++\.|(?:true|false|0|"-?Infinity")\n',
    tagged=json_tags.scalar_text("value"),
)
# Reads a quoted or unquoted number in the format produced by ``normalize_number``.
NUMBER = JsonReadSpec(
    parsed_as="variant",
    plain="IF(is_variant_null({0}), NULL, to_json({0}))",
    evidence="schema_of_variant({0})",
    doubtful="ARRAY|BOOLEAN|DOUBLE|OBJECT|STRING",
    tagged=json_tags.let(
        "number", json_tags.scalar_text("value"), normalize_number("number")
    ),
)
# Accepts JSON strings only.
STRING = JsonReadSpec(
    parsed_as="variant",
    plain="string({0})",
    evidence="schema_of_variant({0})",
    doubtful="ARRAY|BIGINT|BOOLEAN|DECIMAL|DOUBLE|OBJECT",
    tagged=json_tags.string_text("value"),
)


def with_json_values(
    df: DataFrame,
    json_col: str,
    field_specs: Sequence[tuple[str, JsonReadSpec]],
    output_col: str,
) -> DataFrame:
    """Extract the requested fields from ``json_col`` into the string array ``output_col``.

    An element is null for a missing key or JSON null, and ``WRONG_TYPE`` for a value that its spec
    does not accept. The array is null unless the input is exactly one JSON object.
    """
    types = {key: spec.parsed_as for key, spec in field_specs}
    positions = {key: position for position, key in enumerate(types)}
    tagged_sql = _tagged_parse_sql(json_col, field_specs, positions)
    if any(spec.parsed_as != types[key] for key, spec in field_specs):
        # A plain parse cannot read the same key as two different types.
        return df.selectExpr("*", f"{tagged_sql} AS {output_col}")

    plain_exprs = []
    evidence_by_pattern = defaultdict(list)
    for key, spec in field_specs:
        value = json_text.field("_plain", positions[key])
        plain_exprs.append(spec.plain.format(value))
        evidence_by_pattern[spec.doubtful].append(spec.evidence.format(value))
    fallback_conditions = [f"NOT {json_text.is_complete('_plain')}"] + [
        rf"concat_ws('\n', '', {', '.join(exprs)}, '') RLIKE r'\n(?:{pattern})'"
        for pattern, exprs in evidence_by_pattern.items()
    ]
    parsed = df.selectExpr("*", f"{json_text.parse_fields(json_col, types)} AS _plain")
    return parsed.selectExpr(
        "* EXCEPT (_plain)",
        f"IF({' OR '.join(fallback_conditions)}, {tagged_sql}, {_string_array_sql(plain_exprs)}) AS {output_col}",
    )


def _tagged_parse_sql(
    json_col: str,
    field_specs: Sequence[tuple[str, JsonReadSpec]],
    positions: dict[str, int],
) -> str:
    """Build the SQL for a tagged parse. All keys share one lambda to keep the query plan small."""
    extractors = list(
        dict.fromkeys([TEXT.tagged, *(spec.tagged for _, spec in field_specs)])
    )
    when_clauses = " ".join(
        f"WHEN '{index}' THEN {extractor}" for index, extractor in enumerate(extractors)
    )
    root_fields = {
        key: json_text.field("tagged", position) for key, position in positions.items()
    }
    fields = _string_array_sql(
        [
            reduce(json_tags.child, spec.steps, root_fields[key])
            for key, spec in field_specs
        ]
    )
    extractor_ids = _string_array_sql(
        [f"'{extractors.index(spec.tagged)}'" for _, spec in field_specs]
    )
    extract_sql = (
        f"IF(value IS NULL, NULL, coalesce(CASE way {when_clauses} END, {WRONG_TYPE}))"
    )
    values = f"zip_with({fields}, {extractor_ids}, (value, way) -> {extract_sql})"
    parsed = json_text.parse_fields(
        json_tags.tag(json_col), {f":{key}": "string" for key in positions}
    )
    return json_tags.let(
        "tagged", parsed, f"IF({json_text.is_complete('tagged')}, {values}, NULL)"
    )


def _string_array_sql(exprs: Sequence[str]) -> str:
    return f"CAST(array({', '.join(exprs)}) AS array<string>)"
