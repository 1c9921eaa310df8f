"""Type tags that preserve JSON types and number formatting through ``from_json``.

When parsed as a string, ``true`` is indistinguishable from ``"true"`` and ``1.50`` becomes ``1.5``.
Scalars are therefore rewritten before parsing so that the first or last character encodes the type:

=========  ===========  ================
JSON type  source text  parsed as
=========  ===========  ================
string     ``"abc"``    ``:abc``
number     ``1.50``     ``1.50:``
boolean    ``true``     ``true``
array      ``[…]``      ``[…]``
object     ``{…}``      ``{…}``
null       ``null``     null
=========  ===========  ================

Tagging is more expensive than parsing, so it is used only for the few inputs where a regular parse
is ambiguous. All functions take and return Spark SQL expression strings.
"""

from __future__ import annotations

from playmart.schema import quoted, quote_sql_string

_STRING_BODY_PATTERN = r'[^"\\]*(?:\\.[^"\\]*)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
# Tagging must not make malformed JSON valid: an unterminated string matches to the end of the
# input, and a number is never treated as a key.
_SCALAR_PATTERN = (
    rf'(?s)"({_STRING_BODY_PATTERN})(?:"|\\?\z)|({_NUMBER_PATTERN})(?!\s*:)'
)
_TAGGED_SCALAR_PATTERN = rf'("):({_STRING_BODY_PATTERN}")|"([^":]++):"'


def tag(text: str) -> str:
    """Add type tags to the keys and scalars in a JSON string."""
    return f"""regexp_replace({text}, {quote_sql_string(_SCALAR_PATTERN)}, '"$2:$1"')"""


def untag(text: str) -> str:
    return (
        f"regexp_replace({text}, {quote_sql_string(_TAGGED_SCALAR_PATTERN)}, '$1$2$3')"
    )


def string_text(tagged: str) -> str:
    """Return the text of a tagged string, or null for any other type."""
    return f"IF(startswith({tagged}, ':'), substr({tagged}, 2), NULL)"


def scalar_text(tagged: str) -> str:
    """Return the text of a tagged string or number, or null for any other type."""
    return f"""CASE WHEN startswith({tagged}, ':') THEN substr({tagged}, 2)
                    WHEN endswith({tagged}, ':') THEN substring_index({tagged}, ':', 1) END"""


def type_name(tagged: str) -> str:
    """Return the JSON type of a tagged value."""
    return f"""CASE WHEN {tagged} IS NULL THEN 'null'
                    WHEN startswith({tagged}, ':') THEN 'string'
                    WHEN endswith({tagged}, ':') THEN 'number'
                    WHEN startswith({tagged}, '{{') THEN 'object'
                    WHEN startswith({tagged}, '[') THEN 'array'
                    ELSE 'boolean' END"""


def child(tagged: str, step: str | int) -> str:
    """Return the tagged value at an object key or array index. Duplicate keys use the last value."""
    if isinstance(step, int):
        open_bracket = "["
        child_expr = f"get(from_json(parent, 'array<string>'), {step})"
    else:
        key = quoted(f":{step}")
        open_bracket = "{"
        child_expr = f"from_json(parent, {quote_sql_string(f'{key} string')}).{key}"
    return let(
        "parent",
        tagged,
        f"IF(startswith(parent, '{open_bracket}'), {child_expr}, NULL)",
    )


def members(text: str) -> str:
    """Return a valid object's top-level tagged ``(key, value)`` pairs, keeping the last per key."""
    entries = f"map_entries(from_json({tag(text)}, 'map<string,string>'))"
    is_last = "array_position(reverse(pairs.key), pair.key) = size(pairs) - place"
    return let("pairs", entries, f"filter(pairs, (pair, place) -> {is_last})")


def deduplicate_keys(text: str) -> str:
    """Deduplicate the top-level keys of a valid JSON object, keeping the last occurrence."""

    def as_json(tagged: str) -> str:
        return f"btrim(to_json(array({tagged})), '[]')"

    is_scalar = "startswith(member.value, ':') OR endswith(member.value, ':')"
    value = f"IF({is_scalar}, {as_json('member.value')}, ifnull(member.value, 'null'))"
    serialized_members = f"transform({members(text)}, member -> concat({as_json('member.key')}, ':', {value}))"
    return untag(f"concat('{{', array_join({serialized_members}, ','), '}}')")


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body`` so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
