"""Spark SQL expressions for strictly casting raw strings to declared column types.

Spark's built-in casts accept number formats that are invalid in JSON and round excess digits,
which can change the retained digits. Numbers are therefore validated and truncated as strings
before casting.
"""

from __future__ import annotations

import re

from playmart.schema import get_max_length

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_NUMBER_PATTERN = r"\A(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([-+]?[0-9]++))?\z"
# Exceeds the precision of every type, so shifting the decimal point further cannot affect a cast.
_ZERO_PADDING = "0" * 40


def normalize_number(text: str) -> str:
    """Rewrite a JSON number without an exponent or redundant zeros, or return null if invalid.

    For example, ``1.50e2`` becomes ``150``.
    """
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({text}, r'{_NUMBER_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    digits = f"concat('{_ZERO_PADDING}', {integer_part}, {fraction}, '{_ZERO_PADDING}')"
    point_pos = f"{len(_ZERO_PADDING)} + length({integer_part}) + ifnull(try_cast({exponent} AS double), 0)"
    clamped_pos = f"int(greatest(1, least({point_pos}, length({digits}) - 1)))"
    padded = f"overlay({digits}, '.', {clamped_pos} + 1, 0)"
    trimmed = (
        rf"regexp_replace(trim(TRAILING '0' FROM {padded}), r'\A0+(?=[0-9])|\.\z', '')"
    )
    return f"IF({text} RLIKE r'{_NUMBER_PATTERN}', concat({sign}, {trimmed}), NULL)"


def exact_cast(text: str, declared_type: str, round_decimals: bool = False) -> str:
    """Cast ``text`` to ``declared_type``, returning null if the value does not fit.

    Strings must not exceed the type's maximum length. Numbers must be in ``normalize_number``
    format, and integer types accept only whole numbers. Excess decimal places are truncated, or
    rounded half away from zero if ``round_decimals`` is set.
    """
    if declared_type == "string":
        return text
    if max_length := get_max_length(declared_type):
        # Check the byte length first to avoid counting characters in short strings.
        return f"IF(octet_length({text}) <= {max_length} OR length({text}) <= {max_length}, {text}, NULL)"
    if decimal_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", declared_type):
        # To round, keep one digit beyond the type's scale and let the cast round it.
        decimal_places = int(decimal_match[1]) + round_decimals
        text = f"left({text}, instr(concat({text}, '.'), '.') + {decimal_places})"
    elif declared_type not in _INTEGER_TYPES:
        raise ValueError(
            f"cannot load JSON values into a column of type {declared_type}"
        )
    return f"try_cast({text} AS {declared_type})"
