"""Helpers for building SQL expressions with safely escaped identifiers and literals."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Mapping, Sequence

Scalar = str | int | float | None

_PLAIN_TEXT = re.compile(r"[\w ./#<>&()+-]*", re.ASCII)
_KEYS_PER_MAP = 16


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal.

    Strings taken from data may contain quotes, backslashes or ``${...}``. These are hex-encoded so that parser
    settings and variable substitution cannot alter them.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, float):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"CAST('{value}' AS DOUBLE)"
        )
    return f"({value})"


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def is_one_of(expression: str, values: Iterable[Scalar]) -> str:
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def lookup(expression: str, mapping: Mapping[Scalar, Scalar], default: Scalar) -> str:
    """Build SQL that looks up ``expression`` in ``mapping``, returning ``default`` for null or unknown keys.

    Spark map lookups are linear scans, so large string-keyed mappings are bucketed into smaller maps by CRC32.
    """
    if not mapping:
        return literal(default)
    n_maps = (
        math.ceil(len(mapping) / _KEYS_PER_MAP)
        if all(isinstance(key, str) for key in mapping)
        else 1
    )
    buckets = [[] for _ in range(n_maps)]
    for key, value in mapping.items():
        buckets[zlib.crc32(str(key).encode()) % n_maps].append(
            f"{literal(key)}, {literal(value)}"
        )
    maps = [f"map({', '.join(bucket)})" for bucket in buckets]
    map_expr = (
        maps[0]
        if n_maps == 1
        else f"get({array_of(maps)}, int(crc32(binary({expression})) % {n_maps}))"
    )
    return f"coalesce(try_element_at({map_expr}, {expression}), {literal(default)})"


def sum_of(terms: Sequence[str]) -> str:
    """Sum terms as a balanced tree; a chain of hundreds of additions would overflow the analyzer's stack."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return f"({sum_of(terms[:middle])} + {sum_of(terms[middle:])})"
