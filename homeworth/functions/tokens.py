"""Helpers that sanitize category values for use in column names and file names."""

from __future__ import annotations

import re

from homeworth.functions.cells import MISSING_LEVEL

_SPACE = r"\p{IsWhite_Space}"


def token(expression: str) -> str:
    """Build SQL that joins a value's alphanumeric runs with '_', or returns 'Missing' if it is null or has none."""
    sanitized = rf"btrim(regexp_replace({expression}, r'[^\p{{L}}\p{{N}}]+', '_'), '_')"
    return f"coalesce(nullif({sanitized}, ''), '{MISSING_LEVEL}')"


def file_token(expression: str) -> str:
    """Build SQL that trims a value and replaces each run of characters except alphanumerics, '_' and '-' with '_'."""
    trimmed = (
        rf"regexp_replace({expression}, r'\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z', '')"
    )
    return rf"regexp_replace({trimmed}, r'[^\p{{L}}\p{{N}}_-]+', '_')"


def name_token(value: str) -> str:
    """Sanitize a fitted level for use in its flag column name. Python equivalent of ``token``."""
    return "_".join(re.findall(r"[^\W_]+", value)) or MISSING_LEVEL


def file_name_token(name: str) -> str:
    """Sanitize a column name for use in an output file name. Python equivalent of ``file_token``."""
    return "_".join(re.split(r"[^\w-]+", name.strip()))
