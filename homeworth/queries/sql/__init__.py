"""DuckDB SQL reference implementations for verifying the queries on small tables. Not designed to scale.

Each ``<query>.sql`` refers to the input tables by name. A ``$name`` placeholder expands to a list of columns, one of
the two expressions below, or the common table expressions in ``_name.sql``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from homeworth import schema
from homeworth.functions.cells import MISSING_TOKENS

_COLUMN_LISTS = {
    "house": schema.HOUSE_COLUMNS,
    "numeric": schema.NUMERIC_COLUMNS,
    "measure": schema.MEASURE_COLUMNS,
    "text": schema.TEXT_COLUMNS,
    "nominal": schema.NOMINAL_COLUMNS,
    "ordinal": schema.ORDINAL_COLUMNS,
    "feed": schema.FEED_TEXT_COLUMNS,
}

_TEMPLATE_PARAMS = {
    **{f"{kind}_columns": ", ".join(names) for kind, names in _COLUMN_LISTS.items()},
    **{
        f"{kind}_names": ", ".join(map(repr, names))
        for kind, names in _COLUMN_LISTS.items()
    },
    "missing_tokens": ", ".join(map(repr, MISSING_TOKENS)),
    "token_of_value": r"coalesce(nullif(array_to_string(regexp_extract_all(value, '[\pL\pN]+'), '_'), ''), 'Missing')",
    "number_in_cell": (
        r"CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
        " AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END"
    ),
}


def load_sql_statements() -> dict[str, str]:
    """Return the rendered SQL statement for each query that has one, keyed by query name."""
    files = sorted(Path(__file__).parent.glob("*.sql"))
    templates = {
        file.stem: Template(file.read_text(encoding="utf-8").strip()).safe_substitute(
            _TEMPLATE_PARAMS
        )
        for file in files
    }
    shared_ctes = {
        name[1:]: sql for name, sql in templates.items() if name.startswith("_")
    }
    return {
        name: Template(sql).substitute(shared_ctes)
        for name, sql in templates.items()
        if not name.startswith("_")
    }
