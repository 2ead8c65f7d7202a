"""Small tables in which nearly every row is an edge case. All values, including the corrupt ones, are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from homeworth import schema
from homeworth.features.config import standard_ranks

_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "double": "double",
    "string": "string",
    "timestamp_ntz": "timestamp[us]",
}

_EDGE_CASE_STRINGS = [
    None,
    "",
    "NA",
    "None",
    "#N/A N/A",
    " NA",
    " ",
    "Missing",
    "OTHER",
    "??",
    "7",
    "1e2",
    "a\nb",
]
_EDGE_CASE_STRINGS += [
    "\u00a0x y\u3000",
    "Crépi",
    "Cre\u0301pi",
    "板張り",
    'say "hi", twice',
    "_a__b_",
    "ß",
    "SS",
]
_COMMON_STRINGS = ["R-1", "r-1", "R 1", "it's a \\ ${x} `y`"]
_EDGE_CASE_NUMERIC_STRINGS = [
    " 12 ",
    "5\n",
    *"+3 2.1e1 21.0 21.5 .5 7. -0 1,250 1.5d inf 1e999 0x1F １２".split(),
]


def _random_house(rng: random.Random) -> dict:
    house: dict = {
        name: rng.choice([None, 0, 0, 1, 2, -3, rng.randrange(2000)])
        for name in schema.MEASURE_COLUMNS
    }
    for name in schema.TEXT_COLUMNS:
        common_values = list(standard_ranks().get(name, _COMMON_STRINGS))
        house[name] = rng.choice(
            common_values if rng.random() < 0.7 else _EDGE_CASE_STRINGS
        )
    for name in schema.YEAR_COLUMNS:
        house[name] = rng.choice([None, 0, 1990, 2019, 2020, 2021, 2201])
    for name in ("lotfrontage", "lotarea", "masvnrarea"):
        area = rng.uniform(1, 900)
        house[name] = rng.choice(
            [None, nan, inf, -inf, 0.0, -0.0, -4.5, 12.5, area, area]
        )
    return house | {
        "mssubclass": rng.choice([None, 11, 11, 21, 21, 21, -5, rng.randrange(200)]),
        "poolarea": None,
        "kitchenabvgr": 1,
        "street": "Pave",
        "utilities": "AllPub",
        "roofmatl": rng.choice([None, "NA"]),
        "saletype": f"one of a kind {rng.random()}",
        "alley": rng.choice(["OTHER", "??", "Missing", None]),
    }


def _random_price(rng: random.Random) -> float | None:
    return (
        rng.choice([None, nan, inf, 0.0, -1.0])
        if rng.random() < 0.2
        else rng.choice([1e5, rng.uniform(5e4, 4e5)])
    )


def _as_text(rng: random.Random, name: str, value: object) -> str | None:
    if name not in schema.TEXT_COLUMNS and rng.random() < 0.3:
        return rng.choice(_EDGE_CASE_NUMERIC_STRINGS)
    return None if value is None else str(value)


def _format_csv_field(rng: random.Random, text: str | None) -> str:
    text = (text or "").replace("\n", " ")
    return (
        '"' + text.replace('"', '""') + '"'
        if set(text) & set('",') or rng.random() < 0.01
        else text
    )


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    all_cols = ["id", *schema.HOUSE_COLUMNS, "saleprice"]
    subset = ["saleprice", "remarks", "id", "lotarea", *schema.YEAR_COLUMNS]
    layouts = [
        all_cols,
        rng.sample(all_cols, len(all_cols)),
        subset,
        subset[1:],
        subset[3:],
        [*subset, "id"],
        subset,
        subset,
        subset,
    ]
    rows = []
    for file_id, columns in enumerate(layouts, start=1):
        header = ",".join(f'"{name}"' if file_id == 2 else name for name in columns) + (
            '"' if file_id == 7 else ""
        )
        lines = [("\ufeff" if file_id == 3 else "") + header + "\r"]
        for _ in range(0 if file_id == 9 else 30):
            sale = _random_house(rng) | {
                "id": rng.randrange(100, 140),
                "saleprice": _random_price(rng),
            }
            line = ",".join(
                _format_csv_field(rng, _as_text(rng, name, sale.get(name)))
                for name in columns
            )
            malformed_lines = [
                "",
                "\r",
                header,
                line[:-9],
                line + ",x",
                '"' + line,
                line + "\r\r",
            ]
            lines.append(
                rng.choice(malformed_lines)
                if rng.random() < 0.3
                else line + rng.choice(["", "\r"])
            )
        numbered_lines = enumerate(lines, start=2 if file_id == 8 else 1)
        rows += [
            {"file_id": file_id, "line_no": line_no, "raw_line": text}
            for line_no, text in numbered_lines
        ]
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=11 * rng.randrange(8))


def _random_message(rng: random.Random, message_id: int) -> dict:
    return {
        name: _as_text(rng, name, value) for name, value in _random_house(rng).items()
    } | {
        "message_id": message_id,
        "id": rng.choice([None, 1, 1, rng.randrange(30), rng.randrange(30)]),
        "updated_at": rng.choice(
            [None, _random_timestamp(rng), _random_timestamp(rng)]
        ),
        "received_at": _random_timestamp(rng),
    }


def write_parquet(path: Path, ddl: str, rows: list[dict]) -> None:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, ddl.split(","))
    ]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), path)


def write_edge_case_tables(directory: Path, seed: int = 7, n_houses: int = 120) -> str:
    rng = random.Random(seed)
    train = [
        _random_house(rng) | {"id": i - 3, "saleprice": _random_price(rng)}
        for i in range(n_houses)
    ]
    test = [
        _random_house(rng) | {"id": 100 + i, "saletype": None, "heating": "unheard of"}
        for i in range(n_houses // 3)
    ]
    feed = [_random_message(rng, i) for i in range(n_houses // 2)]
    estimates = [
        {
            "id": 2 * i,
            "holdout": rng.choice(["calibration", "calibration", "test", "Test"]),
        }
        | {name: _random_price(rng) for name in ("y_true", "p_a", "p_b")}
        for i in range(n_houses)
    ]
    scores = [
        {
            "score_id": i,
            "id": rng.choice([1, rng.randrange(-9, 40)]),
            "model_name": rng.choice("aaabbbA"),
        }
        | {"estimate": _random_price(rng), "scored_at": _random_timestamp(rng)}
        for i in range(2 * n_houses)
    ]
    codes = [
        {
            "column_name": name,
            "code": code,
            "column_group": "ordinal",
            "code_rank": None if code == "Gd" else rank,
        }
        for name, ranks in standard_ranks().items()
        for code, rank in ranks.items()
    ]
    codes.append({"column_name": "mssubclass", "code": "21", "column_group": "nominal"})
    tables = {
        "homes_train": (schema.SALES_SCHEMA, train),
        "homes_test": (schema.SALES_SCHEMA.rpartition(",")[0], test),
        "home_csv_lines": (
            "file_id bigint, line_no bigint, raw_line string",
            _generate_csv_lines(rng),
        ),
        "home_feed": (schema.FEED_SCHEMA, feed + feed[::4]),
        "base_estimates": (
            "id bigint, holdout string, y_true double, p_a double, p_b double",
            [*estimates, {"id": -99, "holdout": "all missing"}],
        ),
        "score_log": (schema.SCORE_LOG_SCHEMA, scores + scores[::5]),
        "code_book": (
            "column_name string, code string, column_group string, code_rank int",
            codes,
        ),
    }
    for name, (ddl, rows) in tables.items():
        write_parquet(directory / f"{name}.parquet", ddl, rng.sample(rows, len(rows)))
    return str(directory)
