"""Query tests on small tables with hand-calculated expected results. The malformed lines are synthetic."""

from datetime import datetime
from math import inf, nan

import pytest

from homeworth import schema
from homeworth.queries import blending, features, ingestion, profiling
from tests.awkward_tables import write_parquet
from tests.helpers import assert_same_rows

HEADER = "id,saleprice,yrsold,yearbuilt,yearremodadd,garageyrblt,note"
FILES = {
    1: [
        HEADER,
        '7,1.5,2020,NA,,1999,"a,b"',
        "",
        HEADER,
        "x,2,2021,1990,,2e3,3",
        "8,1,2020",
        '9,"1,1,1,1,1,1',
    ],
    2: ["id,yrsold"],
    3: ["id,id", "1,2"],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def make_records(column_names, *rows):
        return [dict(zip(column_names.split(), row)) for row in rows]

    house_columns = "id neighborhood saleprice"
    earlier_ts = datetime(2024, 1, 1)
    later_ts = datetime(2024, 1, 2)
    lines = [
        (file_id, *line)
        for file_id, raw_lines in FILES.items()
        for line in enumerate(raw_lines, 1)
    ]
    sales = [
        (0, "Hill", 100.0),
        (1, "Hill", 200.0),
        (-4, "hill", 400.0),
        (2, "NA", 500.0),
    ]
    sales += [(key, "Hill", nan) for key in range(13, 43, 5)]
    estimates = [
        (1, "test", 100.0, 150.0),
        (2, "test", 0.0, 0.0),
        (3, "test", 100.0, 30.0),
        (4, "empty", inf, 1.0),
    ]
    scores = [
        (1, 0, "a", 10.0, later_ts),
        (2, 0, "a", 11.0, earlier_ts),
        (3, 0, "b", 12.0, later_ts),
        (4, 0, "b", 13.0, later_ts),
    ]
    scores += [
        scores[0],
        (5, 0, "a", nan, later_ts),
        (6, 13, "b", 14.0, earlier_ts),
        (7, 1, "A", 15.0, later_ts),
    ]
    tables = {
        "homes_train": (schema.SALES_SCHEMA, make_records(house_columns, *sales)),
        "homes_test": (
            schema.SALES_SCHEMA.rpartition(",")[0],
            make_records(
                house_columns, (50, "Hill"), (51, "hill"), (53, "Dale"), (52, "Dale")
            ),
        ),
        "code_book": (
            "column_name string, code string",
            make_records("column_name code", ("neighborhood", "Hill")),
        ),
        "home_csv_lines": (
            "file_id bigint, line_no bigint, raw_line string",
            make_records("file_id line_no raw_line", *lines),
        ),
        "base_estimates": (
            "id bigint, holdout string, y_true double, p_a double, p_b double",
            make_records("id holdout p_a p_b", *estimates),
        ),
        "score_log": (
            schema.SCORE_LOG_SCHEMA,
            make_records("score_id id model_name estimate scored_at", *scores),
        ),
    }
    path = tmp_path_factory.mktemp("worked")
    for name, (ddl, rows) in tables.items():
        write_parquet(path / f"{name}.parquet", ddl, rows)
    return str(path)


def test_csv_delivery_check(spark, folder):
    results = ingestion.csv_delivery_check(spark, folder).collect()
    assert sorted(
        (*row[:2], row.absent_columns and len(row.absent_columns), *row[3:])
        for row in results
    ) == [
        (1, "ok", 75, ["note"], 4, 2, 1),
        (2, "missing required", 79, [], 0, 0, 0),
        (3, "bad header", None, None, 1, None, None),
    ]


def test_csv_type_inference(spark, folder):
    expected = [
        (1, "id", 1, 0, 1, 1, "text"),
        (1, "saleprice", 2, 0, 2, 0, "float"),
        (1, "yrsold", 3, 0, 2, 0, "integer"),
        (1, "yearbuilt", 4, 1, 1, 0, "float"),
        (1, "yearremodadd", 5, 2, 0, 0, "empty"),
        (1, "garageyrblt", 6, 0, 2, 0, "float"),
        (1, "note", 7, 0, 1, 1, "text"),
        (2, "id", 1, 0, 0, 0, "empty"),
        (2, "yrsold", 2, 0, 0, 0, "empty"),
    ]
    assert_same_rows(ingestion.csv_type_inference(spark, folder).collect(), expected)


def test_code_book_violations(spark, folder):
    expected = [
        ("test", "Dale", 2, 52),
        ("test", "hill", 1, 51),
        ("train", "hill", 1, -4),
    ]
    assert (
        sorted(
            profiling.code_book_violations(spark, folder).drop("column_name").collect()
        )
        == expected
    )


def test_unseen_levels(spark, folder):
    expected = [
        ("neighborhood", "Dale", 0, 2, "unseen", 0.5),
        ("neighborhood", "hill", 1, 1, "rare", 0.25),
    ]
    assert sorted(profiling.unseen_level_report(spark, folder).collect()) == expected


def test_smoothed_means(spark, folder):
    neighborhood_stats = [
        ("Hill", 2, 150.0, 3300 / 12),
        ("hill", 1, 400.0, 3400 / 11),
        ("Missing", 1, 500.0, 3500 / 11),
    ]
    expected = [("neighborhood", *stats) for stats in neighborhood_stats]
    expected += [(name, "Missing", 4, 300.0, 300.0) for name in schema.NOMINAL_COLUMNS]
    assert_same_rows(features.smoothed_price_means(spark, folder).collect(), expected)


def test_out_of_fold_encoding(spark, folder):
    expected = [
        ("train", 0, "Hill", 0, 1, (200 + 10 * 1100 / 3) / 11),
        ("train", 1, "Hill", 1, 1, (100 + 10 * 300) / 11),
        ("train", -4, "hill", 1, 0, 300.0),
        ("train", 2, "Missing", 2, 0, 700 / 3),
        *(("train", key, "Hill", 3, 2, 275.0) for key in range(13, 43, 5)),
        ("test", 50, "Hill", None, 2, 275.0),
        ("test", 51, "hill", None, 1, 3400 / 11),
        *(("test", key, "Dale", None, 0, 300.0) for key in (52, 53)),
    ]
    assert_same_rows(
        features.neighborhood_target_encode(spark, folder).collect(), expected
    )


def test_gate_rates(spark, folder):
    gated_counts = {"mean": (2, 1, 1), "a": (2, 2, 1), "max": (1, 1, 1)}
    cases = [
        (mode, percent, n)
        for mode, counts in gated_counts.items()
        for percent, n in zip((35, 40, 60), counts)
    ]
    expected = [("test", mode, percent, 3, n, n / 3) for mode, percent, n in cases]
    expected += [("empty", mode, percent, 0, 0, None) for mode, percent, _ in cases]
    assert_same_rows(blending.gate_rates(spark, folder).collect(), expected)


def test_paired_scores(spark, folder):
    expected = [(0, 100.0, 10.0, 13.0, 4), (13, None, None, 14.0, 1)]
    assert sorted(blending.pair_model_scores(spark, folder).collect()) == expected
