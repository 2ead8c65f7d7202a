"""Tests for cell parsing, token sanitization and SQL literal formatting."""

from math import inf, nan

from homeworth.functions import cells
from homeworth.functions.sql import literal, quoted
from homeworth.functions.tokens import file_name_token, file_token, name_token, token
from homeworth.operators.reshape import align_features, create_local_dataframe
from tests.helpers import column, settings


def make_string_df(spark, values):
    return create_local_dataframe(spark, "cell string", [(value,) for value in values])


def test_only_finite_decimal_strings_parse_as_numbers(spark):
    valid_cases = {" 12 ": 12.0, "1e3": 1000.0, "+.5": 0.5, "7.": 7.0, "-2E-1": -0.2}
    invalid_values = [
        "1.5d",
        "1f",
        "inf",
        "Infinity",
        "1e999",
        "0x1F",
        "1,250",
        "１２",
        "5\n",
        "\t5",
        ".",
        "",
        "NA",
        None,
    ]
    df = make_string_df(spark, [*valid_cases, *invalid_values])
    assert column(df, cells.number(df, "cell")) == [*valid_cases.values()] + [
        None
    ] * len(invalid_values)


def test_nan_and_infinities_are_treated_as_missing(spark):
    df = create_local_dataframe(
        spark,
        "x double",
        [(nan,), (inf,), (-inf,), (None,), (1e308,), (21.0,), (21.5,)],
    )
    assert column(df, cells.number(df, "x")) == [None] * 4 + [1e308, 21.0, 21.5]
    assert column(df.filter(cells.has_number(df, "x")), "x") == [1e308, 21.0, 21.5]
    assert column(df, cells.as_level(df, "x")) == ["Missing"] * 4 + [
        "1.0E308",
        "21",
        "21.5",
    ]


def test_missing_tokens_are_matched_exactly(spark):
    non_missing_values = [" NA", "na", "none", " ", "Missing"]
    df = make_string_df(spark, [*cells.MISSING_TOKENS, *non_missing_values])
    assert (
        column(df, cells.text(df, "cell"))
        == [None] * len(cells.MISSING_TOKENS) + non_missing_values
    )


def test_sql_and_python_token_sanitization_match(spark):
    expected = {
        "Wd Lap": ("Wd_Lap", "Wd_Lap"),
        "B (any)": ("B_any", "B_any_"),
        "R-1": ("R_1", "R-1"),
        "_a_ _b_": ("a_b", "_a___b_"),
        "&&": ("Missing", "_"),
        "Cr\N{LATIN SMALL LETTER E WITH ACUTE}pi": (
            "Cr\N{LATIN SMALL LETTER E WITH ACUTE}pi",
        )
        * 2,
        "Cre\N{COMBINING ACUTE ACCENT}pi": ("Cre_pi", "Cre_pi"),
        "\N{IDEOGRAPHIC SPACE}板張り½\n": ("板張り½", "板張り½"),
    }
    assert make_string_df(spark, expected).selectExpr(
        token("cell"), file_token("cell")
    ).collect() == list(expected.values())
    assert [(name_token(value), file_name_token(value)) for value in expected] == list(
        expected.values()
    )


def test_sql_literals_round_trip(spark):
    # The last string is a synthetic SQL injection attempt.
    values = [
        "",
        "back\\slash",
        "${env:HOME}",
        "é\n",
        -1e-300,
        -inf,
        -(2**63),
        None,
        "'); SELECT 1 --",
    ]
    for escape_setting in ("true", "false"):
        with settings(
            spark, {"spark.sql.parser.escapedStringLiterals": escape_setting}
        ):
            assert (
                list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
            )


def test_align_features_orders_columns_fills_missing_and_is_idempotent(spark):
    special_char_column = "1st.floor `sf`"
    rows = [(1, 5, "x", inf), (2, 5, " 3", 2.0)]
    df = create_local_dataframe(
        spark,
        f"id int, extra int, b string, {quoted(special_char_column)} double",
        rows,
    )
    features = [special_char_column, "absent", "b"]
    aligned_df = align_features(df, features, keep=["id"])
    assert aligned_df.columns == ["id", *features]
    assert (
        aligned_df.collect()
        == align_features(aligned_df, features, keep=["id"]).collect()
        == [(1, 0, 0, 0), (2, 2, 0, 3)]
    )
