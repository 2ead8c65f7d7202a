"""Categorical column statistics, based on one ``text_value_counts`` table in which missing values are null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.features.config import ALWAYS_KEEP, DOMINANT_SHARE, MIN_LEVEL_COUNT
from homeworth.features.derived import veneer_expressions
from homeworth.functions import cells
from homeworth.functions.sql import array_of, is_one_of, literal
from homeworth.functions.tokens import token
from homeworth.operators.joins import hint_shuffle_join
from homeworth.operators.ordering import running_totals
from homeworth.operators.reshape import (
    fill_missing_summary_rows,
    text_value_counts,
    with_expressions,
)


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count categorical values after normalizing the veneer type, as feature preparation does."""
    veneer_exprs = veneer_expressions(df)
    return text_value_counts(
        with_expressions(df, veneer_exprs), columns, verbatim=list(veneer_exprs)
    )


def dominant_values(
    counts: DataFrame,
    columns: Sequence[str],
    share: float = DOMINANT_SHARE,
    always_keep: Sequence[str] = ALWAYS_KEEP,
) -> DataFrame:
    """Return each column's mode as (column_name, top_value, top_count, top_share, dropped).

    Null counts as a value and takes precedence in ties.
    """
    threshold = Fraction(str(share))
    modes = counts.groupBy("column_name").agg(
        F.expr("min(struct(-n, value)).value AS top_value"),
        F.max("n").alias("top_count"),
        F.sum("n").alias("n_rows"),
    )
    is_near_constant = f"n_rows > 0 AND top_count * {threshold.denominator}BD >= n_rows * {threshold.numerator}BD"
    return fill_missing_summary_rows(
        modes, columns, ["top_count", "n_rows"]
    ).selectExpr(
        "column_name",
        "top_value",
        "top_count",
        "try_divide(top_count, n_rows) AS top_share",
        f"{is_near_constant} AND NOT {is_one_of('column_name', always_keep)} AS dropped",
    )


def _level_counts(counts: DataFrame) -> DataFrame:
    level_name = F.coalesce("value", F.lit(cells.MISSING_LEVEL)).alias("level_name")
    return counts.groupBy("column_name", level_name).agg(F.sum("n").alias("n"))


def observed_levels(counts: DataFrame, min_count: int = MIN_LEVEL_COUNT) -> DataFrame:
    """Return (column_name, level_name, n, kept). Kept levels get their own flag; 'Missing' is kept even if rare."""
    return _level_counts(counts).selectExpr(
        "*", f"n >= {min_count} OR level_name = '{cells.MISSING_LEVEL}' AS kept"
    )


def build_level_table(
    counts: DataFrame, columns: Sequence[str], min_count: int = MIN_LEVEL_COUNT
) -> DataFrame:
    """Return ``observed_levels`` plus a kept 'Missing' level with n = 0 for any of ``columns`` with no kept levels."""
    levels = observed_levels(counts, min_count)
    fallbacks = (
        fill_missing_summary_rows(
            levels.groupBy("column_name").agg(F.count_if("kept").alias("n")),
            columns,
            ["n"],
        )
        .filter("n = 0")
        .selectExpr(
            "column_name", f"'{cells.MISSING_LEVEL}' AS level_name", "n", "true AS kept"
        )
    )
    return levels.unionByName(fallbacks)


def with_frequency_ranking(levels: DataFrame) -> DataFrame:
    """Rank each column's levels by descending count, then name. Free text can have too many levels for one task."""
    ranking_input = levels.selectExpr("*", "-n AS rarity", "1L AS levels")
    totals = running_totals(
        ranking_input, ["column_name"], ["rarity", "level_name"], ["levels"]
    )
    return totals.selectExpr(*levels.columns, "levels_before + 1 AS ranking")


def find_unencoded_levels(training_levels: DataFrame, counts: DataFrame) -> DataFrame:
    """Return (column_name, level_name, n_train, n_test, reason) for the levels in ``counts`` that map to OTHER."""
    return (
        _level_counts(counts)
        .withColumnRenamed("n", "n_test")
        .join(hint_shuffle_join(training_levels), ["column_name", "level_name"], "left")
        .filter("kept IS NOT TRUE")
        .selectExpr("column_name", "level_name", "coalesce(n, 0) AS n_train", "n_test")
        .withColumn("reason", F.when(F.col("n_train") == 0, "unseen").otherwise("rare"))
    )


def build_pair_label_table(
    df: DataFrame, pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return (prefix, token, spellings, n_houses, n_both) for the tokens in either column of each pair.

    Value pairs are aggregated first, so each distinct pair is tokenized only once.
    """
    pair_structs = array_of(
        f"named_struct('prefix', {literal(prefix)}, 'a', {cells.text(df, a)}, 'b', {cells.text(df, b)})"
        for prefix, (a, b) in pairs.items()
    )
    token_structs = (
        "named_struct('token', token_a, 'spelling', a, 'n_houses', n, 'n_both', if(token_a = token_b, n, 0))",
        "named_struct('token', token_b, 'spelling', b, 'n_houses', if(token_a = token_b, 0, n), 'n_both', 0L)",
    )
    return (
        df.selectExpr(f"inline({pair_structs})")
        .groupBy("prefix", "a", "b")
        .agg(F.count("*").alias("n"))
        .selectExpr(
            "*",
            *(
                f"if({side} IS NULL, NULL, {token(side)}) AS token_{side}"
                for side in "ab"
            ),
        )
        .selectExpr("prefix", f"inline({array_of(token_structs)})")
        .filter("token IS NOT NULL")
        .groupBy("prefix", "token")
        .agg(
            F.sort_array(F.collect_set("spelling")).alias("spellings"),
            F.sum("n_houses").alias("n_houses"),
            F.sum("n_both").alias("n_both"),
        )
    )
