"""Row-level derived features that require no fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from homeworth.functions import cells
from homeworth.operators.reshape import with_expressions
from homeworth.schema import YEAR_COLUMNS, require_columns

NO_VENEER = "None"

AGE_COLUMNS = ("houseage", "sinceremod", "garageage")
AGE_INDICATORS = ("isremodeled", "isnew", "garageagemissing")
INDICATORS = ("hasveneer", *AGE_INDICATORS)


def veneer_expressions(df: DataFrame) -> dict[str, str]:
    """Return SQL expressions, keyed by column, that reconcile the veneer type with its area and add hasveneer.

    If the area is zero or missing, the type is 'None', which downstream steps treat as a valid level rather than a
    missing token. Otherwise, a missing type is null. The result is empty if the area column is absent.
    """
    if "masvnrarea" not in df.columns:
        return {}
    area = f"coalesce({cells.number(df, 'masvnrarea')}, 0D)"
    exprs = {"hasveneer": f"int({area} > 0)"}
    if "masvnrtype" in df.columns:
        exprs["masvnrtype"] = (
            f"if({area} = 0, '{NO_VENEER}', {cells.text(df, 'masvnrtype')})"
        )
    return exprs


def age_expressions(df: DataFrame) -> dict[str, str]:
    """Return SQL expressions, keyed by column, for the house, remodel and garage ages at sale, plus three indicators.

    Ages are in years, clamped at zero, and null if either year is missing. Indicators are 0 or 1.
    """
    require_columns(df, YEAR_COLUMNS, "deriving ages")
    sold, built, remodeled, garage_built = (
        cells.number(df, name) for name in YEAR_COLUMNS
    )
    age_exprs = {
        name: f"if({sold} < {year}, 0D, {sold} - {year})"
        for name, year in zip(AGE_COLUMNS, (built, remodeled, garage_built))
    }
    conditions = (
        f"{remodeled} > {built}",
        f"{sold} - {built} <= 1",
        f"{garage_built} IS NULL",
    )
    return age_exprs | {
        name: f"if({condition}, 1, 0)"
        for name, condition in zip(AGE_INDICATORS, conditions)
    }


def harmonize_veneer(df: DataFrame) -> DataFrame:
    return with_expressions(df, veneer_expressions(df))


def add_age_features(df: DataFrame) -> DataFrame:
    return with_expressions(df, age_expressions(df))
