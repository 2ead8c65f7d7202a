"""Summary views of feature tables, with schemas that don't depend on the category levels seen in training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.features.derived import AGE_COLUMNS, INDICATORS
from homeworth.features.encoders import active_flag_names
from homeworth.features.parameters import FeatureParameters
from homeworth.functions.sql import array_of, lookup
from homeworth.schema import MEASURE_COLUMNS, NEIGHBORHOOD, ORDINAL_COLUMNS


def compact_features(
    features_df: DataFrame,
    parameters: FeatureParameters,
    leading_cols: Sequence[str],
    trailing_cols: Sequence[str] = (),
) -> DataFrame:
    """Pack each row's measures into one array, ordered by column name, and its active flags into an array of names.

    Dropped columns are returned as null.
    """

    def null_if_dropped(name: str, data_type: str) -> str:
        return f"{data_type}(NULL) AS {name}" if name in parameters.dropped else name

    return features_df.selectExpr(
        *leading_cols,
        null_if_dropped(NEIGHBORHOOD, "string"),
        f"{array_of(sorted(MEASURE_COLUMNS))} AS measures",
        *(null_if_dropped(name, "int") for name in ORDINAL_COLUMNS),
        *AGE_COLUMNS,
        *INDICATORS,
        f"{active_flag_names(parameters.flags)} AS flags",
        *trailing_cols,
    )


def flag_usage(
    features_df: DataFrame, parameters: FeatureParameters, dataset_col: str = "dataset"
) -> DataFrame:
    """Return (flag, source_name, n_train, n_test, only_in) for each flag set in any 'train' or 'test' row."""
    source_by_flag = {flag.name: flag.source for flag in parameters.flags}
    return (
        features_df.selectExpr(
            dataset_col, f"explode({active_flag_names(parameters.flags)}) AS flag"
        )
        .groupBy("flag")
        .agg(
            *(
                F.count_if(F.col(dataset_col) == split).alias(f"n_{split}")
                for split in ("train", "test")
            )
        )
        .selectExpr(
            "flag",
            f"string({lookup('flag', source_by_flag, None)}) AS source_name",
            "n_train",
            "n_test",
            "CASE WHEN n_test = 0 THEN 'train' WHEN n_train = 0 THEN 'test' END AS only_in",
        )
    )
