"""Transform raw house tables into aligned, numeric feature tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homeworth.features.config import FeatureConfig
from homeworth.features.parameters import FeatureParameters
from homeworth.plans.reports import Report, publish_report
from homeworth.schema import HOUSE_COLUMNS, YEAR_COLUMNS, require_columns
from homeworth.session import run_concurrently
from homeworth.sources.tables import read_table, write_table


@dataclass(frozen=True)
class PreparationResult:
    """The fitted parameters, the written feature tables keyed by name, and the job report."""

    parameters: FeatureParameters
    tables: Mapping[str, DataFrame]
    report: Report


def read_houses(
    spark: SparkSession,
    path: str,
    numeric_columns: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a raw table and check required columns. CSV house columns are strings unless in ``numeric_columns``."""
    houses_df = read_table(spark, path, HOUSE_COLUMNS, numeric_columns, multi_line)
    require_columns(houses_df, YEAR_COLUMNS, f"preparing {path}")
    return houses_df


def prepare_tables(
    spark: SparkSession,
    train_path: str,
    test_path: str | None,
    output: str,
    config: FeatureConfig | None = None,
    file_format: str = "parquet",
    multi_line: bool = False,
    compact: bool = False,
) -> PreparationResult:
    """Read the input tables and run ``prepare_houses``. Set ``multi_line`` if CSV fields contain line breaks."""
    config = config or FeatureConfig()
    categorical_cols = {
        *config.ordinal_ranks,
        *(name for pair in config.pairs.values() for name in pair),
    }
    read = partial(
        read_houses,
        spark,
        numeric_columns={*config.numeric_columns} - categorical_cols,
        multi_line=multi_line,
    )
    train, test = run_concurrently(
        spark,
        [lambda: read(train_path), lambda: read(test_path) if test_path else None],
    )
    return prepare_houses(train, test, output, config, file_format, compact)


def prepare_houses(
    train: DataFrame,
    test: DataFrame | None,
    output: str,
    config: FeatureConfig,
    file_format: str = "parquet",
    compact: bool = False,
) -> PreparationResult:
    """Fit on the training table and write ``parameters``, ``train.<format>``, ``test.<format>`` and a report.

    Both tables get the same feature columns in the same order, with the id first. Only train includes the target, as
    its last column.

    With ``compact``, the files store one number per categorical column instead of its one-hot columns, which is much
    faster to write and read. The returned DataFrames are the same, so it suits callers that don't read the files
    directly.
    """
    other_tables = {} if test is None else {"test": test.drop(config.target_col)}
    parameters = FeatureParameters.fit(train, config)
    if not config.keep_unused_other:
        parameters = parameters.without_unused_other(other_tables.values())
    parameters.save(train.sparkSession, f"{output}/parameters")
    return _write_prepared(
        parameters,
        {"train": train, **other_tables},
        output,
        file_format,
        compact=compact,
    )


def prepare_with_saved_parameters(
    houses_df: DataFrame,
    parameters_path: str,
    output: str,
    keep: Sequence[str] = (),
    file_format: str = "parquet",
    drop_copies: bool = False,
) -> PreparationResult:
    """Write ``features.<format>`` for new houses using the training schema, without reading the training data.

    With ``drop_copies``, rows are deduplicated on ``keep`` and all columns that preparation reads.
    """
    parameters = FeatureParameters.load(houses_df.sparkSession, parameters_path)
    return _write_prepared(
        parameters, {"features": houses_df}, output, file_format, keep, drop_copies
    )


def _write_prepared(
    parameters: FeatureParameters,
    raw_tables: Mapping[str, DataFrame],
    output: str,
    file_format: str,
    keep: Sequence[str] = (),
    drop_copies: bool = False,
    compact: bool = False,
) -> PreparationResult:
    spark = next(iter(raw_tables.values())).sparkSession

    def write_features(name: str) -> tuple[DataFrame, Report]:
        houses_df = (
            parameters.needed_part(raw_tables[name], keep).distinct()
            if drop_copies
            else raw_tables[name]
        )
        write = partial(write_table, path=f"{output}/{name}.{file_format}")
        features_df = (
            parameters.transform(houses_df, keep, write)
            if compact
            else write(parameters.transform(houses_df, keep))
        )
        shape = {"rows": features_df.count(), "columns": len(features_df.columns)}
        return features_df, shape | parameters.column_mismatch(raw_tables[name], keep)

    tables, table_reports = zip(
        *run_concurrently(spark, [partial(write_features, name) for name in raw_tables])
    )
    report = {
        "dropped_columns": list(parameters.dropped),
        "tables": dict(zip(raw_tables, table_reports)),
    }
    return PreparationResult(
        parameters, dict(zip(raw_tables, tables)), publish_report(spark, output, report)
    )
