"""Batch and streaming I/O for Parquet and CSV tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth import schema
from homeworth.functions import cells
from homeworth.functions.sql import quoted
from homeworth.operators.reshape import posexplode_columns, with_expressions
from homeworth.sources import storage

# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Headers that start with a digit map to spelled-out column names.
_COLUMN_NAME_ALIASES = {
    "1stflrsf": "firstflrsf",
    "2ndflrsf": "secondflrsf",
    "3ssnporch": "threessnporch",
}
_KNOWN_COLUMNS = {schema.ID, schema.PRICE, *schema.HOUSE_COLUMNS}

_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"
_TYPE_WIDENING_ORDER = ("BIGINT", "DOUBLE", "STRING")


def is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def standard_name(header: str) -> str:
    """Normalize a known header, such as 'SalePrice' or '1stFlrSF', ignoring case. Unknown headers are unchanged."""
    name = _COLUMN_NAME_ALIASES.get(header.lower(), header.lower())
    return name if name in _KNOWN_COLUMNS else header


def _read_raw(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    if not is_csv(path):
        return spark.read.parquet(path)
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    ).csv(path)


def read_header_mapping(spark: SparkSession, path: str) -> dict[str, str]:
    """Map normalized column names to their source names. Reads only the CSV header or Parquet footer."""
    return {
        standard_name(header): header
        for header in _read_raw(spark, path, multi_line=False).columns
    }


def read_untyped(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Load a table with normalized column names, leaving CSV values as strings. Reads only the header or footer."""
    raw_df = _read_raw(spark, path, multi_line)
    names = [standard_name(name) for name in raw_df.columns]
    return raw_df if names == raw_df.columns else raw_df.toDF(*names)


def read_table(
    spark: SparkSession,
    path: str,
    as_text: Collection[str] = (),
    as_numbers: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a file or directory as CSV if its name ends in .csv, otherwise as Parquet.

    CSV files must have the same header. They are parsed once and staged as Parquet in the shared directory, so later
    scans benefit from column pruning. Missing-value tokens become null, and a malformed line raises an error that
    includes the line. Columns in ``as_numbers`` become doubles, and any others in ``as_text`` remain strings. The rest
    are inferred as bigint or double if every non-missing value parses as that type.

    Set ``multi_line`` if quoted fields may contain line breaks. Each file is then read by a single task.
    """
    raw_df = read_untyped(spark, path, multi_line)
    if not is_csv(path):
        return raw_df
    parsers = {
        name: cells.number if name in as_numbers else cells.text
        for name in raw_df.columns
    }
    parsed_df = with_expressions(
        raw_df, {name: parse(raw_df, name) for name, parse in parsers.items()}
    )
    staged_df = write_table(parsed_df, storage.new_work_dir(spark, "parsed"))
    types = _infer_column_types(
        staged_df,
        [name for name in raw_df.columns if name not in {*as_text, *as_numbers}],
    )
    return with_expressions(
        staged_df,
        {name: f"CAST({quoted(name)} AS {dtype})" for name, dtype in types.items()},
    )


def _infer_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    type_rank_expr = (
        f"CASE WHEN value RLIKE r'{_INTEGER_PATTERN}' THEN 0 WHEN {cells.parse_number('value')} IS NOT NULL THEN 1"
        f" WHEN {cells.null_if_missing('value')} IS NOT NULL THEN 2 END"
    )
    values_df = posexplode_columns(df, [quoted(name) for name in columns])
    max_ranks = (
        values_df.groupBy("position").agg(F.max(F.expr(type_rank_expr))).collect()
    )
    return {
        columns[position]: _TYPE_WIDENING_ORDER[rank]
        for position, rank in max_ranks
        if rank is not None
    }


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, regardless of the path's extension."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory and read it back. Uses CSV if the path ends in .csv, otherwise Parquet."""
    reader = df.sparkSession.read.schema(df.schema)
    if is_csv(path):
        write_csv(df, path)
        return reader.options(**_CSV_OPTIONS, multiLine=True).csv(path)
    df.write.parquet(path)
    return reader.parquet(path)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    declared_schema: str,
    max_batch_bytes: int = 4 * 1024**3,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or replay a single file."""
    if storage.get_file_size(spark, path) is not None:
        # The file source accepts only directories and globs, so convert the path to a glob matching just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(declared_schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )
