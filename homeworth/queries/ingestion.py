"""Validation, ingestion and merging of delivered sales CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeworth.functions.sql import array_of
from homeworth.plans.ingestion import SalesTable, ingest_deliveries
from homeworth.queries.inputs import load_csv_lines, load_train_houses
from homeworth.schema import ID, NUMERIC_COLUMNS, PRICE, TEXT_COLUMNS
from homeworth.sources import deliveries
from homeworth.sources.storage import new_work_dir

_SALES_ARRAY_EXPRS = (
    f"{array_of(sorted(NUMERIC_COLUMNS))} AS numeric_cells",
    f"{array_of(sorted(TEXT_COLUMNS))} AS text_cells",
    PRICE,
)


def csv_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header against the sales schema, and count its invalid lines."""
    return deliveries.check_files(load_csv_lines(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types (integer, float, text or empty) from all of its values."""
    return deliveries.infer_types(load_csv_lines(spark, data_dir))


def ingest_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files into a typed table, and return its rows with values in arrays ordered by column name."""
    ingestion = ingest_deliveries(
        load_csv_lines(spark, data_dir), new_work_dir(spark, "ingested")
    )
    return ingestion.accepted.selectExpr("file_id", "line_no", ID, *_SALES_ARRAY_EXPRS)


def quarantined_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined data lines with their rejection reasons, so that senders can fix them."""
    return deliveries.rejected_lines(
        deliveries.data_lines(load_csv_lines(spark, data_dir))
    )


def merge_delivered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted rows into a stored copy of the sales table, keeping the latest record for each id."""
    table = SalesTable(spark, new_work_dir(spark, "sales"))
    table.create(load_train_houses(spark, data_dir))
    table.merge(
        deliveries.accepted_sales(
            deliveries.data_lines(load_csv_lines(spark, data_dir))
        )
    )
    return table.read().selectExpr(
        ID, "change_kind", "file_id", "line_no", *_SALES_ARRAY_EXPRS
    )
