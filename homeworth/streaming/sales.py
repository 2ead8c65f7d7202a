"""Streaming jobs for completed sales."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from homeworth.operators.correlation import complete_pairs, linear_fits, with_status
from homeworth.operators.reshape import fill_missing_summary_rows, latest_per_key
from homeworth.schema import NUMERIC_COLUMNS, PRICE
from homeworth.sources.upsert_table import UpsertTable
from homeworth.streaming.job import StreamJob


@dataclass(frozen=True)
class RunningCorrelation(StreamJob):
    """Track each column's Pearson correlation and linear fit with price. State is one row of moments per column."""

    columns: Sequence[str] = NUMERIC_COLUMNS
    price_col: str = PRICE

    def result(self) -> DataFrame:
        return with_status(
            fill_missing_summary_rows(self._fits.read(), self.columns, ["n"])
        )

    @property
    def _fits(self) -> UpsertTable:
        get_latest_fits = partial(latest_per_key, keys=["column_name"], order_by=["n"])
        return UpsertTable(
            self.spark, self.table_path, ["column_name"], get_latest_fits, n_buckets=1
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        fits_df = linear_fits(complete_pairs(stream, self.columns, self.price_col))
        output_df = fits_df.select("column_name", "n", "r", "slope", "intercept")
        return output_df.writeStream.outputMode("update").foreachBatch(self._fits.merge)
