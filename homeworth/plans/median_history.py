"""Exact imputation medians, updated incrementally by sale year without rescanning earlier sales."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeworth.functions.sql import is_one_of
from homeworth.operators.quantiles import exact_medians
from homeworth.operators.reshape import (
    collect_at_most,
    create_local_dataframe,
    numeric_value_counts,
)
from homeworth.schema import NUMERIC_COLUMNS
from homeworth.sources import storage
from homeworth.sources.tables import write_table

_COUNTS_SCHEMA = "column_name string, value double, n bigint"
_VERSIONS_SCHEMA = (
    "through_year int, column_name string, n_present bigint, median_value double"
)


@dataclass(frozen=True)
class MedianHistory:
    """A directory of incremental steps, each storing its new median versions and the cumulative value counts.

    Medians cannot be merged, but value counts can, and they are far smaller than the sales data. A step accepts at
    most ``max_years`` distinct years and raises an error if there are more.
    """

    spark: SparkSession
    path: str
    columns: Sequence[str] = NUMERIC_COLUMNS
    year_col: str = "yrsold"
    max_years: int = 10_000

    def start(self, sales_df: DataFrame) -> None:
        """Initialize the history from sales with a null year, which count toward every version. Idempotent."""
        counts_df = numeric_value_counts(
            sales_df.filter(F.col(self.year_col).isNull()), self.columns
        )

        def write_step(step_dir: str) -> None:
            counts_df.write.parquet(f"{step_dir}/counts")
            storage.write_json(self.spark, f"{step_dir}/years.json", [])

        storage.run_once(self.spark, self._step_folder(0), write_step)

    def add_years(self, sales_df: DataFrame) -> list[int]:
        """Write a version for each new year in ``sales_df``, all in one job, and return those years.

        Each year must be complete and arrive in chronological order. Years that were already processed are skipped.
        """
        steps = self._finished_steps()
        if not steps:
            raise ValueError(f"the history in {self.path} has not been started")
        processed_years = storage.read_json(self.spark, f"{steps[-1]}/years.json")
        dated_df = sales_df.withColumn(
            "_year", F.col(self.year_col).cast("int")
        ).filter("_year IS NOT NULL")
        year_rows = collect_at_most(
            dated_df.select("_year").distinct(),
            self.max_years,
            "different years; raise max_years",
        )
        new_years = sorted({year for (year,) in year_rows}.difference(processed_years))
        if new_years and processed_years and new_years[0] < processed_years[-1]:
            raise ValueError(
                f"the year {new_years[0]} comes too late: there already is a version for {processed_years[-1]}"
            )
        if not new_years:
            return []

        previous_counts_df = self.spark.read.schema(_COUNTS_SCHEMA).parquet(
            f"{steps[-1]}/counts"
        )
        new_counts_df = numeric_value_counts(
            dated_df.filter(is_one_of("_year", new_years)), self.columns, ["_year"]
        )
        base_counts_df = previous_counts_df.groupBy("column_name", "value").agg(
            F.lit(new_years[0]).alias("_year"), F.sum("n").alias("n")
        )

        def write_step(step_dir: str) -> None:
            counts_df = write_table(
                new_counts_df.unionByName(base_counts_df), f"{step_dir}/counts"
            )
            self._versions(counts_df, new_years).coalesce(1).write.parquet(
                f"{step_dir}/versions"
            )
            storage.write_json(
                self.spark, f"{step_dir}/years.json", processed_years + new_years
            )

        storage.run_once(self.spark, self._step_folder(len(steps)), write_step)
        return new_years

    def read(self) -> DataFrame:
        """Return all versions as rows (through_year, column_name, n_present, median_value, changed)."""
        version_paths = [f"{step}/versions" for step in self._finished_steps()[1:]]
        window = Window.partitionBy("column_name").orderBy("through_year")
        is_unchanged = F.col("median_value").eqNullSafe(
            F.lag("median_value").over(window)
        )
        versions_df = self.spark.read.schema(_VERSIONS_SCHEMA).parquet(*version_paths)
        return versions_df.withColumn(
            "changed", (F.row_number().over(window) == 1) | ~is_unchanged
        )

    def _versions(self, counts_df: DataFrame, years: Sequence[int]) -> DataFrame:
        """Compute cumulative medians through each of ``years`` from counts tagged with their first effective year."""
        versions = {
            f"{year}:{name}": (year, name) for year in years for name in self.columns
        }

        def get_version_counts(keys: Sequence[str]) -> DataFrame:
            lookup_rows = [
                (position, *versions[key]) for position, key in enumerate(keys)
            ]
            lookup_df = create_local_dataframe(
                self.spark,
                "position int, through_year int, column_name string",
                lookup_rows,
            )
            return counts_df.join(F.broadcast(lookup_df), "column_name").filter(
                "_year <= through_year"
            )

        medians = exact_medians(get_version_counts, list(versions))
        return create_local_dataframe(
            self.spark,
            _VERSIONS_SCHEMA,
            [(*versions[key], *medians[key]) for key in versions],
        )

    def _step_folder(self, step_number: int) -> str:
        return f"{self.path}/step-{step_number:05d}"

    def _finished_steps(self) -> list[str]:
        names = storage.list_dir(self.spark, self.path)
        return [
            step
            for name in names
            if (
                step := storage.find_finished_attempt(self.spark, f"{self.path}/{name}")
            )
        ]
