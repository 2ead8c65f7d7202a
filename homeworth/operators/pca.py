"""Z-score standardization, correlation matrices and principal component analysis (PCA).

Rows are aggregated on the executors. Only one value per pair of columns is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.functions import cells
from homeworth.functions.sql import array_of, literal, quoted
from homeworth.functions.statistics import NEGLIGIBLE, zero_if_negligible
from homeworth.kernels.matrices import cross_products, center_rows
from homeworth.operators.quantiles import fit_medians
from homeworth.operators.reshape import create_local_dataframe, with_expressions

MAX_FEATURES = 4096


def _number_array(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.expr(array_of(cells.number(df, name) for name in columns)).cast(
        "array<double>"
    )


def _mean_products(
    df: DataFrame, columns: Sequence[str], medians: np.ndarray
) -> np.ndarray:
    """Return the mean cross products of the median-centred columns, with the centred means in the last row."""
    products = (
        df.select(_number_array(df, columns).alias("numbers"))
        .mapInArrow(
            partial(cross_products, centres=medians), "i int, products array<double>"
        )
        .select("i", F.posexplode("products").alias("j", "product"))
        .groupBy("i", "j")
        .agg(F.sum("product"))
        .toArrow()
    )
    i, j, sums = (column.to_numpy() for column in products.columns)
    matrix = np.zeros((len(columns) + 1, len(columns) + 1))
    matrix[i, j] = sums
    return matrix[:, :-1] / max(matrix[-1, -1], 1)


@dataclass(frozen=True, eq=False)
class Standardizer:
    """Medians and post-imputation moments of the columns with at least one numeric value, sorted by column name."""

    features: tuple[str, ...]
    medians: np.ndarray
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_features: int = MAX_FEATURES
    ) -> Standardizer:
        """Compute the medians, then all moments about them in one additional scan.

        A median is within one standard deviation of the mean, so the sums are numerically stable, and exactly 0 for a
        constant column. Each task stores a value per column pair, so exceeding ``max_features`` raises ValueError.
        """
        if len(columns) > max_features:
            raise ValueError(
                f"there are {len(columns)} columns; raise max_features from {max_features}"
            )
        valid_medians = {
            name: median
            for name, median in fit_medians(df, sorted(columns)).items()
            if median is not None
        }
        features = tuple(valid_medians)
        medians = np.array(list(valid_medians.values()))
        moments = _mean_products(df, features, medians)
        products, offsets = moments[:-1], moments[-1]
        return cls(
            features, medians, medians + offsets, products - np.outer(offsets, offsets)
        )

    @property
    def factors(self) -> np.ndarray:
        """The reciprocal of each feature's population standard deviation, or 0 for a constant feature."""
        stddevs = np.sqrt(self.covariance.diagonal())
        return 1 / np.where(stddevs > 0, stddevs, np.inf)

    @property
    def correlations(self) -> np.ndarray:
        return np.clip(self.covariance * np.outer(self.factors, self.factors), -1, 1)

    def transform(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace ``columns`` with median-imputed z-scores: 0 if constant, null if the column had no numeric values."""
        fitted_exprs = {
            name: f"(coalesce({cells.number(df, name)}, {literal(median)}) - {literal(mean)}) * {literal(factor)}"
            for name, median, mean, factor in zip(
                self.features, self.medians, self.means, self.factors
            )
        }
        z_scores = {name: fitted_exprs.get(name, "double(NULL)") for name in columns}
        denoised = {
            name: f"if(abs({quoted(name)}) < {literal(NEGLIGIBLE)}, 0D, {quoted(name)})"
            for name in columns
        }
        return with_expressions(with_expressions(df, z_scores), denoised)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_a, column_b, r) for each pair of median-imputed columns; r is null if either has no variance."""
    standardizer = Standardizer.fit(df, columns)
    matrix = standardizer.correlations
    non_constant = {
        standardizer.features[index]: index
        for index in np.flatnonzero(standardizer.factors)
    }
    rows = [
        (
            a,
            b,
            (
                matrix[non_constant[a], non_constant[b]]
                if a in non_constant and b in non_constant
                else None
            ),
        )
        for a, b in combinations(sorted(columns), 2)
    ]
    correlations_df = create_local_dataframe(
        df.sparkSession, "column_a string, column_b string, r double", rows
    )
    return correlations_df.withColumn("r", zero_if_negligible(F.col("r")))


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """Unit-length principal axes (components by features) of the standardized features, by descending variance.

    Components beyond the rank of the data have an explained variance ratio (``variance_shares``) of 0.
    """

    standardizer: Standardizer
    axes: np.ndarray
    variance_shares: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        n_components: int = 3,
        max_features: int = MAX_FEATURES,
    ) -> PrincipalComponents:
        """Fit PCA, skipping columns without numeric values. Each axis is signed so its largest loading is positive."""
        standardizer = Standardizer.fit(df, columns, max_features)
        matrix = standardizer.correlations
        if len(matrix) < 2:
            raise ValueError(
                f"principal components need at least two numeric features, not {len(matrix)}"
            )
        eigenvalues, eigenvectors = np.linalg.eigh(matrix)
        axes = np.zeros((n_components, len(matrix)))
        variance_shares = [0.0] * n_components
        for index, variance, axis in zip(
            range(n_components), eigenvalues[::-1], eigenvectors.T[::-1]
        ):
            max_loading_index = np.argmax(
                np.abs(axis) >= np.abs(axis).max() - NEGLIGIBLE
            )
            axes[index] = axis * np.sign(axis[max_loading_index])
            variance_shares[index] = (
                float(variance / matrix.trace()) if variance > NEGLIGIBLE else 0.0
            )
        return cls(
            standardizer,
            np.where(np.abs(axes) < NEGLIGIBLE, 0.0, axes),
            tuple(variance_shares),
        )

    @property
    def score_columns(self) -> list[str]:
        return [f"pc{index + 1}" for index in range(len(self.axes))]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add columns pc1, pc2, ... with each row's projections onto the principal axes."""
        standardizer = self.standardizer
        weights = (self.axes * standardizer.factors).T * (
            np.array(self.variance_shares) > 0
        )
        medians = standardizer.medians
        mean_offsets = standardizer.means - standardizer.medians

        @F.arrow_udf("array<double>")
        def project(rows: pa.Array) -> pa.Array:
            scores = center_rows(rows, medians) @ weights - mean_offsets @ weights
            return pa.FixedSizeListArray.from_arrays(
                scores.ravel(), scores.shape[1]
            ).cast(pa.list_(pa.float64()))

        projected = df.withColumn(
            "_scores", project(_number_array(df, standardizer.features))
        )
        score_exprs = {
            name: f"_scores[{index}]" for index, name in enumerate(self.score_columns)
        }
        return with_expressions(projected, score_exprs, drop=["_scores"])

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return one row (component, column_name, loading, variance_share) per component and feature."""
        rows = [
            (component, name, loading, variance_share)
            for component, (axis, variance_share) in enumerate(
                zip(self.axes, self.variance_shares), start=1
            )
            for name, loading in zip(self.standardizer.features, axis)
        ]
        return create_local_dataframe(
            spark,
            "component int, column_name string, loading double, variance_share double",
            rows,
        )
