"""Sale price analysis: correlations, chart data and PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.functions import cells
from homeworth.functions.sql import literal
from homeworth.functions.statistics import zero_if_negligible
from homeworth.operators import scatter
from homeworth.operators.correlation import (
    complete_pairs,
    correlation_table,
    spearman,
    with_ranking,
    with_status,
)
from homeworth.operators.ordering import with_average_ranks
from homeworth.operators.pca import (
    PrincipalComponents,
    Standardizer,
    correlation_matrix,
)
from homeworth.operators.quantiles import fit_medians
from homeworth.operators.reshape import with_expressions
from homeworth.plans import analysis
from homeworth.queries.inputs import prepared_houses, load_train_houses
from homeworth.schema import ID, MEASURE_COLUMNS, NEIGHBORHOOD, NUMERIC_COLUMNS, PRICE
from homeworth.sources.storage import checkpoint, new_work_dir

_REPORT_COLUMNS = ("column_name", "n", "r", "p", "status", "ranking")


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the prepared columns by Spearman correlation with the price, and write the text summary."""
    prepared = prepared_houses(spark, data_dir)
    report = analysis.write_correlation_report(
        prepared.tables["train"],
        new_work_dir(spark, "correlations"),
        columns=[ID, *prepared.parameters.training_features],
        labels=prepared.parameters.flag_names,
    )
    return report.table.select(*_REPORT_COLUMNS)


def raw_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw columns by Spearman correlation with the price, and write the text summary."""
    report = analysis.write_correlation_report(
        load_train_houses(spark, data_dir), new_work_dir(spark, "correlations")
    )
    return report.table.select(*_REPORT_COLUMNS)


def pearson_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw columns by Pearson correlation with the price."""
    return correlation_table(
        load_train_houses(spark, data_dir), PRICE, "pearson"
    ).select(*_REPORT_COLUMNS)


def price_chart_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a title and a sanitized file name for each numeric column's scatter plot against the price."""
    correlations = correlation_table(
        load_train_houses(spark, data_dir), PRICE, "pearson", NUMERIC_COLUMNS
    )
    return correlations.filter("r IS NOT NULL").select(
        "column_name", "ranking", "caption", "chart_name"
    )


def correlation_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures by Spearman correlation with the price within each neighborhood."""
    houses = load_train_houses(spark, data_dir)
    normalized = with_expressions(
        houses, {NEIGHBORHOOD: cells.as_level(houses, NEIGHBORHOOD)}
    )
    summary = spearman(normalized, MEASURE_COLUMNS, PRICE, [NEIGHBORHOOD]).withColumn(
        "r", zero_if_negligible(F.col("r"))
    )
    return with_ranking(with_status(summary), decimals=9, group_by=[NEIGHBORHOOD])


def imputation_correlation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's Spearman correlation with the price before and after median imputation."""
    houses = load_train_houses(spark, data_dir)
    impute_exprs = {
        f"{name}:filled": f"coalesce({cells.number(houses, name)}, {literal(median)})"
        for name, median in fit_medians(houses, MEASURE_COLUMNS).items()
    }
    correlations = spearman(
        with_expressions(houses, impute_exprs), [*MEASURE_COLUMNS, *impute_exprs], PRICE
    )
    is_imputed = F.col("column_name").endswith(":filled")
    return correlations.groupBy(
        F.substring_index("column_name", ":", 1).alias("column_name")
    ).agg(
        *(
            F.max(F.when(condition, F.col(stat))).alias(f"{stat}_{stage}")
            for stage, condition in (("raw", ~is_imputed), ("filled", is_imputed))
            for stat in ("n", "r")
        )
    )


def average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training houses by price, living area, lot area and quality, averaging tied ranks."""
    rank_names = {PRICE: "price_rank"} | {
        name: f"{name}_rank" for name in ("grlivarea", "lotarea", "overallqual")
    }
    houses = load_train_houses(spark, data_dir).select(ID, *rank_names)
    return with_average_ranks(houses, rank_names).drop(*rank_names)


def _load_price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_pairs(
        load_train_houses(spark, data_dir), NUMERIC_COLUMNS, PRICE, keep=[ID]
    )


def price_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 points on the least-squares regression line of the price on each numeric column."""
    return scatter.compute_trend_lines(_load_price_pairs(spark, data_dir))


def price_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50 by 50 histogram of each numeric column against the price."""
    return scatter.compute_density_grid(_load_price_pairs(spark, data_dir))


def price_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of up to 500 houses for each numeric column's plot against the price."""
    return scatter.sample_points(_load_price_pairs(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the numeric columns with their medians and scale them to zero mean and unit variance."""
    houses = load_train_houses(spark, data_dir).select(ID, *NUMERIC_COLUMNS)
    return Standardizer.fit(houses, NUMERIC_COLUMNS).transform(houses, NUMERIC_COLUMNS)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns to identify redundant features."""
    return correlation_matrix(load_train_houses(spark, data_dir), NUMERIC_COLUMNS)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's loadings on the first three principal components."""
    return PrincipalComponents.fit(
        load_train_houses(spark, data_dir), NUMERIC_COLUMNS
    ).loadings(spark)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the prepared training set onto three principal components, and write the score table."""
    train = prepared_houses(spark, data_dir).tables["train"]
    return analysis.write_projection(
        train, new_work_dir(spark, "projection")
    ).scores.drop("label_text")


def pca_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the explained variance and price correlation of the prepared training set's three principal components."""
    train = prepared_houses(spark, data_dir).tables["train"]
    components = analysis.fit_components(train)
    scores = checkpoint(
        analysis.component_scores(train, components).drop(ID, "label_text")
    )
    return analysis.component_summary(scores, components)
