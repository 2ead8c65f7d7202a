"""Feature preparation steps and the full pipeline. Parameters are always fitted on the training set only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.features import categories
from homeworth.features.derived import (
    AGE_COLUMNS,
    AGE_INDICATORS,
    add_age_features,
    harmonize_veneer,
)
from homeworth.features.encoders import (
    OneHotEncoder,
    PairEncoder,
    encode_ordinals,
    impute,
    active_flag_names,
)
from homeworth.features.parameters import LEARNED_KINDS, FeatureParameters
from homeworth.features.summaries import compact_features, flag_usage
from homeworth.functions import cells
from homeworth.functions.sql import lookup
from homeworth.operators.profile import column_profile
from homeworth.operators.quantiles import fit_medians, compute_medians
from homeworth.operators.reshape import (
    align_features,
    collect_at_most,
    text_value_counts,
    cast_to_numeric,
)
from homeworth.operators.target_encoding import (
    compute_smoothed_means,
    with_out_of_fold_means,
)
from homeworth.plans.median_history import MedianHistory
from homeworth.plans.preparation import prepare_with_saved_parameters
from homeworth.queries.inputs import (
    load_all_houses,
    load_feature_config,
    load,
    prepared_houses,
    load_train_houses,
    union_train_test,
)
from homeworth.schema import (
    ID,
    NEIGHBORHOOD,
    NOMINAL_COLUMNS,
    NUMERIC_COLUMNS,
    ORDINAL_COLUMNS,
    PAIR_COLUMNS,
    COLUMN_PAIRS,
    PRICE,
    TEXT_COLUMNS,
    YEAR_COLUMNS,
)
from homeworth.sources.storage import new_work_dir

_ENCODING_FOLDS = 5


def veneer_harmonize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each house's veneer type with its veneer area."""
    houses = harmonize_veneer(
        load_all_houses(spark, data_dir, ["masvnrtype", "masvnrarea"])
    )
    return cast_to_numeric(houses, ["masvnrarea"]).fillna(
        cells.MISSING_LEVEL, ["masvnrtype"]
    )


def age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the three age-at-sale features, in whole years, and their indicator columns."""
    age_exprs = (f"bigint({name}) AS {name}" for name in AGE_COLUMNS)
    houses = add_age_features(load_all_houses(spark, data_dir, YEAR_COLUMNS))
    return houses.selectExpr("dataset", ID, *age_exprs, *AGE_INDICATORS)


def union_labels_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column pair's labels in the training set, with their spellings and counts."""
    return categories.build_pair_label_table(
        load_train_houses(spark, data_dir), COLUMN_PAIRS
    )


def union_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode the paired columns using the training labels, and list each house's active flags."""
    encoder = PairEncoder.fit(
        text_value_counts(load_train_houses(spark, data_dir), PAIR_COLUMNS),
        COLUMN_PAIRS,
    )
    encoded = encoder.transform(load_all_houses(spark, data_dir, PAIR_COLUMNS))
    return encoded.selectExpr(
        "dataset", ID, f"{active_flag_names(encoder.flags)} AS flags"
    )


def low_variance_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unpaired text column's most frequent value, and whether the column is dropped as near-constant."""
    columns = [name for name in TEXT_COLUMNS if name not in PAIR_COLUMNS]
    return categories.dominant_values(
        categories.category_counts(load_train_houses(spark, data_dir), columns), columns
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the ordinal columns as their code book ranks, using -1 for missing or unranked values."""
    houses = load_all_houses(spark, data_dir, ORDINAL_COLUMNS)
    return encode_ordinals(houses, load_feature_config(spark, data_dir).ordinal_ranks)


def train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of every numeric column in the training set."""
    return compute_medians(load_train_houses(spark, data_dir), NUMERIC_COLUMNS)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values for all houses with the training medians, counting the imputed values per row."""
    medians = fit_medians(load_train_houses(spark, data_dir), NUMERIC_COLUMNS)
    houses = cast_to_numeric(
        load_all_houses(spark, data_dir, [*NUMERIC_COLUMNS, PRICE]), [PRICE]
    )
    return impute(houses, medians, count_col="n_filled")


def incremental_median_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sales incrementally by year, storing a version of the cumulative medians after each year."""
    sales = load_train_houses(spark, data_dir)
    history = MedianHistory(spark, new_work_dir(spark, "medians"))
    history.start(sales)
    years = collect_at_most(
        sales.select("yrsold").dropna().distinct(), history.max_years, "different years"
    )
    for (year,) in sorted(years):
        history.add_years(sales.filter(F.col("yrsold") == year))
    return history.read()


def onehot_levels_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the levels of the nominal columns, marking those that get a one-hot column."""
    counts = text_value_counts(load_train_houses(spark, data_dir), NOMINAL_COLUMNS)
    return categories.with_frequency_ranking(
        categories.build_level_table(counts, NOMINAL_COLUMNS)
    )


def onehot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the nominal columns using the training levels, and list each house's active flags."""
    encoder = OneHotEncoder.fit(
        text_value_counts(load_train_houses(spark, data_dir), NOMINAL_COLUMNS),
        NOMINAL_COLUMNS,
    )
    encoded = encoder.transform(load_all_houses(spark, data_dir, NOMINAL_COLUMNS))
    return encoded.selectExpr(
        "dataset", ID, f"{active_flag_names(encoder.flags)} AS flags"
    )


def smoothed_price_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price of each neighborhood and nominal level, smoothed toward the global mean."""
    return compute_smoothed_means(
        load_train_houses(spark, data_dir), [NEIGHBORHOOD, *NOMINAL_COLUMNS]
    )


def neighborhood_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target encode each house's neighborhood with a smoothed out-of-fold mean price."""
    houses = load_all_houses(spark, data_dir, [NEIGHBORHOOD, PRICE])
    houses_with_folds = houses.selectExpr(
        "dataset",
        ID,
        f"{cells.as_level(houses, NEIGHBORHOOD)} AS level_name",
        f"if(dataset = 'train', int(pmod({ID}, {_ENCODING_FOLDS})), NULL) AS fold",
        PRICE,
    )
    return with_out_of_fold_means(
        houses_with_folds, "level_name", "fold", _ENCODING_FOLDS
    ).drop(PRICE)


def fit_feature_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save all preparation parameters, then read back the learned ones."""
    path = new_work_dir(spark, "parameters")
    FeatureParameters.fit(load_train_houses(spark, data_dir)).save(spark, path)
    return (
        spark.read.parquet(path)
        .filter(F.col("kind").isin(*LEARNED_KINDS))
        .drop("position")
    )


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the training and test sets, and return the written rows in compact form."""
    prepared = prepared_houses(spark, data_dir, with_test=True)
    houses = union_train_test(prepared.tables["train"], prepared.tables["test"])
    return compact_features(houses, prepared.parameters, ["dataset", ID], [PRICE])


def prepared_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both prepared tables, omitting unused catch-all 'Rare' levels, and profile every output column."""
    prepared = prepared_houses(
        spark, data_dir, with_test=True, other_label="Rare", keep_unused_other=False
    )
    profile = union_train_test(*map(column_profile, prepared.tables.values()))
    display_name_expr = f"coalesce({lookup('column_name', prepared.parameters.flag_names, None)}, column_name) AS column_name"
    return profile.selectExpr(
        "dataset", display_name_expr, *profile.drop("dataset", "column_name").columns
    )


def prepared_flag_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each flag in both prepared tables to find columns that one of them has only through schema alignment."""
    parameters = FeatureParameters.fit(load_train_houses(spark, data_dir))
    return flag_usage(
        parameters.transform(load_all_houses(spark, data_dir), keep=["dataset"]),
        parameters,
    )


def apply_saved_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply saved parameters to the feed, whose features are all strings and whose columns differ from training."""
    work_dir = new_work_dir(spark, "prepared-feed")
    parameters = FeatureParameters.fit(
        load_train_houses(spark, data_dir), load_feature_config(spark, data_dir)
    )
    parameters.save(spark, f"{work_dir}/parameters")
    feed = load(spark, data_dir, "home_feed")
    prepared = prepare_with_saved_parameters(
        feed, f"{work_dir}/parameters", work_dir, ["message_id"], drop_copies=True
    )
    return compact_features(
        prepared.tables["features"], prepared.parameters, ["message_id", ID]
    )


def align_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each feed message to the input schema of a model trained on the numeric columns."""
    return align_features(
        load(spark, data_dir, "home_feed"), NUMERIC_COLUMNS, ["message_id", ID]
    ).distinct()
