"""Edge case tests for feature preparation, output tables and parameter persistence."""

import json

import pandas as pd
import pytest

from homeworth.features.categories import dominant_values
from homeworth.features.config import (
    FeatureConfig,
    ranks_from_code_book,
    standard_ranks,
)
from homeworth.features.derived import add_age_features
from homeworth.features.encoders import OneHotEncoder
from homeworth.features.parameters import FeatureParameters
from homeworth.functions.sql import lookup
from homeworth.operators.reshape import (
    collect_at_most,
    create_local_dataframe,
    text_value_counts,
)
from homeworth.plans import preparation
from homeworth.plans.preparation import prepare_houses, prepare_tables
from homeworth.queries import features
from homeworth.queries.inputs import load, prepared_houses, load_train_houses
from homeworth.schema import NOMINAL_COLUMNS, PAIR_COLUMNS, YEAR_COLUMNS
from homeworth.sources.tables import write_table
from tests.helpers import assert_same_rows, get_physical_plan


def test_one_hot_min_frequency_is_eight_except_for_missing(spark):
    train_df = create_local_dataframe(
        spark, "zone string", [("eight",)] * 8 + [("seven",)] * 7 + [("NA",)]
    )
    encoder = OneHotEncoder.fit(text_value_counts(train_df, ["zone"]), ["zone"])
    encoded_df = encoder.transform(
        create_local_dataframe(
            spark, "zone string", [("eight",), ("seven",), ("unseen",), (None,)]
        )
    )
    assert encoded_df.columns == ["zone__Missing", "zone__OTHER", "zone__eight"]
    assert encoded_df.collect() == [(0, 0, 1), (0, 1, 0), (0, 1, 0), (1, 0, 0)]


def test_one_hot_resolves_case_insensitive_name_collisions(spark, tmp_path):
    encoder = OneHotEncoder({"zone": ("R 1", "R-1", "r-1")})
    encoder.transform(
        create_local_dataframe(spark, "zone string", [("R 1",), ("R-1",), ("r-1",)])
    ).write.parquet(f"{tmp_path}/t")
    stored_df = spark.read.parquet(f"{tmp_path}/t")
    assert stored_df.columns == ["zone__OTHER", "zone__R_1", "zone__r_1~2"]
    assert_same_rows(stored_df.collect(), [(0, 1, 0), (0, 1, 0), (0, 0, 1)])


def test_near_constant_column_is_dropped_at_exactly_98_percent(spark):
    columns = ["at_limit", "below", "gaps", "street"]
    rows = [
        (str(i < 98), str(i < 97), [None, "NA"][i % 2] if i < 98 else "y", "x")
        for i in range(100)
    ]
    counts_df = text_value_counts(
        create_local_dataframe(
            spark, ", ".join(f"{name} string" for name in columns), rows
        ),
        columns,
    )
    dropped = dict(
        dominant_values(counts_df, columns).select("column_name", "dropped").collect()
    )
    assert dropped == {"at_limit": True, "below": False, "gaps": True, "street": False}


@pytest.mark.parametrize("year", YEAR_COLUMNS)
def test_every_year_column_is_required(spark, data_dir, prepared, year):
    for step in (
        add_age_features,
        FeatureParameters.fit,
        prepared.parameters.transform,
    ):
        with pytest.raises(ValueError, match=year):
            step(load_train_houses(spark, data_dir).drop(year))


def test_parameters_save_load_round_trip(spark, awkward_dir, tmp_path):
    config = FeatureConfig(ordinal_ranks={**standard_ranks(), "fence": {}})
    parameters = FeatureParameters.fit(load_train_houses(spark, awkward_dir), config)
    parameters.save(spark, f"{tmp_path}/parameters")
    loaded = FeatureParameters.load(spark, f"{tmp_path}/parameters")
    assert loaded == parameters and loaded.feature_columns == parameters.feature_columns


def test_prepared_tables_are_aligned(prepared):
    train_df = prepared.tables["train"]
    test_df = prepared.tables["test"]
    assert (
        train_df.columns == [*test_df.columns, "saleprice"]
        and test_df.columns[0] == "id"
    )
    assert not {
        *NOMINAL_COLUMNS,
        *PAIR_COLUMNS,
        *prepared.report["dropped_columns"],
    } & set(train_df.columns)
    test_pdf = test_df.toPandas()
    for source_column in prepared.parameters.one_hot.levels:
        assert (test_pdf.filter(regex=f"^{source_column}__").sum(axis=1) == 1).all()
    shape = {"rows": len(test_pdf), "columns": test_pdf.shape[1]}
    assert prepared.report["tables"]["test"] == shape | {
        "absent_columns": [],
        "extra_columns": [],
    }


def test_transform_prunes_columns_without_shuffles_or_python_udfs(
    spark, data_dir, prepared
):
    feed_df = load(spark, data_dir, "home_feed")
    plan = get_physical_plan(prepared.parameters.transform(feed_df))
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "remarks"))
    assert prepared.parameters.column_mismatch(
        feed_df, keep=["message_id", "updated_at", "received_at"]
    ) == {
        "absent_columns": [
            "condition2",
            "fence",
            "lowqualfinsf",
            "miscfeature",
            "poolarea",
        ],
        "extra_columns": ["energyscore", "remarks"],
    }


def test_feed_preparation_prunes_remarks_and_reports_extra_columns(
    spark, awkward_dir, monkeypatch
):
    plans, reports = [], []

    def capture_plan_and_write(df, path):
        plans.append(get_physical_plan(df))
        return write_table(df, path)

    monkeypatch.setattr(preparation, "write_table", capture_plan_and_write)
    monkeypatch.setattr(
        preparation,
        "publish_report",
        lambda spark, output, report: reports.append(report),
    )
    features.apply_saved_parameters(spark, awkward_dir)
    assert [("grlivarea" in plan, "remarks" in plan) for plan in plans] == [
        (True, False)
    ]
    assert {"remarks", "energyscore"} <= set(
        reports[0]["tables"]["features"]["extra_columns"]
    )


def test_other_category_can_be_renamed_and_dropped_when_unused(spark, tmp_path):
    def make_houses_df(n_rows, alley_expr):
        year_exprs = (f"2000 AS {name}" for name in YEAR_COLUMNS)
        category_exprs = (
            "string(id % 2) AS heating",
            "if(id < 8, 'Rare', 'OTHER') AS foundation",
            f"{alley_expr} AS alley",
        )
        return spark.range(n_rows).selectExpr("id", *year_exprs, *category_exprs)

    config = FeatureConfig(other_label="Rare", keep_unused_other=False)
    run = prepare_houses(
        make_houses_df(16, "string(id % 2)"),
        make_houses_df(1, "'new'"),
        str(tmp_path),
        config,
    )
    one_hot_values = {
        name: value
        for name, value in run.tables["test"].first().asDict().items()
        if "__" in name
    }
    assert one_hot_values == dict.fromkeys(
        ["alley__0", "alley__1", "foundation__OTHER", "heating__1"], 0
    ) | dict.fromkeys(["alley__Rare", "foundation__Rare", "heating__0"], 1)
    assert run.tables["train"].columns == run.tables["test"].columns
    assert FeatureParameters.load(spark, f"{tmp_path}/parameters") == run.parameters


def test_compact_storage_omits_one_hot_columns_and_matches_wide_output(
    spark, awkward_dir
):
    wide_run, compact_run = (
        prepared_houses(spark, awkward_dir, with_test=True, compact=compact)
        for compact in (False, True)
    )
    assert compact_run.report == wide_run.report
    for name, df in compact_run.tables.items():
        assert df.dtypes == wide_run.tables[name].dtypes
        assert sorted(map(repr, df.collect())) == sorted(
            map(repr, wide_run.tables[name].collect())
        )
        stored_columns = spark.read.parquet(*df.inputFiles()).columns
        assert not {flag.column for flag in compact_run.parameters.flags}.intersection(
            stored_columns
        )


def test_column_profile_matches_output_tables(spark, awkward_dir, monkeypatch):
    runs = []
    original_prepare = features.prepared_houses
    monkeypatch.setattr(
        features,
        "prepared_houses",
        lambda *args, **kwargs: runs.append(original_prepare(*args, **kwargs))
        or runs[0],
    )
    profile = features.prepared_column_profile(spark, awkward_dir).collect()

    def profile_column(series):
        stats = [None] * 3
        if pd.api.types.is_numeric_dtype(series) and series.notna().any():
            stats = [float(series.min()), float(series.max()), float(series.mean())]
        return (
            series.name.partition("~")[0],
            len(series),
            int(series.isna().sum()),
            series.nunique(),
            *stats,
        )

    pdfs = {dataset: df.toPandas() for dataset, df in runs[0].tables.items()}
    assert_same_rows(
        profile,
        [
            (dataset, *profile_column(pdf[name]))
            for dataset, pdf in pdfs.items()
            for name in pdf
        ],
    )
    rare_profiles = [row for row in profile if row.column_name.endswith("__Rare")]
    assert (
        {row.column_name for row in rare_profiles}
        == {row.column_name for row in rare_profiles if row.max_value}
        != set()
    )


def test_lookup_handles_high_cardinality_mapping(spark):
    mapping = {f"niveau é{index}": index for index in range(500)}
    df = create_local_dataframe(
        spark, "cell string", [(value,) for value in [*mapping, "unlisted", None]]
    )
    # Force a shuffle so the lookup runs through codegen instead of being folded during query planning.
    result_df = df.repartition(2).selectExpr("cell", lookup("cell", mapping, -1))
    assert dict(result_df.collect()) == mapping | {"unlisted": -1, None: -1}


def test_csv_with_capitalized_headers_and_custom_columns(spark, tmp_path):
    header = "Id,YrSold,YearBuilt,YearRemodAdd,GarageYrBlt,1stFlrSF,KitchenQual,Sheds"
    sales_csv = "1,2010,2000,2005,NA,900,Gd,1,9\n2,2010,2012,2012,2008,NA,NA,4,7\n"
    (tmp_path / "train.csv").write_text(f"{header},SalePrice\n{sales_csv}")
    (tmp_path / "test.csv").write_text(f"{header}\n3,NA,2000,2000,2000,700,Ex,NA\n")
    run = prepare_tables(
        spark,
        f"{tmp_path}/train.csv",
        f"{tmp_path}/test.csv",
        f"{tmp_path}/out",
        file_format="csv",
    )
    row = run.tables["test"].first()
    assert (
        row.id,
        row.firstflrsf,
        row.kitchenqual,
        row.Sheds,
        row.houseage,
        row.isnew,
    ) == (3, 700, 4, 2.5, 5, 0)
    assert json.loads((tmp_path / "out" / "report.json").read_text()) == run.report


def test_standard_ordinal_ranks_match_code_book(spark, data_dir):
    assert ranks_from_code_book(load(spark, data_dir, "code_book")) == standard_ranks()


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 levels"):
        collect_at_most(spark.range(4), 3, "levels")
