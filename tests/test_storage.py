"""Tests that stored tables tolerate interruptions, replays and out-of-order delivery."""

import random
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from homeworth.operators.reshape import create_local_dataframe
from homeworth.plans.median_history import MedianHistory
from homeworth.queries.inputs import load
from homeworth.sources import storage
from homeworth.sources.tables import read_table, read_untyped, write_table
from tests.helpers import assert_same_rows, get_physical_plan, settings


def test_work_dir_is_under_checkpoint_dir(spark):
    assert storage.new_work_dir(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_cluster_without_shared_dir_raises():
    # Stub session that simulates running on a cluster.
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.ensure_shared_dir(session)


def test_csv_round_trips_special_characters_and_rejects_overwrite(spark, tmp_path):
    rows = [(2**59 + 1, 0.1, ' "a", b\\\n c '), (-4, None, "7"), (None, 1e300, None)]
    df = create_local_dataframe(spark, "key bigint, share double, note string", rows)
    write_table(df, f"{tmp_path}/table.csv")
    stored_df = read_table(spark, f"{tmp_path}/table.csv", multi_line=True)
    assert stored_df.dtypes == df.dtypes
    assert_same_rows(stored_df.collect(), rows)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(df, f"{tmp_path}/table.csv")


def test_csv_with_unescaped_quotes_is_splittable_and_parsed_once(spark, tmp_path):
    path = tmp_path / "parts.csv"
    path.write_text(
        "key,area,part\n" + "".join(f'{key},{key}.5,6" pipe\n' for key in range(2000))
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        n_splits = (
            read_untyped(spark, str(path))
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )
        df = read_table(spark, str(path), as_numbers=["area"])
    assert n_splits == len(df.inputFiles()) == path.stat().st_size // 4000 + 1
    assert sorted(df.collect()) == [(key, key + 0.5, '6" pipe') for key in range(2000)]
    plan = get_physical_plan(df.select("area"))
    assert "Scan parquet" in plan and "ReadSchema: struct<area:double>" in plan


def test_embedded_newline_raises_unless_multi_line_is_enabled(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('key,note\n1,"first\nsecond"\n')
    with pytest.raises(Exception, match="second"):
        read_table(spark, f"{tmp_path}/notes.csv")
    assert read_table(spark, f"{tmp_path}/notes.csv", multi_line=True).collect() == [
        (1, "first\nsecond")
    ]


def test_median_history_updates_incrementally_by_year(spark, tmp_path):
    sales_df = create_local_dataframe(
        spark,
        "yrsold int, area int",
        [(None, 4), (2020, 2), (2021, 3), (2022, 9), (2019, 0)],
    )
    history = MedianHistory(spark, str(tmp_path), ["area"])
    history.start(sales_df)
    assert history.read().isEmpty()
    for year in (2020, 2021, 2022):
        assert history.add_years(sales_df.where(F.col("yrsold") == year)) == [year]
        history.start(sales_df)
        assert history.add_years(sales_df.where("yrsold = 2020")) == []
    expected = [
        (2020, "area", 2, 3.0, True),
        (2021, "area", 3, 3.0, False),
        (2022, "area", 4, 3.5, True),
    ]
    assert_same_rows(history.read().collect(), expected)
    with pytest.raises(ValueError, match="2019 comes too late"):
        history.add_years(sales_df)
