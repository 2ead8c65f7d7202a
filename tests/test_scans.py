"""Tests that scanning wide tables in column batches gives the same results as a single scan."""

import re
import threading

import numpy as np
import pandas as pd
import pytest
from homeworth.operators.reshape import create_local_dataframe
from homeworth.operators.scans import find_binary_columns


def test_binary_columns_must_be_tinyint_with_only_zeros_and_ones(spark):
    schema = "`it's.on` tinyint, off tinyint, two tinyint, negative tinyint, gap tinyint, wide int"
    df = create_local_dataframe(
        spark, schema, [(1, 0, 2, -1, None, 1), (0, 0, 0, 1, 1, 0)]
    )
    assert find_binary_columns(df, df.columns) == {"it's.on": True, "off": False}
    assert find_binary_columns(df.limit(0), ["two"]) == {"two": False}
    assert find_binary_columns(df, ["wide"]) == {}


def test_binary_column_scans_run_sequentially(spark, monkeypatch):
    df = spark.range(2).selectExpr(
        *(f"tinyint(id * {n % 2}) AS flag{n}" for n in range(60))
    )
    original_first, thread_ids = type(df).first, []
    monkeypatch.setattr(
        type(df),
        "first",
        lambda scan_df: thread_ids.append(threading.get_ident())
        or original_first(scan_df),
    )
    assert find_binary_columns(df, df.columns) == {
        f"flag{n}": bool(n % 2) for n in range(60)
    }
    assert thread_ids == [threading.get_ident()] * 3
