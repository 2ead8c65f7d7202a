"""Scan a wide, stored table in small batches of columns.

Spark fuses a scan with downstream operators only while the generated code stays small. Beyond that it copies every row
between operators, at several times the cost per value. Batched scans of a columnar table still read each value once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import ByteType

from homeworth.functions.sql import quoted

COLUMNS_PER_SCAN = 24


def batch_columns(names: Sequence[str]) -> list[Sequence[str]]:
    return [
        names[start : start + COLUMNS_PER_SCAN]
        for start in range(0, len(names), COLUMNS_PER_SCAN)
    ]


def find_binary_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, bool]:
    """Find the tinyint ``columns`` whose values are all 0 or 1, and map each to whether it contains a 1."""

    def aggregate_bit_or(names: Sequence[str]) -> Row:
        return df.selectExpr(
            *(f"coalesce(bit_or(coalesce({quoted(name)}, -1Y)), 0Y)" for name in names)
        ).first()

    tinyint_cols = [
        name
        for name in dict.fromkeys(columns)
        if df.schema[name].dataType == ByteType()
    ]
    # Unlike the branches of a union, separate queries with the same structure share their compiled code. They run
    # sequentially because submitting each one takes megabytes of buffers.
    batch_results = map(aggregate_bit_or, batch_columns(tinyint_cols))
    return {
        name: bool(bits)
        for name, bits in zip(tinyint_cols, chain(*batch_results))
        if bits in (0, 1)
    }
