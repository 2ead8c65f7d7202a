"""Running sums within a sorted range partition. Only its first and last groups can span partition boundaries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def _group_ids(table: pa.Table, group_by: Sequence[str]) -> np.ndarray:
    key_changes = sum(
        pc.not_equal(table[name][1:], table[name][:-1]).to_numpy() for name in group_by
    )
    return np.append(0, np.cumsum(key_changes > 0))


def edge_sums(
    batches: Iterable[pa.RecordBatch], group_by: Sequence[str], weights: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield (_range, ``group_by``, ``weights``) rows with the weight sums of the partition's first and last groups."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    group_ids = _group_ids(table, group_by)
    for group_id in sorted({0, group_ids[-1]}):
        group_rows = table.filter(group_ids == group_id)
        keys = {
            name: group_rows[name][:1].combine_chunks()
            for name in ("_range", *group_by)
        }
        yield pa.record_batch(
            keys | {name: pa.array([pc.sum(group_rows[name])]) for name in weights}
        )


def add_running_sums(
    batches: Iterable[pa.RecordBatch],
    group_by: Sequence[str],
    weights: Sequence[str],
    edges: Mapping[int, list],
) -> Iterator[pa.RecordBatch]:
    """Append each weight's exclusive running sum and total within its group.

    ``edges`` maps each range to its first and last groups' sums by weight, as (earlier ranges, all ranges) pairs.
    """
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    group_ids = _group_ids(table, group_by)
    is_last = np.append(group_ids[1:] != group_ids[:-1], True)
    for name in weights:
        values = table[name].to_numpy()
        running_sums = (
            pd.Series(values).groupby(group_ids, sort=False).cumsum().to_numpy()
        )
        totals = running_sums[is_last]
        prior_sums = np.zeros(group_ids[-1] + 1, running_sums.dtype)
        for index, boundary_sums in zip((0, -1), edges[table["_range"][0].as_py()]):
            prior_sums[index], totals[index] = (
                boundary_sums[0][name],
                boundary_sums[1][name],
            )
        table = table.append_column(
            f"{name}_before", [running_sums - values + prior_sums[group_ids]]
        )
        table = table.append_column(f"{name}_total", [totals[group_ids]])
    yield from table.to_batches()
