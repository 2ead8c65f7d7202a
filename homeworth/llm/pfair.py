"""Earliest-deadline-first (EDF) scheduling of blocks with exact weights, computed over independent slot ranges.

Scheduling a range requires the set of blocks pending at its start. The backlog, i.e. the number of blocks pending
before a slot, depends only on the weights. A block can still be pending only if every backlog since its release had
capacity for it, and that capacity goes to the latest deadlines first. The first pass therefore computes the suffix
minima of the backlog, and the second uses them to reconstruct the pending blocks of each range. The result is
identical to a sequential run from slot 0.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_COLUMNS = ("source_no", "block", "release", "deadline", "slot")
_NO_BACKLOG = np.zeros((1, 2), np.int64)


class Schedule:
    """EDF schedule giving each of the ``counts[g]`` sources in group g ``quotas[g]`` out of every ``period`` slots.

    Sources are numbered in group order, and ties go to the lowest number. Quotas may be arbitrarily large integers.
    """

    def __init__(self, quotas: Sequence[int], counts: Sequence[int]) -> None:
        self.quotas, self.counts = quotas, counts
        self.period = sum(quota * count for quota, count in zip(quotas, counts))
        self.first_sources = list(accumulate(counts, initial=0))[:-1]

    def n_released(self, slot: int) -> list[int]:
        """Return, for each group, the number of blocks released per source before ``slot``."""
        return [-(-slot * quota // self.period) for quota in self.quotas]

    def _window(self, group: int, block: int) -> tuple[int, int]:
        return block * self.period // self.quotas[group], -(
            -(block + 1) * self.period // self.quotas[group]
        )

    def backlog_lows(self, start: int, stop: int) -> np.ndarray:
        """Return the backlog's suffix minima as (slot, backlog before it) rows, for ``start < slot <= stop``."""
        released_before = self.n_released(start)
        arrivals = np.zeros(stop - start, np.int64)
        for quota, count, first, end in zip(
            self.quotas, self.counts, released_before, self.n_released(stop)
        ):
            arrivals[
                [block * self.period // quota - start for block in range(first, end)]
            ] += count
        released = (
            sum(n * count for n, count in zip(released_before, self.counts))
            + arrivals.cumsum()
        )
        slots = np.arange(start + 1, stop + 1)
        return low_points(np.column_stack([slots, released - slots]))

    def _n_served(self, slot: int, minima: np.ndarray) -> list[int]:
        """Return the number of slots assigned to each group before ``slot``."""
        released = self.n_released(slot)
        capacity = minima[:, 1].copy()
        served = [n * count for n, count in zip(released, self.counts)]
        windows = [self._window(group, n - 1) for group, n in enumerate(released)]
        not_due = [
            (deadline, group, release)
            for group, (release, deadline) in enumerate(windows)
            if deadline > slot
        ]
        for _, group, release in sorted(not_due, reverse=True):
            start_idx = np.searchsorted(minima[:, 0], release, side="right")
            n_pending = min(self.counts[group], int(capacity[start_idx:].min()))
            capacity[start_idx:] -= n_pending
            served[group] -= n_pending
        return served

    def stretch(
        self, start: int, stop: int, minima: np.ndarray = _NO_BACKLOG
    ) -> pa.Table:
        """Schedule the slots in ``[start, stop)``, given the backlog's suffix minima up to ``start``."""
        served = self._n_served(start, minima)

        def get_next_block(group: int) -> tuple[int, int, int]:
            return *self._window(group, served[group] // self.counts[group]), group

        release_queue = sorted(map(get_next_block, range(len(served))))
        ready_queue = []
        assignments = []
        for slot in range(start, stop):
            while release_queue and release_queue[0][0] <= slot:
                release, deadline, group = heapq.heappop(release_queue)
                heapq.heappush(ready_queue, (deadline, group, release))
            deadline, group, release = heapq.heappop(ready_queue)
            block, member = divmod(served[group], self.counts[group])
            assignments.append(
                (self.first_sources[group] + member, block, release, deadline, slot)
            )
            served[group] += 1
            heapq.heappush(release_queue, get_next_block(group))
        return pa.table(
            dict(
                zip(
                    _COLUMNS,
                    np.array(assignments, np.int64).reshape(-1, len(_COLUMNS)).T,
                )
            )
        )

    def slots(self, spark: SparkSession, n_slots: int, range_size: int) -> DataFrame:
        """Return a row for each of the first ``n_slots`` slots, collecting only each range's minima to the driver."""

        def compute_minima(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for stop in _iter_ids(batches):
                yield pa.record_batch(
                    {
                        "stop": [stop],
                        "lows": [self.backlog_lows(stop - range_size, stop).tobytes()],
                    }
                )

        stops_df = spark.range(range_size, max(n_slots, range_size), range_size)
        minima_rows = sorted(
            stops_df.mapInArrow(compute_minima, "stop long, lows binary").collect()
        )
        range_minima = (
            np.frombuffer(row.lows, np.int64).reshape(-1, 2) for row in minima_rows
        )
        minima = list(accumulate(range_minima, low_points, initial=_NO_BACKLOG))

        def schedule_ranges(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start in _iter_ids(batches):
                yield from self.stretch(
                    start, min(start + range_size, n_slots), minima[start // range_size]
                ).to_batches()

        return spark.range(0, n_slots, range_size).mapInArrow(
            schedule_ranges, ", ".join(f"{name} long" for name in _COLUMNS)
        )


def _iter_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[int]:
    return (row_id for batch in batches for row_id in batch["id"].to_pylist())


def low_points(*parts: np.ndarray) -> np.ndarray:
    """Return the (slot, backlog) rows whose backlog is below all later ones. The input must be sorted by slot."""
    points = np.concatenate(parts)
    suffix_min = np.minimum.accumulate(points[::-1, 1])[::-1]
    return points[np.append(points[:-1, 1] < suffix_min[1:], True)]


def earliest_deadline_first(quotas: Sequence[int]) -> pa.Table:
    """Return one period, in slot order, in which source s gets ``quotas[s]`` slots. Ties go to the lowest source."""
    return Schedule(quotas, [1] * len(quotas)).stretch(0, sum(quotas))
