"""Pack document pieces into as few training sequences as possible, with an optimality certificate per partition.

Pieces are hash-partitioned into partitions of bounded size, and each is packed by best-fit decreasing. A partition
whose sequence count equals its lower bound is optimal and is left unchanged. The others are paired, and the pieces in
each pair's unfilled sequences are repacked together by best-fit decreasing. One partition takes the fullest sequences,
which usually makes it provably optimal; the other carries the spare capacity into the next exchange round.

Packing uses only the lengths. Each partition is one row of arrays, and the pieces are joined to their sequence
assignments at the end.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeworth.llm.bin_packing import (
    best_fit_decreasing,
    lower_bound,
    offsets_in_bins,
    repack_unfilled,
)
from homeworth.llm.repeats import unique_row_id, has_hot_key
from homeworth.operators.joins import hint_shuffle_join
from homeworth.sources.storage import checkpoint

_PACKED_PARTITION_SCHEMA = (
    "partition long, n_sequences long, lower_bound long,"
    " tickets array<long>, lengths array<long>, sequences array<long>, offsets array<long>"
)
# Piece ids (``ticket``) and sequence ids consist of the partition id followed by a local index of this many bits.
_LOCAL_BITS = 32
# Partitions are paired within groups of this size, so no single task has to list them all.
_NEIGHBOURHOOD = 4096


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    pieces_per_partition: int = 16_384,
    max_exchanges: int = 4,
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and an optimality certificate to ``pieces`` (doc_id, piece, length).

    The certificate is the sequence's ``partition`` with its ``n_sequences`` and ``lower_bound``. Exchange rounds never
    increase the sequence count, and stop once a round fails to reduce it. Every row gets its own position, including
    duplicate rows and null ids; pieces of equal length are ordered by id. A length that is null or not between 1 and
    ``capacity`` raises ValueError. Other columns pass through, and empty input returns no rows. The result is
    independent of the input's physical layout, unless a hot (doc_id, piece, length) key forces partitioning by row
    position.
    """
    keys = ["length", "doc_id", "piece"]
    length = F.col("length").cast("long")
    checkpointed = checkpoint(
        pieces.select(
            F.struct("*").alias("row"), length, "doc_id", "piece", unique_row_id()
        )
    )
    n_pieces, n_valid = checkpointed.select(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length between 1 and the capacity of {capacity}"
        )

    n_partitions = max(1, math.ceil(n_pieces / pieces_per_partition))
    partition_hash = (
        F.xxhash64("arrival") if has_hot_key(checkpointed, *keys) else F.xxhash64(*keys)
    )
    partitioned = checkpointed.withColumn(
        "home", F.pmod(partition_hash, F.lit(n_partitions))
    )
    window = Window.partitionBy("home").orderBy(*keys, "arrival")
    keyed_pieces = partitioned.withColumn(
        "ticket", F.shiftleft("home", _LOCAL_BITS) + F.row_number().over(window)
    )

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("ticket")
        piece_ids = table["ticket"].to_numpy()
        lengths = table["length"].to_numpy()
        return _build_partition_row(
            table["home"][0].as_py(),
            piece_ids,
            lengths,
            best_fit_decreasing(lengths, capacity),
            capacity,
        )

    packed = (
        keyed_pieces.select("home", "ticket", "length")
        .groupBy("home")
        .applyInArrow(pack_partition, _PACKED_PARTITION_SCHEMA)
    )
    certificate_cols = ["partition", "n_sequences", "lower_bound"]
    assignments = _rebalance_partitions(
        checkpoint(packed), capacity, max_exchanges
    ).selectExpr(
        *certificate_cols,
        "inline(arrays_zip(tickets, sequences, offsets)) AS (ticket, sequence_id, offset)",
    )
    added_cols = ["sequence_id", "offset", *certificate_cols]
    row = reduce(
        lambda struct, name: struct.withField(name, F.col(name)),
        added_cols,
        F.col("row"),
    )
    return (
        keyed_pieces.join(hint_shuffle_join(assignments), "ticket")
        .select(row.alias("row"))
        .select("row.*")
    )


def _build_partition_row(
    partition: int,
    piece_ids: np.ndarray,
    lengths: np.ndarray,
    bins: np.ndarray,
    capacity: int,
) -> pa.Table:
    """Return a packed partition as a single-row table."""
    used_bins, bins = np.unique(bins, return_inverse=True)
    row = {
        "partition": partition,
        "n_sequences": len(used_bins),
        "lower_bound": lower_bound(lengths, capacity),
        "tickets": piece_ids,
        "lengths": lengths,
        "sequences": (partition << _LOCAL_BITS) + bins,
        "offsets": offsets_in_bins(lengths, bins),
    }
    return pa.Table.from_pylist([row])


def _rebalance_partitions(
    partitions: DataFrame, capacity: int, max_exchanges: int
) -> DataFrame:
    """Exchange pieces between pairs of partitions whose sequence counts exceed their lower bounds."""

    def repack_pair(pair: pa.Table) -> pa.Table:
        pair = pair.drop_columns(["neighbourhood", "couple"]).sort_by("partition")
        if len(pair) == 1:
            return pair
        piece_ids, lengths, sequences = (
            np.concatenate(pair[name].to_numpy())
            for name in ("tickets", "lengths", "sequences")
        )
        bins = repack_unfilled(
            lengths, np.unique(sequences, return_inverse=True)[1], capacity
        )
        in_fuller_bins = bins < max(1, np.sort(bins)[len(bins) // 2])
        splits = zip(pair["partition"].to_pylist(), (in_fuller_bins, ~in_fuller_bins))
        return pa.concat_tables(
            _build_partition_row(
                partition, piece_ids[mask], lengths[mask], bins[mask], capacity
            )
            for partition, mask in splits
        )

    has_gap = F.col("n_sequences") > F.col("lower_bound")
    agg_exprs = [
        F.count_if(has_gap),
        F.sum("n_sequences"),
        F.sum(F.when(has_gap, F.col("n_sequences"))),
    ]
    pair_id = F.ceil(
        F.row_number().over(Window.partitionBy("neighbourhood").orderBy("partition"))
        / 2
    )
    optimal, prev_n_sequences = [], None
    for _ in range(max_exchanges):
        n_pending, n_sequences, n_pending_sequences = partitions.select(
            *agg_exprs
        ).first()
        if n_pending < 2 or n_sequences == prev_n_sequences:
            break
        optimal.append(partitions.filter(~has_gap))
        pending = partitions.filter(has_gap)
        prev_n_sequences = n_pending_sequences
        partition_ids = pending.selectExpr(
            "partition", f"partition DIV {_NEIGHBOURHOOD} AS neighbourhood"
        )
        pairs = pending.join(
            hint_shuffle_join(partition_ids.withColumn("couple", pair_id)), "partition"
        )
        partitions = checkpoint(
            pairs.groupBy("neighbourhood", "couple").applyInArrow(
                repack_pair, _PACKED_PARTITION_SCHEMA
            )
        )
    return reduce(DataFrame.union, optimal, partitions)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one (sequence_id, ids, doc_ids, offsets) row per sequence. ``packed`` must include the ``ids`` column."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "reduce(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
