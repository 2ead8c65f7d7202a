"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from n-gram counts.

Each byte is decomposed into eight binary decisions. Each decision, identified by the preceding bits of the byte, has a
tree of contexts: the last 0, 1, 2, ... bytes. A node's Krichevsky-Trofimov (KT) probability Pe depends only on its
counts of zeros and ones, and its weighted probability is Pw = (Pe + the product of its children's Pw) / 2, so building
the tree needs no sequential pass over the text. Given the training text, the prediction for the next bit mixes each
node's KT estimate, with weight Pe / (2 Pw), and the prediction of the deeper nodes.

A gram is a context and the following byte, encoded as one big-endian integer. A node is a gram whose last byte is
replaced by a 1 and the bits decided so far. Subtrees whose last two context bytes differ are independent and can be
computed in separate tasks; the two levels above them have at most 257 * 255 nodes and are shared by all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARED_LEVELS = 2
MAX_DEPTH = 6


class _Level(NamedTuple):
    """One tree level: sorted nodes, their (2, n) bit counts, their log Pw, and the weights of their KT estimates."""

    depth: int
    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def _truncate_to_depth(nodes: np.ndarray, depth: int) -> np.ndarray:
    return nodes & (256 ** (depth + 1) - 1)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[
        inverse
    ].reshape(values.shape)


def _compute_weighted_levels(
    nodes: np.ndarray,
    counts: np.ndarray,
    log_weighted: np.ndarray | None,
    depths: Iterable[int],
) -> Iterator[_Level]:
    """Merge nodes into their parents, level by level. Without ``log_weighted``, the first level holds the leaves."""
    for depth in depths:
        nodes, parent_idx = np.unique(
            _truncate_to_depth(nodes, depth), return_inverse=True
        )
        counts = np.array(
            [np.bincount(parent_idx, bit_counts) for bit_counts in counts]
        )
        log_kt = (
            _log_gamma(counts + 0.5).sum(axis=0)
            - _log_gamma(counts.sum(axis=0) + 1)
            - math.log(math.pi)
        )
        log_children = (
            log_kt if log_weighted is None else np.bincount(parent_idx, log_weighted)
        )
        log_sum = np.logaddexp(log_kt, log_children)
        kt_weight = (
            np.ones(len(nodes)) if log_weighted is None else np.exp(log_kt - log_sum)
        )
        log_weighted = log_sum - math.log(2)
        yield _Level(depth, nodes, counts, log_weighted, kt_weight)


def _iter_bit_decisions(
    subtrees: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_Level]]]:
    """For each of the eight bit positions, yield the grams' leaves, their bits, and the subtree levels bottom-up."""
    grams = subtrees["gram"].to_numpy()
    gram_counts = subtrees["n"].to_numpy()
    byte = grams & 255
    for remaining_bits in range(8, 0, -1):
        leaves = grams - byte + ((256 + byte) >> remaining_bits)
        bit = (byte >> (remaining_bits - 1)) & 1
        counts = np.array([gram_counts * (1 - bit), gram_counts * bit])
        yield leaves, bit, list(
            _compute_weighted_levels(
                leaves, counts, None, range(depth, SHARED_LEVELS - 1, -1)
            )
        )


def byte_log_probabilities(
    counts: DataFrame, depth: int, grams_per_task: int = 250_000
) -> DataFrame:
    """Return (gram, log10 probability of its last byte) from the materialised training ``counts`` (gram, n).

    To score a gram that was not seen in training, include it with n = 0. A subtree has at most 256 ** (depth - 1)
    grams regardless of corpus size.
    """
    n_tasks = max(
        math.ceil(counts.count() / grams_per_task),
        counts.sparkSession.sparkContext.defaultParallelism,
    )
    subtree_key = F.shiftright("gram", 8) % 256**SHARED_LEVELS
    counts_with_task = counts.withColumn(
        "task", F.pmod(F.hash(subtree_key), F.lit(n_tasks))
    )
    task_groups = counts_with_task.repartitionById(n_tasks, "task").groupBy("task")

    def compute_roots(subtrees: pa.Table) -> pa.Table:
        roots = (levels[-1] for _, _, levels in _iter_bit_decisions(subtrees, depth))
        names = ["parent", "zeros", "ones", "log_weighted"]
        return pa.concat_tables(
            pa.table(
                [
                    _truncate_to_depth(root.nodes, SHARED_LEVELS - 1),
                    *root.counts,
                    root.log_weighted,
                ],
                names,
            )
            for root in roots
        )

    roots = task_groups.applyInArrow(
        compute_roots, "parent long, zeros double, ones double, log_weighted double"
    )
    parent_totals = (
        roots.groupBy("parent")
        .sum("zeros", "ones", "log_weighted")
        .toArrow()
        .sort_by("parent")
    )
    parents, zeros, ones, log_children = (
        column.to_numpy() for column in parent_totals.columns
    )
    shared = list(
        _compute_weighted_levels(
            parents,
            np.array([zeros, ones]),
            log_children,
            reversed(range(SHARED_LEVELS)),
        )
    )

    def predict(subtrees: pa.Table) -> pa.Table:
        log_prob = np.zeros(len(subtrees))
        for leaves, bit, levels in _iter_bit_decisions(subtrees, depth):
            bit_prob = 0.0
            for level in levels + shared:
                node_idx = np.searchsorted(
                    level.nodes, _truncate_to_depth(leaves, level.depth)
                )
                kt_estimate = (level.counts[bit, node_idx] + 0.5) / (
                    level.counts.sum(axis=0)[node_idx] + 1
                )
                bit_prob = (
                    level.own_share[node_idx] * kt_estimate
                    + (1 - level.own_share[node_idx]) * bit_prob
                )
            log_prob += np.log10(bit_prob)
        return pa.table({"gram": subtrees["gram"], "log_probability": log_prob})

    return task_groups.applyInArrow(predict, "gram long, log_probability double")
