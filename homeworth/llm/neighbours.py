"""Approximate nearest neighbour search by inner product, using learned partitions.

A classifier, fitted on a bounded sample, assigns each vector to a partition and routes each query to its most probable
partitions, whose vectors are then ranked exactly. The number of probes is calibrated against exhaustive search.

The partitions are concatenated and split into equal-sized slices, so a skewed partition is spread across tasks. Each
task ranks one slice for one block of the queries routed to it. Queries are blocked per slice, so shuffle volume scales
with the number of probes rather than the cross product of queries and vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeworth.llm.arrays import (
    to_list_array,
    to_struct_array,
    offsets_to_segment_ids,
    rank_within_groups,
    lengths_to_offsets,
)
from homeworth.llm.repeats import unique_row_id
from homeworth.llm.replicas import cogroup_with_replicas
from homeworth.llm.routing import Router, fit_router
from homeworth.sources.storage import checkpoint

_MIN_SAMPLES_PER_PARTITION = 32
_SCORES_PER_BATCH = 2**20


@dataclass(frozen=True)
class IndexSettings:
    """``sample_size`` limits the number of vectors used to fit the router; every vector is indexed.

    ``slice_rows`` and ``block_queries`` limit the data held by one task and do not affect results.
    """

    sample_size: int = 16_384
    slice_rows: int = 32_768
    block_queries: int = 16_384
    seed: int = 42


class Calibration(NamedTuple):
    """The number of partitions to probe and the recall it achieved on the test queries."""

    probes: int
    recall: float


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) in double precision, dropping null ids and null, zero or non-finite vectors."""
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _to_padded_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dim`` columns. Truncated components would only be multiplied by zero."""
    padded = pc.list_slice(embeddings, 0, dim, return_fixed_size_list=True)
    return (
        pc.list_flatten(padded).fill_null(0.0).to_numpy().reshape(len(embeddings), dim)
    )


def _sample_vectors(vectors: DataFrame, n: int, seed: int) -> pa.Table:
    return (
        vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "embedding")
        .limit(n)
        .toArrow()
    )


@dataclass(frozen=True, eq=False)
class PartitionIndex:
    """Indexed rows (vec_id, embedding, partition, arrival), the router that assigned them, and the partition sizes."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> PartitionIndex:
        """Index the rows passing ``filter_valid_vectors``, zero-padding shorter vectors and ignoring other columns."""
        valid_vectors = checkpoint(filter_valid_vectors(vectors))
        n_rows, dim = valid_vectors.selectExpr(
            "count(*)", "coalesce(max(size(embedding)), 1)"
        ).first()
        sample = np.unique(
            _to_padded_matrix(
                _sample_vectors(valid_vectors, settings.sample_size, settings.seed)[
                    "embedding"
                ],
                dim,
            ),
            axis=0,
        )
        n_partitions = max(
            1,
            min(
                round(math.sqrt(n_rows) / 2), len(sample) // _MIN_SAMPLES_PER_PARTITION
            ),
        )
        router = fit_router(sample, n_partitions, settings.seed)

        @F.arrow_udf("long")
        def assign_partition(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                router.log_odds(_to_padded_matrix(embeddings, dim)).argmax(axis=1)
            )

        rows = checkpoint(
            valid_vectors.select(
                "*", assign_partition("embedding").alias("partition"), unique_row_id()
            )
        )
        sizes = dict(rows.groupBy("partition").count().collect())
        return cls(
            rows,
            router,
            np.array([sizes.get(partition, 0) for partition in range(n_partitions)]),
            settings,
        )

    def calibrate(
        self, queries: DataFrame, k: int, min_recall: float = 0.96, n_queries: int = 512
    ) -> Calibration:
        """Find the fewest probes reaching ``min_recall`` against exhaustive search on ``n_queries`` random queries."""
        sample = _sample_vectors(
            _deduplicate_queries(queries), n_queries, self.settings.seed + 1
        )
        exhaustive = self.search(
            queries.sparkSession.createDataFrame(sample), k, probes=len(self.sizes)
        )
        ground_truth = exhaustive.select("query_id", "partition").toArrow()
        if not len(ground_truth):
            return Calibration(len(self.sizes), 1.0)
        partition_ranks = np.argsort(
            self.router.routes(
                _to_padded_matrix(sample["embedding"], len(self.router.weights))
            ),
            axis=1,
        )
        query_idx = pc.index_in(
            ground_truth["query_id"], sample["vec_id"].combine_chunks()
        ).to_numpy()
        required_probes = (
            partition_ranks[query_idx, ground_truth["partition"].to_numpy()] + 1
        )
        probes = int(np.quantile(required_probes, min_recall, method="inverted_cdf"))
        return Calibration(probes, float(np.mean(required_probes <= probes)))

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return (query_id, rank, vec_id, score, partition) for each valid query's top ``k`` in ``probes`` partitions.

        More partitions are probed if those contain too few rows, so a query gets fewer than ``k`` results only if the
        index has no more candidates. Rows with the query's own id are excluded, and ties go to the smaller id. Indexed
        rows with a duplicate id are separate candidates, while queries are deduplicated by id, keeping the smallest
        vector. Empty inputs return no rows.
        """
        spark = queries.sparkSession
        router = self.router
        sizes = self.sizes
        dim = len(self.router.weights)
        offsets = lengths_to_offsets(sizes)
        rows_per_task = math.ceil(offsets[-1] / spark.sparkContext.defaultParallelism)
        slice_rows = max(1, min(self.settings.slice_rows, rows_per_task))

        @F.arrow_udf(
            "array<struct<partition: bigint, first_slice: bigint, last_slice: bigint>>"
        )
        def route_queries(embeddings: pa.Array) -> pa.Array:
            routes = router.routes(_to_padded_matrix(embeddings, dim))
            rows_before = sizes[routes].cumsum(axis=1) - sizes[routes]
            query_idx, probe_idx = np.nonzero(
                ((np.arange(len(sizes)) < probes) | (rows_before <= k))
                & (sizes[routes] > 0)
            )
            partitions = routes[query_idx, probe_idx]
            first = offsets[partitions] // slice_rows
            last = (offsets[partitions + 1] - 1) // slice_rows
            return to_list_array(
                to_struct_array(
                    partition=partitions, first_slice=first, last_slice=last
                ),
                query_idx,
                len(routes),
            )

        def rank_slice(routed_queries: pa.Table, indexed: pa.Table) -> pa.Table:
            return _top_k_in_slice(routed_queries, indexed, dim, k)

        routed_queries = checkpoint(
            _deduplicate_queries(queries).withColumn(
                "route", route_queries("embedding")
            )
        ).selectExpr(
            "vec_id AS query_id",
            "embedding AS query",
            "route.partition AS partitions",
            "explode(array_distinct(flatten(transform(route, p -> sequence(p.first_slice, p.last_slice))))) AS slice",
        )
        offset, size = (
            F.lit(values)[F.col("partition").cast("int")] for values in (offsets, sizes)
        )
        position = offset + F.pmod(F.xxhash64("arrival"), size)
        indexed = self.rows.withColumn("slice", F.floor(position / slice_rows))
        cogrouped = cogroup_with_replicas(
            routed_queries, indexed, "slice", ["query_id"], self.settings.block_queries
        )
        candidates = cogrouped.applyInArrow(
            rank_slice, "query_id long, vec_id long, score double, partition long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(
                F.desc("score"), "vec_id", "partition"
            )
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "partition"
        ).filter(F.col("rank") <= k)


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _top_k_in_slice(
    routed_queries: pa.Table, indexed: pa.Table, dim: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` rows from its probed partitions within one slice.

    Matrix multiplication is used only to shortlist candidates, because its rounding depends on row position. The final
    score is summed component by component so that identical vectors tie exactly.
    """
    queries = _to_padded_matrix(routed_queries["query"], dim)
    query_ids = routed_queries["query_id"].to_numpy()
    vectors = _to_padded_matrix(indexed["embedding"], dim)
    ids = indexed["vec_id"].to_numpy()
    partition_ids = indexed["partition"].to_numpy()
    # Among duplicate vectors, only the smallest ids can reach the top k. Keep extras, as one may be the query's own id.
    group_ids = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    is_candidate = rank_within_groups(group_ids, ids) < k + np.unique(
        ids, return_counts=True
    )[1].max(initial=0)
    probe_partitions = pc.list_flatten(routed_queries["partitions"]).to_numpy()
    probe_queries = offsets_to_segment_ids(
        lengths_to_offsets(
            pc.list_value_length(routed_queries["partitions"]).to_numpy()
        )
    )
    tolerance = (
        4
        * dim
        * np.finfo(float).eps
        * np.abs(queries).sum(axis=1)
        * np.abs(vectors).max(initial=0)
    )

    best_scores = np.full((len(queries), k), -np.inf)
    best_rows = np.full((len(queries), k), -1)
    for partition in np.unique(partition_ids[is_candidate]):
        candidates = np.flatnonzero(is_candidate & (partition_ids == partition))
        partition_queries = probe_queries[probe_partitions == partition]
        for batch in np.array_split(
            partition_queries,
            len(partition_queries) * len(candidates) // _SCORES_PER_BATCH + 1,
        ):
            not_self = query_ids[batch, None] != ids[candidates]
            approx_scores = np.where(
                not_self, queries[batch] @ vectors[candidates].T, -np.inf
            )
            threshold = (
                np.partition(
                    np.hstack([best_scores[batch], approx_scores]), -k, axis=1
                )[:, -k]
                - tolerance[batch]
            )
            batch_idx, candidate_idx = np.nonzero(
                not_self & (approx_scores >= threshold[:, None])
            )
            query_idx, row_idx = batch[batch_idx], candidates[candidate_idx]
            score = sum(
                queries[query_idx, component] * vectors[row_idx, component]
                for component in range(dim)
            )

            query_idx, row_idx = np.append(query_idx, batch.repeat(k)), np.append(
                row_idx, best_rows[batch]
            )
            score = np.append(score, best_scores[batch])
            rank = rank_within_groups(query_idx, -score, ids[row_idx])
            in_top_k = rank < k
            (
                best_scores[query_idx[in_top_k], rank[in_top_k]],
                best_rows[query_idx[in_top_k], rank[in_top_k]],
            ) = (score[in_top_k], row_idx[in_top_k])

    has_result = best_rows >= 0
    rows = best_rows[has_result]
    columns = [
        query_ids[has_result.nonzero()[0]],
        ids[rows],
        best_scores[has_result],
        partition_ids[rows],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "partition"])
