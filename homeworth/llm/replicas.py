"""Route requests to index shards, replicating hot shards to handle skewed load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from homeworth.operators.joins import join_lookup
from homeworth.sources.storage import checkpoint


def cogroup_with_replicas(
    requests_df: DataFrame,
    shards_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    requests_per_replica: int,
) -> PandasCogroupedOps:
    """Cogroup requests with shard rows on ``key``, in groups of up to about ``requests_per_replica`` requests.

    Each shard is replicated in proportion to its load, and shards with no requests are not shuffled. Requests are
    assigned to replicas by a hash of ``salt_cols``. ``requests_df`` is read twice, so it should be materialised.
    """
    replica_counts_df = checkpoint(
        requests_df.groupBy(key).agg(
            F.ceil(F.count("*") / requests_per_replica).alias("_n_replicas")
        )
    )

    def group_by_replica(df: DataFrame, replica: Column) -> GroupedData:
        salted_df = join_lookup(df, replica_counts_df, [key]).withColumn(
            "_replica", replica
        )
        return salted_df.drop("_n_replicas").groupBy(key, "_replica")

    assigned_replica = F.pmod(F.xxhash64(*salt_cols), "_n_replicas")
    return group_by_replica(requests_df, assigned_replica).cogroup(
        group_by_replica(shards_df, F.expr("explode(sequence(0L, _n_replicas - 1))"))
    )
