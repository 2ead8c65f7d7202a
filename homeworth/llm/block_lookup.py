"""Batched key lookups for documents against a table that is too large to broadcast.

A join would shuffle one row per key per document. Instead, documents are hash-partitioned into blocks of bounded size,
and each block sends its deduplicated keys in one packed request per table shard. The shards are replicated and each
replica serves a subset of the blocks, so the work per task stays bounded regardless of key skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from homeworth.llm.arrays import iter_text_chunks

LookupFn = Callable[[np.ndarray], np.ndarray]

# Keys are first reduced modulo a prime so that patterns in their low bits don't skew the shards.
_PRIME = 1_000_003
_BLOCKS_PER_SHARD_COPY = 2


@dataclass(frozen=True)
class LookupSizes:
    """Target text bytes per block and rows per shard. These bound task memory and do not affect results."""

    block_bytes: int = 32 * 1024**2
    shard_rows: int = 250_000


def _concat_buffers(buffers: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)


def _make_lookup(keys: np.ndarray, values: np.ndarray) -> LookupFn:
    index = pd.Index(keys)
    values_with_default = np.append(values, 0.0)
    return lambda query_keys: values_with_default[index.get_indexer(query_keys)]


def _partition_by_group(df: DataFrame, n_groups: int, group_col: str) -> GroupedData:
    return df.repartitionById(n_groups, group_col).groupBy(group_col)


def map_with_lookup(
    texts_df: DataFrame,
    lookup_df: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    map_fn: Callable[[pa.RecordBatch, LookupFn], pa.RecordBatch],
    schema: str,
    sizes: LookupSizes = LookupSizes(),
) -> DataFrame:
    """Apply ``map_fn`` to chunks of ``texts_df``, passing it a lookup function for the keys from ``extract_keys``.

    ``lookup_df`` has one (key long, value double) row per key and should be materialized. Missing keys map to 0.
    The texts are shuffled once, and that shuffle output is used both to build requests and to apply ``map_fn``.
    """
    n_bytes = texts_df.select(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    n_blocks = max(
        math.ceil(n_bytes / sizes.block_bytes),
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    n_shards = max(math.ceil(lookup_df.count() / sizes.shard_rows), 1)
    n_replicas = math.ceil(n_blocks / (n_shards * _BLOCKS_PER_SHARD_COPY))

    def build_requests(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        keys = np.sort(
            np.concatenate(
                [
                    extract_keys(chunk["text"])
                    for chunk in iter_text_chunks(block.to_batches())
                ]
            )
        )
        keys = np.delete(keys, np.flatnonzero(keys[1:] == keys[:-1]))
        shard_ids = keys % _PRIME % n_shards
        order = np.argsort(shard_ids, kind="stable")
        shards, offsets = np.unique(shard_ids[order], return_index=True)
        return pa.table(
            {
                "cell": (block_id % n_replicas * n_shards + shards).astype(np.int32),
                "asker": np.full(len(shards), block_id, np.int32),
                "keys": pa.array(
                    [part.tobytes() for part in np.split(keys[order], offsets)[1:]],
                    pa.binary(),
                ),
            }
        )

    def resolve_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        lookup = _make_lookup(shard["key"].to_numpy(), shard["value"].to_numpy())
        values = [
            lookup(np.frombuffer(keys, np.int64)).tobytes()
            for keys in requests["keys"].to_pylist()
        ]
        return requests.select(["asker", "keys"]).append_column(
            "values", pa.array(values, pa.binary())
        )

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        lookup = _make_lookup(
            _concat_buffers(responses["keys"], "int64"),
            _concat_buffers(responses["values"], "float64"),
        )
        return pa.Table.from_batches(
            [map_fn(chunk, lookup) for chunk in iter_text_chunks(block.to_batches())]
        )

    block_expr = F.pmod(F.xxhash64(*texts_df.columns), F.lit(n_blocks)).cast("int")
    blocks = _partition_by_group(
        texts_df.withColumn("block", block_expr), n_blocks, "block"
    )
    requests_df = blocks.applyInArrow(
        build_requests, "cell int, asker int, keys binary"
    )
    n_partitions = n_replicas * n_shards
    shard_expr = f"int(pmod(key, {_PRIME}) % {n_shards})"
    replicas_df = lookup_df.selectExpr(
        "key",
        "value",
        f"explode(sequence({shard_expr}, {n_partitions - 1}, {n_shards})) AS cell",
    )
    cogrouped = _partition_by_group(requests_df, n_partitions, "cell").cogroup(
        _partition_by_group(replicas_df, n_partitions, "cell")
    )
    responses_df = cogrouped.applyInArrow(
        resolve_requests, "asker int, keys binary, values binary"
    )
    return blocks.cogroup(
        _partition_by_group(responses_df, n_blocks, "asker")
    ).applyInArrow(map_block, schema)
