"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment differs in at
most one bit. That segment matches either exactly or after replacing a single bit with a wildcard. For k = 3 this takes
two 32-bit segments, whose buckets are thousands of times smaller than those of four exact-match segments.

Variants are generated from distinct segment values, so the equi-join on them is one-to-one and has no hot keys.
Candidate pairs within each bucket are then verified, and only a spanning forest of the matches is emitted. Oversized
buckets are split recursively in the same way, on the bits that their members are not yet known to share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from homeworth.llm import corpus
from homeworth.llm.arrays import (
    to_byte_strings,
    offsets_to_segment_ids,
    lengths_to_offsets,
)
from homeworth.llm.components import find_connected_components
from homeworth.llm.groups import SaltedGroups, with_group_totals
from homeworth.llm.repeats import unique_row_id
from homeworth.operators.joins import hint_shuffle_join
from homeworth.sources.storage import checkpoint

_HASH_SEED = 42
_ALL_BITS = -1
_MAX_HAMMING_DISTANCE = 7


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(bits, to_byte_strings(texts)):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        row_bits[:] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(bits).view(np.int64))


def fingerprint(shingle_words: int = 3) -> Column:
    """Return each text's SimHash as a signed 64-bit integer: the bits set in over half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    return corpus.apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    ).alias("fingerprint")


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, max_bucket_size: int = 2048
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all fingerprint pairs within ``max_distance`` bits."""
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_MAX_HAMMING_DISTANCE}")
    n_segments = max_distance // 2 + 1
    # Members of a bucket match on the bits in `mask`. `uncut` holds the bits not yet used by any segment.
    members_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .selectExpr("*", "0L AS mask", f"{_ALL_BITS}L AS uncut")
    )
    remaining_masks, edge_dfs = [_ALL_BITS], []
    needs_split = (F.col("bucket_size") > max_bucket_size) & (
        F.bit_count("uncut") >= n_segments
    )
    while remaining_masks:
        members_df = checkpoint(_split_buckets(members_df, remaining_masks, n_segments))
        grouped = members_df.filter(~needs_split).groupBy(
            F.expr("fingerprint & mask"), "mask", "uncut"
        )
        buckets_df = grouped.agg(F.collect_set("fingerprint").alias("members")).select(
            "members"
        )
        edge_dfs.append(
            buckets_df.mapInArrow(
                partial(_spanning_links, max_distance=max_distance), "a long, b long"
            )
        )
        members_df = (
            members_df.filter(needs_split)
            .select("fingerprint", "mask", "uncut")
            .distinct()
        )
        remaining_masks = [
            row.uncut for row in members_df.select("uncut").distinct().collect()
        ]
    return reduce(DataFrame.union, edge_dfs)


def _split_mask(mask: int, n_segments: int) -> Column:
    """Split the set bits of ``mask`` evenly into an array of segment masks."""
    bits = np.int64(1) << np.arange(64)
    segments = np.array_split(bits[(bits & mask) != 0], n_segments)
    return F.array(*(F.lit(int(segment.sum())).cast("long") for segment in segments))


def _split_buckets(
    members_df: DataFrame, remaining_masks: Sequence[int], n_segments: int
) -> DataFrame:
    """Return (fingerprint, mask, uncut, bucket_size) rows for every sub-bucket with at least two members."""
    segment_masks = F.coalesce(
        *(
            F.when(F.col("uncut") == mask, _split_mask(mask, n_segments))
            for mask in remaining_masks
        )
    )
    segments_df = members_df.withColumn("segment", F.explode(segment_masks)).selectExpr(
        "fingerprint",
        "fingerprint & (mask | segment) AS value",
        "mask | segment AS mask",
        "uncut & ~segment AS uncut",
        "segment",
    )
    mask_cols = ["mask", "uncut", "segment"]
    groups = SaltedGroups(segments_df, ["value", *mask_cols], "fingerprint")
    value_counts_df = checkpoint(groups.summarise(n=F.count("*")))

    wildcard_bit = F.expr(
        f"explode(array({', '.join(f'shiftleft(1L, {shift})' for shift in range(64))}))"
    )
    variants_df = value_counts_df.withColumn("wildcard", wildcard_bit).filter(
        "wildcard & segment != 0"
    )
    signature = ("value & ~wildcard AS variant", "wildcard", *mask_cols)
    bit_clear_df = variants_df.filter("value & wildcard = 0").selectExpr(
        *signature, "n AS n_clear"
    )
    bit_set_df = variants_df.filter("value & wildcard != 0").selectExpr(
        *signature, "n AS n_raised"
    )
    near_matches_df = bit_clear_df.join(
        hint_shuffle_join(bit_set_df), ["variant", "wildcard", *mask_cols]
    ).selectExpr(
        "explode(array(variant, variant | wildcard)) AS value",
        *mask_cols,
        "wildcard",
        "n_clear + n_raised AS bucket_size",
    )
    exact_matches_df = value_counts_df.filter("n > 1").selectExpr(
        "value", *mask_cols, "0L AS wildcard", "n AS bucket_size"
    )
    buckets_df = value_counts_df.join(
        hint_shuffle_join(exact_matches_df.union(near_matches_df)),
        ["value", *mask_cols],
    )
    return groups.annotate(buckets_df).selectExpr(
        "fingerprint", "mask & ~wildcard AS mask", "uncut", "bucket_size"
    )


def _spanning_links(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify Hamming distances within buckets and link each fingerprint to its component's minimum in the batch."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        bucket_end = offsets[1:][offsets_to_segment_ids(offsets)]
        distinct, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(distinct))
        left = np.arange(len(members))
        gap = 1
        while len(left := left[left + gap < bucket_end[left]]):
            matches = left[
                np.bitwise_count((members[left] ^ members[left + gap]).view(np.uint64))
                <= max_distance
            ]
            roots = _union_sets(roots, node_ids[matches], node_ids[matches + gap])
            gap += 1
        is_non_root = distinct != distinct[roots]
        yield pa.record_batch(
            {"a": distinct[is_non_root], "b": distinct[roots[is_non_root]]}
        )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each (``a``, ``b``) pair. ``roots`` maps each node to the smallest in its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Return one (row_key, doc_id, fingerprint, component_id, component_size, leader) row per document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component (null only if all its ids are null), and ``leader`` is that document's row
    key. Null texts and texts without words have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows. ``max_bucket_size`` affects only the
    execution plan, never the result.
    """
    fingerprints_df = checkpoint(
        docs.select(corpus.row_key(), fingerprint(shingle_words), unique_row_id())
    )
    roots_df = find_connected_components(
        link_fingerprints(fingerprints_df, max_distance, max_bucket_size)
    ).toDF("fingerprint", "root")
    groups = SaltedGroups(fingerprints_df, ["fingerprint"], "arrival")
    distinct_df = groups.summarise(first=F.min("row_key"), n=F.count("*")).join(
        hint_shuffle_join(roots_df), "fingerprint", "left"
    )
    components_df = checkpoint(
        distinct_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    totals_df = with_group_totals(
        components_df,
        ["root"],
        "fingerprint",
        leader=F.min("first"),
        component_size=F.sum("n"),
    )
    return groups.annotate(totals_df).selectExpr(
        "row_key",
        "row_key.doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "component_size",
        "leader",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate component, with all its columns unchanged."""
    canonical_keys_df = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .selectExpr("leader AS row_key")
        .distinct()
    )
    return corpus.join_documents(canonical_keys_df, docs).select("row.*")
