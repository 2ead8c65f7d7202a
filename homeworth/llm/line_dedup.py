"""Remove lines shared by many documents, using a sharded minimal perfect hash index.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are hashed to 128 bits and counted once
per document. In each shard, a minimal perfect hash over the distinct hashes indexes three arrays: the fingerprint, the
document count and the maximum document id. Lines that occur in only one document need no entry, since the fingerprint
check rejects them.

Documents probe those arrays, so line text is never joined. An index within the broadcast limit is sent to every task.
For a larger index, the hashes are shuffled to its shards, and each shard is replicated according to its load.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from homeworth.llm import corpus
from homeworth.llm.arrays import (
    to_list_array,
    to_struct_array,
    to_byte_strings,
    offsets_to_segment_ids,
    rank_within_groups,
)
from homeworth.llm.perfect_hash import PerfectHash
from homeworth.llm.repeats import with_join_marks
from homeworth.llm.replicas import cogroup_with_replicas
from homeworth.operators.joins import hint_shuffle_join
from homeworth.sources.storage import checkpoint

_NULL_ID_SENTINEL = -(2**63)
# NumPy dtype of each array in a serialised shard.
_SHARD_ARRAY_DTYPES = {
    "level_sizes": "<i8",
    "words": "<u8",
    "fingerprints": "<i8",
    "counts": "<u4",
    "keepers": "<i8",
}


class _HashedLines(NamedTuple):
    """The text index, line index within that text, and key hash of each line that meets the minimum length."""

    text_no: np.ndarray
    line_no: np.ndarray
    hashes: np.ndarray


def _hash_lines(texts: pa.Array, min_length: int) -> _HashedLines:
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    digests = b"".join(map(xxh3_128_digest, to_byte_strings(keys.take(eligible))))
    offsets = lines.offsets.to_numpy()
    text_no = offsets_to_segment_ids(offsets)[eligible]
    return _HashedLines(
        text_no,
        (eligible - offsets[text_no]).astype(np.int32),
        np.frombuffer(digests, "<i8").reshape(-1, 2),
    )


def _explode_line_hashes(min_length: int) -> Column:
    """Generate a (line_no, address, fingerprint, is_first) row for each line whose key meets ``min_length``."""

    def build_line_records(texts: pa.Array) -> pa.Array:
        text_no, line_no, hashes = _hash_lines(texts, min_length)
        group_ids = np.unique(
            np.column_stack([text_no, hashes]), axis=0, return_inverse=True
        )[1].ravel()
        is_first = rank_within_groups(group_ids) == 0
        lines = to_struct_array(
            line_no=line_no,
            address=hashes[:, 0],
            fingerprint=hashes[:, 1],
            is_first=is_first,
        )
        return to_list_array(lines, text_no, len(texts))

    fields = "line_no: int, address: bigint, fingerprint: bigint, is_first: boolean"
    return F.inline(
        corpus.apply_text_udf(build_line_records, f"array<struct<{fields}>>")
    )


def _extract_hashes(table: pa.Table) -> np.ndarray:
    return np.column_stack(
        [table["address"].to_numpy(), table["fingerprint"].to_numpy()]
    )


def _holder_id() -> Column:
    return F.coalesce(corpus.doc_id(), F.lit(_NULL_ID_SENTINEL)).alias("holder")


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = _extract_hashes(lines)
    perfect_hash = PerfectHash.build(hashes)
    order = np.argsort(perfect_hash.slots(hashes))
    arrays = perfect_hash._asdict() | {
        "fingerprints": hashes[order, 1],
        "counts": lines["n_documents"].to_numpy()[order].clip(max=2**32 - 1),
        "keepers": lines["keeper"].to_numpy()[order],
    }
    serialised = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_ARRAY_DTYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], **serialised})


def _compute_drop_mask(
    shard: dict, hashes: np.ndarray, holders: np.ndarray, min_documents: int
) -> np.ndarray:
    level_sizes, words, fingerprints, counts, max_doc_ids = (
        np.frombuffer(shard[name], dtype) for name, dtype in _SHARD_ARRAY_DTYPES.items()
    )
    slots = PerfectHash(level_sizes, words).slots(hashes)
    is_indexed = (slots >= 0) & (fingerprints[slots] == hashes[:, 1])
    return (
        is_indexed & (counts[slots] >= min_documents) & (max_doc_ids[slots] != holders)
    )


@dataclass(frozen=True)
class LineIndex:
    """Index of shared lines of at least ``min_length`` code points, with one row of arrays per non-empty shard."""

    shards: DataFrame
    n_shards: int
    min_length: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_length: int = 40, lines_per_shard: int = 32_768
    ) -> LineIndex:
        """Build the index from all documents. Only hashes are shuffled, after map-side aggregation."""
        lines = (
            docs.select(_holder_id(), _explode_line_hashes(min_length))
            .filter("is_first")
            .groupBy("address", "fingerprint")
        )
        counts = lines.agg(
            F.count("*").alias("n_documents"), F.max("holder").alias("keeper")
        )
        shared_lines = checkpoint(counts.filter("n_documents > 1"))
        n_shards = max(1, math.ceil(shared_lines.count() / lines_per_shard))
        by_shard = shared_lines.withColumn(
            "shard", F.pmod("address", F.lit(n_shards))
        ).groupBy("shard")
        schema = ", ".join(
            ["shard long", *(f"{name} binary" for name in _SHARD_ARRAY_DTYPES)]
        )
        return cls(
            checkpoint(by_shard.applyInArrow(_build_shard, schema)),
            n_shards,
            min_length,
        )

    def size_in_bytes(self) -> int:
        return (
            self.shards.select(F.sum(sum(map(F.length, _SHARD_ARRAY_DTYPES)))).first()[
                0
            ]
            or 0
        )


def drop_shared_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 5,
    max_broadcast_bytes: int = 64 * 1024**2,
    probes_per_task: int = 1_000_000,
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines whose key occurs in at least ``min_documents`` indexed documents are removed from all but the document with
    the largest id. Null ids sort lowest. Rows with a duplicate id count as separate documents, and each retains the
    lines retained for that id. Null text counts as one empty line and is returned as an empty string. Other columns
    pass through, and empty input returns no rows. ``max_broadcast_bytes`` and ``probes_per_task`` affect only the
    execution plan, not the result.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    df = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("row"),
        corpus.doc_id(),
        corpus.text(),
    )
    if index.size_in_bytes() <= max_broadcast_bytes:
        flagged = _probe_with_broadcast(df, index, min_documents)
    else:
        flagged = _probe_with_shuffle(df, index, min_documents, probes_per_task)
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    )
    row = F.col("row").withField("text", F.array_join(retained_lines, "\n"))
    row = row.withField("n_lines", F.size("lines").cast("long")).withField(
        "n_dropped", F.size("dropped").cast("long")
    )
    return (
        flagged.withColumn("lines", F.split("text", "\n"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _probe_with_broadcast(
    df: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add ``dropped``, the line numbers to remove, by probing a full copy of the index in every task."""
    shards = {shard["shard"]: shard for shard in index.shards.toArrow().to_pylist()}
    n_shards = index.n_shards
    min_length = index.min_length

    def find_lines_to_drop(texts: pa.Array, holders: pa.Array) -> pa.Array:
        text_no, line_no, hashes = _hash_lines(texts, min_length)
        shard_ids = hashes[:, 0] % n_shards
        doc_ids = holders.to_numpy()[text_no]
        drop_mask = np.zeros(len(hashes), bool)
        for shard_id, shard in shards.items():
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = _compute_drop_mask(
                shard, hashes[in_shard], doc_ids[in_shard], min_documents
            )
        return to_list_array(line_no[drop_mask], text_no[drop_mask], len(texts))

    return df.withColumn(
        "dropped", corpus.apply_text_udf(find_lines_to_drop, "array<int>", _holder_id())
    )


def _probe_with_shuffle(
    df: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    """Add ``dropped`` by shuffling each hash to a replica of its shard and joining matches back to the documents."""

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        probe = partial(
            _compute_drop_mask,
            hashes=_extract_hashes(shard_probes),
            holders=shard_probes["holder"].to_numpy(),
        )
        matches = (
            shard_probes.filter(
                probe(shard.to_pylist()[0], min_documents=min_documents)
            )
            if len(shard)
            else shard_probes[:0]
        )
        return matches.select(["holder", "mark", "line_no"])

    df = with_join_marks(df, F.col("text")).select("*", _holder_id())
    join_keys = ["holder", "mark"]
    probes = df.select(*join_keys, _explode_line_hashes(index.min_length)).drop(
        "is_first"
    )
    probes = checkpoint(
        probes.withColumn("shard", F.pmod("address", F.lit(index.n_shards)))
    )
    cogrouped = cogroup_with_replicas(
        probes, index.shards, "shard", [*join_keys, "line_no"], probes_per_task
    )
    matches = cogrouped.applyInArrow(probe_shard, "holder long, mark long, line_no int")
    by_document = matches.groupBy(*join_keys).agg(
        F.collect_set("line_no").alias("dropped")
    )
    flagged = df.join(hint_shuffle_join(by_document), join_keys, "left")
    return flagged.withColumn(
        "dropped", F.coalesce("dropped", F.array().cast("array<int>"))
    )
