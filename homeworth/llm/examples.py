"""Size-bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.llm import corpus
from homeworth.llm.groups import with_group_totals
from homeworth.sources.storage import checkpoint

_SAMPLING_RANGE = 2**40


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the document count and total text bytes of a training sample. Texts are never truncated."""

    max_documents: int
    max_bytes: int
    seed: int = 42


def select_candidates(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select (row_key, n_bytes, ``extra_cols``), so that a ``label`` can be joined without shuffling the text."""
    return docs.select(
        corpus.row_key(), F.octet_length(corpus.text()).alias("n_bytes"), *extra_cols
    )


def sample_examples(
    docs: DataFrame, labelled: DataFrame, bounds: SampleBounds
) -> DataFrame:
    """Return a class-balanced sample of (example, label, weight, text) rows.

    ``labelled`` is the output of ``select_candidates`` for ``docs``, with a ``label`` column. Each label gets roughly
    the same number of examples if it has enough documents; ``weight`` is the number of documents that an example
    represents. Sampling uses a seeded hash, so it is independent of partitioning and row order. Null labels and
    duplicate rows are dropped.
    """
    labelled = checkpoint(
        labelled.filter("label IS NOT NULL")
        .select("row_key", "n_bytes", "label")
        .distinct()
    )
    with_counts = with_group_totals(
        labelled, ["label"], "row_key", n_labelled=F.count("*")
    )
    uniform = (
        F.pmod(F.xxhash64(F.lit(bounds.seed), "row_key"), F.lit(_SAMPLING_RANGE))
        / _SAMPLING_RANGE
    )
    pool = (
        with_counts.orderBy(uniform * F.col("n_labelled"), "row_key", "label")
        .limit(bounds.max_documents)
        .toArrow()
    )

    selected_indices = []
    remaining_bytes = bounds.max_bytes
    for idx, n_bytes in enumerate(pool["n_bytes"].to_pylist()):
        if n_bytes <= remaining_bytes:
            selected_indices.append(idx)
            remaining_bytes -= n_bytes
    indices = pa.array(selected_indices, pa.int64())
    sample = pool.take(indices)
    labels = sample["label"].to_pylist()
    counts = Counter(labels)
    weights = pa.array(
        [
            n / counts[label]
            for n, label in zip(sample["n_labelled"].to_pylist(), labels)
        ],
        pa.float64(),
    )
    selected = pa.table(
        {
            "row_key": sample["row_key"],
            "example": indices,
            "label": sample["label"],
            "weight": weights,
        }
    )
    texts = docs.select(corpus.row_key(), corpus.text())
    examples = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(selected)), "row_key"
    )
    return examples.select("example", "label", "weight", "text").distinct()
