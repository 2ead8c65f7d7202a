"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one bucket. Each level splits every active bucket by its documents' next bytes, and finalises
the buckets that hold a single document or have no bytes left to compare. A bucket is keyed by its top-ranked document,
so equality is decided by comparing bytes rather than hashes.

Only the unread bytes of active buckets are passed to the next level. The digit width grows at each level: the first
level resolves most documents, and a text of n bytes needs about log n levels.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeworth.llm import corpus
from homeworth.llm.groups import with_group_totals
from homeworth.llm.repeats import DuplicateCollapser
from homeworth.sources.storage import checkpoint

_MAX_DIGIT_BYTES = 2**30


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    carry: Sequence[Column | str] = (),
    first_digit_bytes: int = 64,
    digit_growth: int = 8,
) -> DataFrame:
    """Group exact duplicates and return one row (row_key, doc_id, keep_id, group_size, kept, ``carry``) per document.

    Documents are duplicates if their normalised texts are equal. Each group keeps the document with the most code
    points before normalisation, breaking ties by smallest id, nulls last. Null and empty texts are equal. Fully
    identical rows all count towards ``group_size``, and at most one of them is kept. Other columns are ignored unless
    listed in ``carry``. An empty input returns no rows.
    """
    if min(first_digit_bytes, digit_growth) < 1:
        raise ValueError("first_digit_bytes and digit_growth must be at least 1")
    tie_break = F.hash(F.struct(*carry).cast("string")).alias("tie_break")
    rows = docs.select(
        F.struct(
            (-F.length(corpus.text())).alias("shortness"), corpus.row_key(), tie_break
        ).alias("claim"),
        F.struct(*carry).alias("carried"),
        F.lit(0).alias("bucket"),
        F.coalesce(normalise(corpus.text()).cast("binary"), F.lit(b"")).alias("unread"),
    )
    collapser = DuplicateCollapser(docs)
    active_rows = collapser.fold(rows)
    resolved_dfs = []
    digit_bytes = first_digit_bytes
    while not resolved_dfs or not active_rows.isEmpty():
        level = checkpoint(_split_buckets(active_rows, digit_bytes))
        resolved_dfs.append(level.filter("unread IS NULL"))
        active_rows = level.filter("unread IS NOT NULL")
        digit_bytes = min(digit_bytes * digit_growth, _MAX_DIGIT_BYTES)

    is_first = (
        F.row_number().over(
            Window.partitionBy("claim").orderBy(F.col("carried").cast("string"))
        )
        == 1
    )
    resolved = reduce(DataFrame.union, resolved_dfs).withColumn(
        "leads", (F.col("claim") == F.col("bucket")) & is_first
    )
    return collapser.unfold(resolved).select(
        "claim.row_key",
        "claim.row_key.doc_id",
        F.col("bucket.row_key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("leads") & (F.col("repeat_no") == 0)).alias("kept"),
        "carried.*",
    )


def _split_buckets(rows: DataFrame, digit_bytes: int) -> DataFrame:
    """Assign each row to a child bucket by its next ``digit_bytes`` bytes. ``unread`` is null in finalised buckets."""
    digits = rows.select(
        "claim",
        "carried",
        "repeats",
        F.col("bucket").alias("parent"),
        F.substring("unread", 1, digit_bytes).alias("digit"),
        F.substr("unread", F.lit(digit_bytes + 1)).alias("unread"),
    )
    split = with_group_totals(
        digits,
        ["digit", "parent"],
        "claim",
        bucket=F.min("claim"),
        group_size=F.sum("repeats"),
    )
    is_active = (F.col("group_size") > 1) & (F.length("digit") == digit_bytes)
    unread = F.when(is_active, F.col("unread")).alias("unread")
    return split.select("claim", "carried", "repeats", "bucket", "group_size", unread)


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    kept_keys = find_exact_duplicates(docs, normalise).filter("kept").select("row_key")
    return corpus.join_documents(kept_keys, docs).select("row.*")
