"""Skew handling for large numbers of identical rows, such as empty documents without an id.

Hashing on content sends identical rows to the same task. Operators that already checkpoint their rows can distribute
them by a unique row id (``arrival``) instead. Other operators collapse duplicates into one row with a count and expand
them again after processing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.llm import corpus
from homeworth.sources.storage import checkpoint

# Maximum number of identical rows that may share a task.
HOT_KEY_THRESHOLD = 1024


def unique_row_id() -> Column:
    """Return a unique id for each row. Checkpoint the rows before using it, so that task retries cannot change it."""
    return F.monotonically_increasing_id().alias("arrival")


def has_hot_key(df: DataFrame, *keys: Column | str) -> bool:
    """Return whether any key has more than ``HOT_KEY_THRESHOLD`` rows. Only the key columns are read."""
    return (
        not df.groupBy(*keys)
        .count()
        .filter(F.col("count") > HOT_KEY_THRESHOLD)
        .isEmpty()
    )


def with_join_marks(df: DataFrame, content: Column) -> DataFrame:
    """Add ``mark``, which together with ``doc_id`` forms the key for joining results back to their rows.

    Rows share a join key only if they have the same ``content``, and at most ``HOT_KEY_THRESHOLD`` rows do: if any id
    is a hot key, the rows are assigned unique ids and checkpointed instead of being hashed.
    """
    if has_hot_key(df, "doc_id"):
        return checkpoint(df.withColumn("mark", unique_row_id()))
    return df.withColumn("mark", F.xxhash64(content))


class DuplicateCollapser:
    """Collapses and expands duplicate rows derived from ``docs``. Shuffles only if a document id is a hot key."""

    def __init__(self, docs: DataFrame) -> None:
        self._is_needed = has_hot_key(docs, corpus.doc_id())

    def fold(self, df: DataFrame) -> DataFrame:
        """Collapse duplicates if needed and add ``repeats``, the number of input rows each output row represents."""
        if not self._is_needed:
            return df.withColumn("repeats", F.lit(1).cast("long"))
        return df.groupBy(*df.columns).agg(F.count("*").alias("repeats"))

    def unfold(self, df: DataFrame) -> DataFrame:
        """Expand each row into ``repeats`` copies with a zero-based ``repeat_no``. Large counts span multiple tasks."""
        if not self._is_needed:
            return df.withColumn("repeat_no", F.lit(0).cast("long"))
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks_df = df.withColumn(
            "run_start",
            F.expr(f"explode(sequence(0L, repeats - 1, {HOT_KEY_THRESHOLD}))"),
        )
        repeat_no = F.expr(
            f"explode(sequence(run_start, least(run_start + {HOT_KEY_THRESHOLD}, repeats) - 1))"
        )
        repartitioned_df = chunks_df.repartition(
            n_partitions, F.struct(*chunks_df.columns).cast("string")
        )
        return repartitioned_df.withColumn("repeat_no", repeat_no).drop("run_start")
