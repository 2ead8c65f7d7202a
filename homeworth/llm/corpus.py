"""Shared column expressions, text UDF wrappers and joins for document tables."""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from homeworth.llm.arrays import CHUNK_BYTES, chunk_spans
from homeworth.operators.joins import hint_shuffle_join


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def row_key() -> Column:
    """Return a join key that identifies a document without carrying its text. Keys sort by id, nulls last.

    The checksum only distinguishes rows with duplicate or null ids.
    """
    checksum = F.xxhash64(text()).alias("checksum")
    return F.struct(doc_id().isNull().alias("no_id"), doc_id(), checksum).alias(
        "row_key"
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``n_folds``, equals ``fold``. A null id is in no fold."""
    return (F.crc32(doc_id().cast("string")) % n_folds).eqNullSafe(fold)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF, in chunks of bounded size."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = []
        for span in chunk_spans(columns[0], chunk_bytes):
            results.append(func(*(column[span] for column in columns)))
            # Workers are reused across tasks, and NumPy cannot use freed memory that Arrow's pool retains.
            pa.default_memory_pool().release_unused()
        return results[0] if len(results) == 1 else pa.concat_arrays(results)

    return apply_in_chunks(text(), *extra_cols)


def with_text_results(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.StructArray],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the struct fields of ``func(texts)`` as columns. Only the text is sent to Python, with no shuffle."""
    return_type = DataType.fromDDL(schema)
    result = apply_text_udf(func, return_type, chunk_bytes=chunk_bytes)
    return docs.withColumns({name: result[name] for name in return_type.names})


def join_documents(selected_keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each ``row_key`` in ``selected_keys`` to its full document, as the struct ``row``.

    Rows with the same id and text are deduplicated, keeping the one whose other columns sort first as a string.
    """
    grouped_docs = docs.select(row_key(), F.struct("*").alias("row")).groupBy("row_key")
    first_row = F.min_by("row", F.col("row").dropFields("text").cast("string")).alias(
        "row"
    )
    return hint_shuffle_join(selected_keys).join(grouped_docs.agg(first_row), "row_key")
