"""Small test corpora. All text, including toxic content and corrupt lines, is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na mi".split(),
    "lo": "lo le rö sé ve bré ou ge".split(),
    "zh": "жи ша ро ве да ны ле ко".split(),
}

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row row_key claim bucket unread digit kept keep_id size weight slot block offset start length lines dropped holder
    fingerprint root value mask label example n_bytes held_out score n_tokens n_lines piece ids lang_pred _salt
""".split()


def generate_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, ties, and duplicate ids and rows."""
    rng = random.Random(1)
    long_text = generate_text(rng, 30_000)
    duplicate_text = generate_text(rng, 40, "lo")
    return [
        (1, None, "ka", "web"),
        (2, "", None, "web"),
        (3, " \t\r\n\x0b\x0c", "ka", None),
        (4, "12 34 !?", "lo", "web"),
        (5, long_text, "ka", "books"),
        (6, long_text, "ka", "books"),
        (7, f"{long_text} ka", "ka", "books"),
        (8, "ki" * 20_000, "ka", "web"),
        (9, duplicate_text, "lo", "web"),
        (9, duplicate_text, "lo", "web"),
        (9, generate_text(rng, 30, "zh"), "zh", "news"),
        (None, duplicate_text, "lo", "news"),
        (None, generate_text(rng, 25), "ka", None),
        (None, None, None, None),
        (-10, "KA\u00a0ki É \x00 😀\nku", "ka", "news"),
    ]


def make_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text[, lang[, source]]) rows."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns to expose name collisions."""
    docs = spark.createDataFrame(make_documents_table(rows)).repartition(3)
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"])
    )


def write_data_dir(directory: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def read_stored_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=DOCUMENTS_SCHEMA.names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def compute_fold(doc_id: int | None, n_folds: int) -> int | None:
    return None if doc_id is None else crc32(str(doc_id).encode()) % n_folds


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
