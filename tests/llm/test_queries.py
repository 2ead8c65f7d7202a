import duckdb
import pyarrow as pa
import pytest

from homeworth.llm import queries, sql
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    write_data_dir,
    make_edge_case_rows,
    read_stored_rows,
    make_documents_table,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, sql.EXACT_DUPLICATES),
        (queries.shared_lines, sql.SHARED_LINES),
        (queries.language_model_scores, sql.WORD_MODEL_SCORES),
    ],
    ids=["exact_duplicates", "shared_lines", "word_model_scores"],
)
def test_query_matches_reference_sql(spark, data_dir, tmp_path, query, statement):
    edge_case_rows = [
        (doc_id, *row[1:]) for doc_id, row in enumerate(make_edge_case_rows(), 1000)
    ]
    table = make_documents_table(read_stored_rows(data_dir) + edge_case_rows)
    expected = duckdb.connect().register("documents", table).sql(statement)
    result_df = query(spark, write_data_dir(tmp_path, documents=table))
    assert result_df.columns[: len(expected.columns)] == expected.columns
    assert_same_rows(result_df.select(expected.columns).collect(), expected.fetchall())


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.source_mix,
        queries.shared_lines,
        queries.word_piece_counts,
        queries.near_duplicates,
        queries.packed_sequences,
        queries.toxicity_scores,
        queries.document_languages,
        queries.language_model_scores,
    ],
)
@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "all_null"])
def test_query_handles_empty_and_all_null_tables(spark, tmp_path, query, rows):
    labels = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}).empty_table()
    result_df = query(
        spark,
        write_data_dir(tmp_path, documents=make_documents_table(rows), labels=labels),
    )
    assert [row.doc_id for row in result_df.collect()] == [None] * len(rows)
