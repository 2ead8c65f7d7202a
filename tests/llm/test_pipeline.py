import random
from collections import Counter

import pytest

import corpus_pipeline
from homeworth.sources.storage import find_finished_attempt
from tests.llm.samples import (
    write_data_dir,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_documents_table,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [5, 6, 7, 8, 9, 9, 9, None, None, -10]),
        ("exact_dedup", [3, 4, 5, 7, 8, 9, 9, None, -10]),
        ("simhash_near_dedup", [1, 4, 5, 8, 9, 9, None, -10]),
    ],
)
def test_filter_stages_preserve_schema_and_values_on_edge_cases(spark, name, ids):
    docs = make_documents_df(spark, make_edge_case_rows())
    filtered_df = STAGES[name](spark, docs, "unused")
    rows = filtered_df.collect()
    assert filtered_df.dtypes == docs.dtypes and Counter(rows) <= Counter(
        docs.collect()
    )
    assert Counter(row.doc_id for row in rows) == Counter(ids)


def test_mixing_and_packing_stages_handle_edge_cases(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    mixed_df = STAGES["source_mixing"](spark, docs, "unused")
    small_sources_df = docs.filter("source IS DISTINCT FROM 'books'")
    assert mixed_df.dtypes == docs.dtypes
    assert (
        Counter(small_sources_df.collect())
        < Counter(mixed_df.collect())
        < Counter(docs.collect())
    )
    first_chunks = (
        STAGES["best_fit_packing"](spark, docs, "unused").filter("piece = 0").collect()
    )
    assert Counter(row.doc_id for row in first_chunks) == Counter(
        row[0] for row in make_edge_case_rows()
    )


def test_stages_remove_injected_rows_and_rerun_resumes_from_checkpoints(
    spark, tmp_path, monkeypatch, capsys
):
    rng = random.Random(0)
    languages = ["ka", "lo", "zh"] * 40
    sources = ["large"] * 90 + ["a", "b", "c"] * 10
    clean_rows = [
        (doc_id, generate_text(rng, 1500, lang), lang, source)
        for doc_id, (lang, source) in enumerate(zip(languages, sources))
    ]
    injected_rows = [
        (200, "404 - 500", "ka", "a"),
        (201, clean_rows[0][1].replace(" ", "", 700), "ka", "a"),
        (202, f"{clean_rows[3][1]} ka", "ka", "a"),
    ]
    input_dir = write_data_dir(
        tmp_path, documents=make_documents_table(clean_rows + injected_rows)
    )
    output_dir = str(tmp_path / "stages")
    packed = corpus_pipeline.run(spark, input_dir, output_dir).collect()

    stage_dfs = (
        spark.read.parquet(find_finished_attempt(spark, f"{output_dir}/{name}"))
        for name in STAGES
    )
    lang_filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, _ = (
        {row[0] for row in df.select("doc_id").collect()} for df in stage_dfs
    )
    assert (
        lang_filtered_ids - near_dedup_ids,
        exact_dedup_ids - near_dedup_ids,
        near_dedup_ids,
    ) == ({201, 202}, {202}, set(range(120)))
    assert set(range(90, 120)) < mixed_ids and 40 < len(mixed_ids) - 30 < 65
    assert {row.doc_id for row in packed} == mixed_ids

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name in STAGES])
    assert corpus_pipeline.run(spark, input_dir, output_dir).collect() == packed
    corpus_pipeline.main([input_dir, output_dir])
    row_counts = map(
        len, (lang_filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed)
    )
    assert capsys.readouterr().out.splitlines() == [
        f"{name}: {count}" for name, count in zip(STAGES, row_counts)
    ]


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, documents=make_documents_table([]))
    )
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
