"""Tests for skewed tables in which most rows are exact duplicates with a null doc_id."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from homeworth.llm.exact_dedup import find_exact_duplicates
from homeworth.llm.line_dedup import LineIndex, drop_shared_lines
from homeworth.llm.lm_scoring import score_documents
from homeworth.llm.mixing import mix_sources, select_mixed_documents
from homeworth.llm.packing import pack_pieces
from homeworth.llm.repeats import HOT_KEY_THRESHOLD, DuplicateCollapser
from homeworth.llm.simhash import find_near_duplicates
from tests.llm.samples import make_documents_df, generate_text

N_REPEATS = 3 * HOT_KEY_THRESHOLD + 1
TEXT = generate_text(random.Random(0), 30)
ROWS = [(None, TEXT, "ka", "web")] * N_REPEATS + [
    (n, generate_text(random.Random(n), 30), "ka", "web") for n in (1, 2, 2)
]


@pytest.fixture
def docs(spark):
    return make_documents_df(spark, ROWS)


def test_hot_key_collapses_to_one_row_and_expands_across_partitions(spark):
    df = spark.range(100 * HOT_KEY_THRESHOLD).selectExpr(
        "if(id < 5, id, NULL) AS doc_id"
    )
    collapser = DuplicateCollapser(df)
    collapsed_df = collapser.fold(df)
    assert dict(collapsed_df.collect()) == {
        None: 100 * HOT_KEY_THRESHOLD - 5
    } | dict.fromkeys(range(5), 1)
    expanded = (
        collapser.unfold(collapsed_df)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert sorted(expanded.repeat_no[expanded.doc_id.isna()]) == list(
        range(100 * HOT_KEY_THRESHOLD - 5)
    )
    assert expanded.task.value_counts(normalize=True).max() < 0.5


def test_table_without_hot_keys_is_not_shuffled(spark, capsys):
    df = spark.range(2 * HOT_KEY_THRESHOLD).toDF("doc_id")
    collapser = DuplicateCollapser(df)
    collapser.unfold(collapser.fold(df)).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_exact_dedup_handles_hot_key(docs):
    actual = Counter(
        map(
            tuple,
            find_exact_duplicates(docs, carry=["lang"])
            .drop("row_key", "lang")
            .collect(),
        )
    )
    hot_key_counts = {
        (None, None, N_REPEATS, True): 1,
        (None, None, N_REPEATS, False): N_REPEATS - 1,
    }
    assert actual == hot_key_counts | {
        (1, 1, 1, True): 1,
        (2, 2, 2, True): 1,
        (2, 2, 2, False): 1,
    }


def test_near_dedup_handles_hot_key(docs):
    components_df = find_near_duplicates(docs).select("component_id", "component_size")
    assert Counter(map(tuple, components_df.collect())) == {
        (None, N_REPEATS): N_REPEATS,
        (1, 1): 1,
        (2, 2): 2,
    }


def test_sharded_line_dedup_spreads_output_across_partitions(spark, as_if_large):
    docs = make_documents_df(spark, [*ROWS, (3, TEXT)])
    deduped_df = drop_shared_lines(docs, LineIndex.build(docs), max_broadcast_bytes=0)
    actual = deduped_df.select(
        "doc_id", "n_dropped", F.spark_partition_id().alias("task")
    ).collect()
    assert Counter(row[:2] for row in actual) == {
        (None, 1): N_REPEATS,
        (1, 0): 1,
        (2, 0): 2,
        (3, 0): 1,
    }
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 2


def test_duplicate_rows_score_the_same_as_rows_with_unique_ids(spark, docs):
    unique_id_docs = make_documents_df(
        spark, [(doc_id, text) for doc_id, (_, text, *_) in enumerate(ROWS)]
    )
    actual, expected = (
        sorted(score_documents(df, F.lit(False)).toPandas().score)
        for df in (docs, unique_id_docs)
    )
    assert actual == pytest.approx(expected)


def test_mixing_assigns_each_duplicate_a_distinct_position(docs):
    spans = mix_sources(docs).toPandas().sort_values(["slot", "offset"])
    assert (spans.groupby("slot").length.cumsum() == spans.offset + spans.length).all()
    assert spans.length.sum() == sum(len(row[1]) for row in ROWS)


@pytest.mark.parametrize("n_repeats", [2, HOT_KEY_THRESHOLD])
def test_mixing_preserves_columns_of_rows_with_same_id_and_text(spark, n_repeats):
    rows = [
        (None, text, lang, source)
        for text in (None, "", "ka")
        for lang in ("ka", None)
        for source in ("a", "b")
    ]
    docs = make_documents_df(spark, rows * n_repeats)
    assert Counter(select_mixed_documents(docs).collect()) == Counter(docs.collect())


def test_identical_chunks_are_packed_in_partitions_of_bounded_size(spark):
    chunks_df = spark.range(N_REPEATS).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "10 AS length"
    )
    packed = pack_pieces(chunks_df, capacity=20, pieces_per_partition=500).toPandas()
    assert (
        len(packed.drop_duplicates(["sequence_id", "offset"]))
        == len(packed)
        == N_REPEATS
    )
    assert packed.partition.value_counts().max() < 600
