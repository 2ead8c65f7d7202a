import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homeworth.llm import queries
from homeworth.llm.mixing import (
    MixSettings,
    damp_large_sources,
    mix_sources,
    select_mixed_documents,
)
from homeworth.llm.pfair import Schedule, earliest_deadline_first, low_points
from tests.llm.samples import make_documents_df, make_edge_case_rows


def make_skewed_rows():
    rng = random.Random(0)
    return [
        (doc_id, "x" * rng.randint(0, 90), None, rng.choice(["a", "a", "a", "b", None]))
        for doc_id in range(400)
    ]


def to_sorted_pandas(mix_df):
    return (
        mix_df.drop("row_key")
        .fillna("null", ["source"])
        .toPandas()
        .sort_values(["slot", "offset"], ignore_index=True)
    )


def assert_proportional_mix(spans):
    blocks = spans.drop_duplicates("slot")
    assert (
        list(blocks.slot) == list(range(len(blocks)))
        and (spans.groupby("slot").source.nunique() == 1).all()
    )
    assert ((blocks.release <= blocks.slot) & (blocks.slot < blocks.deadline)).all()
    for source, weight in dict(zip(blocks.source, blocks.weight)).items():
        assert (
            (blocks.source == source).cumsum() - weight * (blocks.slot + 1)
        ).abs().max() < 1


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_source_lag_stays_below_one_block(quotas):
    order = earliest_deadline_first(quotas)["source_no"].to_numpy()
    for source, quota in enumerate(quotas):
        lag = np.cumsum(order == source) * sum(quotas) - quota * np.arange(
            1, sum(quotas) + 1
        )
        assert np.abs(lag).max() < sum(quotas) and lag[-1] == 0


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 3)), min_size=1, max_size=8),
    st.integers(1, 20),
)
def test_chunked_schedule_matches_single_pass(groups, chunk_size):
    expected = earliest_deadline_first(
        [quota for quota, count in groups for _ in range(count)]
    )
    schedule = Schedule(*zip(*groups))
    backlog_minima = np.array([[0, 0]])
    for start in range(0, len(expected), chunk_size):
        stop = min(start + chunk_size, len(expected))
        assert schedule.stretch(start, stop, backlog_minima).equals(
            expected[start:stop]
        )
        backlog_minima = low_points(backlog_minima, schedule.backlog_lows(start, stop))


@pytest.mark.parametrize(
    "weights", [dict, {"a": 2 / 3, "b": 1 / 7, "c": 0.1 + 0.02, "tiny": 1 / 30_011}]
)
def test_long_mix_with_tiny_source_matches_target_weights(spark, weights):
    sizes = {"a": 23_003, "b": 9_001, "c": 4_999, "tiny": 1}
    docs = make_documents_df(
        spark,
        [
            (doc_id, "x" * size, None, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    spans = to_sorted_pandas(
        mix_sources(docs, weights, settings=MixSettings(block_size=1))
    )
    assert_proportional_mix(spans)
    target_weights = sizes if weights is dict else weights
    for source, weight in target_weights.items():
        lag = (spans.source == source).cumsum() - weight / sum(
            target_weights.values()
        ) * (spans.slot + 1)
        assert lag.abs().max() < 1
    source_counts = Counter(spans.source)
    assert source_counts == sizes if weights is dict else source_counts["tiny"] == 1


@pytest.mark.usefixtures("as_if_large")
def test_full_blocks_follow_weights_until_a_source_is_exhausted(spark):
    docs = make_documents_df(spark, make_skewed_rows())
    weights = {"a": 0.2, "b": 0.5, None: 0.3, "absent": 4}
    spans = to_sorted_pandas(
        mix_sources(docs, weights, settings=MixSettings(block_size=50))
    )
    assert_proportional_mix(spans)
    assert dict(zip(spans.source, spans.weight)) == {"a": 0.2, "b": 0.5, "null": 0.3}
    assert (spans.offset == spans.groupby("slot").length.cumsum() - spans.length).all()
    assert (spans.start == spans.groupby("doc_id").length.cumsum() - spans.length).all()
    assert (spans.groupby("slot").length.sum() != 50).sum() <= 1
    limiting_source_lengths = {
        doc_id: max(len(text), 1)
        for doc_id, text, _, source in make_skewed_rows()
        if source == "b"
    }
    assert (
        spans[spans.source == "b"].groupby("doc_id").length.sum().to_dict()
        == limiting_source_lengths
    )
    assert spans.equals(
        to_sorted_pandas(
            mix_sources(
                docs.repartition(7), weights, settings=MixSettings(block_size=50)
            )
        )
    )


def test_upsamples_small_source_and_excludes_unweighted_source(spark):
    rows = [
        (doc_id, "x", None, source)
        for doc_id, source in enumerate("a" * 40 + "b" * 4 + "c")
    ]
    mix_settings = MixSettings(block_size=2, max_epochs=3)
    spans = to_sorted_pandas(
        mix_sources(
            make_documents_df(spark, rows), {"a": 1, "b": 1}, F.lit(1), mix_settings
        )
    )
    assert_proportional_mix(spans)
    assert Counter(zip(spans.source, spans.epoch)) == {
        ("a", 0): 12,
        ("b", 0): 4,
        ("b", 1): 4,
        ("b", 2): 4,
    }


def test_tiny_source_is_included_without_truncating_mix(spark):
    rows = [(0, "x", None, "tiny"), (1, "x" * 5000, None, "large")]
    spans = to_sorted_pandas(
        mix_sources(
            make_documents_df(spark, rows), dict, settings=MixSettings(block_size=1)
        )
    )
    assert spans.groupby("source").length.sum().to_dict() == {"tiny": 1, "large": 5000}


def test_selected_documents_follow_mix_order(spark):
    docs = make_documents_df(spark, make_skewed_rows())
    mix_settings = MixSettings(block_size=50)
    spans = to_sorted_pandas(mix_sources(docs, settings=mix_settings))
    assert [
        row.doc_id
        for row in select_mixed_documents(docs, settings=mix_settings).collect()
    ] == list(spans.doc_id.unique())


def test_damps_only_sources_above_mean_size():
    assert damp_large_sources({"a": 400, **dict.fromkeys("bcde", 25)}) == {
        "a": 200,
        **dict.fromkeys("bcde", 25),
    }


def test_size_proportional_weights_include_all_edge_case_rows(spark):
    spans = to_sorted_pandas(
        mix_sources(make_documents_df(spark, make_edge_case_rows()), dict)
    )
    assert spans.length.sum() == sum(
        len(text or "x") for _, text, _, _ in make_edge_case_rows()
    )
    assert (spans.start == 0).sum() == len(make_edge_case_rows())


def test_includes_every_source_at_high_cardinality(spark):
    docs = make_documents_df(
        spark, [(doc_id, "x", None, f"site{doc_id}") for doc_id in range(12_000)]
    )
    spans = to_sorted_pandas(mix_sources(docs))
    assert list(spans.slot) == sorted(spans.doc_id) == list(range(12_000))


@pytest.mark.usefixtures("as_if_large")
def test_default_weights_match_explicit_damping(spark):
    docs = make_documents_df(spark, make_skewed_rows())
    mix_settings = MixSettings(block_size=50)
    expected_df = mix_sources(
        docs, lambda blocks: damp_large_sources(blocks), settings=mix_settings
    )
    assert to_sorted_pandas(mix_sources(docs, settings=mix_settings)).equals(
        to_sorted_pandas(expected_df)
    )


def test_rejects_negative_weights(spark):
    docs = make_documents_df(spark, make_skewed_rows())
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"a": -1})


def test_mix_of_stored_documents_is_proportional(spark, data_dir):
    assert_proportional_mix(to_sorted_pandas(queries.source_mix(spark, data_dir)))
