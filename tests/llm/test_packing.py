import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from homeworth.llm import queries
from homeworth.llm.bin_packing import best_fit_decreasing, lower_bound
from homeworth.llm.corpus import resolve_tokenizer_path
from homeworth.llm.packing import assemble_sequences, pack_pieces
from homeworth.llm.tokenizing import ID_TYPE, lower_case_and_detach_marks, token_pieces
from tests.helpers import settings as spark_settings
from tests.llm.samples import make_documents_df, make_edge_case_rows, read_stored_rows


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    length, *rest = lengths
    choices = {
        tuple(sorted((*loads[:n], load + length, *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(rest, capacity, choice)
        for choice in choices
        if choice[-1] <= capacity
    )


def reference_token_chunks(rows, tokenizer_file, chunk_size):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, chunk_index, start, len(ids[start : start + chunk_size]), ids[
                start : start + chunk_size
            ].tobytes()


def assert_valid_packing(packed, capacity):
    packed = packed.sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        packed.offset + packed.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    for _, partition_rows in packed.groupby("partition"):
        assert set(partition_rows.n_sequences) == {partition_rows.sequence_id.nunique()}
        assert set(partition_rows.lower_bound) == {
            lower_bound(partition_rows.length.to_numpy(), capacity)
        }


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8), st.integers(20, 25))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        sum(lengths) / capacity
        <= lower_bound(np.array(lengths), capacity)
        <= brute_force_min_bins(lengths, capacity)
    )
    assert brute_force_min_bins(lengths, capacity) <= bins.max() + 1


def test_best_fit_prefers_fullest_bin_over_first_bin():
    assert best_fit_decreasing(np.array([1, 7, 5, 4]), 10).tolist() == [1, 0, 1, 1]


@pytest.mark.parametrize(
    ("lengths", "bound"), [([34] * 30, 15), ([51] * 10, 10), ([70] * 4 + [40] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound > -(-sum(lengths) // 100)


def test_exchange_rounds_reduce_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(1, 70, 1500)
    chunks_df = spark.createDataFrame(
        pa.table({"doc_id": np.arange(1500), "piece": [0] * 1500, "length": lengths})
    )
    baseline, repacked = (
        pack_pieces(chunks_df, 100, 60, max_exchanges).toPandas()
        for max_exchanges in (0, 4)
    )
    assert_valid_packing(repacked, 100)
    assert list(repacked.sort_values("doc_id").length) == list(lengths)
    assert repacked.sequence_id.nunique() < baseline.sequence_id.nunique()
    already_optimal = baseline[baseline.n_sequences == baseline.lower_bound]
    assert len(already_optimal.merge(repacked)) == len(already_optimal) > 0


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="capacity"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 11 AS length"), capacity=10
        )


@pytest.mark.parametrize(
    ("file", "word_by_word"),
    [(queries.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_rows_round_trip_through_packed_sequences(spark, file, word_by_word):
    edge_case_texts = [
        "it's ~ x~ ΣΑΣ İ e \u0301 a\u2003b \u00a0 <|endoftext|> 1,5",
        "a " * 63,
        "a " * 64,
    ]
    rows = [*make_edge_case_rows(), *enumerate(edge_case_texts, 20)]
    chunks_df = token_pieces(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(file),
        64,
        word_by_word=word_by_word,
    )
    packed_df = pack_pieces(chunks_df, 64, pieces_per_partition=1000)
    layout = packed_df.toPandas()
    assert_valid_packing(layout, 64)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    unpacked_chunks = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert Counter(unpacked_chunks) == Counter(reference_token_chunks(rows, file, 64))


def test_normalises_only_plain_words():
    words = pa.array(["Word,", "ÉTÉ?!", "It's.", "İ.", "<|ENDOFTEXT|>", "A.B.", "..."])
    assert lower_case_and_detach_marks(words).to_pylist() == [
        "word ,",
        "été ?!",
        *words[2:].to_pylist(),
    ]


def test_word_normalisation_and_caching_preserve_token_ids(spark):
    # Synthetic noise: random sequences of letters, punctuation, combining marks and special tokens.
    rng = random.Random(0)
    fragments = [
        *"aZsÉßÿİΣ×'.,;:!?~1 \n\u0301\u0958\u00a0",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    noise_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(5000)
    ]
    code_point_texts = [f"{char}. A{char}b?! {char}" for char in map(chr, range(0x250))]
    rows = [*make_edge_case_rows(), *enumerate(noise_texts + code_point_texts, 20)]
    expected = reference_token_chunks(
        rows, queries.PACKING_TOKENIZER, queries.SEQUENCE_TOKENS
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        actual = queries.packing_layout(make_documents_df(spark, rows)).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        (*chunk[:4], crc32(chunk[4])) for chunk in expected
    )


def test_null_and_blank_texts_produce_one_token(spark):
    layout_df = queries.packing_layout(
        make_documents_df(spark, [(1, None), (2, ""), (3, " ")])
    )
    assert sorted(layout_df.select("doc_id", "length").collect()) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_packing_of_stored_documents_is_valid_and_near_optimal(spark, data_dir):
    packed = queries.packed_sequences(spark, data_dir).toPandas()
    expected = reference_token_chunks(
        read_stored_rows(data_dir), queries.PACKING_TOKENIZER, 2048
    )
    assert sorted(map(tuple, packed.values[:, :5])) == sorted(
        (*chunk[:4], crc32(chunk[4])) for chunk in expected
    )
    assert_valid_packing(packed, 2048)
    assert packed.sequence_id.nunique() <= packed.length.sum() // 2048 + 2
