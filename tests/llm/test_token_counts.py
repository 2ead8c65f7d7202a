from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from homeworth.llm import queries
from homeworth.llm.arrays import CHUNK_BYTES, WordCache, split_words
from homeworth.llm.corpus import resolve_tokenizer_path
from homeworth.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    load_tiktoken_vocabulary,
    build_wordpiece_vocabulary,
)
from tests.helpers import get_physical_plan
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    words_of,
)


def reference_token_counts(rows, vocabulary):
    vocabulary, max_token_length = set(vocabulary), max(map(len, vocabulary))

    def count_word_tokens(word):
        remaining, n_tokens = f" {word}".encode(), 0
        while remaining:
            size = next(
                (
                    size
                    for size in range(min(max_token_length, len(remaining)), 0, -1)
                    if remaining[:size] in vocabulary
                ),
                0,
            )
            if not size:
                return 0
            remaining, n_tokens = remaining[size:], n_tokens + 1
        return n_tokens

    doc_counts = (
        (doc_id, [count_word_tokens(word) for word in words_of(text)])
        for doc_id, text, *_ in rows
    )
    return Counter(
        (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        for doc_id, counts in doc_counts
    )


def collect_token_counts(counts_df):
    return Counter(
        map(
            tuple,
            counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown").collect(),
        )
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(st.from_regex(r"\A(##)?[abé]{1,4}\Z"), max_size=25),
    st.lists(st.text("abé", min_size=1, max_size=9)),
)
def test_automaton_matches_wordpiece_tokenizer(tokens, words):
    tokens |= {"a", "##a", "##b"}
    model = WordPiece(
        {token: token_id for token_id, token in enumerate(["[UNK]", *tokens])},
        unk_token="[UNK]",
    )
    automaton = LongestMatchAutomaton(build_wordpiece_vocabulary(tokens))
    for word in words:
        assert automaton.count(word.encode()) == sum(
            token.value != "[UNK]" for token in model.tokenize(word)
        )


def test_dictionary_encoding_is_consistent_across_chunks():
    texts = ["a b " * (CHUNK_BYTES // 3), "", " c  a\n", "b" * CHUNK_BYTES, "c"]
    words = split_words(pa.array(texts))
    decoded = words.distinct.take(words.codes).to_pylist()
    assert [
        decoded[start:stop] for start, stop in zip(words.starts, words.starts[1:])
    ] == list(map(words_of, texts))


def test_counts_match_reference_on_edge_cases_and_unknown_words(spark):
    vocabulary = build_wordpiece_vocabulary(
        "ka ki k t ##a ##i ##u ##ki ##kik ##kikiku ##k ##t le ##rö".split()
    )
    assert collect_token_counts(
        count_tokens(make_documents_df(spark, make_edge_case_rows()), vocabulary)
    ) == reference_token_counts(make_edge_case_rows(), vocabulary)


def test_counts_tokens_in_stored_documents_without_shuffle(spark, data_dir):
    counts_df = queries.word_piece_counts(spark, data_dir)
    vocabulary = load_tiktoken_vocabulary(
        resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    )
    assert collect_token_counts(counts_df) == reference_token_counts(
        read_stored_rows(data_dir), vocabulary
    )
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and get_physical_plan(counts_df).count("in_chunks(") == 1
    )


@pytest.mark.parametrize(
    ("max_bytes", "computed"),
    [(1000, "a bb ccc d"), (50, "a bb ccc ccc d"), (0, "a bb ccc a ccc d bb")],
)
def test_word_cache_recomputes_only_words_that_did_not_fit(max_bytes, computed):
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    cache = WordCache(compute_lengths, max_bytes)
    for batch in (["a", "bb"], [], ["ccc", "a"], ["ccc", "d", "bb"]):
        assert cache(pa.array(batch, pa.string())).to_pylist() == [
            len(word) for word in batch
        ]
    assert cache_misses == computed.split()
