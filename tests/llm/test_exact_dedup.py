import random
from collections import Counter, defaultdict

import pytest

from homeworth.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.samples import (
    make_documents_df,
    nulls_last,
    make_edge_case_rows,
    words_of,
)


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(words_of(text))].append(
            (-len(text or ""), nulls_last(doc_id), doc_id)
        )
    ranked_ids = (
        [candidate[-1] for candidate in sorted(candidates)]
        for candidates in groups.values()
    )
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked_ids
        for rank, doc_id in enumerate(ids)
    )


def run_exact_dedup(docs, **options):
    return Counter(
        map(tuple, find_exact_duplicates(docs, **options).drop("row_key").collect())
    )


def test_matches_reference_on_edge_case_rows(spark):
    assert run_exact_dedup(
        make_documents_df(spark, make_edge_case_rows())
    ) == reference_exact_dedup(make_edge_case_rows())


@pytest.mark.parametrize(("first", "growth"), [(1, 1), (2, 2)])
def test_handles_radix_digit_boundaries_and_shared_prefixes(spark, first, growth):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("aab \n", k=rng.randint(0, 4))) + rng.choice(["", "é"]))
        for n in range(300)
    ]
    actual = run_exact_dedup(
        make_documents_df(spark, rows), first_digit_bytes=first, digit_growth=growth
    )
    assert actual == reference_exact_dedup(rows)


def test_measures_length_in_code_points_and_ignores_only_ascii_whitespace(spark):
    docs = make_documents_df(
        spark, [(4, "😀 é"), (3, "😀é"), (5, "😀\té"), (1, "😀\u00a0é")]
    )
    assert run_exact_dedup(docs) == Counter(
        [(4, 4, 3, True), (3, 4, 3, False), (5, 4, 3, False), (1, 1, 1, True)]
    )


def test_breaks_ties_between_duplicates_by_remaining_columns(spark):
    docs = make_documents_df(
        spark,
        [(1, "same", "ka", source) for source in "cab"] + [(2, "s ame", "ka", "z")],
    )
    deduped_df = drop_exact_duplicates(docs, normalise=lambda text: text)
    assert sorted((row.doc_id, row.source) for row in deduped_df.collect()) == [
        (1, "a"),
        (2, "z"),
    ]
