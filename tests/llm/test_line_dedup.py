import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from homeworth.llm.line_dedup import LineIndex, drop_shared_lines
from homeworth.llm.perfect_hash import PerfectHash
from tests.helpers import get_physical_plan
from tests.llm.samples import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_documents_table,
)

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limits", [{}, {"max_broadcast_bytes": 0, "probes_per_task": 20}]
)


def reference_line_dedup(rows):
    def normalise_line(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(list)
    for doc_id, text, *_ in rows:
        for key in set(map(normalise_line, (text or "").split("\n"))):
            doc_ids_by_line[key].append(doc_id)
    shared_lines = {
        key: ids
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    canonical_ids = {
        key: max(set(ids) - {None}, default=None) for key, ids in shared_lines.items()
    }
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalise_line(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys, unknown_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, n_keys, 2)
    )
    keys[:, 0] //= 2**60
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert (perfect_hash.slots(unknown_keys) < n_keys).all()
    assert perfect_hash.level_sizes.sum() <= 4 * n_keys + 256


@PARAMETRIZE_JOIN_STRATEGIES
def test_line_dedup_matches_reference_on_edge_cases(spark, limits):
    rng = random.Random(0)
    lines = [
        generate_text(rng, rng.randint(5, 14), rng.choice(["ka", "lo"]))
        for _ in range(90)
    ] + ["", "é" * 39, "é" * 40]
    formatters = [str, str, str.upper, " {}\r".format]
    rows = make_edge_case_rows()
    for i in range(100):
        doc_lines = rng.choices(lines + lines[-3:] * 6, k=rng.randint(0, 12))
        rows.append(
            (
                rng.choice([i, i, i, 99, None]),
                "\n".join(rng.choice(formatters)(x) for x in doc_lines),
            )
        )
    docs = make_documents_df(spark, rows)
    deduped_df = drop_shared_lines(
        docs, LineIndex.build(docs, lines_per_shard=8), **limits
    )
    actual = Counter(
        map(
            tuple, deduped_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
        )
    )
    assert (
        actual == Counter(reference_line_dedup(rows))
        and sum(row[-1] for row in actual) > 100
    )
    assert deduped_df.columns == [*docs.columns, "n_dropped"]


@PARAMETRIZE_JOIN_STRATEGIES
def test_counts_lines_once_per_document_and_keeps_all_copies_in_max_doc_id(
    spark, limits
):
    rare_line, shared_line = "f" * 40, "v" * 40
    docs = make_documents_df(
        spark,
        [(doc_id, f"{rare_line}\n{rare_line}\n{shared_line}") for doc_id in range(4)]
        + [(7, f"{shared_line}\n{shared_line}")],
    )
    deduped_df = drop_shared_lines(docs, LineIndex.build(docs), **limits)
    assert dict(deduped_df.select("doc_id", "n_dropped").collect()) == {
        0: 1,
        1: 1,
        2: 1,
        3: 1,
        7: 0,
    }


def test_small_index_lookup_avoids_shuffle(spark):
    docs = spark.createDataFrame(make_documents_table(make_edge_case_rows()))
    assert "Exchange" not in get_physical_plan(
        drop_shared_lines(docs, LineIndex.build(docs))
    )
