import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from homeworth.llm import queries
from homeworth.llm.components import find_connected_components
from homeworth.llm.simhash import find_near_duplicates, link_fingerprints
from tests.llm.samples import (
    ascii_lower,
    make_documents_df,
    nulls_last,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    words_of,
)


def reference_simhash(text):
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(value >> bit & 1 for value in hashes) > len(hashes) / 2
    )


def components_of(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(fingerprints, max_distance):
    return components_of(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def expected_rows(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    components = brute_force_clusters(
        {fingerprint for _, fingerprint in doc_fingerprints}, 3
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other in doc_fingerprints
            if other in components[fingerprint]
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, key=nulls_last), len(
            member_ids
        )


@pytest.mark.parametrize(("distance", "max_bucket"), [(3, 2048), (3, 25), (4, 2048)])
def test_components_match_brute_force_even_with_oversized_buckets(
    spark, distance, max_bucket
):
    rng, fingerprints = random.Random(0), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for bit_positions in (range(64), range(32), range(40, 64)):
            fingerprints |= {
                centre
                ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 6)))
                for _ in range(40)
            }
    for _ in range(150):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(distance, distance + 1))
            ),
        }
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    edges = link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints})),
        distance,
        max_bucket,
    ).collect()
    assert components_of(signed_fingerprints, edges) == brute_force_clusters(
        signed_fingerprints, distance
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(node, node + 1) for node in range(20)]
        + [(500, node) for node in range(100, 200)]
        + [(7, 7), (900, 900)]
    )
    roots = dict(find_connected_components(spark.createDataFrame(edges)).collect())
    assert roots == dict.fromkeys(range(1, 21), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_near_duplicates_match_reference_on_edited_copies_and_edge_cases(spark):
    rng = random.Random(0)
    words = generate_text(rng, 600).split()
    rows = [*make_edge_case_rows(), (20, "one"), (21, "ONE  two"), (22, "one\ntwo")]
    for doc_id in range(100, 130):
        words[rng.randrange(600)] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    actual = find_near_duplicates(make_documents_df(spark, rows)).collect()
    actual = [
        (
            row.doc_id,
            f"{row.fingerprint % 2**64:016x}",
            row.component_id,
            row.component_size,
        )
        for row in actual
    ]
    assert Counter(actual) == Counter(expected_rows(rows))


def test_near_duplicates_match_reference_on_stored_documents(spark, data_dir):
    actual = queries.near_duplicates(spark, data_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(
        expected_rows(read_stored_rows(data_dir))
    )
