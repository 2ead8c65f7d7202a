import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from homeworth.llm import queries
from homeworth.llm.neighbours import IndexSettings, PartitionIndex
from homeworth.llm.routing import (
    MAX_IMBALANCE,
    normalise_vectors,
    init_balanced_partitions,
    improve_cut,
    build_neighbour_graph,
)
from tests.llm.samples import write_data_dir


def make_clustered_vectors(n):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    return (
        centres[rng.integers(12, size=n)] + 0.3 * rng.normal(size=(n, 16))
    ) * rng.uniform(0.8, 1.2, (n, 1))


def make_vector_table(ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
    }
    return pa.table(
        columns
        | dict.fromkeys(["partition", "score", "slice", "query_id"], columns["vec_id"])
    )


def brute_force_knn(vectors, k):
    for query_id in range(0, len(vectors), 20):
        scores = sum(
            vectors[:, dim] * value for dim, value in enumerate(vectors[query_id])
        )
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbour_ids[:k], 1)
        )


def collect_neighbours(neighbours_df):
    return sorted(
        map(
            tuple, neighbours_df.select("query_id", "rank", "vec_id", "score").collect()
        )
    )


def compute_recall(actual, ground_truth):
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in ground_truth}
    ) / len(ground_truth)


def test_improve_cut_reduces_edge_cut_and_preserves_balance():
    rng = np.random.default_rng(0)
    points = normalise_vectors(rng.normal(size=(800, 6)))
    graph = build_neighbour_graph(points, 10)
    initial = init_balanced_partitions(points, 8, rng)
    refined = improve_cut(graph, initial, 8, rng)
    assert (refined[graph] != refined[:, None]).mean() < 0.9 * (
        initial[graph] != initial[:, None]
    ).mean()
    assert np.abs(np.bincount(refined) - 100).max() <= 100 * MAX_IMBALANCE + 1


def test_few_probes_reach_target_recall_on_clustered_vectors(spark):
    vectors = make_clustered_vectors(2000)
    vectors_df = spark.createDataFrame(make_vector_table(range(2000), vectors))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    index = PartitionIndex.build(vectors_df, IndexSettings(sample_size=800))
    n_probes, measured_recall = index.calibrate(queries_df, 10)
    assert index.sizes.sum() == 2000 and n_probes <= len(index.sizes) / 4
    assert (
        compute_recall(
            collect_neighbours(index.search(queries_df, 10, n_probes)),
            list(brute_force_knn(vectors, 10)),
        )
        == measured_recall
        >= 0.96
    )


def test_probing_all_partitions_is_exact_with_duplicate_vectors(spark):
    vectors = make_clustered_vectors(600)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(make_vector_table(range(600), vectors))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    index = PartitionIndex.build(
        vectors_df, IndexSettings(slice_rows=50, block_queries=8)
    )
    assert collect_neighbours(index.search(queries_df, 20, len(index.sizes))) == list(
        brute_force_knn(vectors, 20)
    )
    assert {
        row["count"]
        for row in index.search(queries_df, 300, 1)
        .groupBy("query_id")
        .count()
        .collect()
    } == {300}


def test_search_skips_invalid_vectors_and_handles_edge_cases(spark, tmp_path):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2]),
        (2, [2]),
        (3, [-1, 0, 9]),
    ]
    invalid_rows = [
        (20, None),
        (40, []),
        (60, [0, -0.0]),
        (80, [1, None]),
        (4, [np.nan, 1]),
        (5, [np.inf]),
        (None, [9, 9]),
    ]
    neighbours_df = queries.nearest_neighbours(
        spark,
        write_data_dir(
            tmp_path, embeddings=make_vector_table(*zip(*valid_rows, *invalid_rows))
        ),
    )
    assert collect_neighbours(neighbours_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 2, 2.0),
        (0, 4, 3, -1.0),
    ]


@pytest.mark.parametrize("ids", [[], [0], [1]])
def test_empty_or_single_vector_table_has_no_neighbours(spark, tmp_path, ids):
    input_dir = write_data_dir(
        tmp_path, embeddings=make_vector_table(ids, [[1.0]] * len(ids))
    )
    assert collect_neighbours(queries.nearest_neighbours(spark, input_dir)) == []


def test_recall_on_stored_vectors(spark, data_dir):
    vectors = np.stack(
        pd.read_parquet(f"{data_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    ).astype(float)
    actual = collect_neighbours(queries.nearest_neighbours(spark, data_dir))
    ground_truth = list(brute_force_knn(vectors, 20))
    assert (
        len(actual) == len(ground_truth) and compute_recall(actual, ground_truth) >= 0.9
    )
