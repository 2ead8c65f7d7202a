from collections import Counter

import pyarrow as pa
import pytest

from homeworth.llm.replicas import cogroup_with_replicas


@pytest.mark.parametrize("large", [False, True])
def test_replicates_whole_shards_in_proportion_to_request_count(spark, request, large):
    def count_group_rows(requests: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "n_requests": [len(requests)],
                "n_rows": [len(shard)],
            }
        )

    if large:
        request.getfixturevalue("as_if_large")
    requests_df = spark.range(1010).selectExpr("id", "if(id < 1000, 0L, 1L) AS shard")
    shards_df = spark.range(21).selectExpr("id", "id % 3 AS shard")
    cogrouped = cogroup_with_replicas(
        requests_df, shards_df, "shard", ["id"], requests_per_replica=100
    )
    group_sizes = cogrouped.applyInArrow(
        count_group_rows, "shard long, n_requests long, n_rows long"
    ).collect()
    assert Counter((row.shard, row.n_rows) for row in group_sizes) == {
        (0, 7): 10,
        (1, 7): 1,
    }
    assert (
        sum(row.n_requests for row in group_sizes) == 1010
        and max(row.n_requests for row in group_sizes) < 140
    )
