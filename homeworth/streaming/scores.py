"""Streaming jobs for the prediction log of deployed valuation models."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from homeworth.operators.blending import (
    DEFAULT_GATE,
    EVEN_WEIGHT,
    latest_estimates,
    filter_valid_scores,
    with_gated_blend,
)
from homeworth.operators.joins import broadcast_if_small, join_lookup
from homeworth.operators.metrics import (
    METRIC_COLUMNS,
    error_moments,
    merge_error_moments,
    metrics_from_moments,
)
from homeworth.operators.reshape import latest_per_key
from homeworth.schema import ID, PRICE
from homeworth.sources.storage import checkpoint
from homeworth.sources.upsert_table import UpsertTable
from homeworth.streaming.job import StreamJob


@dataclass(frozen=True)
class StreamingBlend(StreamJob):
    """Maintain a gated blend of the two models' latest predictions for each house.

    State holds both predictions per house, so they can arrive arbitrarily far apart. The max aggregation is unaffected
    by redeliveries and is partially computed before the shuffle, so a frequently scored house doesn't become a hot key.
    """

    weight_b: float = EVEN_WEIGHT
    gate: float = DEFAULT_GATE
    n_buckets: int = UpsertTable.n_buckets

    def result(self) -> DataFrame:
        return self._blends.read().select(
            ID, "p_a", "p_b", "rel_diff", "gated", "p_blend"
        )

    @property
    def _blends(self) -> UpsertTable:
        get_latest_blends = partial(latest_per_key, keys=[ID], order_by=["batch_id"])
        return UpsertTable(
            self.spark, self.table_path, [ID], get_latest_blends, self.n_buckets
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        paired_df = (
            filter_valid_scores(stream)
            .groupBy(ID)
            .agg(*latest_estimates())
            .dropna(subset=["p_a", "p_b"])
        )
        blended_df = with_gated_blend(paired_df, self.weight_b, self.gate)
        return blended_df.writeStream.outputMode("update").foreachBatch(self._merge)

    def _merge(self, updates: DataFrame, batch_id: int) -> None:
        self._blends.merge(
            updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )


_METRIC_KEYS = ("score_day", "model_name")


@dataclass(frozen=True)
class DailyMetrics(StreamJob):
    """Track daily error metrics per model against ``sales``, which holds one actual sale price per id.

    Scores are statefully deduplicated on score id. Each micro-batch stores only its error moments, which merge exactly.
    On the first run, prices are copied into hash buckets of about ``sales_per_bucket`` rows, so a micro-batch reads
    only the buckets containing its ids.
    """

    sales: DataFrame
    sales_per_bucket: int = 1_000_000

    def result(self) -> DataFrame:
        metrics_df = metrics_from_moments(self._moments.read(), _METRIC_KEYS)
        return metrics_df.select(
            *_METRIC_KEYS, F.col("n_rows").alias("n_scores"), *METRIC_COLUMNS
        )

    @property
    def _moments(self) -> UpsertTable:
        merge_moments = partial(merge_error_moments, group_by=_METRIC_KEYS)
        return UpsertTable(
            self.spark, self.table_path, _METRIC_KEYS, merge_moments, n_buckets=1
        )

    @property
    def _prices(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/prices", [ID], DataFrame.distinct
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        if not self._prices.exists():
            n_buckets = self.sales.count() // self.sales_per_bucket + 1
            replace(self._prices, n_buckets=n_buckets).merge(
                self.sales.select(ID, PRICE)
            )
        deduped_df = stream.dropDuplicates(["score_id"]).withColumn(
            "score_day", F.to_date("scored_at")
        )
        return deduped_df.writeStream.foreachBatch(self._merge)

    def _merge(self, scores: DataFrame, batch_id: int) -> None:
        scores.persist()
        try:
            scored_ids_df = broadcast_if_small(scores.select(ID).distinct())
            prices_df = self._prices.read_buckets_of(scores).join(
                scored_ids_df, ID, "left_semi"
            )
            joined_df = join_lookup(scores, checkpoint(prices_df), [ID])
            self._moments.merge(
                error_moments(joined_df, PRICE, "estimate", _METRIC_KEYS), batch_id
            )
        finally:
            scores.unpersist()
