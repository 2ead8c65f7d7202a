"""Streaming jobs for the house description feed. All parameters and models are frozen before the stream starts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from homeworth.features.parameters import FeatureParameters
from homeworth.operators.joins import broadcast_if_small
from homeworth.operators.reshape import latest_per_key, text_value_counts
from homeworth.plans.ensembles import Valuer
from homeworth.schema import ID
from homeworth.sources.upsert_table import UpsertTable
from homeworth.streaming.job import StreamJob

_VERSION_COLUMNS = ("updated_at", "message_id")


def _get_latest_versions(messages: DataFrame) -> DataFrame:
    return latest_per_key(messages, [ID], _VERSION_COLUMNS)


@dataclass(frozen=True)
class FeatureUpsert(StreamJob):
    """Upsert the features for the latest version of each house, and quarantine messages with a null id.

    Each stored row includes its version, so the merge ignores stale or duplicate messages without streaming state.
    A separate query quarantines the full messages, so the feature query reads only the columns it needs.
    """

    parameters: FeatureParameters
    n_buckets: int = UpsertTable.n_buckets

    def result(self) -> DataFrame:
        return self._features.read()

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()

    @property
    def _features(self) -> UpsertTable:
        return UpsertTable(
            self.spark, self.table_path, [ID], _get_latest_versions, self.n_buckets
        )

    @property
    def _quarantine(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/quarantine",
            ["message_id"],
            DataFrame.distinct,
            n_buckets=1,
        )

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        quarantine_writer = stream.filter(F.col(ID).isNull()).writeStream.foreachBatch(
            self._set_aside
        )
        return super()._writers(stream) | {"quarantine-progress": quarantine_writer}

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        houses_df = self.parameters.needed_part(stream, keep=_VERSION_COLUMNS).filter(
            F.col(ID).isNotNull()
        )
        return houses_df.writeStream.foreachBatch(self._merge)

    def _set_aside(self, messages: DataFrame, batch_id: int) -> None:
        self._quarantine.merge(messages.distinct(), batch_id)

    def _merge(self, messages: DataFrame, batch_id: int) -> None:
        self._features.merge(
            self.parameters.transform(
                _get_latest_versions(messages), keep=_VERSION_COLUMNS
            ),
            batch_id,
        )


@dataclass(frozen=True)
class HouseScoring(StreamJob):
    """Score each message once, using stateful deduplication on message id and an exactly-once file sink."""

    valuer: Valuer

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        scored_df = self.valuer.value(
            stream.dropDuplicates(["message_id"]), keep=["message_id"]
        )
        return scored_df.writeStream.format("parquet").option("path", self.table_path)


_DRIFT_KEYS = ("event_day", "column_name")


def _sum_drift_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_DRIFT_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("n", "n_missing", "n_other"))
    )


@dataclass(frozen=True)
class LevelDrift(StreamJob):
    """Count missing values and values outside ``known_levels``, per day and column.

    ``known_levels`` must be unique on (column_name, value). Each message is counted once, on its event date.
    """

    columns: Sequence[str]
    known_levels: DataFrame

    def result(self) -> DataFrame:
        return self._counts.read().withColumn(
            "other_share", F.col("n_other") / F.col("n")
        )

    @property
    def _counts(self) -> UpsertTable:
        return UpsertTable(
            self.spark, self.table_path, _DRIFT_KEYS, _sum_drift_counts, n_buckets=1
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        event_day = F.to_date(F.coalesce("updated_at", "received_at")).alias(
            "event_day"
        )
        deduped_df = stream.select(
            "message_id", event_day, *self.columns
        ).dropDuplicates(["message_id"])
        return deduped_df.writeStream.foreachBatch(self._merge)

    def _merge(self, messages: DataFrame, batch_id: int) -> None:
        levels_df = broadcast_if_small(
            self.known_levels.select("column_name", "value", F.lit(True).alias("known"))
        )
        counts_df = (
            text_value_counts(messages, self.columns, ["event_day"])
            .join(levels_df, ["column_name", "value"], "left")
            .selectExpr(
                *_DRIFT_KEYS,
                "n",
                "if(value IS NULL, n, 0) AS n_missing",
                "if(value IS NULL OR known, 0, n) AS n_other",
            )
        )
        self._counts.merge(_sum_drift_counts(counts_df), batch_id)
