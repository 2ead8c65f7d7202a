"""Add group-level aggregates to every row when the grouping keys may be heavily skewed.

A window function would send each group to a single task. Instead, groups are summarised with partial aggregation and
joined back to their rows with a salted join. Each summary is replicated only for the salts present in its group, so a
single-row group needs one copy, and hot keys do not have to be detected or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.operators.joins import hint_shuffle_join

_SALTS_PER_PARTITION = 4


class SaltedGroups:
    """``rows`` grouped by ``keys`` and salted with a hash of ``salt_by``. Keys must not be null."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], salt_by: str) -> None:
        n_salts = _SALTS_PER_PARTITION * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._rows = rows.withColumn(
            "_salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)).cast("int")
        )
        self._keys = list(keys)

    def summarise(self, **aggregates: Column) -> DataFrame:
        """Return one row per group with its keys, the aggregates and the salts that ``annotate`` needs."""
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return self._rows.groupBy(*self._keys).agg(
            F.collect_set("_salt").alias("_salts"), *agg_exprs
        )

    def annotate(self, summaries: DataFrame) -> DataFrame:
        """Inner-join the rows to the output of ``summarise``, which may have been filtered or joined since."""
        salted_summaries = summaries.withColumn("_salt", F.explode("_salts")).drop(
            "_salts"
        )
        return self._rows.join(
            hint_shuffle_join(salted_summaries), [*self._keys, "_salt"]
        ).drop("_salt")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add the named aggregates of each row's group as columns. ``rows`` is scanned twice."""
    groups = SaltedGroups(rows, keys, salt_by)
    return groups.annotate(groups.summarise(**aggregates))
