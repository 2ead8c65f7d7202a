"""Feature preprocessing parameters: fitted on the training data, saved as one table and applied as a projection."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from homeworth.features.categories import category_counts, dominant_values
from homeworth.features.config import OTHER, FeatureConfig, Ranks
from homeworth.features.derived import (
    AGE_COLUMNS,
    INDICATORS,
    age_expressions,
    veneer_expressions,
)
from homeworth.features.encoders import (
    Flag,
    OneHotEncoder,
    PairEncoder,
    fill_null,
    impute,
    ordinal_ranks,
)
from homeworth.functions import cells
from homeworth.functions.sql import quoted
from homeworth.operators.quantiles import fit_medians
from homeworth.operators.reshape import (
    create_local_dataframe,
    text_value_counts,
    with_expressions,
    cast_to_numeric,
)
from homeworth.session import run_concurrently
from homeworth.sources.storage import checkpoint

# The kinds of rows in the parameter table that are learned from data. The others record the configuration.
LEARNED_KINDS = ("label", "drop", "median", "level")

_TABLE_SCHEMA = (
    "kind string, column_name string, item string, fill_value double, position int"
)


class _ParameterRow(NamedTuple):
    """One row of the parameter table."""

    kind: str
    column_name: str
    item: str = ""
    fill_value: float | None = None
    position: int | None = None


@dataclass(frozen=True)
class FeatureParameters:
    """Fitted parameters for transforming each row independently.

    ``plain_columns`` lists the non-flag features in output order.
    """

    id_col: str
    target_col: str
    plain_columns: tuple[str, ...]
    dropped: tuple[str, ...]
    medians: Mapping[str, float | None]
    ranks: Ranks
    pairs: PairEncoder
    one_hot: OneHotEncoder

    @classmethod
    def fit(
        cls, train_df: DataFrame, config: FeatureConfig | None = None
    ) -> FeatureParameters:
        """Fit medians on the numeric columns, and the other parameters from one concurrent scan of the text columns."""
        config = config or FeatureConfig()
        roles = config.roles(train_df)
        age_exprs = age_expressions(train_df)
        medians, counts_df = run_concurrently(
            train_df.sparkSession,
            [
                lambda: fit_medians(
                    with_expressions(train_df, age_exprs),
                    [*roles.numeric, *AGE_COLUMNS],
                ),
                lambda: checkpoint(category_counts(train_df, roles.textual)),
            ],
        )
        # Impute numeric category codes like any other numeric column before counting their levels.
        code_medians = {
            name: medians[name] for name in roles.nominal if name in medians
        }
        nominal_counts_df = counts_df.unionByName(
            text_value_counts(impute(train_df, code_medians), list(code_medians))
        )
        unpaired_cols = [name for name in roles.textual if name not in roles.paired]
        dominance_rows, pair_encoder, one_hot = run_concurrently(
            train_df.sparkSession,
            [
                lambda: dominant_values(
                    counts_df, unpaired_cols, config.dominant_share, config.always_keep
                ).collect(),
                lambda: PairEncoder.fit(
                    counts_df, roles.pairs, config.max_fitted_values
                ),
                lambda: OneHotEncoder.fit(
                    nominal_counts_df,
                    roles.nominal,
                    config.min_level_count,
                    config.other_label,
                    config.max_fitted_values,
                ),
            ],
        )
        dropped_cols = sorted(row.column_name for row in dominance_rows if row.dropped)
        candidate_cols = dict.fromkeys(
            [*roles.all, *veneer_expressions(train_df), *age_exprs]
        )
        plain_cols = [
            name
            for name in candidate_cols
            if name not in {*dropped_cols, *roles.paired, *roles.nominal}
        ]
        return cls(
            id_col=config.id_col,
            target_col=config.target_col,
            plain_columns=tuple(plain_cols),
            dropped=tuple(dropped_cols),
            medians=medians,
            ranks={
                name: dict(config.ordinal_ranks[name])
                for name in plain_cols
                if name in config.ordinal_ranks
            },
            pairs=pair_encoder,
            one_hot=one_hot.without(dropped_cols),
        )

    def without_unused_other(
        self, raw_dfs: Iterable[DataFrame] = ()
    ) -> FeatureParameters:
        """Return a copy without the catch-all flags that are never set in the training data or ``raw_dfs``."""
        unused_flags = self.one_hot.unused_other_flags
        for df in raw_dfs:
            usage = (
                self.transform(df)
                .selectExpr(
                    "count(*)", *(f"max({quoted(f.column)})" for f in unused_flags)
                )
                .first()
            )
            unused_flags = [
                flag for flag, is_set in zip(unused_flags, usage[1:]) if not is_set
            ]
        source_cols = self.one_hot.without_other | {
            flag.source for flag in unused_flags
        }
        return replace(self, one_hot=replace(self.one_hot, without_other=source_cols))

    @property
    def flags(self) -> list[Flag]:
        return [*self.pairs.flags, *self.one_hot.flags]

    @property
    def feature_columns(self) -> list[str]:
        """The output feature columns, which appear between the id and target columns."""
        return [*self.plain_columns, *(flag.column for flag in self.flags)]

    @property
    def training_features(self) -> list[str]:
        """``feature_columns``, excluding flags that are never set in the training data."""
        return [
            *self.plain_columns,
            *(
                flag.column
                for flag in self.flags
                if flag.name not in self.one_hot.unused
            ),
        ]

    @property
    def flag_names(self) -> dict[str, str]:
        """A mapping from each suffixed column name to its original flag name."""
        return {
            flag.column: flag.name for flag in self.flags if flag.column != flag.name
        }

    @property
    def source_columns(self) -> list[str]:
        """The training table's columns, excluding id and target."""
        known_cols = {
            *self.plain_columns,
            *self.dropped,
            *self.pairs.source_columns,
            *self.one_hot.levels,
        }
        return sorted(known_cols - {*AGE_COLUMNS, *INDICATORS})

    def column_mismatch(
        self, df: DataFrame, keep: Sequence[str] = ()
    ) -> dict[str, list[str]]:
        """Return the training columns missing from ``df`` and the extra columns that ``transform`` ignores."""
        expected = set(self.source_columns)
        actual = set(df.columns) - {self.id_col, self.target_col, *keep}
        return {
            "absent_columns": sorted(expected - actual),
            "extra_columns": sorted(actual - expected),
        }

    def needed_part(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Drop the columns that ``transform`` ignores, since Spark cannot prune them through a deduplication."""
        return df.drop(*self.column_mismatch(df, keep)["extra_columns"])

    def transform(
        self,
        df: DataFrame,
        keep: Sequence[str] = (),
        materialize: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Transform a batch or streaming DataFrame into ``keep``, id, ``feature_columns`` and target columns.

        The id and target are included only if present. Numeric columns may arrive as strings. Absent columns are
        not imputed: they default to 0 if numeric or ordinal and to null if text, and they set no flags.

        ``materialize`` writes a DataFrame to storage and returns the stored copy. It receives one index per
        categorical column instead of that column's flags, which are then derived whenever the result is read.
        """
        input_cols = set(df.columns)
        typed_df = cast_to_numeric(
            df,
            [
                name
                for name in self.medians
                if name in input_cols and not cells.is_numeric(df, name)
            ],
        )
        encoded_df = with_expressions(typed_df, self._encodings(typed_df))
        plain_exprs = {
            name: (
                quoted(name) if name in encoded_df.columns else self._absent_value(name)
            )
            for name in self.plain_columns
        }
        feature_exprs = (
            plain_exprs
            | self.pairs.flag_values(input_cols)
            | self.one_hot.flag_values(input_cols)
        )
        id_col, target_col = (
            [quoted(name)] if name in input_cols else []
            for name in (self.id_col, self.target_col)
        )
        aliased_exprs = (
            f"{sql} AS {quoted(name)}" for name, sql in feature_exprs.items()
        )
        if materialize:
            categorical_cols = [*self.pairs.source_columns, *self.one_hot.levels]
            used_cols = {
                *keep,
                self.id_col,
                self.target_col,
                *self.plain_columns,
                *categorical_cols,
            }
            encoded_df = materialize(
                encoded_df.select(
                    *(quoted(name) for name in encoded_df.columns if name in used_cols)
                )
            )
        return encoded_df.selectExpr(
            *map(quoted, keep), *id_col, *aliased_exprs, *target_col
        )

    def _encodings(self, df: DataFrame) -> dict[str, str]:
        """Build SQL for the final target and plain column values, and for each categorical column's flag index."""
        derived_exprs = veneer_expressions(df) | age_expressions(df)
        numeric_exprs = {
            name: cells.number(df, name) for name in df.columns
        } | derived_exprs
        imputed = {
            name: fill_null(sql, self.medians[name])
            for name, sql in numeric_exprs.items()
            if name in self.medians
        }
        text_exprs = {name: cells.text(df, name) for name in df.columns} | derived_exprs
        text_exprs |= {name: cells.format_number(sql) for name, sql in imputed.items()}
        target = {
            name: sql for name, sql in numeric_exprs.items() if name == self.target_col
        }
        plain = {
            name: text_exprs[name] for name in self.plain_columns if name in text_exprs
        } | imputed
        return (
            target
            | plain
            | ordinal_ranks(df, self.ranks)
            | self.pairs.choose(text_exprs)
            | self.one_hot.choose(text_exprs)
        )

    def _absent_value(self, name: str) -> str:
        if name in self.medians:
            return "0D"
        return "0" if name in self.ranks or name in INDICATORS else "string(NULL)"

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to a DataFrame with one (kind, column_name, item, fill_value, position) row per parameter."""
        items = {
            "label": self.pairs.labels,
            "level": self.one_hot.levels,
            "pair": self.pairs.pairs,
        }
        names = {
            "drop": self.dropped,
            "ordinal": self.ranks,
            "unused_flag": sorted(self.one_hot.unused),
        }
        names |= {
            "other_label": [self.one_hot.other],
            "without_other": sorted(self.one_hot.without_other),
        }
        entries = [
            _ParameterRow("id", self.id_col),
            _ParameterRow("target", self.target_col),
        ]
        entries += [_ParameterRow(kind, name) for kind in names for name in names[kind]]
        entries += [
            _ParameterRow(kind, name, item)
            for kind in items
            for name in items[kind]
            for item in items[kind][name]
        ]
        entries += [
            _ParameterRow("median", name, fill_value=median)
            for name, median in self.medians.items()
        ]
        entries += [
            _ParameterRow("plain_column", name, position=index)
            for index, name in enumerate(self.plain_columns)
        ]
        for name, ranks in self.ranks.items():
            entries += [
                _ParameterRow("rank", name, code, position=rank)
                for code, rank in ranks.items()
            ]
        return create_local_dataframe(spark, _TABLE_SCHEMA, entries)

    @classmethod
    def from_table(cls, df: DataFrame) -> FeatureParameters:
        entries: dict[str, list[_ParameterRow]] = defaultdict(list)
        for row in sorted(
            df.collect(), key=lambda row: (row.position or 0, row.column_name, row.item)
        ):
            entries[row.kind].append(_ParameterRow(*row))

        def get_names(kind: str) -> tuple[str, ...]:
            return tuple(entry.column_name for entry in entries[kind])

        def group_items(kind: str, keys: Iterable[str]) -> dict[str, tuple[str, ...]]:
            return {
                key: tuple(
                    entry.item for entry in entries[kind] if entry.column_name == key
                )
                for key in set(keys)
            }

        ranks: dict[str, dict[str, int]] = {name: {} for name in get_names("ordinal")}
        for entry in entries["rank"]:
            ranks[entry.column_name][entry.item] = entry.position
        return cls(
            id_col=get_names("id")[0],
            target_col=get_names("target")[0],
            plain_columns=get_names("plain_column"),
            dropped=get_names("drop"),
            medians={
                entry.column_name: entry.fill_value for entry in entries["median"]
            },
            ranks=ranks,
            pairs=PairEncoder(
                group_items("pair", get_names("pair")),
                group_items("label", get_names("pair")),
            ),
            one_hot=OneHotEncoder(
                levels=group_items("level", get_names("level")),
                unused=frozenset(get_names("unused_flag")),
                other=next(iter(get_names("other_label")), OTHER),
                without_other=frozenset(get_names("without_other")),
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureParameters:
        return cls.from_table(spark.read.schema(_TABLE_SCHEMA).parquet(path))
