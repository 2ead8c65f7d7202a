"""Encoders with frozen parameters. Each is a projection, so it needs no shuffle and supports streaming DataFrames.

Each is available both as SQL expressions, which preparation combines into one projection, and as a DataFrame transform.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from homeworth.features.categories import observed_levels
from homeworth.features.config import MAX_FITTED_VALUES, MIN_LEVEL_COUNT, OTHER, Ranks
from homeworth.functions import cells
from homeworth.functions.sql import array_of, is_one_of, literal, lookup, quoted, sum_of
from homeworth.functions.tokens import name_token, token
from homeworth.operators.reshape import collect_at_most, with_expressions

UNRANKED = -1


def fill_null(expr: str, value: float | None) -> str:
    return f"coalesce({expr}, {literal(value)})"


def impute(
    df: DataFrame, fill_values: Mapping[str, float | None], count_col: str | None = None
) -> DataFrame:
    """Parse the listed columns, if present, as numbers and fill nulls; ``count_col`` counts imputed values per row."""
    numeric_exprs = {
        name: cells.number(df, name) for name in df.columns if name in fill_values
    }
    imputed_exprs = {
        name: fill_null(sql, fill_values[name]) for name, sql in numeric_exprs.items()
    }
    null_indicators = [
        f"int({sql} IS NULL)"
        for name, sql in numeric_exprs.items()
        if fill_values[name] is not None
    ]
    return with_expressions(
        df,
        imputed_exprs
        | ({count_col: f"int({sum_of(null_indicators)})"} if count_col else {}),
    )


def ordinal_ranks(df: DataFrame, ranks: Ranks) -> dict[str, str]:
    """Return SQL mapping codes to ranks for each listed column in ``df``; missing or unranked values map to -1."""
    valid_ranks = {
        name: {
            code: rank
            for code, rank in ranks[name].items()
            if code not in cells.MISSING_TOKENS
        }
        for name in df.columns
        if name in ranks
    }
    return {
        name: lookup(cells.as_string(df, name), codes, UNRANKED)
        for name, codes in valid_ranks.items()
    }


def encode_ordinals(df: DataFrame, ranks: Ranks) -> DataFrame:
    return with_expressions(df, ordinal_ranks(df, ranks))


@dataclass(frozen=True)
class Flag:
    """A binary feature. ``column`` is ``name``, suffixed with '~2', '~3', ... when names differ only in case.

    The suffix avoids collisions, since Spark and most other readers treat column names as case-insensitive.
    """

    source: str
    token: str
    name: str
    column: str


def _make_flags(source: str, prefix: str, tokens: Iterable[str]) -> list[Flag]:
    flags, name_counts = [], Counter()
    for text in sorted(set(tokens)):
        casefolded = "".join(char.upper().lower()[0] for char in text)
        name_counts[casefolded] += 1
        suffix = f"~{name_counts[casefolded]}" if name_counts[casefolded] > 1 else ""
        flags.append(Flag(source, text, prefix + text, prefix + text + suffix))
    return flags


def active_flag_names(flags: Iterable[Flag]) -> str:
    """Return SQL for a sorted array of the names of the flags set to 1 in a row."""
    sorted_flags = sorted(flags, key=lambda flag: flag.name)
    name_exprs = [
        f"if({quoted(flag.column)} = 1Y, {literal(flag.name)}, NULL)"
        for flag in sorted_flags
    ]
    return f"array_compact({array_of(name_exprs or ['string(NULL)'])})"


class FlagEncoder(ABC):
    """Base encoder with two projections: map each source value to a flag index, then compare it with each flag's index.

    This looks up each value once rather than once per flag.
    """

    @abstractmethod
    def choose(self, text_exprs: Mapping[str, str]) -> dict[str, str]:
        """Return SQL for each source column's flag index, given SQL for each column's text (null if missing)."""

    @abstractmethod
    def flag_values(self, columns: Collection[str]) -> dict[str, str]:
        """Return SQL deriving each flag from the indices. A flag is 0 if ``columns`` lacks any of its sources."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the source columns with their flags."""
        index_exprs = self.choose({name: cells.text(df, name) for name in df.columns})
        return with_expressions(
            with_expressions(df, index_exprs),
            self.flag_values(df.columns),
            drop=list(index_exprs),
        )


@dataclass(frozen=True)
class OneHotEncoder(FlagEncoder):
    """Creates one flag per kept level, plus a catch-all named after ``other``. Levels with the same token share a flag.

    ``unused`` lists the flags never set in the training data. Columns in ``without_other`` have no catch-all, so
    unknown levels encode as all zeros. The output schema never depends on the table being encoded.
    """

    levels: Mapping[str, tuple[str, ...]]
    unused: frozenset[str] = frozenset()
    other: str = OTHER
    without_other: frozenset[str] = frozenset()

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        columns: Sequence[str],
        min_count: int = MIN_LEVEL_COUNT,
        other_label: str = OTHER,
        max_fitted_values: int = MAX_FITTED_VALUES,
    ) -> OneHotEncoder:
        """Fit on ``text_value_counts`` output. Rare levels are collapsed to one row per column before collecting."""
        observed = observed_levels(
            counts.filter(is_one_of("column_name", columns)), min_count
        )
        collapsed = observed.selectExpr(
            "column_name", "if(kept, level_name, NULL)"
        ).distinct()
        rows = collect_at_most(
            collapsed,
            max_fitted_values,
            "kept levels; raise min_level_count or max_fitted_values",
        )
        kept_levels = sorted((name, level) for name, level in rows if level is not None)
        levels = {
            column: tuple(level for name, level in kept_levels if name == column)
            or (cells.MISSING_LEVEL,)
            for column in columns
        }
        encoder = cls(levels, other=name_token(other_label))
        used = {
            (name, encoder.other if level is None else name_token(level))
            for name, level in rows
        }
        return replace(
            encoder,
            unused=frozenset(
                f.name for f in encoder.flags if (f.source, f.token) not in used
            ),
        )

    def without(self, columns: Collection[str]) -> OneHotEncoder:
        levels = {
            name: levels for name, levels in self.levels.items() if name not in columns
        }
        return replace(
            self,
            levels=levels,
            unused=self.unused - {f.name for f in self.flags if f.source in columns},
        )

    @property
    def unused_other_flags(self) -> list[Flag]:
        return [
            flag
            for flag in self.flags
            if flag.token == self.other and flag.name in self.unused
        ]

    @cached_property
    def flags(self) -> list[Flag]:
        flags = []
        for name, levels in sorted(self.levels.items()):
            catch_all = [] if name in self.without_other else [self.other]
            flags += _make_flags(
                name, f"{name}__", [*map(name_token, levels), *catch_all]
            )
        return flags

    def choose(self, text_exprs: Mapping[str, str]) -> dict[str, str]:
        indices = {
            (flag.source, flag.token): index for index, flag in enumerate(self.flags)
        }
        return {
            name: lookup(
                f"coalesce({text_exprs[name]}, '{cells.MISSING_LEVEL}')",
                {level: indices[name, name_token(level)] for level in levels},
                indices.get((name, self.other), -1),
            )
            for name, levels in self.levels.items()
            if name in text_exprs
        }

    def flag_values(self, columns: Collection[str]) -> dict[str, str]:
        return {
            flag.column: (
                f"CAST({quoted(flag.source)} = {index} AS TINYINT)"
                if flag.source in columns
                else "0Y"
            )
            for index, flag in enumerate(self.flags)
        }


@dataclass(frozen=True)
class PairEncoder(FlagEncoder):
    """Multi-hot encodes column pairs: a label's flag is set if either column has that token.

    ``pairs`` and ``labels`` are both keyed by prefix.
    """

    pairs: Mapping[str, tuple[str, ...]]
    labels: Mapping[str, tuple[str, ...]]

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        pairs: Mapping[str, Sequence[str]],
        max_fitted_values: int = MAX_FITTED_VALUES,
    ) -> PairEncoder:
        """Fit on ``text_value_counts`` output. Labels are the tokens of all non-missing values, including rare ones."""
        prefixes = {name: prefix for prefix, pair in pairs.items() for name in pair}
        tokens = counts.filter(
            f"value IS NOT NULL AND {is_one_of('column_name', prefixes)}"
        ).selectExpr(
            f"{lookup('column_name', prefixes, '')} AS prefix",
            f"{token('value')} AS token",
        )
        rows = sorted(
            collect_at_most(
                tokens.distinct(),
                max_fitted_values,
                "labels of pairs; raise max_fitted_values",
            )
        )
        return cls(
            {prefix: tuple(sorted(pair)) for prefix, pair in pairs.items()},
            {
                prefix: tuple(row.token for row in rows if row.prefix == prefix)
                for prefix in pairs
            },
        )

    @cached_property
    def flags(self) -> list[Flag]:
        return [
            flag
            for prefix, labels in sorted(self.labels.items())
            for flag in _make_flags(prefix, prefix, labels)
        ]

    @property
    def source_columns(self) -> list[str]:
        return [name for pair in self.pairs.values() for name in pair]

    def choose(self, text_exprs: Mapping[str, str]) -> dict[str, str]:
        index_exprs = {}
        for prefix, pair in self.pairs.items():
            indices = {
                flag.token: index
                for index, flag in enumerate(self.flags)
                if flag.source == prefix
            }
            for name in filter(text_exprs.__contains__, pair):
                # Most values already equal their token, so try a direct lookup before tokenizing.
                lookups = lookup(text_exprs[name], indices, None), lookup(
                    token(text_exprs[name]), indices, -1
                )
                index_exprs[name] = f"coalesce({', '.join(lookups)})"
        return index_exprs

    def flag_values(self, columns: Collection[str]) -> dict[str, str]:
        complete_pairs = {
            prefix: ", ".join(map(quoted, pair))
            for prefix, pair in self.pairs.items()
            if set(pair) <= {*columns}
        }
        return {
            flag.column: (
                f"CAST({index} IN ({complete_pairs[flag.source]}) AS TINYINT)"
                if flag.source in complete_pairs
                else "0Y"
            )
            for index, flag in enumerate(self.flags)
        }
