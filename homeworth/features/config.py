"""Column roles and configuration for feature preparation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from homeworth import schema
from homeworth.functions import cells
from homeworth.functions.sql import is_one_of
from homeworth.operators.reshape import collect_at_most

DOMINANT_SHARE = 0.98
MIN_LEVEL_COUNT = 8
OTHER = "OTHER"

# Nearly constant, but the few unpaved streets do affect the price.
ALWAYS_KEEP = ("street",)

# Every kept level, label or ranked code is inlined in a query plan, whose size must stay bounded.
MAX_FITTED_VALUES = 10_000

# Default ordinal scales in ascending order, used when there is no code book. NA means the house lacks the feature.
_QUALITY = "Po Fa TA Gd Ex"
_QUALITY_WITH_NA = f"NA {_QUALITY}"
_BASEMENT_FINISH = "NA Unf LwQ Rec BLQ ALQ GLQ"
_ORDINAL_SCALES = {
    "street": "Grvl Pave",
    "landcontour": "Low HLS Bnk Lvl",
    "utilities": "ELO NoSeWa NoSewr AllPub",
    "landslope": "Gtl Mod Sev",
    "exterqual": _QUALITY,
    "extercond": _QUALITY,
    "bsmtqual": _QUALITY_WITH_NA,
    "bsmtcond": _QUALITY_WITH_NA,
    "bsmtexposure": "NA No Mn Av Gd",
    "bsmtfintype1": _BASEMENT_FINISH,
    "bsmtfintype2": _BASEMENT_FINISH,
    "heatingqc": _QUALITY,
    "centralair": "N Y",
    "kitchenqual": _QUALITY,
    "functional": "Sal Sev Maj2 Maj1 Mod Min2 Min1 Typ",
    "fireplacequ": _QUALITY_WITH_NA,
    "garagefinish": "NA Unf RFn Fin",
    "garagequal": _QUALITY_WITH_NA,
    "garagecond": _QUALITY_WITH_NA,
    "paveddrive": "N P Y",
    "poolqc": "NA Fa TA Gd Ex",
    "fence": "NA MnWw MnPrv GdWo GdPrv",
}

Ranks = Mapping[str, Mapping[str, int]]


def standard_ranks() -> Ranks:
    return {
        name: {code: rank for rank, code in enumerate(scale.split())}
        for name, scale in _ORDINAL_SCALES.items()
    }


def ranks_from_code_book(
    code_book: DataFrame,
    columns: Sequence[str] = schema.ORDINAL_COLUMNS,
    max_fitted_values: int = MAX_FITTED_VALUES,
) -> Ranks:
    """Build a code-to-rank mapping for each of ``columns`` from a (column_name, code, code_rank) table."""
    ranked = code_book.filter(
        f"code_rank IS NOT NULL AND {is_one_of('column_name', columns)}"
    )
    ranks: dict[str, dict[str, int]] = {name: {} for name in columns}
    codes = ranked.select("column_name", "code_rank", "code")
    rows = collect_at_most(
        codes, max_fitted_values, "ranked codes; raise max_fitted_values"
    )
    for name, rank, code in sorted(rows):
        ranks[name][code] = rank
    return ranks


@dataclass(frozen=True)
class ColumnRoles:
    """A training table's columns by role, excluding id and target. Each is either numeric or textual."""

    all: list[str]
    numeric: list[str]
    textual: list[str]
    nominal: list[str]
    pairs: dict[str, tuple[str, str]]
    paired: list[str]


@dataclass(frozen=True)
class FeatureConfig:
    """Feature preparation settings. Configured columns that are absent from the training table are skipped.

    An unconfigured column is a numeric feature if it has a numeric type. Otherwise it is kept as text, unless a
    single value accounts for at least ``dominant_share`` of its rows.

    Levels with fewer than ``min_level_count`` training rows share a catch-all flag named after ``other_label``. Unless
    ``keep_unused_other`` is set, that flag is omitted when no row in the tables prepared together uses it. More than
    ``max_fitted_values`` kept levels or pair labels raises an error; they are never truncated.
    """

    id_col: str = schema.ID
    target_col: str = schema.PRICE
    numeric_columns: Sequence[str] = schema.NUMERIC_COLUMNS
    nominal_columns: Sequence[str] = schema.NOMINAL_COLUMNS
    ordinal_ranks: Ranks = field(default_factory=standard_ranks)
    pairs: Mapping[str, tuple[str, str]] = field(
        default_factory=schema.COLUMN_PAIRS.copy
    )
    always_keep: Sequence[str] = ALWAYS_KEEP
    dominant_share: float = DOMINANT_SHARE
    min_level_count: int = MIN_LEVEL_COUNT
    other_label: str = OTHER
    keep_unused_other: bool = True
    max_fitted_values: int = MAX_FITTED_VALUES

    def roles(self, train: DataFrame) -> ColumnRoles:
        columns = [
            name for name in train.columns if name not in (self.id_col, self.target_col)
        ]
        pairs = {
            prefix: pair
            for prefix, pair in self.pairs.items()
            if set(pair) <= set(columns)
        }
        paired_cols = [name for pair in pairs.values() for name in pair]
        numeric_typed_cols, _ = cells.split_by_type(train, columns)
        numeric_cols = {*numeric_typed_cols, *self.numeric_columns} - {
            *self.ordinal_ranks,
            *paired_cols,
        }
        return ColumnRoles(
            all=columns,
            numeric=[name for name in columns if name in numeric_cols],
            textual=[name for name in columns if name not in numeric_cols],
            nominal=[name for name in columns if name in self.nominal_columns],
            pairs=pairs,
            paired=paired_cols,
        )
