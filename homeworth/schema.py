"""Column groups and table schemas for the housing data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

ID = "id"
PRICE = "saleprice"
NEIGHBORHOOD = "neighborhood"

# All house attributes, in the column order of the sales table.
HOUSE_COLUMNS = tuple("""
    mssubclass mszoning lotfrontage lotarea street alley lotshape landcontour utilities lotconfig landslope
    neighborhood condition1 condition2 bldgtype housestyle overallqual overallcond yearbuilt yearremodadd
    roofstyle roofmatl exterior1st exterior2nd masvnrtype masvnrarea exterqual extercond foundation
    bsmtqual bsmtcond bsmtexposure bsmtfintype1 bsmtfinsf1 bsmtfintype2 bsmtfinsf2 bsmtunfsf totalbsmtsf
    heating heatingqc centralair electrical firstflrsf secondflrsf lowqualfinsf grlivarea
    bsmtfullbath bsmthalfbath fullbath halfbath bedroomabvgr kitchenabvgr kitchenqual totrmsabvgrd functional
    fireplaces fireplacequ garagetype garageyrblt garagefinish garagecars garagearea garagequal garagecond
    paveddrive wooddecksf openporchsf enclosedporch threessnporch screenporch poolarea poolqc fence
    miscfeature miscval mosold yrsold saletype salecondition
    """.split())

# Ordered categorical columns.
ORDINAL_COLUMNS = tuple("""
    street landcontour utilities landslope exterqual extercond bsmtqual bsmtcond bsmtexposure bsmtfintype1
    bsmtfintype2 heatingqc centralair kitchenqual functional fireplacequ garagefinish garagequal garagecond
    paveddrive poolqc fence
    """.split())

# Unordered categorical columns. Includes mssubclass (the dwelling class), although it is stored as a number.
NOMINAL_COLUMNS = tuple("""
    mssubclass mszoning alley lotshape lotconfig bldgtype housestyle roofstyle roofmatl masvnrtype foundation
    heating electrical garagetype miscfeature saletype salecondition
    """.split())

# Column pairs that share a set of categories, keyed by the prefix of their multi-hot flag columns.
COLUMN_PAIRS = {
    "Cond_": ("condition1", "condition2"),
    "Ext_": ("exterior1st", "exterior2nd"),
}
PAIR_COLUMNS = tuple(name for pair in COLUMN_PAIRS.values() for name in pair)

YEAR_COLUMNS = ("yrsold", "yearbuilt", "yearremodadd", "garageyrblt")

CATEGORICAL_COLUMNS = tuple(
    name
    for name in HOUSE_COLUMNS
    if name in {NEIGHBORHOOD, *ORDINAL_COLUMNS, *NOMINAL_COLUMNS, *PAIR_COLUMNS}
)
MEASURE_COLUMNS = tuple(
    name for name in HOUSE_COLUMNS if name not in CATEGORICAL_COLUMNS
)
NUMERIC_COLUMNS = ("mssubclass", *MEASURE_COLUMNS)
TEXT_COLUMNS = tuple(name for name in HOUSE_COLUMNS if name not in NUMERIC_COLUMNS)

_DOUBLE_COLUMNS = ("lotfrontage", "lotarea", "masvnrarea")
_COLUMNS_NOT_IN_FEED = (
    "condition2",
    "lowqualfinsf",
    "poolarea",
    "fence",
    "miscfeature",
)


def _get_storage_type(name: str) -> str:
    if name in TEXT_COLUMNS:
        return "string"
    return "double" if name in _DOUBLE_COLUMNS else "int"


SALES_SCHEMA = ", ".join(
    [
        "id bigint",
        *(f"{name} {_get_storage_type(name)}" for name in HOUSE_COLUMNS),
        "saleprice double",
    ]
)

FEED_TEXT_COLUMNS = (
    *(name for name in HOUSE_COLUMNS if name not in _COLUMNS_NOT_IN_FEED),
    "remarks",
    "energyscore",
)
FEED_SCHEMA = ", ".join(
    [
        "message_id bigint, id bigint, updated_at timestamp_ntz, received_at timestamp_ntz",
        *(f"{name} string" for name in FEED_TEXT_COLUMNS),
    ]
)

SCORE_LOG_SCHEMA = "score_id bigint, id bigint, model_name string, estimate double, scored_at timestamp_ntz"


def require_columns(df: DataFrame, columns: Iterable[str], context: str) -> None:
    """Fail fast with a ``ValueError`` if ``df`` is missing any of ``columns``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{context} needs the column(s) {', '.join(missing)}")
