"""Join strategies for tables whose size is only known at runtime."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructField

from homeworth.functions.sql import quoted, sum_of
from homeworth.sources.storage import checkpoint

BROADCAST_LIMIT_SETTING = "spark.homeworth.broadcastLimitBytes"
ROWS_PER_SALT_SETTING = "spark.homeworth.rowsPerSalt"

_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_DEFAULT_ROWS_PER_SALT = 1_000_000
_MAX_SALTED_KEYS = 100_000


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``df``, whose join keys may be skewed, to ``lookup``, whose join keys must be unique.

    Uses a broadcast join if the lookup table's measured size is within the limit, and a salted join otherwise. The
    lookup table is read twice, so it should be a stored table or a checkpoint.
    """
    if _fits_broadcast_limit(lookup):
        joined = df.join(F.broadcast(lookup), list(keys), "left")
    else:
        joined = _salted_join(df, lookup, keys)
    return joined.selectExpr(
        *map(quoted, dict.fromkeys([*df.columns, *lookup.columns]))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast or shuffle join hint based on the measured size of ``df``. Intended for joins without skew."""
    return F.broadcast(df) if _fits_broadcast_limit(df) else hint_shuffle_join(df)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark doesn't broadcast a potentially large table based on its size estimate.

    The estimate is far too low when only a few columns of a wide Parquet table are selected.
    """
    return df.hint("merge")


def _fits_broadcast_limit(df: DataFrame) -> bool:
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    row_size = sum_of(
        [f"(8L + coalesce({_payload_size(field)}, 0))" for field in df.schema]
    )
    return df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0] <= limit


def _payload_size(field: StructField) -> str:
    """Return a SQL expression for the bytes a value uses beyond its fixed eight-byte slot in a row."""
    name = quoted(field.name)
    match field.dataType:
        case NumericType() | BooleanType():
            return "0"
        case ArrayType(elementType=NumericType()):
            return f"8 * array_size({name})"
        case ArrayType():
            return f"16 * array_size({name}) + octet_length(string({name}))"
    return f"octet_length(string({name}))"


def _salted_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join with salting: spread each skewed key's rows across tasks and replicate its lookup row for each salt.

    The list of skewed keys is capped so that it is safe to broadcast. Any key beyond the cap has less than 1/100,000
    of the rows and is joined unsalted. Salts are row hashes, so they are deterministic across task retries.
    """
    rows_per_salt = int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(_DEFAULT_ROWS_PER_SALT))
    )
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    skewed_keys = checkpoint(
        df.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )

    def with_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = (
            input_df.select("*", key_hash)
            .join(F.broadcast(skewed_keys), "_key_hash", "left")
            .fillna(1, ["_salts"])
        )
        return with_salt_counts.selectExpr(
            *map(quoted, input_df.columns), f"{salt_expr} AS _salt"
        )

    salted_df = with_salt(
        df, f"pmod(xxhash64({', '.join(map(quoted, df.columns))}), _salts)"
    )
    replicated_lookup = with_salt(lookup, "explode(sequence(0L, _salts - 1))")
    return salted_df.join(
        hint_shuffle_join(replicated_lookup), [*keys, "_salt"], "left"
    ).drop("_salt")
