"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled by a seeded hash and split into equal-sized blocks. At weight w, its block j (zero-based) is
released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Assigning each slot to the released block with
the earliest deadline meets every deadline (Baruah et al., 1996), so after any t slots a source has received more than
wt - 1 and fewer than wt + 1 of them.

Weights are exact fractions, regardless of corpus size. Slots are computed on the executors (see ``pfair``) and then
joined to the blocks. Sources stay in a DataFrame, and only one row per distinct weight is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from homeworth.llm import corpus
from homeworth.llm.pfair import Schedule
from homeworth.llm.repeats import unique_row_id, with_join_marks
from homeworth.operators.joins import join_lookup, hint_shuffle_join
from homeworth.operators.ordering import running_totals
from homeworth.sources.storage import checkpoint

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixSettings:
    """``block_size`` uses the same unit as document sizes, and a source is read at most ``max_epochs`` times.

    ``stretch`` is the number of slots a task schedules at a time, and only affects how work is distributed.
    """

    block_size: int = 8192
    max_epochs: int = 1
    stretch: int = 8192
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.block_size, self.max_epochs, self.stretch) < 1:
            raise ValueError(f"sizes and counts must be at least 1: {self}")


def damp_large_sources(blocks: Weights, exponent: float = 0.5) -> Weights:
    """Return weights that scale linearly with source size up to the mean, and as a power of size above it."""
    mean = sum(blocks.values()) / max(len(blocks), 1)
    return {
        source: min(size, math.ceil(mean * (size / mean) ** exponent))
        for source, size in blocks.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Weights], Weights] = damp_large_sources,
    size: Column | None = None,
    settings: MixSettings = MixSettings(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the mix as one row per span, where a span is the part of a document within one block.

    The columns are row_key, doc_id, source, weight, epoch, the span's start in its document and its length, its block
    in the source, that block's release, deadline and slot, and the span's offset in the block. Ordering spans by (slot,
    offset) gives the training stream. It ends at the deadline by which the first source has been read ``max_epochs``
    times, so that source is fully consumed.

    ``weights`` maps each ``source`` to a weight, or is a callable that builds that mapping from source sizes in blocks.
    A null source uses the key None. Sources without a positive weight are excluded, and weights without documents are
    ignored. ``size`` defaults to the text length in code points; a null or empty document has size 1. Duplicate rows
    and rows with null ids are treated like any other document, and empty input returns no rows. The columns in
    ``carry`` pass through to the output and break ties between rows with the same id and text.
    """
    size = F.greatest(
        (F.length(corpus.text()) if size is None else size).cast("long"), F.lit(1)
    )
    source = F.col("source").cast("string")
    doc_sizes = checkpoint(
        docs.select(
            corpus.row_key(), *carry, source, size.alias("size"), unique_row_id()
        )
    )
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("total"))
    sources, schedule, n_slots = _plan_mix(
        _assign_source_weights(totals, weights, settings.block_size), settings
    )

    keyed_docs = doc_sizes.select(
        "*", _source_key(), F.xxhash64(F.lit(settings.seed), "row_key").alias("draw")
    )
    keyed_docs = (
        join_lookup(keyed_docs, sources, ["source_key"])
        .filter("source_no IS NOT NULL")
        .drop("source_key")
    )
    doc_offsets = running_totals(
        keyed_docs,
        ["source_no"],
        ["draw", "row_key", *carry, "size", "arrival"],
        ["size"],
    )
    spans = _split_into_blocks(doc_offsets, F.col("needed"), settings)

    mix = spans.join(
        hint_shuffle_join(schedule.slots(docs.sparkSession, n_slots, settings.stretch)),
        ["source_no", "block"],
    )
    doc_cols = ("row_key", "row_key.doc_id", "source", "weight", "epoch")
    return mix.select(
        *doc_cols,
        "start",
        "length",
        "block",
        "release",
        "deadline",
        "slot",
        "offset",
        *carry,
    )


def _source_key() -> Column:
    """Encode the source as a non-null string join key that preserves sort order."""
    return F.expr("coalesce(concat('=', source), '')").alias("source_key")


def _assign_source_weights(
    totals: DataFrame, weights: Weights | Callable[[Weights], Weights], block_size: int
) -> DataFrame:
    """Return the sources with a positive weight, stored as an exact fraction string in ``ratio``.

    Sources are collected to the driver only when ``weights`` is a custom callable.
    """
    totals = totals.withColumn(
        "blocks", F.expr(f"(total + {block_size - 1}) DIV {block_size}")
    )
    if weights is damp_large_sources:
        mean = totals.select(F.avg("blocks")).first()[0] or 1.0
        damped = F.least("blocks", F.ceil(mean * F.sqrt(F.col("blocks") / mean)))
        return totals.select(
            _source_key(), "total", damped.cast("string").alias("ratio")
        )
    if callable(weights):
        weights = weights(
            dict(totals.select("source", "blocks").orderBy("source").collect())
        )
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    weight_rows = [
        {"source": source, "ratio": str(Fraction(str(weight)))}
        for source, weight in weights.items()
        if weight
    ]
    table = pa.Table.from_pylist(
        weight_rows, pa.schema({"source": pa.string(), "ratio": pa.string()})
    )
    ratios = totals.sparkSession.createDataFrame(table).select(_source_key(), "ratio")
    return hint_shuffle_join(totals.select(_source_key(), "total")).join(
        ratios, "source_key"
    )


def _plan_mix(
    weighted_sources: DataFrame, settings: MixSettings
) -> tuple[DataFrame, Schedule, int]:
    """Return the sources (number, normalised weight, blocks needed), their schedule, and the total slot count."""
    ranked_sources = running_totals(
        weighted_sources.withColumn("n", F.lit(1).cast("long")),
        ["ratio"],
        ["source_key"],
    )
    agg_exprs = (
        F.count("*").alias("n"),
        F.min("total").alias("least"),
        F.min("source_key").alias("first"),
    )
    groups = sorted(
        ranked_sources.groupBy("ratio").agg(*agg_exprs).collect(),
        key=lambda group: group.first,
    )
    schedule, n_slots = _build_schedule(groups, settings)

    normalised_weights = [quota / schedule.period for quota in schedule.quotas]
    columns = [
        [group.ratio for group in groups],
        schedule.first_sources,
        normalised_weights,
        schedule.n_released(n_slots),
    ]
    types = {
        "ratio": pa.string(),
        "first_no": pa.int64(),
        "weight": pa.float64(),
        "needed": pa.int64(),
    }
    by_ratio = weighted_sources.sparkSession.createDataFrame(
        pa.table(dict(zip(types, columns)), pa.schema(types))
    )
    sources = ranked_sources.join(F.broadcast(by_ratio), "ratio").withColumn(
        "source_no", F.expr("first_no + n_before")
    )
    return (
        checkpoint(sources.select("source_key", "source_no", "weight", "needed")),
        schedule,
        n_slots,
    )


def _build_schedule(
    groups: Sequence[Row], settings: MixSettings
) -> tuple[Schedule, int]:
    ratios = [Fraction(group.ratio) for group in groups]
    scale = math.lcm(*(ratio.denominator for ratio in ratios))
    schedule = Schedule(
        [int(ratio * scale) for ratio in ratios], [group.n for group in groups]
    )
    available_blocks = (
        -(-settings.max_epochs * group.least // settings.block_size) for group in groups
    )
    end_slots = (
        -(-n_blocks * schedule.period // quota)
        for n_blocks, quota in zip(available_blocks, schedule.quotas)
    )
    return schedule, min(end_slots, default=0)


def _split_into_blocks(
    doc_offsets: DataFrame, blocks_needed: Column, settings: MixSettings
) -> DataFrame:
    """Repeat each source for the required number of epochs and split its documents at block boundaries."""
    block_size = settings.block_size
    epochs = F.least(
        F.ceil(blocks_needed * block_size / F.col("size_total")),
        F.lit(settings.max_epochs),
    ).cast("int")
    return (
        doc_offsets.withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs - 1)))
        .withColumn("place", F.expr("epoch * size_total + size_before"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(place DIV {block_size}, (place + size - 1) DIV {block_size}))"
            ),
        )
        .withColumn("start", F.expr(f"greatest(block * {block_size} - place, 0)"))
        .withColumn("offset", F.expr(f"greatest(place - block * {block_size}, 0)"))
        .withColumn("length", F.expr(f"least(size - start, {block_size} - offset)"))
    )


def select_mixed_documents(
    docs: DataFrame,
    weights: Weights | Callable[[Weights], Weights] = damp_large_sources,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return the full documents that start within the mix, in mix order, with all columns unchanged.

    Rows with the same id and text are not merged; each keeps its own source and other columns.
    """
    df = docs.select(
        F.struct("*").alias("row"), corpus.doc_id(), corpus.text(), "source"
    )
    metadata = F.col("row").withField("text", F.col("row.text").isNull())
    df = with_join_marks(df, metadata.cast("string"))
    join_keys = ["row_key", "mark"]
    first_spans = mix_sources(df, weights, settings=settings, carry=["mark"]).filter(
        "start = 0"
    )
    full_docs = df.select(corpus.row_key(), "mark", "row").dropDuplicates(join_keys)
    scheduled_docs = hint_shuffle_join(
        first_spans.select(*join_keys, "slot", "offset")
    ).join(full_docs, join_keys)
    return scheduled_docs.orderBy("slot", "offset").select("row.*")
