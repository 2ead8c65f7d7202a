"""Save and load fitted models and indexes, so that later batch or streaming jobs can reuse them.

A directory is never overwritten. The manifest is written last, so partial output from an interrupted job fails to load.
Nothing is pickled: artifacts are stored as JSON, Parquet and NumPy arrays.
"""

from __future__ import annotations

import io
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from homeworth.llm.language_id import LanguageIdModel
from homeworth.llm.line_dedup import LineIndex
from homeworth.llm.neighbours import IndexSettings, PartitionIndex
from homeworth.llm.routing import Router
from homeworth.llm.toxicity import ToxicityModel
from homeworth.sources import storage

_FORMAT_VERSION = 1


def save_language_id_model(
    spark: SparkSession, model: LanguageIdModel, directory: str
) -> None:
    _write_arrays(
        spark,
        directory,
        codewords=model.codewords,
        weights=model.weights,
        loss_weights=model.loss_weights,
    )
    _write_manifest(spark, directory, "language code", languages=model.languages)


def load_language_id_model(spark: SparkSession, directory: str) -> LanguageIdModel:
    manifest = _read_manifest(spark, directory, "language code")
    return LanguageIdModel(
        tuple(manifest["languages"]), **_read_arrays(spark, directory)
    )


def save_toxicity_model(
    spark: SparkSession, model: ToxicityModel, directory: str
) -> None:
    """Save the model as a human-readable manifest of cues and weights, so that what it flags can be inspected."""
    cue_weights = dict(zip(model.cues.to_pylist(), model.weights.tolist()))
    _write_manifest(
        spark, directory, "toxicity model", bias=model.bias, cues=cue_weights
    )


def load_toxicity_model(spark: SparkSession, directory: str) -> ToxicityModel:
    manifest = _read_manifest(spark, directory, "toxicity model")
    cue_weights = manifest["cues"]
    return ToxicityModel(
        pa.array(list(cue_weights), pa.string()),
        np.array(list(cue_weights.values()), float),
        manifest["bias"],
    )


def save_line_index(spark: SparkSession, index: LineIndex, directory: str) -> None:
    index.shards.write.parquet(f"{directory}/shards.parquet")
    _write_manifest(
        spark,
        directory,
        "line index",
        n_shards=index.n_shards,
        min_length=index.min_length,
    )


def load_line_index(spark: SparkSession, directory: str) -> LineIndex:
    manifest = _read_manifest(spark, directory, "line index")
    return LineIndex(
        spark.read.parquet(f"{directory}/shards.parquet"),
        manifest["n_shards"],
        manifest["min_length"],
    )


def save_partition_index(
    spark: SparkSession, index: PartitionIndex, directory: str
) -> None:
    index.rows.write.parquet(f"{directory}/vectors.parquet")
    _write_arrays(spark, directory, sizes=index.sizes, **index.router._asdict())
    _write_manifest(
        spark, directory, "partition index", settings=asdict(index.settings)
    )


def load_partition_index(spark: SparkSession, directory: str) -> PartitionIndex:
    settings = IndexSettings(
        **_read_manifest(spark, directory, "partition index")["settings"]
    )
    arrays = _read_arrays(spark, directory)
    sizes = arrays.pop("sizes")
    return PartitionIndex(
        spark.read.parquet(f"{directory}/vectors.parquet"),
        Router(**arrays),
        sizes,
        settings,
    )


def _write_manifest(
    spark: SparkSession, directory: str, kind: str, **entries: object
) -> None:
    storage.write_json(
        spark,
        f"{directory}/manifest.json",
        {"kind": kind, "format": _FORMAT_VERSION, **entries},
    )


def _read_manifest(spark: SparkSession, directory: str, kind: str) -> dict:
    path = f"{directory}/manifest.json"
    manifest = storage.read_json(spark, path) if storage.exists(spark, path) else {}
    if (manifest.get("kind"), manifest.get("format")) != (kind, _FORMAT_VERSION):
        raise ValueError(
            f"{directory} holds no finished {kind} of format {_FORMAT_VERSION}"
        )
    return manifest


def _write_arrays(spark: SparkSession, directory: str, **arrays: np.ndarray) -> None:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    storage.write_bytes(spark, f"{directory}/arrays.npz", buffer.getvalue())


def _read_arrays(spark: SparkSession, directory: str) -> dict[str, np.ndarray]:
    with np.load(
        io.BytesIO(storage.read_bytes(spark, f"{directory}/arrays.npz"))
    ) as arrays:
        return dict(arrays)
