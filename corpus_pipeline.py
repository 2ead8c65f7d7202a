"""Transform raw documents into a training sequence layout in five stages, each checkpointed to Parquet.

Every stage takes (spark, docs, sf_dir) and processes all of ``docs``. All but the last return rows of ``docs`` with
every column unchanged, including extra columns, and every stage returns an empty DataFrame for empty input.

Run it as ``spark-submit corpus_pipeline.py DATA_FOLDER OUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from homeworth.llm import queries
from homeworth.llm.exact_dedup import drop_exact_duplicates
from homeworth.llm.language_id import drop_unidentified, fit_language_id_model
from homeworth.llm.mixing import select_mixed_documents
from homeworth.llm.simhash import drop_near_duplicates
from homeworth.session import build_session
from homeworth.sources import storage


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on rows with a ``lang``; drop texts that are null, have no letters or are ambiguous."""
    return drop_unidentified(docs, fit_language_id_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace. Keep the longest, breaking ties by smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample oversized sources without replacement and interleave all sources. Null sources count as one."""
    return select_mixed_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token chunk, with its sequence and offset. A null text counts as one end token."""
    return queries.packing_layout(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the final output.

    Each stage's output is kept under ``out_dir``, by default a new directory in the cluster's shared storage.
    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    out_dir = out_dir or storage.new_work_dir(spark, "corpus")
    docs = queries.load(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = storage.run_once(
            spark,
            f"{out_dir}/{name}",
            lambda path: stage(spark, docs, sf_dir).write.parquet(path),
        )
        docs = spark.read.parquet(stage_dir)
    return docs


def count_rows_by_stage(spark: SparkSession, out_dir: str) -> dict[str, int]:
    """Return the output row count of each completed stage under ``out_dir``."""
    stage_dirs = {
        name: storage.find_finished_attempt(spark, f"{out_dir}/{name}")
        for name, _ in STAGES
    }
    return {
        name: spark.read.parquet(stage_dir).count()
        for name, stage_dir in stage_dirs.items()
        if stage_dir
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean, mix and pack a corpus, and print the rows after each stage."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "out", help="folder for the stages' tables; give it again to resume"
    )
    options = parser.parse_args(argv)
    spark = build_session()
    run(spark, options.data, options.out)
    for name, n_rows in count_rows_by_stage(spark, options.out).items():
        print(f"{name}: {n_rows}")


if __name__ == "__main__":
    main()
