"""Queries that run each operator with its production settings on a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``embeddings``
(vec_id, embedding) as Parquet. Operators that train a model hold out one fold of the documents for evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.llm import corpus
from homeworth.llm.exact_dedup import find_exact_duplicates, without_white_space
from homeworth.llm.language_id import fit_language_id_model, identify_languages
from homeworth.llm.line_dedup import LineIndex, drop_shared_lines
from homeworth.llm.lm_scoring import score_documents
from homeworth.llm.mixing import mix_sources
from homeworth.llm.neighbours import PartitionIndex
from homeworth.llm.packing import pack_pieces
from homeworth.llm.simhash import find_near_duplicates
from homeworth.llm.token_counts import count_tokens, load_tiktoken_vocabulary
from homeworth.llm.tokenizing import lower_case_and_detach_marks, token_pieces
from homeworth.llm.toxicity import fit_toxicity, score_toxicity

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7
N_NEIGHBOURS = 20


def load(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    digest = F.sha2(without_white_space(corpus.text()), 256).alias("text_sha256")
    return find_exact_duplicates(load(spark, data_dir), carry=[digest]).drop("row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training order of the documents' characters, downweighting oversized sources and repeating none."""
    return mix_sources(load(spark, data_dir)).drop("row_key")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise line deduplication per document. A long line in five or more documents is kept only in the last."""
    docs = load(spark, data_dir).select("doc_id", "text")
    deduped_df = drop_shared_lines(
        docs, LineIndex.build(docs, min_length=40), min_documents=5
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth vector id and report recall against exhaustive search."""
    vectors_df = load(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = PartitionIndex.build(vectors_df)
    probes, recall = index.calibrate(queries_df, N_NEIGHBOURS)
    metric_cols = {
        "n_partitions": F.lit(len(index.sizes)),
        "probes": F.lit(probes),
        "measured_recall": F.lit(recall),
    }
    return index.search(queries_df, N_NEIGHBOURS, probes).withColumns(metric_cols)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens using a byte-level vocabulary."""
    counts_df = count_tokens(
        load(spark, data_dir),
        load_tiktoken_vocabulary(corpus.resolve_tokenizer_path(COUNTING_VOCABULARY)),
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    components_df = find_near_duplicates(
        load(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return components_df.select("doc_id", fingerprint, "component_id", "component_size")


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum replacing its token ids."""
    tokenizer_path = corpus.resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces_df = token_pieces(
        docs,
        tokenizer_path,
        SEQUENCE_TOKENS,
        word_by_word=True,
        respell=lower_case_and_detach_marks,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout that packs all documents into as few training sequences as possible."""
    return packing_layout(load(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its number of toxic sentences and the highest-scoring one."""
    docs = load(spark, data_dir)
    held_out = corpus.in_fold(3, 1)
    model = fit_toxicity(docs, load(spark, data_dir, "labels").filter(~held_out))
    most_toxic = F.get(
        "offending",
        F.expr("int(array_position(offending.score, array_max(offending.score))) - 1"),
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_sentences",
        F.size("offending").alias("n_offending"),
        most_toxic["start"].alias("worst_start"),
        most_toxic["sentence"].alias("worst_sentence"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag ambiguous predictions."""
    docs = load(spark, data_dir)
    held_out = corpus.in_fold(5, 0)
    predictions_df = identify_languages(
        docs, fit_language_id_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under byte-level and word-level language models trained on the corpus."""
    return score_documents(load(spark, data_dir), held_out=corpus.in_fold(7, 2))
