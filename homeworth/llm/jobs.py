"""Jobs that run one operator on an input table and write the result and a metrics report to a new directory.

Jobs that write ``documents.parquet`` preserve all input columns, so they can be chained. Jobs that fit a model or
build an index save it under ``model``, and skip that step when given an existing model directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.llm import saving
from homeworth.llm.exact_dedup import drop_exact_duplicates
from homeworth.llm.language_id import (
    MIN_MARGIN,
    fit_language_id_model,
    identify_languages,
)
from homeworth.llm.line_dedup import LineIndex, drop_shared_lines
from homeworth.llm.lm_scoring import score_documents
from homeworth.llm.mixing import Weights, damp_large_sources, select_mixed_documents
from homeworth.llm.neighbours import PartitionIndex
from homeworth.llm.packing import assemble_sequences, pack_pieces
from homeworth.llm.simhash import drop_near_duplicates
from homeworth.llm.token_counts import count_tokens, load_tiktoken_vocabulary
from homeworth.llm.tokenizing import ID_TYPE, token_pieces
from homeworth.llm.toxicity import fit_toxicity, score_toxicity
from homeworth.sources import storage

Report = dict[str, int | float | None]


def exact_dedup(table: DataFrame, out: str) -> Report:
    """Remove exact duplicate documents, ignoring whitespace."""
    return _publish(table, drop_exact_duplicates(table), out, "documents")


def near_dedup(
    table: DataFrame, out: str, shingle_words: int = 3, max_distance: int = 3
) -> Report:
    """Remove near-duplicates, keeping one document per connected component of similar SimHash fingerprints."""
    return _publish(
        table,
        drop_near_duplicates(table, shingle_words, max_distance),
        out,
        "documents",
    )


def line_dedup(
    table: DataFrame, out: str, model: str | None = None, min_documents: int = 5
) -> Report:
    """Remove long lines that occur in many documents, using counts from this table or a saved index."""
    if model:
        index = saving.load_line_index(table.sparkSession, model)
    else:
        index = LineIndex.build(table)
        saving.save_line_index(table.sparkSession, index, f"{out}/model")
    cleaned = drop_shared_lines(table, index, min_documents)
    return _publish(
        table,
        cleaned,
        out,
        "documents",
        lines="sum(n_lines)",
        lines_dropped="sum(n_dropped)",
    )


def languages(
    table: DataFrame, out: str, model: str | None = None, min_lead: float = MIN_MARGIN
) -> Report:
    """Predict each document's language, training on the rows with a non-null lang unless a model is given."""
    if model:
        lang_model = saving.load_language_id_model(table.sparkSession, model)
    else:
        lang_model = fit_language_id_model(table)
        saving.save_language_id_model(table.sparkSession, lang_model, f"{out}/model")
    identified = identify_languages(table, lang_model, min_lead)
    return _publish(
        table,
        identified,
        out,
        "documents",
        ambiguous="count_if(ambiguous)",
        rejected="count_if(rejected)",
    )


def toxicity(
    table: DataFrame,
    out: str,
    labels: DataFrame | None = None,
    model: str | None = None,
) -> Report:
    """Add each document's toxicity score and offending sentences, training on labels or using a saved model."""
    if (labels is None) == (model is None):
        raise ValueError("give either labels or a model")
    if model:
        scorer = saving.load_toxicity_model(table.sparkSession, model)
    else:
        scorer = fit_toxicity(table, labels)
        saving.save_toxicity_model(table.sparkSession, scorer, f"{out}/model")
    return _publish(
        table,
        score_toxicity(table, scorer),
        out,
        "documents",
        offending_sentences="sum(size(offending))",
    )


def lm_scores(
    table: DataFrame, out: str, held_out: str = "false", depth: int = 4
) -> Report:
    """Score every document with byte- and word-level language models trained on the documents not held out."""
    scores = score_documents(table, F.expr(held_out), depth)
    return _publish(
        table, scores, out, "scores", mean_bits_per_byte="avg(bits_per_byte)"
    )


def token_counts(table: DataFrame, out: str, vocabulary: str) -> Report:
    """Add each document's word count and greedy subword token count."""
    with_counts = count_tokens(table, load_tiktoken_vocabulary(vocabulary))
    return _publish(
        table,
        with_counts,
        out,
        "documents",
        words="sum(n_words)",
        tokens="sum(n_tokens)",
    )


def mix(table: DataFrame, out: str, weights: Weights | None = None) -> Report:
    """Interleave sources in target proportions by character count. Read files in name order to preserve the order."""
    return _publish(
        table,
        select_mixed_documents(
            table, damp_large_sources if weights is None else weights
        ),
        out,
        "documents",
    )


def pack(
    table: DataFrame,
    out: str,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    word_by_word: bool = False,
) -> Report:
    """Pack the documents' token ids into training sequences, recording each sequence's documents and offsets."""
    pieces = token_pieces(table, tokenizer, capacity, end_id, word_by_word)
    sequences = assemble_sequences(pack_pieces(pieces, capacity))
    length = f"length(ids) DIV {ID_TYPE.itemsize}"
    return _publish(
        table,
        sequences,
        out,
        "sequences",
        tokens=f"sum({length})",
        fill=f"avg({length}) / {capacity}",
    )


def neighbours(
    table: DataFrame,
    out: str,
    vectors: DataFrame | None = None,
    model: str | None = None,
    k: int = 20,
) -> Report:
    """Find the nearest neighbours of each query vector in the table, searching the given vectors or a saved index."""
    if (vectors is None) == (model is None):
        raise ValueError("give either vectors or a model")
    if model:
        index = saving.load_partition_index(table.sparkSession, model)
    else:
        index = PartitionIndex.build(vectors)
        saving.save_partition_index(table.sparkSession, index, f"{out}/model")
    probes, recall = index.calibrate(table, k)
    matches = index.search(table, k, probes)
    return _publish(
        table,
        matches,
        out,
        "neighbours",
        probes=str(probes),
        measured_recall=f"double({recall})",
    )


def _publish(
    table: DataFrame, result: DataFrame, out: str, name: str, **metrics: str
) -> Report:
    """Write the result, then ``report.json``. ``metrics`` are SQL aggregates evaluated on the written output."""
    spark = table.sparkSession
    path = f"{out}/{name}.parquet"
    result.write.parquet(path)
    aggregates = (
        F.expr(expr).alias(alias)
        for alias, expr in {"rows_written": "count(*)", **metrics}.items()
    )
    report = {
        "rows_read": table.count(),
        **spark.read.parquet(path).select(*aggregates).first().asDict(),
    }
    storage.write_json(spark, f"{out}/report.json", report)
    return report
