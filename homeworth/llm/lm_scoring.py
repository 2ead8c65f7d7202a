"""Score documents with a context-tree-weighting byte model and an add-one-smoothed unigram baseline.

Both models are built from counts over all training documents, grow with the corpus, and are never collected or
broadcast. They share one lookup table with 64-bit keys: a byte n-gram is encoded directly, and a word is keyed by its
hash with the sign bit set.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from homeworth.llm import corpus
from homeworth.llm.arrays import (
    to_byte_strings,
    flat_bytes,
    segment_sums,
    split_words,
    iter_text_chunks,
)
from homeworth.llm.block_lookup import LookupFn, LookupSizes, map_with_lookup
from homeworth.llm.context_tree import MAX_DEPTH, SHARED_LEVELS, byte_log_probabilities
from homeworth.llm.repeats import DuplicateCollapser
from homeworth.sources.storage import checkpoint

_SIGN_BIT = np.int64(-(2**63))
_END_TOKEN = np.array([-1])
_END_BYTE = "\n"
_SUMS_SCHEMA = (
    "doc_id long, held_out boolean, repeats long,"
    " n_tokens long, n_known long, log_counts double, score double, n_bytes long"
)


class _NormalisedTexts:
    """Texts normalised for both models: A-Z lowercased and words separated by single spaces."""

    def __init__(self, texts: pa.Array, depth: int) -> None:
        texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
        self.words = split_words(texts)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, to_byte_strings(self.words.distinct)), np.uint64
        )
        self.word_keys = hashes.view(np.int64) | _SIGN_BIT

        # Left-pad each text with end bytes to provide context for its first bytes.
        normalised = pc.binary_join(pc.ascii_split_whitespace(texts), " ")
        data, offsets = flat_bytes(
            pc.binary_join_element_wise(_END_BYTE * depth, normalised, _END_BYTE, "")
        )
        byte_windows = np.ndarray(
            len(data), ">u8", np.append(data, np.zeros(7, np.uint8)), strides=(1,)
        )
        within_text = np.ones(len(data), bool)
        within_text[offsets[1:, None] - np.arange(1, depth + 1)] = False
        self.grams = (byte_windows >> (8 * (7 - depth)))[within_text].view(np.int64)
        self.gram_starts = offsets - depth * np.arange(len(offsets))

    def keys(self) -> np.ndarray:
        return np.concatenate(
            [pc.unique(self.grams).to_numpy(), self.word_keys, _END_TOKEN]
        )


def _count_keys(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield training counts per chunk. N-grams only in held-out texts get count 0, so they still get a probability."""
    for chunk in iter_text_chunks(batches):
        normalised = _NormalisedTexts(chunk["text"], depth)
        is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)
        gram_codes, grams = pd.factorize(
            normalised.grams, size_hint=len(normalised.grams) // 16
        )
        gram_counts = np.bincount(
            gram_codes[np.repeat(is_train, np.diff(normalised.gram_starts))],
            minlength=len(grams),
        )
        word_counts = np.bincount(
            normalised.words.codes[
                np.repeat(is_train, np.diff(normalised.words.starts))
            ]
        )
        seen_codes = np.flatnonzero(word_counts)
        keys = np.concatenate([grams, normalised.word_keys[seen_codes], _END_TOKEN])
        yield pa.record_batch(
            {
                "key": keys,
                "n": np.concatenate(
                    [gram_counts, word_counts[seen_codes], [is_train.sum()]]
                ),
            }
        )


def _score_chunk(
    chunk: pa.RecordBatch, look_up: LookupFn, depth: int
) -> pa.RecordBatch:
    normalised = _NormalisedTexts(chunk["text"], depth)
    words = normalised.words
    word_counts = look_up(normalised.word_keys)
    end_count = look_up(_END_TOKEN)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "held_out": chunk["held_out"],
            "repeats": chunk["repeats"],
            "n_tokens": np.diff(words.starts) + 1,
            "n_known": words.sums((word_counts > 0).astype(np.int64)) + (end_count > 0),
            "log_counts": words.sums(np.log10(word_counts + 1))
            + np.log10(end_count + 1),
            "score": segment_sums(look_up(normalised.grams), normalised.gram_starts),
            "n_bytes": np.diff(normalised.gram_starts),
        }
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    sizes: LookupSizes = LookupSizes(),
) -> DataFrame:
    """Train on the documents that are not ``held_out`` and score all documents, using ``depth`` bytes of context.

    Returns one row per document: doc_id, held_out, n_tokens (words plus one end token), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under the word model), score (log10 probability under the
    byte model), and bits_per_byte (code length per byte, including the end byte). Scoring updates neither model.

    Null or empty text is scored as just the end marker. A null ``held_out`` is treated as false. With no training
    documents, each input bit has a code length of one bit and ``base_score`` is 0. Duplicate rows and rows with null
    ids are treated like any other row, other columns are ignored, and empty input returns no rows.
    """
    if not SHARED_LEVELS <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between {SHARED_LEVELS} and {MAX_DEPTH}")
    texts = docs.select(
        corpus.doc_id(),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        corpus.text(),
    )
    partial_counts = texts.select("held_out", "text").mapInArrow(
        partial(_count_keys, depth=depth), "key long, n long"
    )
    counts = checkpoint(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))

    token_counts = counts.where("key < 0 AND n > 0")
    vocab_size, n_train_tokens = token_counts.selectExpr(
        "count(*)", "coalesce(sum(n), 0)"
    ).first()
    gram_log_probs = byte_log_probabilities(
        counts.where("key >= 0").toDF("gram", "n"), depth, sizes.shard_rows
    )
    lookup_table = token_counts.selectExpr("key", "double(n) AS value").union(
        checkpoint(gram_log_probs)
    )

    collapser = DuplicateCollapser(docs)
    score_fn = partial(_score_chunk, depth=depth)
    sums = map_with_lookup(
        collapser.fold(texts),
        lookup_table,
        lambda batch: _NormalisedTexts(batch, depth).keys(),
        score_fn,
        _SUMS_SCHEMA,
        sizes,
    )
    return collapser.unfold(sums).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * math.log10(n_train_tokens + vocab_size + 1)
        ).alias("base_score"),
        "score",
        (-F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )
