"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

A sentence's probability is a logistic function of its cues, which are word and stem features. A document's probability
is the noisy-OR of its sentences, 1 - prod(1 - p). Only documents are labelled, but maximising their likelihood
attributes toxicity to individual sentences, which the model can then report.

Spark counts the cues in the training examples and encodes each example as cue indices. Every cue that occurs in at
least two toxic examples is fitted, and further feature selection is left to the L1 penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.llm import corpus
from homeworth.llm.arrays import (
    EncodedWords,
    to_list_array,
    to_struct_array,
    flat_bytes,
    normalise_letters,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
    lengths_to_offsets,
    iter_text_chunks,
)
from homeworth.llm.descent import Adam
from homeworth.llm.examples import SampleBounds, select_candidates, sample_examples
from homeworth.operators.joins import hint_shuffle_join
from homeworth.sources.storage import checkpoint

TOXICITY_SAMPLE = SampleBounds(max_documents=12_000, max_bytes=64 * 1024**2)

_STEM_LENGTHS = range(4, 9)
_SENTENCES_PER_BLOCK = 2**14
_THREADS = 4
_STEPS = 400
_LEARNING_RATE = 0.2
_CUE_PENALTY = 0.3
_HIDDEN_SHARE = 0.5
_INITIAL_HIDDEN_HAZARD = 0.05
_BIAS_PRIOR = -7.0
_FIELDS = "score double, n_sentences long, offending array<struct<start: bigint, score: double, sentence: string>>"


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a ragged array of sentences, before each newline and each space that follows . ! or ?"""
    data, text_offsets = flat_bytes(texts)
    after_terminator = (
        (data[:-1] == ord(".")) | (data[:-1] == ord("!")) | (data[:-1] == ord("?"))
    )
    boundaries = np.union1d(
        text_offsets,
        np.flatnonzero(
            (data[1:] == ord("\n")) | after_terminator & (data[1:] == ord(" "))
        )
        + 1,
    )
    sentences = pa.Array.from_buffers(
        pa.large_string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return sentences.cast(pa.string()), np.searchsorted(boundaries, text_offsets)


def _extract_cues(words: pa.Array) -> list[pa.Array]:
    """Return each word with a trailing space, plus its prefix stems, which are null where the word is too short."""
    words = words.cast(pa.string())
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(
            pc.greater_equal(lengths, n), pc.utf8_slice_codeunits(words, 0, n), None
        )
        for n in _STEM_LENGTHS
    )
    return [pc.binary_join_element_wise(words, " ", ""), *stems]


def _find_cue_occurrences(
    words: EncodedWords, cue_indices: Iterable[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text, cue) index pairs, given the nullable cue indices of each distinct word."""
    word_cues = np.column_stack(
        [indices.fill_null(-1).to_numpy() for indices in cue_indices]
    )
    token_indices = np.flatnonzero((word_cues >= 0).any(axis=1)[words.codes])
    token_cues = word_cues[words.codes[token_indices]]
    text_indices = np.searchsorted(words.starts, token_indices, side="right") - 1
    pairs = np.sort((text_indices[:, None] << 32 | token_cues)[token_cues >= 0])
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


class _SentenceBags:
    """Texts represented as bags of sentences, with a (sentence, cue) index pair for each known cue in a sentence."""

    def __init__(self, texts: pa.Array, cues: pa.Array) -> None:
        self.sentences, self.starts = _split_sentences(texts)
        self.text_of = offsets_to_segment_ids(self.starts)
        words = split_words(normalise_letters(self.sentences))
        self.has_words = np.diff(words.starts) > 0
        self.sizes = segment_sums(self.has_words.astype(np.int64), self.starts)
        self.sentence_no, self.cue_no = _find_cue_occurrences(
            words, (pc.index_in(c, cues) for c in _extract_cues(words.distinct))
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sentence-level logistic model: the log-odds are the bias plus a non-negative weight for each cue present."""

    cues: pa.Array
    weights: np.ndarray
    bias: float

    def judge(self, texts: pa.Array, min_sentence_score: float) -> pa.StructArray:
        bags = _SentenceBags(texts, self.cues)
        log_odds = self.bias + np.bincount(
            bags.sentence_no, self.weights[bags.cue_no], len(bags.sentences)
        )
        hazards = np.logaddexp(0, log_odds) * bags.has_words
        scores = -np.expm1(-hazards)
        flagged = np.flatnonzero((scores >= min_sentence_score) & bags.has_words)
        char_offsets = lengths_to_offsets(pc.utf8_length(bags.sentences).to_numpy())
        ends = (
            char_offsets[flagged + 1] - char_offsets[bags.starts[bags.text_of[flagged]]]
        )
        excerpts = pc.ascii_ltrim_whitespace(bags.sentences.take(flagged))
        offending = to_struct_array(
            start=ends - pc.utf8_length(excerpts).to_numpy(),
            score=scores[flagged],
            sentence=excerpts,
        )
        return to_struct_array(
            score=np.abs(np.expm1(-segment_sums(hazards, bags.starts))),
            n_sentences=bags.sizes,
            offending=to_list_array(offending, bags.text_of[flagged], len(texts)),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds = TOXICITY_SAMPLE
) -> ToxicityModel:
    """Fit a model on a sample, limited by ``bounds``, of the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Null labels and null ids are ignored, and a document with several labels is toxic if any of them is 1. Unless both
    classes are present, no cues are selected and a text's score depends only on its sentence count.
    """
    doc_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy(
        corpus.doc_id()
    )
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int")).alias("label"))
    labelled = select_candidates(docs, corpus.doc_id()).join(
        hint_shuffle_join(doc_labels), "doc_id"
    )
    examples = checkpoint(sample_examples(docs, labelled, bounds))
    cues = _select_cues(examples)

    def encode_cues(texts: pa.Array) -> pa.StructArray:
        bags = _SentenceBags(texts, cues)
        sentence_indices, n_cues = np.unique(bags.sentence_no, return_counts=True)
        return to_struct_array(
            n_sentences=bags.sizes,
            n_cues=to_list_array(
                pa.array(n_cues, pa.int32()), bags.text_of[sentence_indices], len(texts)
            ),
            cues=to_list_array(
                pa.array(bags.cue_no, pa.int32()),
                bags.text_of[bags.sentence_no],
                len(texts),
            ),
        )

    encoded = corpus.with_text_results(
        examples, encode_cues, "n_sentences long, n_cues array<int>, cues array<int>"
    )
    bags = encoded.drop("text").filter("n_sentences > 0").toArrow().sort_by("example")
    weights, bias = _fit_noisy_or(bags, len(cues), bounds.seed)
    return ToxicityModel(cues.filter(weights > 0), weights[weights > 0], bias)


def _count_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = split_words(normalise_letters(chunk["text"]))
        for cue_array in _extract_cues(words.distinct):
            cues = cue_array.dictionary_encode()
            _, cue_indices = _find_cue_occurrences(words, [cues.indices])
            yield pa.record_batch(
                {
                    "cue": cues.dictionary,
                    "n": np.bincount(cue_indices, minlength=len(cues.dictionary)),
                }
            )


def _select_cues(examples: DataFrame) -> pa.Array:
    """Return the cues found in at least two toxic examples, or no cues if there are no non-toxic examples."""
    if examples.filter("label = 0").isEmpty():
        return pa.array([], pa.string())
    partial_counts = (
        examples.filter("label = 1")
        .select("text")
        .mapInArrow(_count_cues, "cue string, n long")
    )
    frequent_cues = (
        partial_counts.groupBy("cue").agg(F.sum("n").alias("n")).filter("n >= 2")
    )
    return frequent_cues.toArrow()["cue"].combine_chunks().cast(pa.string()).sort()


class _IncidenceMatrix:
    """Sparse sentence-by-cue incidence matrix. Each block of sentences stores uint16 row indices grouped by cue."""

    def __init__(
        self, cues_per_sentence: np.ndarray, cues: np.ndarray, n_cues: int
    ) -> None:
        self.n_sentences = len(cues_per_sentence)
        self.n_cues = n_cues
        self.blocks = []
        offsets = lengths_to_offsets(cues_per_sentence)
        for start in range(0, self.n_sentences, _SENTENCES_PER_BLOCK):
            block = slice(start, min(start + _SENTENCES_PER_BLOCK, self.n_sentences))
            block_cues = cues[offsets[start] : offsets[block.stop]]
            sentences = np.repeat(
                np.arange(block.stop - start, dtype=np.uint16), cues_per_sentence[block]
            )
            unique_cues, counts = np.unique(block_cues, return_counts=True)
            self.blocks.append(
                (
                    block,
                    unique_cues,
                    lengths_to_offsets(counts),
                    sentences[np.argsort(block_cues, kind="stable")],
                )
            )

    def sum_by_sentence(self, cue_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.n_sentences)
        for block, unique_cues, offsets, sentences in self.blocks:
            nonzero = np.flatnonzero(cue_values[unique_cues])
            counts = offsets[nonzero + 1] - offsets[nonzero]
            indices = np.repeat(
                offsets[nonzero + 1] - counts.cumsum(), counts
            ) + np.arange(counts.sum())
            sums[block] = np.bincount(
                sentences[indices],
                np.repeat(cue_values[unique_cues[nonzero]], counts),
                len(sums[block]),
            )
        return sums

    def sum_by_cue(self, sentence_values: np.ndarray) -> np.ndarray:
        def sum_block(block, unique_cues, offsets, sentences):
            return unique_cues, np.add.reduceat(
                sentence_values[block].take(sentences), offsets[:-1]
            )

        sums = np.zeros(self.n_cues)
        with ThreadPoolExecutor(_THREADS) as pool:
            for unique_cues, block_sums in pool.map(sum_block, *zip(*self.blocks)):
                sums[unique_cues] += block_sums
        return sums


def _fit_noisy_or(bags: pa.Table, n_cues: int, seed: int) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by maximising the likelihood of the bag labels, with an L1 penalty on the weights.

    A sentence's hazard is -log(1 - p), so a bag's hazard is the sum over its sentences. The penalty is warmed up:
    all sentences initially score the same, and the full penalty would keep every weight at zero. Each step applies 50%
    dropout to the sentences with cues, so that frequent insults don't explain away rarer ones that co-occur with them.
    A fitted hazard is added to every bag to account for the dropped sentences, so that their toxicity is not attributed
    to harmless words.
    """
    cues_per_sentence, cues = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("n_cues", "cues")
    )
    incidence = _IncidenceMatrix(cues_per_sentence, cues, n_cues)
    bag_indices = pc.list_parent_indices(bags["n_cues"]).to_numpy()
    n_without_cues = bags["n_sentences"].to_numpy() - np.bincount(
        bag_indices, minlength=len(bags)
    )
    is_toxic = bags["label"].to_numpy() == 1
    sample_weights = bags["weight"].to_numpy()
    importance = sample_weights / sample_weights.min(initial=np.inf)

    weights = np.zeros(n_cues)
    bias = _BIAS_PRIOR
    optimizer = Adam(_LEARNING_RATE)
    dropout_hazard = _INITIAL_HIDDEN_HAZARD
    rng = np.random.default_rng(seed)
    for step in range(_STEPS):
        keep_mask = rng.random(len(cues_per_sentence)) >= _HIDDEN_SHARE
        hazards = keep_mask * np.logaddexp(0, bias + incidence.sum_by_sentence(weights))
        base_hazard = np.logaddexp(0, bias)
        totals = (
            np.bincount(bag_indices, hazards, len(bags))
            + n_without_cues * base_hazard
            + dropout_hazard
        )
        grad_totals = importance * np.where(
            is_toxic, np.exp(-totals) / np.expm1(-totals), 1.0
        )
        grad_log_odds = -grad_totals[bag_indices] * np.expm1(-hazards)
        grad_bias = (
            grad_log_odds.sum()
            - (grad_totals * n_without_cues).sum() * np.expm1(-base_hazard)
            + bias
            - _BIAS_PRIOR
        )
        grad_weights = incidence.sum_by_cue(grad_log_odds) + _CUE_PENALTY * min(
            1.0, 4 * step / _STEPS
        )
        update = optimizer.step(
            np.append([grad_bias, grad_totals.sum() * dropout_hazard], grad_weights)
        )
        bias = bias + float(update[0])
        dropout_hazard = dropout_hazard * np.exp(update[1])
        weights = np.maximum(weights + update[2:], 0)
    return weights, bias


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Add ``score``, ``n_sentences`` and ``offending`` to ``docs``, using only the text and without a shuffle.

    ``offending`` lists, in order, the sentences that score at least ``min_sentence_score``, each with its start offset
    in code points. A sentence must contain a letter, so null and empty texts score 0. Rows are scored independently;
    other columns pass through, and an empty input returns no rows.
    """
    return corpus.with_text_results(
        docs, lambda texts: model.judge(texts, min_sentence_score), _FIELDS
    )
