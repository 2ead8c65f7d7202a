"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword of +1/-1 values, and each codeword position has a logistic classifier over hashed n-grams.
Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects the codeword nearest to a text's margins: the
distance is the logistic loss of each margin against the codeword's sign, weighted by that classifier's validation
accuracy for that language. A text that is almost equally close to its two nearest codewords is flagged as ambiguous.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.llm import corpus
from homeworth.llm.arrays import (
    to_struct_array,
    flat_bytes,
    normalise_letters,
    offsets_to_segment_ids,
    split_words,
    lengths_to_offsets,
)
from homeworth.llm.examples import SampleBounds, select_candidates, sample_examples

UNDETERMINED = "und"
LANGUAGE_SAMPLE = SampleBounds(max_documents=4000, max_bytes=16 * 1024**2)
MIN_MARGIN = 0.1

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
# N-grams use about 50 times as much memory as the source text, so decode in small chunks.
_CHUNK_BYTES = 512 * 1024
# Margins are summed n-gram weights per this many bytes. It is also added to the length, shrinking short texts' margins.
_UNIT_BYTES = 8
_EXHAUSTIVE_CODE_LANGUAGES = 5
_CODE_TRIALS = 100
_SNIPPET_WORDS = 6
_SNIPPET_WORD_LETTERS = 32
_VALIDATION_EVERY = 8
_VALIDATION_SNIPPETS = 20_000
_STEPS = 250
_SNIPPETS_PER_STEP = 256
_LEARNING_RATE = 0.3
_FIELDS = "lang_pred string, score double, runner_up string, ambiguous boolean, rejected boolean"


def make_codewords(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build a (languages, classifiers) sign matrix: an exhaustive code for a few languages, otherwise a random code.

    The random code is the candidate with the largest minimum Hamming distance between codewords.
    """
    if n_languages <= _EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        2 * (np.arange(n_languages) % 2)[:, None] - 1,
        math.ceil(6 * math.log2(n_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(_CODE_TRIALS))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every byte n-gram, padding each word with a space at both ends."""
    data, offsets = flat_bytes(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
    word_ids = offsets_to_segment_ids(offsets)
    grams = np.zeros(len(data), np.uint64)
    gram_word_ids, buckets = [], []
    for shift in range(min(_MAX_NGRAM_LENGTH, len(data) + 1)):
        grams = grams[: len(data) - shift] << 8 | data[shift:]
        within_word = word_ids[: len(grams)] == word_ids[shift:]
        gram_word_ids.append(word_ids[shift:][within_word])
        buckets.append(
            (grams[within_word] * np.uint64(0x9E3779B97F4A7C15)) >> (64 - _BUCKET_BITS)
        )
    return np.concatenate(gram_word_ids), np.concatenate(buckets).astype(np.intp)


class _NgramFeatures:
    """N-gram frequencies of texts normalised to lowercase letters, as a linear map factored through distinct words."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(texts)
        self.word_of_gram, self.buckets = _hash_ngrams(self.words.distinct)
        n_bytes = self.words.sums(
            pc.binary_length(self.words.distinct).to_numpy().astype(np.int64)
        )
        self.scale = _UNIT_BYTES / (n_bytes + _UNIT_BYTES)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the (texts, classifiers) matrix of margins."""
        word_scores = np.empty((len(self.words.distinct), len(weights)))
        for column, classifier_weights in zip(word_scores.T, weights):
            column[:] = np.bincount(
                self.word_of_gram, classifier_weights[self.buckets], len(column)
            )
        return self.words.sums(word_scores) * self.scale[:, None]

    def gradient(self, margin_grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate ``margin_grads``, returning the active buckets and their (classifiers, buckets) gradient."""
        active_buckets, bucket_idx = np.unique(self.buckets, return_inverse=True)
        token_grads = (margin_grads * self.scale[:, None])[
            offsets_to_segment_ids(self.words.starts)
        ]
        word_grads = (
            np.bincount(self.words.codes, column, len(self.words.distinct))
            for column in token_grads.T
        )
        return active_buckets, np.array(
            [
                np.bincount(bucket_idx, column[self.word_of_gram])
                for column in word_grads
            ]
        )


@dataclass(frozen=True, eq=False)
class LanguageIdModel:
    """A fitted ECOC model. Its size depends only on the number of languages, at one megabyte per classifier."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    loss_weights: np.ndarray

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the (texts, languages) matrix of weighted losses."""
        return sum(
            np.einsum(
                "tc,lc->tl",
                np.logaddexp(0, -sign * margins),
                self.loss_weights * (self.codewords == sign),
            )
            for sign in (1, -1)
        )

    def decode(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        distances = self.distances(
            _NgramFeatures(normalise_letters(texts)).margins(self.weights)
        )
        # Two codewords differ in about half their positions, so twice their loss difference is a mean log-odds.
        odds = np.exp(
            2 * (distances.min(axis=1, keepdims=True, initial=np.inf) - distances)
        )
        probs = odds / odds.sum(axis=1, keepdims=True) * has_letter[:, None]
        # Prepend two zero columns so that a missing first or second choice falls back to 'undetermined'.
        probs = np.hstack([np.zeros((len(texts), 2)), probs])
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
        top_two = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        best_prob, second_prob = np.take_along_axis(probs, top_two, axis=1).T
        ambiguous = (best_prob > 0) & (best_prob - second_prob < min_margin)
        return to_struct_array(
            lang_pred=labels.take(top_two[:, 0]),
            score=best_prob,
            runner_up=labels.take(top_two[:, 1]),
            ambiguous=ambiguous,
            rejected=ambiguous | ~has_letter,
        )


def fit_language_id_model(
    docs: DataFrame, bounds: SampleBounds = LANGUAGE_SAMPLE
) -> LanguageIdModel:
    """Train on ``text`` and ``lang`` of a sample within ``bounds``, excluding null languages and texts with no letters.

    The examples are split into snippets of a few words, so that the classifiers also work on short texts.
    """
    docs_with_letters = docs.filter(corpus.text().rlike(r"\p{L}"))
    labelled = select_candidates(
        docs_with_letters, F.col("lang").cast("string").alias("label")
    )
    snippets = corpus.apply_text_udf(_split_snippets, "array<string>").alias("snippets")
    examples = sample_examples(docs, labelled, bounds).select(
        "example", "label", snippets
    )
    model = _fit_model(
        examples.toArrow().sort_by("example"), np.random.default_rng(bounds.seed)
    )
    pa.default_memory_pool().release_unused()
    return model


def _fit_model(examples: pa.Table, rng: np.random.Generator) -> LanguageIdModel:
    languages, language_ids = np.unique(
        examples["label"].to_numpy(), return_inverse=True
    )
    codewords = make_codewords(len(languages), rng)
    if len(languages) < 2:
        return LanguageIdModel(
            tuple(languages), codewords, np.zeros((0, 0)), np.zeros(codewords.shape)
        )

    snippet_lists = examples["snippets"].combine_chunks()
    snippets = snippet_lists.flatten()
    labels = language_ids[snippet_lists.value_parent_indices().to_numpy()]
    # Never hold out a language's first snippet, so that even the rarest language has training data.
    is_held_out = np.arange(len(labels)) % _VALIDATION_EVERY == 0
    is_held_out[np.unique(labels, return_index=True)[1]] = False
    weights = _fit_classifiers(
        snippets.filter(~is_held_out), labels[~is_held_out], codewords, rng
    )

    validation_idx = rng.permutation(np.flatnonzero(is_held_out))[:_VALIDATION_SNIPPETS]
    n_correct = np.ones(codewords.shape)
    for batch in np.array_split(
        validation_idx, len(validation_idx) // _SNIPPETS_PER_STEP + 1
    ):
        margins = _NgramFeatures(snippets.take(batch)).margins(weights)
        np.add.at(n_correct, labels[batch], margins * codewords[labels[batch]] > 0)
    return LanguageIdModel(
        tuple(languages),
        codewords,
        weights,
        n_correct / n_correct.sum(axis=1, keepdims=True),
    )


def _split_snippets(texts: pa.Array) -> pa.ListArray:
    """Split each text into consecutive, non-overlapping snippets of a few words.

    Very long words are also split, so that scripts without spaces still produce short snippets.
    """
    long_word_pattern = f"[^ ]{{{_SNIPPET_WORD_LETTERS}}}"
    words = split_words(
        pc.replace_substring_regex(normalise_letters(texts), long_word_pattern, r"\0 ")
    )
    starts_by_text = [
        np.arange(start, stop, _SNIPPET_WORDS)
        for start, stop in zip(words.starts, words.starts[1:])
    ]
    offsets = np.concatenate([*starts_by_text, words.starts[-1:]]).astype(np.int32)
    snippets = pa.ListArray.from_arrays(
        offsets, words.distinct.cast(pa.string()).take(words.codes)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(starts) for starts in starts_by_text]).astype(np.int32),
        pc.binary_join(snippets, " "),
    )


def _fit_classifiers(
    snippets: pa.Array,
    labels: np.ndarray,
    codewords: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit one logistic regression per codeword position with Adagrad, sampling languages uniformly."""
    weights = np.zeros((codewords.shape[1], 2**_BUCKET_BITS), np.float32)
    sum_sq_grads = np.full_like(weights, 1e-2)
    sorted_idx = np.argsort(labels, kind="stable")
    counts = np.bincount(labels)
    offsets = np.cumsum(counts) - counts
    for _ in range(_STEPS):
        batch_labels = rng.choice(
            np.flatnonzero(counts), max(_SNIPPETS_PER_STEP, 16 * len(counts))
        )
        features = _NgramFeatures(
            snippets.take(
                sorted_idx[offsets[batch_labels] + rng.integers(counts[batch_labels])]
            )
        )
        signs = codewords[batch_labels]
        buckets, gradient = features.gradient(
            -signs * np.exp(-np.logaddexp(0, signs * features.margins(weights)))
        )
        sum_sq_grads[:, buckets] += gradient**2
        weights[:, buckets] -= (
            _LEARNING_RATE * gradient / np.sqrt(sum_sq_grads[:, buckets])
        )
    return weights


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``runner_up``, ``ambiguous`` and ``rejected`` columns, using only the text.

    ``score`` is the top language's probability, from 0 to 1, with ties broken alphabetically. A text is ambiguous if
    its score exceeds the runner-up's by less than ``min_margin``. A text with no letters, including null or empty text,
    is labelled 'und' with score 0. Both cases are rejected. A model with no languages labels every text 'und' and none
    ambiguous. Rows are classified independently, other columns pass through, and an empty input returns no rows.
    """
    return corpus.with_text_results(
        docs, lambda texts: model.decode(texts, min_margin), _FIELDS, _CHUNK_BYTES
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageIdModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, leaving all columns unchanged."""

    def is_rejected(texts: pa.Array) -> pa.Array:
        return model.decode(texts, min_margin).field("rejected")

    return docs.filter(
        ~corpus.apply_text_udf(is_rejected, "boolean", chunk_bytes=_CHUNK_BYTES)
    )
