"""NumPy and Arrow steps that several operators take on a batch of texts inside a task.

A ragged array is a flat array of values and ``starts``, the n + 1 offsets of its n segments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 1024**2
# Larger chunks pay where words go through a WordMemo, which is searched once per chunk.
LARGE_CHUNK_BYTES = 12 * 1024**2
MAX_CACHE_BYTES = 48 * 1024**2


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def offsets_to_segment_ids(starts: np.ndarray) -> np.ndarray:
    """The number of the segment that each value belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each segment's sum, which depends on no other segment even in its last bit; 0 for an empty one."""
    filled = np.diff(starts) > 0
    sums = np.zeros((len(filled), *values.shape[1:]), values.dtype)
    sums[filled] = np.add.reduceat(values, starts[:-1][filled])
    return sums


def rank_within_groups(groups: np.ndarray, *order_by: np.ndarray) -> np.ndarray:
    """Each entry's place in its group, from 0; ties go to the earlier entry."""
    order = np.lexsort([*reversed(order_by), groups])
    ranks = np.empty(len(groups), np.int64)
    ranks[order] = np.arange(len(groups)) - np.searchsorted(
        groups[order], groups[order]
    )
    return ranks


def to_list_array(
    values: pa.Array | np.ndarray, owners: np.ndarray, n_lists: int
) -> pa.ListArray:
    """One list per owner from values that are sorted by owner."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_lists + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array as a ragged array, without a copy."""
    _, offsets, data = strings.buffers()
    width = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    starts = np.frombuffer(offsets, width, strings.offset + len(strings) + 1)[
        strings.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]],
        starts - starts[0],
    )


def to_byte_strings(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def chunk_spans(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Runs of whole texts of about ``chunk_bytes`` each, which bounds the arrays made per byte or word."""
    chunk_numbers = flat_bytes(texts)[1][:-1] // chunk_bytes
    cuts = [0, *(np.flatnonzero(np.diff(chunk_numbers)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in zip(cuts, cuts[1:])]


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with a ``text`` column, cut by ``chunk_spans``."""
    return (
        batch[span]
        for batch in batches
        if len(batch)
        for span in chunk_spans(batch["text"])
    )


def normalise_letters(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with a space for whatever is neither a letter nor a combining mark."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^ \pL\pM]+", " ")


class EncodedWords(NamedTuple):
    """The words of some texts as a ragged array of ``codes``, which are places in ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def sums(self, by_distinct_word: np.ndarray) -> np.ndarray:
        """Each text's sum over its words."""
        return segment_sums(by_distinct_word.take(self.codes, axis=0), self.starts)


def split_words(texts: pa.Array) -> EncodedWords:
    """Cut at ASCII white space. Work that depends only on a word can then be done once per distinct word."""
    chunks = [_split_chunk(texts[span]) for span in chunk_spans(texts)]
    if len(chunks) == 1:
        return chunks[0]
    merged = pa.concat_arrays([chunk.distinct for chunk in chunks]).dictionary_encode()
    new_codes = np.split(
        merged.indices.to_numpy(), np.cumsum([len(chunk.distinct) for chunk in chunks])
    )
    codes = np.concatenate([new[chunk.codes] for new, chunk in zip(new_codes, chunks)])
    return EncodedWords(
        merged.dictionary,
        codes,
        lengths_to_offsets(np.concatenate([np.diff(chunk.starts) for chunk in chunks])),
    )


def _split_chunk(texts: pa.Array) -> EncodedWords:
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


class WordCache:
    """A dear function of distinct words that remembers its results from one batch of a task to the next.

    It learns until it holds ``max_bytes``. The frequent words are among the first that it meets, so none is evicted.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.large_string())
        places = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        new_words = words.filter(places < 0)
        results = pa.concat_arrays([self._results, self._compute(new_words)])
        found = results.take(
            np.where(places < 0, len(self._words) + np.cumsum(places < 0) - 1, places)
        )
        if self._words.nbytes + new_words.nbytes + results.nbytes <= self._max_bytes:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return found
