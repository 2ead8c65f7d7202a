"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homeworth.llm import corpus
from homeworth.llm.arrays import (
    LARGE_CHUNK_BYTES,
    WordCache,
    to_list_array,
    to_struct_array,
    offsets_to_segment_ids,
    split_words,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 128
_SEPARATOR = "~"
# Latin-1 letters, which remain letters under any normalisation, and clause-ending punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = ".,;:!?"

PreTokenizer = Callable[[pa.Array], pa.Array]
_WordEncoder = Callable[[pa.Array], pa.ListArray]


def lower_case_and_detach_marks(words: pa.Array) -> pa.Array:
    """Lowercase words and split off trailing punctuation, so that "Word," becomes "word ,".

    This preserves the token ids for a tokenizer that lowercases and splits on punctuation. Words containing anything
    else are left unchanged because they may be case-sensitive, as special tokens are.
    """
    is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_MARKS}]*$")
    letters = pc.ascii_rtrim(words, _MARKS)
    punctuation = pc.replace_substring_regex(words, f"[^{_MARKS}]+", "")
    space = pa.scalar(" ", words.type)
    return pc.if_else(
        is_plain,
        pc.binary_join_element_wise(pc.utf8_lower(letters), punctuation, space),
        words,
    )


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    encoded = [_encode(tokenizer, text) for text in texts.to_pylist()]
    return np.concatenate(encoded), np.array([len(ids) for ids in encoded])


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return each word's token ids, batching words with a rare separator token unless one of them contains it."""
    separator_id = _encode(tokenizer, _SEPARATOR).item()
    all_ids = [np.zeros(0, ID_TYPE)]
    all_lengths = [np.zeros(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        ids = _encode(
            tokenizer,
            f" {_SEPARATOR} ".join([*batch.to_numpy(zero_copy_only=False), ""]),
        )
        word_ends = np.flatnonzero(ids == separator_id)
        if len(word_ends) == len(batch):
            ids = np.delete(ids, word_ends)
            lengths = np.diff(word_ends, prepend=-1) - 1
        else:
            ids, lengths = _encode_texts(tokenizer, batch)
        all_ids.append(ids)
        all_lengths.append(lengths)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(all_lengths)).astype(np.int32),
        np.concatenate(all_ids),
    )


def _encode_pretokenized(
    ids_of: _WordEncoder, respell: PreTokenizer, words: pa.Array
) -> pa.ListArray:
    """Pre-tokenize each word with ``respell`` and concatenate the token ids of its pre-tokens."""
    pretokens = split_words(respell(words))
    pretoken_ids = ids_of(pretokens.distinct).take(pretokens.codes)
    return pa.ListArray.from_arrays(
        pretoken_ids.offsets.take(pretokens.starts), pretoken_ids.values
    )


def _encode_word_by_word(
    ids_of: _WordEncoder, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    ids_by_word = ids_of(words.distinct)
    return ids_by_word.take(words.codes).values.to_numpy(), words.sums(
        ids_by_word.value_lengths().to_numpy()
    )


class _Encoder:
    """Encodes texts as concatenated token ids and per-text counts. The tokenizer is loaded lazily in each task."""

    def __init__(
        self, tokenizer_json: bytes, word_by_word: bool, respell: PreTokenizer | None
    ) -> None:
        self._definition = tokenizer_json
        self._word_by_word = word_by_word
        self._respell = respell
        self._encode = None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self._encode = self._encode or self._parse()
        return self._encode(texts)

    def _parse(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not self._word_by_word:
            return partial(_encode_texts, tokenizer)
        cache = WordCache(partial(_encode_words, tokenizer))
        word_encoder = (
            partial(_encode_pretokenized, cache, self._respell)
            if self._respell
            else cache
        )
        return partial(_encode_word_by_word, word_encoder)


def _split_into_pieces(
    ids: np.ndarray, doc_offsets: np.ndarray, max_length: int
) -> pa.ListArray:
    """Split each document's token ids into a list of pieces of at most ``max_length`` tokens."""
    piece_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // max_length))
    doc_idx = offsets_to_segment_ids(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    token_offsets = np.append(doc_offsets[doc_idx] + piece_idx * max_length, len(ids))
    buffers = [None, pa.py_buffer(token_offsets * ID_TYPE.itemsize), pa.py_buffer(ids)]
    id_bytes = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
        pa.binary()
    )
    pieces = to_struct_array(
        piece=piece_idx.astype(np.int32),
        start=piece_idx * max_length,
        length=np.diff(token_offsets),
        ids=id_bytes,
    )
    return to_list_array(pieces, doc_idx, len(doc_offsets) - 1)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    eos_token_id: int = 0,
    word_by_word: bool = False,
    respell: PreTokenizer | None = None,
) -> DataFrame:
    """Tokenize documents into (doc_id, piece, start, length, ids) rows, with ``ids`` stored as little-endian uint32.

    Each text is encoded without added special tokens and terminated with ``eos_token_id``, so a null or empty text
    yields a single one-token piece. Only documents longer than ``max_length`` tokens are split, into full-length pieces
    and a remainder. Rows are tokenized independently, regardless of id. Other columns are ignored, and empty input
    returns no rows.

    Set ``word_by_word`` if the tokenizer discards whitespace and never uses context across it. Each distinct word is
    then tokenized about once per task, producing the same ids several times faster. ``respell`` further improves the
    cache hit rate by normalising words to a common form, and must not change their token ids.
    """
    encode = _Encoder(Path(tokenizer_path).read_bytes(), word_by_word, respell)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids, lengths = encode(texts)
        return _split_into_pieces(
            np.insert(ids, np.cumsum(lengths), eos_token_id),
            lengths_to_offsets(lengths + 1),
            max_length,
        )

    return_type = (
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    )
    return docs.select(
        corpus.doc_id(),
        F.inline(
            corpus.apply_text_udf(
                tokenize_batch, return_type, chunk_bytes=LARGE_CHUNK_BYTES
            )
        ),
    )
