"""Count greedy WordPiece tokens in linear time without materialising them (based on Song et al., 2021).

WordPiece tokenization repeatedly takes the longest token that matches the start of the remaining word. A naive
implementation rescans the word after every token. Here, each state in the vocabulary trie instead stores a failure link
to the state reached after popping the tokens matched so far, along with the number of tokens popped. Each byte is
therefore read once, and the token count is the sum of those pop counts.

A vocabulary is a collection of byte strings in which word-initial tokens are prefixed with a space.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from homeworth.llm import corpus
from homeworth.llm.arrays import (
    LARGE_CHUNK_BYTES,
    WordCache,
    to_struct_array,
    to_byte_strings,
    split_words,
)

_ROOT = 0
_FAIL_STATE = -1


def load_tiktoken_vocabulary(path: str) -> list[bytes]:
    """Load the vocabulary from a ``.tiktoken`` file. It includes all single-byte tokens, so no word is unknown."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    ]


def build_wordpiece_vocabulary(
    tokens: Iterable[str], prefix: str = "##"
) -> list[bytes]:
    """Build a vocabulary from WordPiece tokens, where ``prefix`` marks continuation subwords."""
    return [
        (
            token.removeprefix(prefix) if token.startswith(prefix) else f" {token}"
        ).encode()
        for token in tokens
    ]


class LongestMatchAutomaton:
    """Vocabulary trie with failure links and pop counts. Its size depends only on the vocabulary."""

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        children, terminal_states = [{}], set()
        for token in vocabulary:
            state = _ROOT
            for byte in token:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                state = children[state][byte]
            terminal_states.add(state)

        self._edges = {
            state << 8 | byte: child
            for state, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._failure = [_FAIL_STATE] * len(children)
        self._popped = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, state in children[parent].items():
                link = (
                    (_ROOT, 1)
                    if state in terminal_states
                    else self._inherited_link(parent, byte)
                )
                self._failure[state], self._popped[state] = link
                queue.append(state)

    def _inherited_link(self, parent: int, byte: int) -> tuple[int, int]:
        """Follow the parent's failure links until ``byte`` has a transition, counting the popped tokens."""
        state = self._failure[parent]
        popped = self._popped[parent]
        while state != _FAIL_STATE and state << 8 | byte not in self._edges:
            state, popped = self._failure[state], popped + self._popped[state]
        return self._edges.get(state << 8 | byte, _FAIL_STATE), popped

    def count(self, word: bytes) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy matching cannot tokenize it."""
        get_transition = self._edges.get
        failure = self._failure
        popped = self._popped
        state, total = _ROOT, 0
        for byte in b" " + word:
            while (child := get_transition(state << 8 | byte)) is None:
                state, total = failure[state], total + popped[state]
                if state == _FAIL_STATE:
                    return 0
            state = child
        while state > _ROOT:
            state, total = failure[state], total + popped[state]
        return total if state == _ROOT else 0


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to ``docs`` in a single pass without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts as one unknown
    token. Null and empty texts have zero counts. Rows are counted independently, regardless of id. Other columns pass
    through, and empty input returns no rows.
    """
    automaton = LongestMatchAutomaton(vocabulary)
    count_cache = WordCache(
        lambda words: pa.array(
            np.fromiter(map(automaton.count, to_byte_strings(words)), np.int64)
        )
    )

    def count_batch(texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        token_counts = count_cache(words.distinct).to_numpy()
        is_unknown = (token_counts == 0).astype(np.int64)
        return to_struct_array(
            n_words=np.diff(words.starts),
            n_tokens=words.sums(token_counts + is_unknown),
            n_unknown=words.sums(is_unknown),
        )

    return corpus.with_text_results(
        docs,
        count_batch,
        "n_words long, n_tokens long, n_unknown long",
        LARGE_CHUNK_BYTES,
    )
