"""Linear-time WordPiece token counting without materializing the tokens.

Implements the longest-match automaton of Song et al., "Fast WordPiece Tokenization" (2021): a
vocabulary trie whose failure links record how many pieces are emitted on a character mismatch.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column

from larder.llm.arrays import lengths_to_offsets
from larder.llm.texts import map_texts, split_on_whitespace

_FIRST, _LATER = 0, 1
_NO_LINK = -1
# Prefixes that mark continuation pieces (WordPiece) and word-initial pieces (SentencePiece).
_CONTINUATION_MARK, _START_MARK = "##", "▁"


class WordPieceTokenizer:
    """Greedy longest-match tokenizer: one word-initial piece, followed by continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuations: Iterable[str]
    ) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._add(_FIRST, piece) for piece in initial_pieces if piece}
        terminal_nodes |= {self._add(_LATER, piece) for piece in continuations if piece}
        self._links = [_NO_LINK] * len(self._children)
        self._popped = [0] * len(self._children)
        self._link(terminal_nodes)

    @classmethod
    def load(cls, path: str) -> WordPieceTokenizer:
        """Load a SentencePiece ``.model`` or a WordPiece vocabulary with one piece per line."""
        return cls(*read_pieces(path))

    def count(self, word: str) -> int:
        """Return the number of pieces in a non-empty word, or 0 if greedy matching fails."""
        children = self._children
        links = self._links
        pop_counts = self._popped
        node, piece_count = _FIRST, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                piece_count += pop_counts[node]
                if (node := links[node]) == _NO_LINK:
                    return 0
            node = child
        while node != _LATER:
            piece_count += pop_counts[node]
            if (node := links[node]) == _NO_LINK:
                return 0
        return piece_count

    def counts(self, text: Column | str) -> Column:
        """Return a struct column of ``n_words``, ``n_tokens`` and ``n_unknown``.

        All counts are 0 for null or empty text. A word that cannot be tokenized counts as one
        unknown token. There is no limit on word length.
        """
        return map_texts(
            text, self._counts, "n_words bigint, n_tokens bigint, n_unknown bigint"
        )

    def _counts(self, texts: pa.Array) -> pa.Array:
        words = split_on_whitespace(texts)
        vocab = words.vocabulary.cast(pa.string()).to_numpy(zero_copy_only=False)
        piece_counts = np.fromiter(map(self.count, vocab), np.int64, len(vocab))[
            words.ids
        ]
        columns = {
            "n_words": np.diff(words.bounds),
            "n_tokens": np.diff(
                lengths_to_offsets(np.maximum(piece_counts, 1))[words.bounds]
            ),
            "n_unknown": np.diff(lengths_to_offsets(piece_counts == 0)[words.bounds]),
        }
        return pa.record_batch(columns).to_struct_array()

    def _add(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute each node's failure link and failure pop count in breadth-first order."""
        queue = deque([_FIRST, _LATER])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._popped[node] = _LATER, 1
                    continue
                link = self._links[parent]
                pop_count = self._popped[parent]
                while link != _NO_LINK and character not in self._children[link]:
                    link, pop_count = self._links[link], pop_count + self._popped[link]
                if link != _NO_LINK:
                    self._links[node], self._popped[node] = (
                        self._children[link][character],
                        pop_count,
                    )


def read_pieces(path: str) -> tuple[list[str], list[str]]:
    """Read a vocabulary file and return its word-initial and continuation pieces.

    For a SentencePiece model, any single-character piece may also start a word.
    """
    if not path.endswith(".model"):
        pieces = Path(path).read_text("utf-8").split("\n")
        return _pieces_without_prefix(pieces, _CONTINUATION_MARK), _pieces_with_prefix(
            pieces, _CONTINUATION_MARK
        )
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    continuations = _pieces_without_prefix(pieces, _START_MARK)
    return (
        _pieces_with_prefix(pieces, _START_MARK)
        + [piece for piece in continuations if len(piece) == 1],
        continuations,
    )


def _pieces_with_prefix(pieces: list[str], prefix: str) -> list[str]:
    return [piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)]


def _pieces_without_prefix(pieces: list[str], prefix: str) -> list[str]:
    return [piece for piece in pieces if not piece.startswith(prefix)]
