"""Token ids from a model of the tokenizers library, by whole texts or by distinct words."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from larder.llm.arrays import to_binary_array, to_list_array, flat, flatten_bytes
from larder.llm.texts import iter_slices, split_on_whitespace

# The letters of Latin-1. None of them combines with its neighbour when normalized.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Punctuation, but none that could open a contraction or a special token.
_PUNCTUATION = '!"#$%&()*+,-./:;?'
# The library's encodings take far more memory than their texts.
_ENCODING_BYTES = 64 << 10


class TextEncoder:
    """Right for any tokenizer. It adds no special tokens, and neither pads nor truncates."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and their bounds."""
        parts = (
            self._ids(part.to_pylist()) for part in iter_slices(texts, _ENCODING_BYTES)
        )
        return flat(
            pa.concat_arrays([pa.array(ids, pa.list_(pa.int32())) for ids in parts])
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class WordEncoder(TextEncoder):
    """The same ids several times faster, for tokenizers that split texts into words.

    They must drop white space, and cut between a letter and punctuation but not between letters.

    Each distinct word is encoded once. Most of the library's time goes into normalizing and
    splitting, so it is asked once how it spells each letter, and runs of those go straight to its
    model. Any other word takes the whole way.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._spelling = {
            ord(letter): "".join(self._parts(letter)) for letter in _LETTERS
        }
        spelled = _LETTERS.translate(self._spelling)
        if self._parts(f"{_LETTERS}, {_LETTERS}") != [
            spelled,
            *self._parts(","),
            spelled,
        ]:
            raise ValueError("This tokenizer can't be applied word by word.")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_on_whitespace(texts)
        letters, rest = _split_trailing_punctuation(words.vocabulary.cast(pa.string()))
        letters = self._spelled(letters).dictionary_encode()
        rest = rest.dictionary_encode()
        parts = [
            self._model_ids(letters.dictionary),
            to_list_array(*super().encode(rest.dictionary)),
        ]
        both = np.stack(
            [letters.indices, pc.add(rest.indices, len(letters.dictionary))], axis=1
        )
        values, bounds = flat(pa.concat_arrays(parts).take(both.ravel()))
        values, starts = flat(to_list_array(values, bounds[::2]).take(words.ids))
        return values, starts[words.bounds]

    def _spelled(self, letters: pa.Array) -> pa.Array:
        joined = " ".join(letters.to_numpy(zero_copy_only=False)).translate(
            self._spelling
        )
        return pc.split_pattern(pa.array([joined]), " ").flatten()[: len(letters)]

    def _model_ids(self, spelled: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        bounds = [0]
        for word in spelled.to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(word)] if word else []
            bounds.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(bounds))

    def _parts(self, text: str) -> list[str]:
        """What the tokenizer hands to its model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [part for part, _ in splitter.pre_tokenize_str(text)]
        )


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each word's letters and its closing marks. One of another form is all in the second half."""
    stems, (data, bounds) = pc.ascii_rtrim(words, _PUNCTUATION), flatten_bytes(words)
    is_plain = pc.match_substring_regex(stems, f"^[{_LETTERS}]+$")
    cuts = np.repeat(bounds, 2)[:-1]
    cuts[1::2] += pc.if_else(is_plain, pc.binary_length(stems), 0).to_numpy()
    halves = to_binary_array(data, cuts).cast(pa.string())
    return halves[0::2], halves[1::2]
