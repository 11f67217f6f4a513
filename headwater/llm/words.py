"""Batch tokenization with dictionary encoding, so downstream work runs once per distinct word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from headwater.llm import ragged

_SPACE = ord(" ")
_ASCII_SEPARATORS = string.punctuation.encode() + bytes(range(_SPACE))
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
# Latin-1, general and CJK punctuation in UTF-8: (lead byte, maximum second byte, byte length).
_MULTIBYTE_SEPARATORS = ((0xC2, 0xBF, 2), (0xE2, 0x80, 3), (0xE3, 0x80, 3))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and lowercase A-Z, keeping punctuation attached to words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_empty = pc.binary_length(tokens).to_numpy() == 0
    if is_empty.any():
        tokens = tokens.filter(~is_empty)
        offsets -= np.searchsorted(np.flatnonzero(is_empty), offsets)
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace and punctuation, and apply Unicode lowercasing."""
    data, offsets = ragged.unpack(texts)
    words = split_words(
        ragged.pack(_replace_separators(data), offsets).view(pa.string())
    )
    lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
    return TokenizedTexts(
        lowercased.dictionary, lowercased.indices.to_numpy()[words.codes], words.bounds
    )


def term_spans(text: str) -> np.ndarray:
    """Return the ``[start, end)`` code point offsets of each term from ``split_terms``."""
    data = np.frombuffer(text.encode(), np.uint8)
    byte_offsets = np.flatnonzero(
        np.diff(_replace_separators(data) != _SPACE, prepend=False, append=False)
    )
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    return (byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)).reshape(
        -1, 2
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def lookup_indices(strings: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each string in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(strings, vocabulary).fill_null(-1).to_numpy()


def lookup_distinct_indices(
    distinct_strings: pa.Array, vocabulary: pa.Array
) -> np.ndarray:
    """Like ``lookup_indices``, but build the hash table on ``distinct_strings`` instead."""
    reverse_indices = lookup_indices(vocabulary, distinct_strings)
    hits = np.flatnonzero(reverse_indices >= 0)
    indices = np.full(len(distinct_strings), -1)
    indices[reverse_indices[hits]] = hits
    return indices


def _replace_separators(data: np.ndarray) -> np.ndarray:
    """Return a copy of ``data`` with every separator byte replaced by a space."""
    replaced = np.frombuffer(bytearray(data).translate(_SEPARATORS_TO_SPACES), np.uint8)
    for lead_byte, max_second_byte, length in _MULTIBYTE_SEPARATORS:
        starts = np.flatnonzero(data == lead_byte)
        starts = starts[data[starts + 1] <= max_second_byte]
        replaced[starts[:, None] + np.arange(length)] = _SPACE
    return replaced
