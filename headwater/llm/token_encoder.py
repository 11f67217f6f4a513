"""Text tokenization with the ``tokenizers`` library, caching the ids of each distinct word."""

from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from headwater.llm import ragged
from headwater.llm.words import lookup_distinct_indices

_CACHE_BYTES = 48 << 20
_PIECES_PER_CALL = 512
# Leading UTF-8 bytes that never start a whitespace character.
_NON_WHITESPACE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


class TokenEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id``.

    A byte-level tokenizer never merges across the space before a word, so texts are split there
    and the ids of each segment are cached. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = end_id
        self._forget()

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest dtype, uint16 or uint32, that fits every token id."""
        max_id = max(self._end_id, *self._tokenizer.get_vocab().values())
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        encode = (
            self._encode_whole if self._word_starts is None else self._encode_by_word
        )
        ids, offsets = encode(texts)
        return (
            np.insert(ids.astype(self.id_type), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_starts(self) -> np.ndarray | None:
        """Mask of bytes that allow a split at the preceding space; None if splits may be unsafe."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
            or self._tokenizer.normalizer is not None
            or any(token.rstrip or " " in token.content for token in added_tokens)
        ):
            return None
        safe_bytes = _NON_WHITESPACE_BYTES - {
            token.content.encode()[0] for token in added_tokens
        }
        return np.isin(np.arange(256), list(safe_bytes))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        return flat_ids, ragged.lengths_to_offsets([len(text_ids) for text_ids in ids])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = ragged.unpack(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self._word_starts[data[spaces + 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = ragged.pack(data, boundaries).view(pa.string()).dictionary_encode()
        cache_indices = self._entries(segments.dictionary)
        starts = self._bounds[cache_indices]
        codes = segments.indices.to_numpy()
        lengths = (self._bounds[cache_indices + 1] - starts)[codes]
        ids = self._ids[ragged.concat_ranges(starts[codes], lengths)]
        return (
            ids,
            ragged.lengths_to_offsets(lengths)[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def _entries(self, segments: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct segments, encoding and caching any misses."""
        if self._pieces.nbytes + self._ids.nbytes + self._bounds.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = lookup_distinct_indices(segments, self._pieces)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._remember(segments.take(misses))
        return cache_indices

    def _remember(self, segments: pa.Array) -> None:
        ids, offsets = [self._ids], [self._bounds]
        for batch in batched(segments.to_numpy(zero_copy_only=False), _PIECES_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self.id_type))
            lengths = np.bincount(encoding.word_ids, minlength=len(batch))
            offsets.append(offsets[-1][-1] + np.cumsum(lengths))
        self._pieces = pa.concat_arrays([self._pieces, segments])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(offsets)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._ids, self._bounds = np.zeros(0, np.uint16), np.zeros(1, np.int64)
