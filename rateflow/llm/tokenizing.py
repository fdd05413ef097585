"""Encode text with the ``tokenizers`` library, caching token ids per word."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_GROUP_BYTES = 4 << 20
_TEXTS_PER_CALL = 256
_MAX_CACHE_BYTES = 48 << 20
_CACHE_SCHEMA = pa.schema(
    {"word": pa.large_string(), "ids": pa.large_list(pa.uint32())}
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Character class flags, set only when the class is certain from the character's first byte.
_WHITE = 1
_NOT_WHITE = 2
_LETTER = 4
_NOT_LETTER = 8
_BYTE_CLASSES = bytes(
    _WHITE * (byte in string.whitespace.encode())
    + _NOT_WHITE * (byte > ord(" ") and byte not in _WHITESPACE_LEAD_BYTES)
    + (_LETTER if byte in string.ascii_letters.encode() else _NOT_LETTER * (byte < 128))
    for byte in range(256)
)


class TextEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    Byte-level BPE never merges across word boundaries. For these tokenizers, text is split at boundaries that are
    unambiguous from the raw bytes, and each distinct word is encoded once. Other tokenizers receive the full text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _supports_per_word_encoding(self._tokenizer)
        self._memory = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in a binary array, which must not contain nulls."""
        batch, batch_bytes = [], 0
        for count, text in enumerate(texts, 1):
            batch.append(text.as_py())
            batch_bytes += len(batch[-1])
            if batch_bytes >= _GROUP_BYTES or count == len(texts):
                yield from (
                    self._by_word(batch)
                    if self._can_cut
                    else self._whole([text.decode() for text in batch])
                )
                batch, batch_bytes = [], 0

    def _whole(self, texts: list[str]) -> Iterator[np.ndarray]:
        for batch in batched(texts, _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            ):
                yield np.array(encoding.ids, np.uint32)

    def _by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        data = b"".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        is_boundary = self._word_borders(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds[1:-1])],
        )

    def _word_borders(self, data: bytes) -> np.ndarray:
        byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        # The whitespace character just before a word is part of that word if it is a space; otherwise it is split off.
        is_last_whitespace = ((byte_classes[:-1] & _WHITE) > 0) & (
            (byte_classes[1:] & _NOT_WHITE) > 0
        )
        is_boundary[:-2] = is_last_whitespace
        is_boundary[1:-1] |= is_last_whitespace & (
            np.frombuffer(data, np.uint8)[:-1] != ord(" ")
        )
        is_boundary[1:-1] |= ((byte_classes[:-1] & _LETTER) > 0) & (
            (byte_classes[1:] & _NOT_LETTER) > 0
        )
        return self._spare_added_tokens(data, is_boundary)

    def _spare_added_tokens(self, data: bytes, is_boundary: np.ndarray) -> np.ndarray:
        """Clear boundaries in added tokens and their preceding whitespace, since the tokenizer matches them first."""
        for token in self._tokenizer.get_added_tokens_decoder().values():
            content, offset = token.content.encode(), -1
            while (offset := data.find(content, offset + 1)) >= 0:
                is_boundary[max(offset - 1, 0) : offset + len(content)] = False
        return is_boundary

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        if self._memory.nbytes > _MAX_CACHE_BYTES:
            self._memory = _CACHE_SCHEMA.empty_table()
        word_indices = pc.index_in(self._memory["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        new_entries = self._encoded(words.filter(is_miss))
        ids = pa.concat_tables(
            [self._memory.filter(word_indices.is_valid()), new_entries]
        )["ids"].combine_chunks()
        self._memory = pa.concat_tables([self._memory, new_entries])
        return ids.take(
            np.argsort(np.concatenate((hit_indices, np.flatnonzero(is_miss))))
        )

    def _encoded(self, words: pa.Array) -> pa.Table:
        ids, token_counts = [], [[0]]
        for batch in batched(words.to_numpy(False), _TEXTS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            token_counts.append(np.bincount(encoding.word_ids, minlength=len(batch)))
        ids_per_word = pa.LargeListArray.from_arrays(
            np.concatenate(token_counts).cumsum(), pa.array(ids, pa.uint32())
        )
        return pa.table([words, ids_per_word], schema=_CACHE_SCHEMA)


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
