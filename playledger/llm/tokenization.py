"""Cached byte-pair encoding that passes each distinct pre-token to the tokenizer library only once.

Merges never cross the boundaries of pre-tokens (words, numbers, punctuation and whitespace), so a text's
token ids are the concatenated ids of its pre-tokens. Texts are split only at boundaries that are unambiguous
from the bytes alone. The library splits the few remaining cases around apostrophes, special tokens and
non-ASCII characters. Pre-tokens are identified by a 64-bit hash.
"""

import json
import os
import re
import string
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Encoding, Tokenizer

from playledger.llm.arrays import (
    WHITE_SPACE,
    Spans,
    sizes_to_offsets,
    classify_bytes,
    join_texts,
    concat_ranges,
)
from playledger.llm.batches import release_memory
from playledger.llm.hash_index import NOT_FOUND, HashIndex

CACHE_ENTRIES = 1 << 21

# Pre-tokenization pattern used by vocabularies with end-of-word markers.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_LETTER, _DIGIT, _SIGN, _OTHER_VISIBLE, _SPACE, _UNKNOWN = range(6)
_IDS_PER_ENTRY = 5
_ENCODE_BATCH_SIZE = 4096


def _byte_class(byte: int) -> int:
    for byte_class, chars in (
        (_LETTER, string.ascii_letters),
        (_DIGIT, string.digits),
        (_SIGN, string.punctuation),
    ):
        if chr(byte) in chars:
            return byte_class
    if byte in WHITE_SPACE:
        return _SPACE
    return _OTHER_VISIBLE if byte >= 0xC2 and byte not in _SPACE_LEADS else _UNKNOWN


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _Cache:
    """Token ids of cached pre-tokens, stored contiguously: entry ``i`` is ``ids[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, capacity: int, vocabulary_size: int):
        self.index = HashIndex(capacity)
        self.bounds = np.zeros(capacity + 1, np.int32)
        self.ids = np.zeros(
            capacity * (_IDS_PER_ENTRY + 1), np.min_scalar_type(vocabulary_size)
        )

    def has_room(self, num_entries: int) -> bool:
        size = self.index.size
        capacity = self.index.capacity
        return (
            size + num_entries <= capacity
            and self.bounds[size] <= capacity * _IDS_PER_ENTRY
        )

    def add(self, keys: np.ndarray, encoding: Encoding) -> None:
        """Cache a batch of pre-tokens that were encoded as the words of a single input."""
        start = self.index.size
        offsets = self.bounds[start] + np.searchsorted(
            encoding.word_ids, np.arange(len(keys) + 1)
        )
        if offsets[-1] > len(self.ids):
            self.ids = np.pad(self.ids, (0, offsets[-1]))
        self.ids[offsets[0] : offsets[-1]] = encoding.ids
        self.bounds[start : start + len(offsets)] = offsets
        self.index.add(keys)


class CachedTokenizer:
    """A broadcastable ``tokenizers`` wrapper with a per-worker cache that is cleared when full.

    It never truncates or adds special tokens. A special token's string in the text is encoded as that token.
    """

    def __init__(self, path: str, cache_entries: int = CACHE_ENTRIES):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache_entries = cache_entries
        config = json.loads(self._definition)
        if not _splits_by_character_class(config):
            raise ValueError(
                f"{path} does not split texts into words, numbers and punctuation"
            )
        self._vocabulary_size = (
            max(config["model"]["vocab"].values()) + 1 + len(config["added_tokens"])
        )
        self._specials = [
            re.compile(re.escape(token["content"].encode()))
            for token in config["added_tokens"]
        ]

    def pre_tokens(self, texts: Sequence[bytes]) -> Spans:
        """Split texts into spans that encode the same in isolation as in context."""
        data, offsets = join_texts(texts)
        raw = np.frombuffer(data, np.uint8)
        byte_classes = classify_bytes(data, _BYTE_CLASSES)
        left, right = byte_classes[:-1], byte_classes[1:]
        # Split off the last whitespace before a word. A space prefixes the word; other whitespace is its own span.
        is_last_space = (left == _SPACE) & (right <= _OTHER_VISIBLE)
        is_last_space[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (left != right)
            & (left <= _SIGN)
            & (right <= _SIGN)
            & (raw[:-1] != ord("'"))
        )
        is_boundary[1:-1] |= is_last_space & (raw[:-1] != ord(" "))
        is_boundary[:-2] |= is_last_space
        for match in chain.from_iterable(
            pattern.finditer(data) for pattern in self._specials
        ):
            is_boundary[max(0, match.start() - 1) : match.end() + 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
        )

    def lengths(
        self, pre_tokens: Spans, indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return the token counts of the pre-tokens at ``indices``, whose hashes are ``keys``."""
        entries = self._entries(
            pre_tokens.data, pre_tokens.starts[indices], pre_tokens.ends[indices], keys
        )
        return self._cache.bounds[entries + 1] - self._cache.bounds[entries]

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        pre_tokens = self.pre_tokens(texts)
        entries = self._entries(
            pre_tokens.data, pre_tokens.starts, pre_tokens.ends, pre_tokens.hashes()
        )
        starts = self._cache.bounds[entries]
        lengths = self._cache.bounds[entries + 1] - starts
        ids = self._cache.ids[concat_ranges(starts, lengths)].astype("<u4")
        return np.split(ids, sizes_to_offsets(lengths)[pre_tokens.bounds[1:-1]])

    def _entries(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return the cache entry of each pre-token, encoding and caching any misses."""
        entries = self._cache.index.find(keys)
        misses = np.flatnonzero(entries == NOT_FOUND)
        if not self._cache.has_room(len(misses)):
            self._cache = _Cache(
                max(self._cache_entries, len(keys)), self._vocabulary_size
            )
            misses = np.arange(len(keys))
        _, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._cache.index.size + inverse
        for offset in range(0, len(first_indices), _ENCODE_BATCH_SIZE):
            batch = misses[first_indices[offset : offset + _ENCODE_BATCH_SIZE]]
            byte_ranges = zip(starts[batch].tolist(), ends[batch].tolist())
            strings = [
                data[start:end].decode(errors="replace") for start, end in byte_ranges
            ]
            self._cache.add(
                keys[batch],
                self._library.encode(
                    strings, is_pretokenized=True, add_special_tokens=False
                ),
            )
        return entries

    @cached_property
    def _cache(self) -> _Cache:
        return _Cache(self._cache_entries, self._vocabulary_size)

    @cached_property
    def _library(self) -> Tokenizer:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs a worker per core.
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        release_memory()  # Peak memory during parsing is several times the vocabulary's final size.
        return tokenizer


def _splits_by_character_class(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if any(step.get("add_prefix_space") for step in steps):
        return False
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "normalized")
    ):
        return False
    if steps[0].get("type") == "ByteLevel":
        return steps[0]["use_regex"] and config["normalizer"] is None
    return steps[0].get("pattern") == {"Regex": _WORD_SPLIT}
