"""Build the mention graph used to label PII in a batch of texts.

A token is a run of letters, digits and underscores, which may contain single dots and hyphens. Tokens with an
uppercase letter or a digit are *mentions* and become nodes. Plain (lowercase) words are also mentions if they
follow a cue, overlap a known span or repeat a mention in the same text. All other words are fixed as
"no entity": they break the linear chain and provide context for the mentions that follow.
"""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np

from playledger.llm.arrays import (
    sizes_to_offsets,
    combine,
    hash_spans,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
    true_runs,
)
from playledger.llm.hash_index import NOT_FOUND, HashIndex
from playledger.llm.pii_patterns import Span, extract_digits
from playledger.llm.skip_chain import Graph

# Character bit flags. The flags of a token, or of a gap between tokens, are the bitwise OR of its characters' flags.
_LETTER, _CAPITAL, _DIGIT, _JOINER, _STOP, _ASSIGNMENT, _COMMA, _LINE_BREAK = (
    1 << bit for bit in range(8)
)
_TOKEN_MASK = _LETTER | _CAPITAL | _DIGIT
_PUNCTUATION_FLAGS = {
    "_": _LETTER,
    ".-": _JOINER,
    ".!?": _STOP,
    ":=": _ASSIGNMENT,
    ",;": _COMMA,
    "\n\r": _LINE_BREAK,
}
_GAP_CLASS_BY_FLAGS = [
    flags.bit_length() if flags >= _STOP else 0 for flags in range(256)
]
_LENGTH_CLASSES = (2, 3, 5, 7, 12, 20, 32)
# Shorter tokens are not linked because they repeat by chance. Numbers are matched on their trailing digits.
_MIN_LINKED_LENGTH, _LINKED_DIGITS = 3, 7


class Mentions:
    """The mentions in a batch of texts, with their ``text`` indices, ``starts``, ``ends`` and ``graph``.

    Positions are code point offsets into ``joined``, where text ``i`` starts at ``offsets[i]``. ``spans`` holds the
    known PII spans of each text, and ``features`` is a tagger's feature index. If ``features`` is omitted, as in
    training, any context of a plain word inside a span counts as a cue.
    """

    def __init__(
        self,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        features: HashIndex | None = None,
    ):
        self.joined = "".join(text + "\n" for text in texts)
        self.offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        tokens = _Tokens(self.joined, self.offsets)
        token_indices = self._choose(tokens, spans, features)
        self.starts = tokens.starts[token_indices]
        self.ends = tokens.ends[token_indices]
        self.text = tokens.text[token_indices]

        shape = tokens.shapes(token_indices)
        gap = tokens.gaps_before(token_indices)
        cues = tokens.cues(token_indices)
        is_numeric = (shape | shape >> 4) & (_LETTER | _CAPITAL) == 0
        # Chain mentions separated by a single space if they have the same shape or are both numeric. Plain words
        # are never chained, because their shape does not show where a value ends and ordinary text resumes.
        is_chained = (
            (gap == 0)
            & (self.starts - np.roll(self.ends, 1) == 1)
            & ~tokens.plain[token_indices]
        )
        is_chained &= (shape == np.roll(shape, 1)) | (
            is_numeric & np.roll(is_numeric, 1)
        )
        chained_nodes = np.flatnonzero(is_chained)
        skip_edges, repeat_counts = _link_repeats(
            self._similarity_keys(tokens.words_in_text[token_indices], is_numeric)
        )

        shared_features = [
            combine(shape, np.digitize(self.ends - self.starts, _LENGTH_CLASSES), 0),
            combine(shape, tokens.also_plain(token_indices), 1),
            combine(shape, gap, is_chained, 2),
            combine(tokens.words[token_indices], 3),
        ]
        self.graph = Graph(
            np.stack(shared_features),
            repeat_counts,
            np.stack(cues),
            np.stack([chained_nodes - 1, chained_nodes]),
            skip_edges,
        )

    def covered_by(self, text_index: int, span: Span) -> slice:
        """Return the slice of mentions that overlap a span in the given text."""
        start = self.offsets[text_index] + span.start
        end = self.offsets[text_index] + span.end
        return slice(
            np.searchsorted(self.ends, start, side="right"),
            np.searchsorted(self.starts, end),
        )

    def _choose(
        self,
        tokens: "_Tokens",
        spans: Sequence[Sequence[Span]],
        features: HashIndex | None,
    ) -> np.ndarray:
        """Return the indices of the tokens that are mentions."""
        is_mention = ~tokens.plain
        plain_indices = np.flatnonzero(tokens.plain)
        for offset, text_spans in zip(self.offsets, spans):
            for span in text_spans:
                first_token = np.searchsorted(
                    tokens.ends, offset + span.start, side="right"
                )
                is_mention[
                    first_token : np.searchsorted(tokens.starts, offset + span.end)
                ] = True
        cues = np.stack(tokens.cues(plain_indices))
        if features is None:
            features = HashIndex.of(np.unique(cues[:, is_mention[plain_indices]]))
        for keys in cues:
            is_mention[plain_indices] |= features.find(keys) != NOT_FOUND
        is_linkable = is_mention & (tokens.ends - tokens.starts >= _MIN_LINKED_LENGTH)
        matches_mention = (
            HashIndex.of(np.unique(tokens.words_in_text[is_linkable])).find(
                tokens.words_in_text
            )
            != NOT_FOUND
        )
        return np.flatnonzero(is_mention | matches_mention)

    def _similarity_keys(self, keys: np.ndarray, is_numeric: np.ndarray) -> np.ndarray:
        """Return keys for matching mentions within a text, ignoring letter case and digit grouping."""
        is_too_short = self.ends - self.starts < np.where(
            is_numeric, _LINKED_DIGITS, _MIN_LINKED_LENGTH
        )
        numeric_indices = np.flatnonzero(is_numeric & ~is_too_short)
        raw_numbers = (
            self.joined[start:end]
            for start, end in zip(
                self.starts[numeric_indices], self.ends[numeric_indices]
            )
        )
        suffixes = np.array(
            [
                int("1" + extract_digits(number)[-_LINKED_DIGITS:])
                for number in raw_numbers
            ],
            np.int64,
        )
        keys[numeric_indices] = combine(suffixes, self.text[numeric_indices])
        keys[is_too_short] = combine(np.flatnonzero(is_too_short))
        return keys


class _Tokens:
    """All tokens in the concatenated texts. ``words`` holds their lowercase hashes. Methods take token indices."""

    def __init__(self, joined: str, offsets: np.ndarray):
        char_entries = _character_table().take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        self._flags = char_entries.astype(np.uint8)
        lowercase_bytes = (char_entries >> 8).astype(np.uint8)
        in_token = self._flags & _TOKEN_MASK > 0
        in_token[1:-1] |= (
            (self._flags[1:-1] & _JOINER > 0) & in_token[:-2] & in_token[2:]
        )
        self.starts, self.ends = true_runs(in_token)
        self.text = offsets_to_segment_ids(np.searchsorted(self.starts, offsets))
        self.words = hash_spans(lowercase_bytes.tobytes(), self.starts, self.ends)
        self.words_in_text = self.words + self.text.astype(np.uint64)
        non_plain_indices = (
            np.searchsorted(
                self.starts,
                np.flatnonzero(self._flags & (_CAPITAL | _DIGIT) > 0),
                side="right",
            )
            - 1
        )
        self.plain = np.bincount(non_plain_indices, minlength=len(self.starts)) == 0

    def cues(self, indices: np.ndarray) -> list[np.ndarray]:
        """Hash the preceding one, two and three words, each combined with the token's gap class and shape."""
        shape = np.where(self.plain[indices], _LETTER, self.shapes(indices))
        gap = self.gaps_before(indices)
        prev_words = [self.words_before(indices, distance) for distance in (1, 2, 3)]
        return [combine(*prev_words[:length], gap, shape) for length in (1, 2, 3)]

    def shapes(self, indices: np.ndarray) -> np.ndarray:
        """Encode word shapes: the first character's flags in the high four bits, and the others' in the low four."""
        starts = self.starts[indices]
        ends = self.ends[indices]
        tail_flags = np.where(
            ends - starts > 1, self._flags_between(starts + 1, ends), 0
        ) & (_TOKEN_MASK | _JOINER)
        return self._flags[starts] << 4 | tail_flags

    def words_before(self, indices: np.ndarray, distance: int) -> np.ndarray:
        """Return the hash of the word ``distance`` tokens earlier in the same text, or 0 if there is none."""
        prev_indices = np.maximum(indices - distance, 0)
        return self.words[prev_indices] * (
            (indices >= distance) & (self.text[prev_indices] == self.text[indices])
        )

    def gaps_before(self, indices: np.ndarray) -> np.ndarray:
        """Classify each preceding gap by its highest-priority separator. The start of a text counts as a line break."""
        gap_flags = self._flags_between(
            self.ends[np.maximum(indices - 1, 0)], self.starts[indices]
        )
        return np.take(
            _GAP_CLASS_BY_FLAGS,
            np.where(self.words_before(indices, 1) > 0, gap_flags, _LINE_BREAK),
        )

    def also_plain(self, indices: np.ndarray) -> np.ndarray:
        """Return whether each token occurs as a plain lowercase word in the same text."""
        plain_keys = np.sort(self.words_in_text[self.plain])
        lookup_keys = self.words_in_text[indices]
        return (
            np.append(plain_keys, np.uint64(0))[
                np.searchsorted(plain_keys, lookup_keys)
            ]
            == lookup_keys
        )

    def _flags_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of the flags in each range. The result is undefined for empty ranges."""
        return np.bitwise_or.reduceat(self._flags, np.c_[starts, ends].ravel())[::2]


def _link_repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges linking mentions with the same key into a binary tree, and the frequency of each mention's key.

    A tree needs no more edges than a chain, but messages propagate across it in O(log n) steps.
    """
    order = np.argsort(keys, kind="stable")
    group_sizes = np.diff(run_starts(keys[order]), append=len(keys))
    rank = concat_ranges(0, group_sizes)
    children = np.flatnonzero(rank)
    repeat_counts = np.empty(len(keys), np.int64)
    repeat_counts[order] = np.repeat(group_sizes, group_sizes)
    return (
        np.stack(
            [
                order[children - rank[children] + (rank[children] - 1) // 2],
                order[children],
            ]
        ),
        repeat_counts,
    )


@cache
def _character_table() -> np.ndarray:
    """Build a code point lookup table: flags in the low byte, a hash of the lowercase form in the high byte."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    flags = np.where(
        np.strings.isupper(characters),
        _CAPITAL,
        _LETTER * np.strings.isalpha(characters),
    )
    flags[ord("0") : ord("9") + 1] = _DIGIT
    for punctuation, flag in _PUNCTUATION_FLAGS.items():
        flags[list(punctuation.encode())] |= flag
    lowercase = characters.view(np.uint32).copy()
    for code_point in np.flatnonzero(flags == _CAPITAL).tolist():
        lowercase[code_point] = ord(chr(code_point).lower()[0])
    return (
        np.where(lowercase < 128, lowercase, 128 + lowercase % 128) << 8 | flags
    ).astype(np.uint16)
