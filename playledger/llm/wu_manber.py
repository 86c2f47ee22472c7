"""Multi-pattern byte string search (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994)."""

import numpy as np

from playledger.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_GAMMA,
    uint64_windows,
    concat_ranges,
)

# The shortest pattern caps the shift distance, so patterns are split at these lengths and searched separately.
_LENGTH_CLASSES = (8, 20)
_MAX_WINDOW = 64
_MAX_TABLE_BITS = 25
_LANE_BYTES = 256
_POSITIONS_PER_BATCH = 1024


class PatternSet:
    """A searchable index of the patterns ``source[starts[i]:ends[i]]``. Patterns must be non-empty."""

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray):
        self._source = source
        self._starts = starts.astype(np.int32)
        self._ends = ends.astype(np.int32)
        length_class = np.digitize(ends - starts, _LENGTH_CLASSES)
        classes = (
            np.flatnonzero(length_class == class_id)
            for class_id in np.unique(length_class)
        )
        self._tables = [
            _WuManberTables(uint64_windows(source), starts, ends, pattern_ids)
            for pattern_ids in classes
        ]

    def search(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match, including overlapping matches."""
        blocks = uint64_windows(text)
        matches = [np.empty((0, 2), np.int64)]
        for tables in self._tables:
            window_starts = tables.unskipped(blocks)
            for offset in range(0, len(window_starts), _POSITIONS_PER_BATCH):
                positions, pattern_ids = tables.candidates(
                    blocks, window_starts[offset : offset + _POSITIONS_PER_BATCH]
                )
                candidates = zip(
                    positions.tolist(),
                    self._starts[pattern_ids].tolist(),
                    self._ends[pattern_ids].tolist(),
                )
                is_match = np.fromiter(
                    (
                        text.startswith(self._source[start:end], pos)
                        for pos, start, end in candidates
                    ),
                    bool,
                )
                matches.append(np.c_[positions, pattern_ids][is_match])
        return tuple(np.concatenate(matches).T)


class _WuManberTables:
    """Shift table and hash buckets built from the first ``window`` bytes of each pattern in a length class."""

    def __init__(
        self,
        blocks: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pattern_ids: np.ndarray,
    ):
        starts = starts[pattern_ids]
        self._window = min(_MAX_WINDOW, int((ends[pattern_ids] - starts).min()))
        block_bytes = min(8, self._window, max(3, self._window // 2))
        self._mask, self._last = LOW_BYTE_MASKS[block_bytes], self._window - block_bytes
        distinct_blocks = min(len(blocks), len(pattern_ids) * (self._last + 1))
        self._bits = min(_MAX_TABLE_BITS, max(12, (16 * distinct_blocks).bit_length()))

        self._shifts = np.full(1 << self._bits, self._last + 1, np.uint8)
        for offset in range(self._last + 1):
            self._shifts[self._slots(blocks, starts + offset)] = self._last - offset
        keys = self._bucket_keys(blocks, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = pattern_ids[order].astype(np.int32)

    def unskipped(self, blocks: np.ndarray) -> np.ndarray:
        """Return the start positions of zero-shift windows. The text is split into lanes scanned in lockstep."""
        limit = len(blocks) - self._window
        positions = np.arange(0, limit, _LANE_BYTES)
        lane_ends = np.minimum(positions + _LANE_BYTES, limit)
        hits = [positions[:0]]
        while len(positions):
            shift = self._shifts[self._slots(blocks, positions + self._last)]
            hits.append(positions[shift == 0])
            positions = positions + np.maximum(shift, 1)
            is_active = positions < lane_ends
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(hits)

    def candidates(
        self, blocks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each position with every pattern that has the same suffix and prefix hashes."""
        keys = self._bucket_keys(blocks, positions)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        return (
            np.repeat(positions, bucket_sizes),
            self._patterns[concat_ranges(bucket_starts, bucket_sizes)],
        )

    def _bucket_keys(self, blocks: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._slots(blocks, positions + self._last) << self._bits | self._slots(
            blocks, positions
        )

    def _slots(self, blocks: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            (blocks[positions] & self._mask) * GOLDEN_GAMMA
            >> np.uint64(64 - self._bits)
        ).view(np.int64)
