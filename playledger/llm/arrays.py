"""Vectorized NumPy helpers that process a batch of texts as one buffer, avoiding per-word Python loops."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Masks that keep the low n bytes of a 64-bit block, for n from 0 to 8.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_WORD_BYTE_TABLE = bytes(byte not in WHITE_SPACE for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine integer columns into one hash per row."""
    hashes = first.astype(np.uint64)
    for other in others:
        hashes = mix64(hashes + GOLDEN_GAMMA) + np.asarray(other).astype(np.uint64)
    return mix64(hashes)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, including the first."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[0::2].copy(), transitions[1::2].copy()


def join_texts(
    texts: Sequence[bytes], before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Pad each text with ``before`` and ``after``. Return the joined buffer and the padded texts' offsets."""
    padded_texts = [before + text + after for text in texts]
    return b"".join(padded_texts), sizes_to_offsets(
        [len(padded) for padded in padded_texts]
    )


def classify_bytes(data: bytes, lookup_table: bytes) -> np.ndarray:
    """Map each byte to its class using a 256-entry lookup table."""
    return np.frombuffer(data.translate(lookup_table), np.uint8)


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padded past the end of the buffer."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    blocks = uint64_windows(data)
    lengths = ends - starts
    hashes = (
        mix64(blocks[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_block_counts)
    byte_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_blocks = blocks[starts[span_ids] + byte_offsets] & LOW_BYTE_MASKS.take(
        lengths[span_ids] - byte_offsets, mode="clip"
    )
    np.add.at(
        hashes, span_ids, mix64(mix64(tail_blocks) + byte_offsets.astype(np.uint64))
    )
    return mix64(hashes)


@dataclass(frozen=True)
class Spans:
    """Byte spans over a batch of texts in one buffer. Text ``i`` has the spans ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span integer values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])


def split_words(texts: Sequence[bytes]) -> Spans:
    """Split texts into word spans on ASCII whitespace."""
    data, offsets = join_texts(texts, after=b" ")
    starts, ends = true_runs(classify_bytes(data, _WORD_BYTE_TABLE).view(bool))
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes, indexed by start position."""
    num_windows = max(0, len(hashes) - window_size + 1)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)
