"""Word shingle sets, MinHash signatures and exact Jaccard similarity for a batch of texts.

Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width
produces a single shingle of all its words. Shingles are represented by 64-bit hashes.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from playledger.llm.arrays import (
    sizes_to_offsets,
    combine,
    hash_windows,
    mix64,
    offsets_to_segment_ids,
    run_starts,
    split_words,
)

_COLUMN_BATCH_SIZE = 4096


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingles of each text."""
    words = split_words([text.lower() for text in texts])
    word_hashes = words.hashes()
    shingle_hashes = hash_windows(word_hashes, width)

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return hash_windows(word_hashes[start:end], max(1, end - start))
        sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return [
        build_shingle_set(start, end) for start, end in pairwise(words.bounds.tolist())
    ]


def min_hashes(sets: Sequence[np.ndarray], num_hashes: int) -> np.ndarray:
    """Compute ``num_hashes`` one-byte MinHash values per set (Li and Koenig, "b-bit minwise hashing").

    Empty sets get an all-zero signature.
    """
    offsets = sizes_to_offsets([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    permuted = np.empty_like(hashes)
    minima = np.zeros((num_hashes, len(sets)), np.uint64)
    # The hashes are already random, so odd multipliers give sufficiently independent permutations.
    for row, multiplier in zip(
        minima, combine(np.arange(num_hashes), 0).astype(np.uint32) | np.uint32(1)
    ):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), offsets[non_empty]
        )
    return mix64(minima).astype(np.uint8).T


def cluster_by_similarity(sets: Sequence[np.ndarray], min_percent: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are adjacent if their Jaccard similarity is at least ``min_percent`` percent. Sets must be non-empty.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(sets)
    adjacency = 100 * intersections >= min_percent * (
        sizes[:, None] + sizes - intersections
    )
    np.fill_diagonal(adjacency, True)
    labels = np.arange(len(sets))
    while True:
        min_labels = np.where(adjacency, labels, len(sets)).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Multiply the incidence matrix by its transpose, excluding shingles that occur in only one set."""
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    counts = np.diff(run_starts(hashes[order]), append=len(hashes))
    rows = offsets_to_segment_ids(
        sizes_to_offsets([len(shingles) for shingles in sets])
    )[order][np.repeat(counts > 1, counts)]
    column_offsets = sizes_to_offsets(counts[counts > 1])
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(column_offsets) - 1, _COLUMN_BATCH_SIZE):
        offsets = column_offsets[start : start + _COLUMN_BATCH_SIZE + 1]
        incidence = np.zeros((len(sets), len(offsets) - 1), np.float32)
        incidence[rows[offsets[0] : offsets[-1]], offsets_to_segment_ids(offsets)] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
