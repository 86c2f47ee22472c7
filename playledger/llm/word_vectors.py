"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed, sparse index vector with a few +1 and -1 entries. Its learned vector is the sum of
its neighbours' index vectors over the whole corpus, so words in similar contexts get similar vectors.
Tokens are hashed into a fixed-size vocabulary, so model size is independent of corpus size.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import (
    WHITE_SPACE,
    classify_bytes,
    combine,
    hash_spans,
    join_texts,
    run_starts,
)
from playledger.llm.batches import prepare_workers, text_slices

DIMENSIONS = 32
POOLED_SIZE = 2 * DIMENSIONS + 4

_SPACE, _WORD, _SIGNS = range(3)
_TOKEN_KINDS = bytes(
    (
        _SPACE
        if byte in WHITE_SPACE
        else _SIGNS if chr(byte) in string.punctuation else _WORD
    )
    for byte in range(256)
)
# Tokens can only collide if their last characters are in the same class: uppercase, digit, punctuation or other.
_SHAPES = (string.ascii_uppercase, string.digits, string.punctuation)
_SHAPE_OF_BYTE = bytes(
    sum(i * (chr(byte) in chars) for i, chars in enumerate(_SHAPES, 1))
    for byte in range(256)
)
_HASH_BITS = 13
_VOCABULARY_SIZE = (len(_SHAPES) + 1) << _HASH_BITS
_INDEX_SIGNS = (1, -1, 1, -1)
_TOKENS_PER_BATCH = 1 << 14
_PARALLEL_COSINE_THRESHOLD = 0.9999


def token_ids(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary ids of all words and punctuation runs, and each text's offsets into those ids."""
    data, offsets = join_texts(texts, after=b" ")
    byte_classes = classify_bytes(data, _TOKEN_KINDS)
    boundaries = run_starts(byte_classes)
    token_runs = np.flatnonzero(byte_classes[boundaries] != _SPACE)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    shapes = classify_bytes(data, _SHAPE_OF_BYTE)[ends - 1].astype(np.int64)
    buckets = (hash_spans(data, starts, ends) >> np.uint64(64 - _HASH_BITS)).view(
        np.int64
    )
    return shapes << _HASH_BITS | buckets, np.searchsorted(starts, offsets)


def train_word_vectors(documents: DataFrame) -> np.ndarray:
    """Train one unit vector per vocabulary entry on all texts. Entries with no neighbours get a zero vector.

    Each task accumulates a partial matrix, and Spark sums the matrices by row using exact integer arithmetic.
    """
    cols = [f"d{dimension}" for dimension in range(DIMENSIONS)]

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_VOCABULARY_SIZE, DIMENSIONS), np.int64)
        index_dims = index_vector_dimensions()
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                _accumulate_context_vectors(sums, index_dims, *token_ids(texts))
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([nonzero_rows, *sums[nonzero_rows].T], ["entry", *cols])

    prepare_workers(documents.sparkSession)
    partial_df = documents.select("text").mapInArrow(
        accumulate, ", ".join(f"{col} bigint" for col in ["entry", *cols])
    )
    totals = (
        partial_df.groupBy("entry")
        .agg(*(F.sum(col).alias(col) for col in cols))
        .toArrow()
    )
    vectors = np.zeros((_VOCABULARY_SIZE, DIMENSIONS))
    vectors[totals["entry"].to_numpy()] = np.column_stack(
        [totals[col].to_numpy() for col in cols]
    )
    return (
        vectors / np.maximum(1, np.linalg.norm(vectors, axis=1, keepdims=True))
    ).astype(np.float32)


def index_vector_dimensions() -> np.ndarray:
    """Return the dimension of each non-zero index vector element (rows) for each vocabulary entry (columns)."""
    hashes = np.array(
        [
            combine(np.arange(_VOCABULARY_SIZE), element)
            for element in range(len(_INDEX_SIGNS))
        ]
    )
    return (hashes % np.uint64(DIMENSIONS)).astype(np.int64)


def pool_word_vectors(vectors: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
    """Pool word vectors into :data:`POOLED_SIZE` features per text, all zero for a text with no tokens.

    The features are the mean and standard deviation of the word vectors, their total variance, the mean
    cosine similarity of adjacent tokens, the fraction of adjacent tokens with parallel vectors (high when
    words repeat consecutively) and the log token count.
    """
    ids, offsets = token_ids(texts)
    sums, squares = np.zeros((2, len(texts), DIMENSIONS))
    similarity = np.zeros((len(texts), 2))
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        for batch_start in range(start, end, _TOKENS_PER_BATCH):
            batch_with_next = vectors.take(
                ids[batch_start : min(end, batch_start + _TOKENS_PER_BATCH + 1)], axis=0
            )
            batch = batch_with_next[:_TOKENS_PER_BATCH]
            sums[row] += np.einsum("td->d", batch)
            squares[row] += np.einsum("td,td->d", batch, batch)
            cosines = np.einsum("td,td->t", batch_with_next[1:], batch_with_next[:-1])
            similarity[row] += cosines.sum(), np.count_nonzero(
                cosines > _PARALLEL_COSINE_THRESHOLD
            )
    counts = np.diff(offsets)
    means, mean_squares, similarity = (
        total / np.maximum(1, counts)[:, None] for total in (sums, squares, similarity)
    )
    variances = np.maximum(0, mean_squares - means**2)
    return np.c_[
        means, np.sqrt(variances), variances.sum(axis=1), similarity, np.log1p(counts)
    ]


def _accumulate_context_vectors(
    sums: np.ndarray, index_dims: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> None:
    same_text = np.ones(len(ids) + 1, bool)
    same_text[offsets] = False
    left = ids[:-1][same_text[1:-1]]
    right = ids[1:][same_text[1:-1]]
    for words, neighbours in ((left, right), (right, left)):
        row_offsets = words * DIMENSIONS
        for sign, dimensions in zip(_INDEX_SIGNS, index_dims):
            np.add.at(
                sums.reshape(-1),
                row_offsets + dimensions.take(neighbours),
                np.int64(sign),
            )
