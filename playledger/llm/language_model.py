"""Score texts by how well a language model trained on the corpus compresses them.

Two models are trained from the same two scans, on texts with A-Z lowercased: byte-level context-tree
weighting, and a word unigram baseline with add-one smoothing. In both, a text's log probability is a
sum of weights, one per *event*: a byte n-gram or a word.

The weight table grows with the corpus and stays distributed. A bounded number of the most frequent
events are broadcast and summed map-side. Only rare events are joined, so the join has no hot keys.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
)

from playledger.llm import context_tree
from playledger.llm.arrays import (
    LOW_BYTE_MASKS,
    uint64_windows,
    sizes_to_offsets,
    join_texts,
    split_words,
)
from playledger.llm.batches import annotate, prepare_workers, text_slices
from playledger.llm.hash_index import NOT_FOUND, HashIndex
from playledger.sources.scratch import materialize, materialize_result

DEPTH = 3
MAX_DEPTH = 6
BROADCAST_EVENTS = 1 << 19

# This byte never occurs in UTF-8. It pads the initial context and is encoded as the end-of-text marker.
_BOUNDARY_BYTE = b"\xff"
# Word events are hashes with the sign bit set, which distinguishes them from n-grams.
_WORD_BIT = np.uint64(1 << 63)
_MAX_BUFFERED_COUNTS = 1 << 20
_SUM_COLUMNS = ("gram_weight", "word_weight", "n_known")
_PARTIAL_SUMS_SCHEMA = "n_bytes bigint, n_words bigint, gram_weight double, word_weight double, n_known bigint, rare array<bigint>"


def score_texts(
    documents: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    broadcast_events: int = BROADCAST_EVENTS,
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, then score all documents.

    Returns ``doc_id`` and the metrics of both models. The byte model uses contexts of up to ``depth`` bytes
    and produces ``score`` (the log10 probability of the text and its end marker) and ``bits_per_byte``. The
    word model splits on ASCII whitespace, adds one end marker per text, and produces ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens`` and ``base_score``. Words are identified by a 63-bit hash.

    A null or empty text is scored as just the end marker, and texts are never truncated. A null ``is_training``
    is treated as false; without training data, every bit has probability 0.5. Duplicate rows and rows with a
    null id are counted and scored individually. Other columns are dropped, and empty input returns no rows.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    spark = documents.sparkSession
    documents = documents.select(
        "doc_id", "text", coalesce(is_training, lit(False)).alias("training")
    )
    prepare_workers(spark)
    partial_counts = documents.drop("doc_id").mapInArrow(
        partial(_count_partition_events, depth),
        "event bigint, seen bigint, trained bigint",
    )
    counts = materialize(
        partial_counts.groupBy("event").agg(
            F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
        )
    )
    weights = materialize_result(spark, lambda: _compute_event_weights(counts, depth))
    weight_sums = _sum_weights(documents, weights, depth, broadcast_events)

    n_train_docs = documents.filter("training").count()
    known_words = counts.filter((col("event") < 0) & (col("trained") > 0))
    n_train_words, vocab_size = known_words.agg(
        coalesce(F.sum("trained"), lit(0)), count("*")
    ).first()
    n_tokens = col("n_words") + 1
    denominator = n_train_words + n_train_docs + vocab_size + min(n_train_docs, 1) + 1
    return weight_sums.select(
        "doc_id",
        col("gram_weight").alias("score"),
        (-col("gram_weight") / log10(lit(2)) / (col("n_bytes") + 1)).alias(
            "bits_per_byte"
        ),
        n_tokens.alias("n_tokens"),
        (col("n_known") + min(n_train_docs, 1)).alias("n_known"),
        lit(n_train_words + n_train_docs).cast("bigint").alias("train_tokens"),
        (
            col("word_weight")
            + log10(lit(n_train_docs + 1))
            - n_tokens * log10(lit(denominator))
        ).alias("base_score"),
    )


def byte_grams(texts: Sequence[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram for each byte and end marker, with ``depth`` bytes of context, and the per-text offsets."""
    data, padded_offsets = join_texts(texts, _BOUNDARY_BYTE * depth, _BOUNDARY_BYTE)
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[(padded_offsets[1:, None] - np.arange(1, depth + 1)).ravel()] = False
    return (uint64_windows(data.lower())[:-1] & LOW_BYTE_MASKS[depth + 1])[
        is_valid_start
    ], sizes_to_offsets(np.diff(padded_offsets) - depth)


def _word_events(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = split_words([text.lower() for text in texts])
    return words.hashes() | _WORD_BIT, words.bounds


def _count_partition_events(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the events in a partition, flushing partial counts whenever the buffer exceeds its size limit."""
    buffered: list[pa.Table] = []

    def merge_counts() -> pa.Table:
        grouped = pa.concat_tables(buffered).group_by("event", use_threads=False)
        return grouped.aggregate([("seen", "sum"), ("trained", "sum")]).rename_columns(
            ["event", "seen", "trained"]
        )

    for batch in batches:
        training_mask = batch["training"].to_numpy(zero_copy_only=False)
        for is_training in (False, True):
            for _, texts in text_slices(
                batch["text"].filter(training_mask == is_training)
            ):
                for events, _ in (byte_grams(texts, depth), _word_events(texts)):
                    events, counts = np.unique(
                        events.view(np.int64), return_counts=True
                    )
                    buffered.append(
                        pa.table(
                            {
                                "event": events,
                                "seen": counts,
                                "trained": counts * is_training,
                            }
                        )
                    )
                if sum(map(len, buffered)) > 2 * _MAX_BUFFERED_COUNTS:
                    buffered = [merge_counts()]
                    if len(buffered[0]) > _MAX_BUFFERED_COUNTS:
                        yield from buffered.pop().to_batches()
    if buffered:
        yield from merge_counts().to_batches()


def _compute_event_weights(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``event``, ``seen`` and ``weight``. Word weights omit the denominator, so out-of-vocabulary words get 0."""
    words = counts.filter(col("event") < 0).select(
        "event", "seen", log10(col("trained") + 1).alias("weight")
    )
    ngrams = counts.filter(col("event") >= 0).withColumnRenamed("event", "gram")
    return words.union(
        ngrams.join(context_tree.log_probabilities(ngrams, depth), "gram").select(
            "gram", "seen", "log10"
        )
    )


def _sum_weights(
    documents: DataFrame, weights: DataFrame, depth: int, broadcast_events: int
) -> DataFrame:
    frequent = _collect_frequent_events(weights, broadcast_events)
    # Append a zero weight so that missing events (index -1) contribute nothing.
    lookup = HashIndex.of(frequent["event"].to_numpy().view(np.uint64)), np.append(
        frequent["weight"].to_numpy(), 0
    )
    sum_frequent = partial(
        _sum_frequent_weights,
        documents.sparkSession.sparkContext.broadcast(lookup),
        depth,
    )
    partial_sums = annotate(documents, sum_frequent, _PARTIAL_SUMS_SCHEMA).drop(
        "text", "training"
    )
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )

    is_word = col("event") < 0
    weight = col("weight")
    sum_exprs = (
        when(~is_word, weight),
        when(is_word, weight),
        (is_word & (weight > 0)).cast("bigint"),
    )
    rare_events = partial_sums.select("row", explode("rare").alias("event")).join(
        weights, "event"
    )
    rare_sums = rare_events.groupBy("row").agg(
        *(
            F.sum(expr).alias(f"rare_{name}")
            for name, expr in zip(_SUM_COLUMNS, sum_exprs)
        )
    )
    joined = partial_sums.drop("rare").join(rare_sums, "row", "left")
    return joined.withColumns(
        {name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in _SUM_COLUMNS}
    )


def _collect_frequent_events(weights: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` events, most frequent first. The cutoff comes from a histogram of at most 500 buckets."""
    bucket = floor(8 * log2("seen")).alias("band")
    histogram = sorted(weights.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        row["band"]
        for row, total in zip(histogram, np.cumsum([row["count"] for row in histogram]))
        if total <= limit
    ]
    return (
        weights.filter(bucket.isin(top_buckets))
        .toArrow()
        .sort_by([("seen", "descending")])
    )


def _sum_frequent_weights(table: Broadcast, depth: int, texts: list[bytes]) -> dict:
    index, weights = table.value
    (ngrams, ngram_offsets), (words, word_offsets) = byte_grams(
        texts, depth
    ), _word_events(texts)
    ngram_indices = index.find(ngrams)
    word_indices = index.find(words)
    word_weights = np.split(weights.take(word_indices), word_offsets[1:-1])

    rare_ngrams = np.flatnonzero(ngram_indices == NOT_FOUND)
    rare_words = np.flatnonzero(word_indices == NOT_FOUND)
    text_numbers = np.r_[
        np.searchsorted(ngram_offsets, rare_ngrams, "right"),
        np.searchsorted(word_offsets, rare_words, "right"),
    ]
    rare_events = np.r_[ngrams[rare_ngrams], words[rare_words]].view(np.int64)[
        np.argsort(text_numbers, kind="stable")
    ]
    return {
        "n_bytes": [len(text) for text in texts],
        "n_words": np.diff(word_offsets),
        "gram_weight": np.add.reduceat(weights.take(ngram_indices), ngram_offsets[:-1]),
        "word_weight": [text_weights.sum() for text_weights in word_weights],
        "n_known": [np.count_nonzero(text_weights) for text_weights in word_weights],
        "rare": pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_numbers - 1, minlength=len(texts))),
            rare_events,
        ),
    }
