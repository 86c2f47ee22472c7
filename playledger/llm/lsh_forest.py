"""Generate candidate neighbour pairs with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

A signature is a circular array of one-byte MinHash values, stored in segments. Tree ``t`` sorts the
documents by the label that starts at segment ``t``, so a subtree is a range of rows with a common prefix.
The first segment of a label is its root: documents with different roots are never neighbours. Below the
root, each subtree is split only until it is small enough to be a leaf.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from playledger.llm.shingles import min_hashes
from playledger.operators.joins import join_lookup

# The probability that two sets share no root is 3e-7 at a similarity of 0.85, and 6e-5 at 0.8.
NUM_TREES = 32
SEGMENT_LENGTH = 6
LEAF_SIZE = 3
# Roots with more documents are salted into runs of about this size, with a different split in each tree.
RUN_DOCUMENTS = 4096

_LOW_BITS, _HIGH_BITS = (
    int.from_bytes(byte * SEGMENT_LENGTH) for byte in (b"\x7f", b"\x80")
)


def compute_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of :data:`NUM_TREES` segments per set, each packing :data:`SEGMENT_LENGTH` values big-endian."""
    values = (
        min_hashes(sets, NUM_TREES * SEGMENT_LENGTH)
        .reshape(len(sets), NUM_TREES, SEGMENT_LENGTH)
        .astype(np.int64)
    )
    return (values << 8 * np.arange(SEGMENT_LENGTH)[::-1]).sum(axis=2)


def neighbours(
    signed: DataFrame, min_share: float, run_documents: int = RUN_DOCUMENTS
) -> DataFrame:
    """Return the ``set_id`` pairs ``(a, b)`` that are neighbours in any tree, with their ``agreement``.

    ``signed`` has one row per ``set_id``. The agreement is the number of matching values in the pair's
    ``signature`` columns; pairs whose fraction of matching values is below ``min_share`` are dropped.

    Each document is paired with the next one in sort order, which has the longest common prefix of all its
    successors, and with the rest of its leaf. The leaf is at the smallest depth where fewer than
    :data:`LEAF_SIZE` successors share the prefix, so the number of pairs is linear in the subtree size. The
    pairs may not connect all sets under a root: :func:`find_cross_cluster_sets` finds the affected sets.
    """
    window = Window.partitionBy("root", "run").orderBy("tail", "shuffled_id")
    successors = collect_list(struct("set_id", "tail")).over(
        window.rowsBetween(1, LEAF_SIZE)
    )
    entries = _build_forest(signed, run_documents).select(
        "set_id", "tail", successors.alias("followers")
    )

    def prefix_length(successor: Column) -> Column:
        return _common_prefix_length(col("tail"), successor["tail"])

    overflow_depth = coalesce(prefix_length(get("followers", LEAF_SIZE - 1)), lit(-1))
    leaf = F.filter(
        "followers",
        lambda successor, i: (i == 0) | (prefix_length(successor) > overflow_depth),
    )
    pairs = entries.select("set_id", explode(leaf["set_id"]).alias("other"))
    pairs = pairs.select(
        least("set_id", "other").alias("a"), greatest("set_id", "other").alias("b")
    ).distinct()
    for side in "ab":
        pairs = pairs.join(
            signed.select(
                col("set_id").alias(side), col("signature").alias(f"of_{side}")
            ),
            side,
        )
    distance = aggregate(
        zip_with("of_a", "of_b", _hamming_distance), lit(0), lambda acc, x: acc + x
    )
    scored = pairs.select(
        "a", "b", (NUM_TREES * SEGMENT_LENGTH - distance).alias("agreement")
    )
    return scored.filter(col("agreement") >= min_share * NUM_TREES * SEGMENT_LENGTH)


def find_cross_cluster_sets(clustered: DataFrame) -> DataFrame:
    """Return the ``set_id`` of each set whose ``signature`` shares a root with a set in another ``cluster``."""
    entries = _entries(clustered)
    roots = entries.groupBy("root").agg(
        (F.min("cluster") != F.max("cluster")).alias("parted")
    )
    return (
        join_lookup(
            entries, roots.filter("parted").select("root"), ["root"], "left_semi"
        )
        .select("set_id")
        .distinct()
    )


def _entries(signed: DataFrame) -> DataFrame:
    """Explode to one row per document and tree. ``root`` includes the tree index, and ``tail`` is the next segment."""
    segments = col("signature")
    labels = [
        struct(
            (segments[tree] + (tree << 8 * SEGMENT_LENGTH)).alias("root"),
            segments[(tree + 1) % NUM_TREES].alias("tail"),
        )
        for tree in range(NUM_TREES)
    ]
    return signed.select("*", inline(array(*labels))).drop("signature")


def _build_forest(signed: DataFrame, run_documents: int) -> DataFrame:
    """Return the entries of all trees, with a salt (``run``) to split skewed roots and a ``shuffled_id`` tiebreaker."""
    entries = _entries(signed.select("set_id", "signature"))
    skewed_roots = (
        entries.groupBy("root")
        .agg(ceil(count("*") / run_documents).alias("runs"))
        .filter(col("runs") > 1)
    )
    shuffled_id = xxhash64("root", "set_id")
    salt = pmod(shuffled_id, coalesce("runs", lit(1)))
    return join_lookup(entries, skewed_roots, ["root"]).withColumns(
        {"run": salt, "shuffled_id": shuffled_id}
    )


def _common_prefix_length(first: Column, second: Column) -> Column:
    xor = first.bitwiseXOR(second)
    return reduce(
        add,
        (
            (xor < (1 << 8 * suffix_length)).cast("int")
            for suffix_length in range(SEGMENT_LENGTH)
        ),
    )


def _hamming_distance(first: Column, second: Column) -> Column:
    """Count the non-zero bytes of the XOR. Adding 0x7F to a byte's low bits carries into its high bit if any is set."""
    xor = first.bitwiseXOR(second)
    return bit_count(
        (xor.bitwiseAND(_LOW_BITS) + _LOW_BITS).bitwiseOR(xor).bitwiseAND(_HIGH_BITS)
    )
