"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a signature once per text. Identical shingle sets are deduplicated across all rows and ids.
2. Generate candidate pairs with an LSH forest and cluster them by connected components. Clusters are
   deliberately broader than duplicate groups: a pair only has to be connected, not a direct candidate.
3. Where an LSH root spans several clusters, use a prefix filter on the full shingle sets to merge all clusters
   that could be linked. A link is therefore missed only if its two sets share no root, regardless of root size.
4. Verify all links within each cluster exactly, using the full shingle sets.
"""

import hashlib
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from playledger.llm import lsh_forest
from playledger.llm.batches import annotate
from playledger.llm.cluster_links import confirm_links, merge_clusters
from playledger.llm.shingles import shingle_sets
from playledger.operators.components import connected_components
from playledger.operators.joins import join_lookup
from playledger.operators.skew import materialize_compact
from playledger.sources.scratch import materialize, materialize_result

MIN_PERCENT = 80
SHINGLE_WORDS = 5
BLOCK_DOCUMENTS = 512

# A candidate's estimated similarity may be this far below the threshold: seven standard errors of the estimate.
_SCREENING_MARGIN = 0.2
_SIGNATURE_SCHEMA = "n_shingles bigint, digest binary, signature array<bigint>"
_SHINGLE_SET_SCHEMA = "size bigint, digest binary, shingles binary"


def find_near_duplicates(
    documents: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``min_percent``, which
    should be 75 or more. ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null, empty and blank texts have no shingles and are never linked. Texts are never truncated.
    Rows with a null id are never linked, have a null component and are kept. Rows that share an id
    are treated as one document: all are returned, in the same component. Other columns are dropped,
    and empty input produces no rows.
    """
    documents = documents.select(col("doc_id").cast("bigint"), "text")
    signatures = materialize(
        annotate(documents, partial(_sign, shingle_words), _SIGNATURE_SCHEMA).drop(
            "text"
        )
    )
    components = materialize_result(
        documents.sparkSession,
        lambda: _find_duplicate_components(
            documents, signatures, min_percent, shingle_words, block_documents
        ),
    )
    component_id = coalesce("component_id", "doc_id")
    return join_lookup(signatures, components, ["doc_id"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` keeps, with their columns unchanged.

    Rows with the same id and text are also deduplicated, keeping the one that sorts first as JSON.
    """
    row_counts = (
        find_near_duplicates(documents, min_percent)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = materialize_compact(
        row_counts.filter(~col("kept") | (col("count") > 1))
    )
    unique_documents = join_lookup(
        documents, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_documents
    return unique_documents.union(
        _deduplicate_by_id_and_digest(
            join_lookup(documents, repeated_ids, ["doc_id"], "left_semi")
        )
    )


def _deduplicate_by_id_and_digest(documents: DataFrame) -> DataFrame:
    rows = documents.select(
        "doc_id", sha2("text", 256).alias("digest"), struct("*").alias("row")
    )
    return (
        rows.groupBy("doc_id", "digest")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _sign(shingle_words: int, texts: list[bytes]) -> dict:
    sets = shingle_sets(texts, shingle_words)
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": _compute_digests(sets),
        "signature": list(lsh_forest.compute_signatures(sets)),
    }


def _compute_shingle_sets(shingle_words: int, texts: list[bytes]) -> dict:
    sets = shingle_sets(texts, shingle_words)
    return {
        "size": [len(shingles) for shingles in sets],
        "digest": _compute_digests(sets),
        "shingles": [shingles.tobytes() for shingles in sets],
    }


def _compute_digests(sets: Sequence[np.ndarray]) -> list[bytes]:
    return [hashlib.sha256(shingles).digest()[:16] for shingles in sets]


def _find_duplicate_components(
    documents: DataFrame,
    signatures: DataFrame,
    min_percent: int,
    shingle_words: int,
    block_documents: int,
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for documents with at least one link."""
    signatures = signatures.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
    sets = materialize_compact(_distinct_sets(signatures))
    shared_sets = sets.filter("shared").select("digest", col("doc_id").alias("b"))
    exact_matches = join_lookup(
        signatures.select(col("doc_id").alias("a"), "digest"),
        shared_sets,
        ["digest"],
        "inner",
    )

    candidate_pairs = materialize_compact(
        lsh_forest.neighbours(sets, min_percent / 100 - _SCREENING_MARGIN)
    )
    members = _cluster_members(documents, sets, candidate_pairs, shingle_words)
    links = confirm_links(
        merge_clusters(members, min_percent), min_percent, block_documents
    )

    components = connected_components(links.union(exact_matches.select("a", "b")))
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return join_lookup(components, component_ids, ["component"]).select(
        col("node").alias("doc_id"), "component_id"
    )


def _distinct_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per ``digest`` with its ``set_id``, ``signature``, smallest ``doc_id`` and ``shared`` flag.

    A ``set_id`` hash collision only puts two sets in the same cluster, where they are compared exactly as usual.
    """
    sets = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        (F.min("doc_id") != F.max("doc_id")).alias("shared"),
        any_value("signature").alias("signature"),
    )
    return sets.withColumn("set_id", xxhash64("digest"))


def _cluster_members(
    documents: DataFrame,
    sets: DataFrame,
    candidate_pairs: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Return the sets that are in a candidate pair or share an LSH root with another cluster (``parted``).

    The columns are those :func:`confirm_links` expects. An unpaired set is a singleton cluster with null ``centrality``.
    """
    clusters = connected_components(candidate_pairs.select("a", "b")).toDF(
        "set_id", "cluster"
    )
    clustered_sets = join_lookup(sets, clusters, ["set_id"]).withColumn(
        "cluster", coalesce("cluster", "set_id")
    )
    cross_cluster_sets = lsh_forest.find_cross_cluster_sets(clustered_sets).withColumn(
        "parted", lit(True)
    )
    endpoints = candidate_pairs.select(
        explode(array("a", "b")).alias("set_id"), "agreement"
    )
    centralities = endpoints.groupBy("set_id").agg(avg("agreement").alias("centrality"))
    candidate_sets = centralities.join(cross_cluster_sets, "set_id", "full")
    members = materialize_compact(
        clustered_sets.select("set_id", "digest", "doc_id", "cluster").join(
            candidate_sets, "set_id"
        )
    )

    texts = join_lookup(
        documents, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
    ).select("text")
    full_sets = (
        annotate(
            texts, partial(_compute_shingle_sets, shingle_words), _SHINGLE_SET_SCHEMA
        )
        .drop("text")
        .dropDuplicates(["digest"])
    )
    return materialize_compact(full_sets.join(members, "digest").drop("digest"))
