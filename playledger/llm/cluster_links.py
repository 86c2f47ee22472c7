"""Compute exact document connectivity within each cluster, without enumerating all pairs.

Documents are compared on their full shingle sets in size-bounded *tiles*, each of which returns one
label per document. Most clusters fit in a single tile. Larger ones are hash-partitioned into blocks:

1. The most central document, the *pivot*, is replicated to every block and connects all documents that reach it.
2. Each remaining (``loose``) document is compared with other blocks that may contain a match. Prefix filtering
   prunes most blocks without losing links: a match can lack only a bounded number of the document's
   shingles, so it must contain one of the rarest few.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from playledger.llm.batches import annotate
from playledger.llm.shingles import cluster_by_similarity
from playledger.operators.components import connected_components
from playledger.operators.joins import join_lookup, join_many
from playledger.operators.skew import materialize_compact
from playledger.sources.scratch import materialize

# Documents with more shingles than this count proportionally more toward the block size.
_SHINGLES_PER_DOCUMENT = 1000
_BLOCK_KEY = ["cluster", "block"]
_SHINGLE_KEY = ["cluster", "shingle"]
_MEMBER_COLUMNS = ["set_id", "doc_id"]
_LABELS_SCHEMA = (
    "cluster bigint, block bigint, set_id bigint, doc_id bigint, size bigint, "
    "first bigint, loose boolean, extras array<bigint>"
)


def merge_clusters(members: DataFrame, min_percent: int) -> DataFrame:
    """Merge clusters so that linked ``parted`` members share a cluster, and drop the remaining singletons.

    Uses prefix filtering, with each set's shingles ranked by descending frequency. The rarest shingle shared
    by two linked sets ranks after all their other shared shingles, so in both sets its rank is at least
    ``min_percent`` of the set size. All sets that contain the same shingle at such a rank are merged into
    one cluster, which needs one edge per set and avoids enumerating pairs.
    """

    def decode_shingles(encoded_sets: list[bytes]) -> dict:
        return {
            "shingles": [np.frombuffer(encoded, np.int64) for encoded in encoded_sets]
        }

    parted_members = members.filter("parted")
    if parted_members.isEmpty():
        return members
    member_shingles = annotate(
        parted_members, decode_shingles, "shingles array<bigint>", "shingles"
    )
    member_shingles = member_shingles.select(
        "cluster", *_MEMBER_COLUMNS, "size", explode("shingles").alias("shingle")
    )
    # Shingles unique to one set would rank last, so dropping them does not affect other ranks.
    shared_shingles = (
        member_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    rank = row_number().over(
        Window.partitionBy(*_MEMBER_COLUMNS).orderBy(desc("holders"), "shingle")
    )
    ranked = join_lookup(
        member_shingles, materialize_compact(shared_shingles), ["shingle"], "inner"
    ).withColumn("rank", rank)
    rare_shingles = materialize_compact(
        ranked.filter(col("rank") >= col("size") * min_percent / 100).select(
            *_SHINGLE_KEY
        )
    )

    cluster_bounds = rare_shingles.groupBy("shingle").agg(
        F.min("cluster").alias("b"), F.max("cluster").alias("last")
    )
    cluster_edges = join_lookup(
        rare_shingles,
        cluster_bounds.filter(col("b") != col("last")),
        ["shingle"],
        "inner",
    )
    cluster_mapping = connected_components(
        cluster_edges.select(col("cluster").alias("a"), "b").distinct()
    ).toDF("cluster", "merged")
    members = join_lookup(members, cluster_mapping, ["cluster"]).filter(
        isnotnull("centrality") | isnotnull("merged")
    )
    return members.withColumn("cluster", coalesce("merged", "cluster")).drop("merged")


def confirm_links(
    members: DataFrame, min_percent: int, block_documents: int
) -> DataFrame:
    """Return ``doc_id`` edges ``(a, b)`` with the same connected components as all intra-cluster links.

    ``members`` has one row per distinct set: ``set_id``, ``doc_id``, ``cluster``, ``centrality``, the sorted
    ``shingles`` as bytes and their ``size``. Work is partitioned by ``set_id``, so a ``doc_id`` may have many sets.
    """
    cluster_stats = members.groupBy("cluster").agg(
        _required_partition_count(block_documents).alias("blocks"),
        max_by("set_id", struct("centrality", "set_id")).alias("pivot"),
        F.min("size").alias("smallest"),
    )
    large_clusters = materialize_compact(cluster_stats.filter(col("blocks") > 1))
    block_members = join_lookup(members, large_clusters, ["cluster"]).withColumn(
        "block", coalesce(_hash_bucket_id("blocks"), lit(0))
    )
    block_ids = when(
        col("set_id") == col("pivot"), _all_bucket_ids("blocks")
    ).otherwise(array("block"))
    labels = _label_tiles(
        block_members.withColumn("block", explode(block_ids)), _BLOCK_KEY, min_percent
    )
    if not large_clusters.isEmpty():
        labels = materialize(labels)
        candidate_blocks = materialize_compact(
            blocks_to_visit(
                join_lookup(labels, large_clusters, ["cluster"], "inner"), min_percent
            )
        )
        tiles = _build_cross_block_tiles(
            block_members, candidate_blocks, block_documents
        )
        labels = labels.union(_label_tiles(tiles, [*_BLOCK_KEY, "strip"], min_percent))
    return labels.select(col("doc_id").alias("a"), col("first").alias("b"))


def blocks_to_visit(labels: DataFrame, min_percent: int) -> DataFrame:
    """Return every candidate ``block`` that may contain a match for each ``loose`` document.

    The rarest shingles are chosen from the document's ``extras`` (shingles not in the pivot) to keep the
    inverted index small. A document with too few extras is compared with all blocks.
    """
    size = col("size")
    min_overlap = greatest(
        size * min_percent / 100,
        (size + col("smallest")) * min_percent / (100 + min_percent),
    )
    labels = labels.withColumn("may_lack", size - ceil(min_overlap))
    can_probe = F.size("extras") > col("may_lack")
    output_columns = [*_BLOCK_KEY, "set_id", "size"]

    inverted_index = (
        labels.select(*_BLOCK_KEY, explode("extras").alias("shingle"))
        .groupBy(*_SHINGLE_KEY, "block")
        .count()
    )
    inverted_index = materialize_compact(inverted_index)
    shared_shingles = (
        inverted_index.groupBy(*_SHINGLE_KEY)
        .agg(F.sum("count").alias("holders"))
        .filter(col("holders") > 1)
    )
    member_shingles = labels.filter(col("loose") & can_probe)
    member_shingles = member_shingles.select(
        "cluster",
        *_MEMBER_COLUMNS,
        "size",
        "may_lack",
        explode("extras").alias("shingle")
    )
    rarity_rank = dense_rank().over(
        Window.partitionBy(*_MEMBER_COLUMNS).orderBy("holders", "shingle")
    )
    ranked = join_lookup(member_shingles, shared_shingles, _SHINGLE_KEY).withColumn(
        "rarity", rarity_rank
    )
    probes = materialize_compact(
        ranked.filter((col("rarity") <= col("may_lack") + 1) & isnotnull("holders"))
    )
    full_scan_candidates = labels.filter(col("loose") & ~can_probe).withColumn(
        "block", explode(_all_bucket_ids("blocks"))
    )
    return (
        join_many(probes, inverted_index, _SHINGLE_KEY)
        .select(*output_columns)
        .union(full_scan_candidates.select(*output_columns))
        .distinct()
    )


def _build_cross_block_tiles(
    block_members: DataFrame, candidate_blocks: DataFrame, block_documents: int
) -> DataFrame:
    """Split each block's probe documents into size-bounded buckets (``strip``) and replicate the block to each."""
    strip_counts = candidate_blocks.groupBy(*_BLOCK_KEY).agg(
        _required_partition_count(block_documents).alias("strips")
    )
    probe_members = block_members.drop("block").join(
        join_lookup(candidate_blocks, strip_counts, _BLOCK_KEY),
        ["cluster", "set_id", "size"],
    )
    replicated_members = join_lookup(
        block_members, strip_counts, _BLOCK_KEY, "inner"
    ).withColumn("strip", explode(_all_bucket_ids("strips")))
    tiles = probe_members.withColumn("strip", _hash_bucket_id("strips")).unionByName(
        replicated_members
    )
    return tiles.withColumn("pivot", lit(None).cast("bigint"))


def _required_partition_count(block_documents: int) -> Column:
    return ceil(
        F.sum(greatest("size", lit(_SHINGLES_PER_DOCUMENT)))
        / (_SHINGLES_PER_DOCUMENT * block_documents)
    )


def _all_bucket_ids(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _hash_bucket_id(count: str) -> Column:
    return pmod(xxhash64("set_id", lit(count)), col(count))


def _label_tiles(members: DataFrame, tile: list[str], min_percent: int) -> DataFrame:
    """Label each document with the ``first`` id of its connected component within its tile.

    If the tile has a pivot, ``loose`` flags documents not connected to it and ``extras`` lists shingles not in it.
    """

    def label_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("shingles", "ascending")])
        doc_ids = table["doc_id"].to_numpy()
        shingle_sets = [
            np.frombuffer(encoded, np.int64)
            for encoded in table["shingles"].to_pylist()
        ]
        components = cluster_by_similarity(shingle_sets, min_percent)
        is_disconnected = np.zeros(len(doc_ids), bool)
        extra_shingles = [None] * len(doc_ids)
        if table["pivot"][0].is_valid:
            pivot_index = table["set_id"].index(table["pivot"][0]).as_py()
            is_disconnected = components != components[pivot_index]
            extra_shingles = [
                np.setdiff1d(shingles, shingle_sets[pivot_index], assume_unique=True)
                for shingles in shingle_sets
            ]
        label_columns = {
            "first": doc_ids[components],
            "loose": is_disconnected,
            "extras": pa.array(extra_shingles, pa.list_(pa.int64())),
        }
        return pa.table(
            {name: table[name] for name in (*_BLOCK_KEY, *_MEMBER_COLUMNS, "size")}
            | label_columns
        )

    return (
        members.select(*tile, *_MEMBER_COLUMNS, "size", "pivot", "shingles")
        .groupBy(*tile)
        .applyInArrow(label_tile, _LABELS_SCHEMA)
    )
