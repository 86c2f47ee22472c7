from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pytest

from playledger.llm import cluster_links, lsh_forest, near_duplicates
from playledger.llm.shingles import min_hashes, shingle_sets
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    reference_lower_ascii,
    generate_text,
    split_on_whitespace,
)


def reference_components(num_nodes, edges):
    component_ids = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def reference_groups(texts, min_percent):
    tokenized_texts = [
        split_on_whitespace(reference_lower_ascii(text)) for text in texts
    ]
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(1, len(words) - 4))
            if words
        }
        for words in tokenized_texts
    ]

    def is_near_duplicate(a, b):
        overlap = len(shingles[a] & shingles[b])
        return overlap and 100 * overlap >= min_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    component_ids = reference_components(
        len(texts),
        (
            pair
            for pair in combinations(range(len(texts)), 2)
            if is_near_duplicate(*pair)
        ),
    )
    return [
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_number_sequence(start, stop):
    return " ".join(map(str, range(start, stop)))


@pytest.mark.parametrize("block_documents", [near_duplicates.BLOCK_DOCUMENTS, 16])
def test_duplicate_groups_match_brute_force(strained, block_documents):
    original = generate_text(1, 150)
    boilerplate = generate_text(2, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + "far",
        "Two  WORDS",
        "two\nwords",
        *[original] * 20,
        *(apply_random_edits(original, 1 + seed % 4, seed) for seed in range(120)),
        *(
            f"{boilerplate} {generate_text(seed, 5 + seed % 40)}"
            for seed in range(100, 160)
        ),
        *(make_number_sequence(5 * step, 5 * step + 100) for step in range(40)),
        # Jaccard similarity is exactly 85% for the first pair and 84% for the second.
        *(
            make_number_sequence(*bounds)
            for bounds in ((1000, 1089), (1000, 1104), (2000, 2088), (2000, 2104))
        ),
    ]
    Random(0).shuffle(texts)
    result_df = near_duplicates.find_near_duplicates(
        documents(strained, texts), 85, block_documents=block_documents
    )
    assert list(map(tuple, by_id(result_df))) == reference_groups(texts, 85)


def test_templated_pages_probe_only_blocks_containing_their_near_duplicates(
    spark, monkeypatch
):
    def spy(*args):
        probes_df = original_blocks_to_visit(*args)
        probe_counts.append(probes_df.count())
        return probes_df

    probe_counts = []
    original_blocks_to_visit = cluster_links.blocks_to_visit
    monkeypatch.setattr(cluster_links, "blocks_to_visit", spy)
    pages = [
        f"{make_number_sequence(0, 200)} {make_number_sequence(1000 * page, 1000 * page + 25)}"
        for page in range(1, 301)
    ]
    texts = pages + [f"{page} updated" for page in pages[:30]]
    result_df = near_duplicates.find_near_duplicates(
        documents(spark, texts), 85, block_documents=10
    )
    assert [row.component_id for row in by_id(result_df)] == [*range(300), *range(30)]
    assert 0 < probe_counts[0] <= 4 * 30


@pytest.mark.parametrize(
    "run_documents", [lsh_forest.RUN_DOCUMENTS, 20], ids=["whole roots", "split roots"]
)
def test_finds_near_duplicates_among_documents_with_shared_boilerplate(
    spark, monkeypatch, run_documents
):
    def compute_signatures(texts):
        return lsh_forest.compute_signatures(
            shingle_sets([text.encode() for text in texts], 5)
        )

    monkeypatch.setattr(
        lsh_forest,
        "neighbours",
        partial(lsh_forest.neighbours, run_documents=run_documents),
    )
    boilerplate = make_number_sequence(0, 38)
    distractors = [
        f"{boilerplate} {make_number_sequence(100 * page, 100 * page + 22)}"
        for page in range(1, 4001)
    ]
    # Every pair has exactly 85% Jaccard similarity. Texts sharing the fewest LSH roots with the boilerplate are hardest to find.
    duplicates = [
        f"{boilerplate} {make_number_sequence(-100 * page, -100 * page + 3)}"
        for page in range(1, 301)
    ]
    hardest_indices = np.argsort(
        (compute_signatures(duplicates) == compute_signatures([boilerplate])).sum(
            axis=1
        ),
        kind="stable",
    )[:2]
    texts = [*(duplicates[i] for i in hardest_indices), *distractors]
    result_df = near_duplicates.find_near_duplicates(documents(spark, texts), 85)
    assert [
        (row.doc_id, row.component_id) for row in by_id(result_df) if not row.kept
    ] == [(1, 0)]


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [
        (1, "a b", None, None),
        (5, "a b", None, None),
        (5, "c d", None, None),
        (3, "c d", None, None),
    ]
    result_df = near_duplicates.find_near_duplicates(
        spark.createDataFrame([*rows, (None, "a b", None, None)], DOCUMENT_SCHEMA)
    )
    expected = [
        (1, 1, 1, True),
        (3, 1, 1, False),
        (5, 1, 1, False),
        (5, 1, 1, False),
        (None, 1, None, True),
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == expected


def test_tile_sizes_stay_bounded_for_skewed_doc_ids(spark, monkeypatch):
    def spy(members, tile_keys, min_percent):
        tile_sizes.extend(
            row["count"] for row in members.groupBy(*tile_keys).count().collect()
        )
        return original_label_tiles(members, tile_keys, min_percent)

    tile_sizes = []
    original_label_tiles = cluster_links._label_tiles
    monkeypatch.setattr(cluster_links, "_label_tiles", spy)
    page = make_number_sequence(0, 200)
    identical_rows = [(7, page)] * 3000
    variant_rows = [(8, f"{page} version{version}") for version in range(200)]
    rows = [
        *identical_rows,
        *variant_rows,
        (3, f"{page} updated"),
        (9, make_number_sequence(500, 700)),
    ]
    input_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    result_df = near_duplicates.find_near_duplicates(input_df, block_documents=20)
    counts_df = result_df.groupBy("doc_id", "component_id").count()
    assert list(map(tuple, by_id(counts_df))) == [
        (3, 3, 1),
        (7, 3, 3000),
        (8, 3, 200),
        (9, 9, 1),
    ]
    assert max(tile_sizes) <= 2 * 20


def test_deduplicates_redelivered_rows(spark):
    expected = [
        (1, "a b", "de", "web"),
        (1, "c d", "en", "web"),
        (4, None, None, None),
        (None, "a b", "en", "web"),
    ]
    duplicates = [
        (1, "a b", "en", "web"),
        expected[0],
        expected[2],
        (3, "a b", "en", "web"),
        (3, "a b", "en", "web"),
    ]
    result_df = near_duplicates.drop_near_duplicates(
        spark.createDataFrame(duplicates + expected, DOCUMENT_SCHEMA).coalesce(2)
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == expected


def test_minhash_estimates_have_mean_and_variance_of_independent_hashes():
    starts = [1000 * pair + shift for pair in range(400) for shift in (0, 20)]
    texts = [make_number_sequence(start, start + 184).encode() for start in starts]
    signatures = min_hashes(shingle_sets(texts, 5), 192)
    jaccard_estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert jaccard_estimates.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 192), rel=0.15)


def test_dense_cluster_is_split_and_stays_connected_with_linear_pair_count(spark):
    texts = [
        apply_random_edits(generate_text(1, 400), 1, seed).encode()
        for seed in range(1000)
    ] + [generate_text(2, 400).encode()]
    rows = list(
        enumerate(lsh_forest.compute_signatures(shingle_sets(texts, 5)).tolist())
    )
    signatures_df = spark.createDataFrame(
        rows, "set_id bigint, signature array<bigint>"
    )
    pairs = (
        lsh_forest.neighbours(signatures_df, 0.6, run_documents=100)
        .select("a", "b")
        .collect()
    )
    assert len(pairs) <= len(texts) * lsh_forest.NUM_TREES * (lsh_forest.LEAF_SIZE - 1)
    assert reference_components(len(texts), pairs[:: len(pairs) // 9000]) == [
        0
    ] * 1000 + [1000]
