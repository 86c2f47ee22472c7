import numpy as np
import pytest
from pyspark.sql.functions import col

from playledger.llm import quality_classifier, word_vectors
from playledger.llm.training import sample_ids
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, generate_text

LABELS = "doc_id bigint, quality int"


def make_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    words = generate_text(seed, 80).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:8] for _ in range(10)),
    )
    return variants[seed % 3]


def test_word_vectors_are_normalized_sums_of_neighbour_index_vectors(spark):
    texts = [generate_text(seed, 30) for seed in range(9)] + ["", "alone"]
    nonzero_dims = word_vectors.index_vector_dimensions()
    sums = np.zeros((nonzero_dims.shape[1], word_vectors.DIMENSIONS))
    for text in texts:
        ids, _ = word_vectors.token_ids([text.encode()])
        for word_id, neighbour_id in [*zip(ids, ids[1:]), *zip(ids[1:], ids)]:
            np.add.at(sums[word_id], nonzero_dims[:, neighbour_id], [1, -1, 1, -1])
    expected = sums / np.maximum(1, np.linalg.norm(sums, axis=1, keepdims=True))
    assert np.allclose(
        word_vectors.train_word_vectors(documents(spark, texts)), expected
    )


def test_pooling_does_not_truncate_long_text():
    vectors = np.random.default_rng(0).random(
        (1 << 15, word_vectors.DIMENSIONS), np.float32
    )
    text = (generate_text(1, 20_000) + " end" * 20_000).encode()
    token_vectors = vectors[word_vectors.token_ids([text])[0]].astype(float)
    expected = np.r_[token_vectors.mean(axis=0), token_vectors.std(axis=0)]
    assert word_vectors.pool_word_vectors(vectors, [b"a", text, b""])[
        1, : len(expected)
    ] == pytest.approx(expected, abs=1e-3)


def test_held_out_documents_are_classified_accurately(spark):
    is_clean = [seed % 4 > 0 for seed in range(600)]
    df = documents(
        spark,
        [
            *(
                generate_text(seed, 80) if is_clean[seed] else make_corrupted_text(seed)
                for seed in range(600)
            ),
            *EDGE_CASE_TEXTS,
        ],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(is_clean[doc_id])) for doc_id in range(400)], LABELS
    )
    model = quality_classifier.train_classifier(df, labels_df, max_examples=300)
    scores = np.array(
        [
            row.score
            for row in by_id(quality_classifier.score_quality(df, model).drop("text"))
        ]
    )
    assert (
        np.mean((scores[400:600] >= quality_classifier.MIN_SCORE) == is_clean[400:])
        > 0.98
    )
    assert ((scores >= 0) & (scores <= 1)).all()


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    model = quality_classifier.train_classifier(
        documents(spark, ["a b", "c d"]), spark.createDataFrame(labels, LABELS)
    )
    assert model.scores([b"anything", b" "]) == pytest.approx([score, 0])


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    labels = rng.random(5000) < 1 / (1 + np.exp(-logits))
    assert quality_classifier.fit_temperature(3 * logits, labels) == pytest.approx(
        3, rel=0.1
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000).select(col("id").alias("doc_id"))
    first, second = (
        sample_ids(ids_df.repartition(num_partitions), 50).collect()
        for num_partitions in (1, 7)
    )
    assert len(first) == 50 and first == second
