import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from playledger.llm import context_tree
from playledger.llm.language_model import score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    reference_lower_ascii,
    generate_text,
    split_on_whitespace,
)


def bits_with_context(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + reference_lower_ascii(text).encode() + b"\xff"
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        yield from (
            (bits[:n], data[position - depth : position][::-1], bits[n])
            for n in range(8)
        )


def log_weighted(events, level, depth):
    """Compute a node's weighted log probability from the definition, using sequential Krichevsky-Trofimov estimates."""
    bit_counts, log_estimate = Counter(), 0.0
    for _, bit in events:
        log_estimate += math.log((bit_counts[bit] + 0.5) / (bit_counts.total() + 1))
        bit_counts[bit] += 1
    if level == depth:
        return log_estimate
    context_bytes = {context[level] for context, _ in events}
    children = (
        [event for event in events if event[0][level] == byte] for byte in context_bytes
    )
    log_split = sum(log_weighted(child, level + 1, depth) for child in children)
    return max(log_estimate, log_split) + math.log(
        (1 + math.exp(-abs(log_estimate - log_split))) / 2
    )


def reference_score(text, training_texts, depth):
    """Sum the log10 probabilities of all bits, each the ratio of its tree's weighted probability with and without it."""
    training_events = [
        event
        for training_text in training_texts
        for event in bits_with_context(training_text, depth)
    ]
    log_prob = 0.0
    for bit_prefix, context, bit in bits_with_context(text, depth):
        events = [event[1:] for event in training_events if event[0] == bit_prefix]
        log_prob += log_weighted([*events, (context, bit)], 0, depth) - log_weighted(
            events, 0, depth
        )
    return log_prob / math.log(10)


@pytest.mark.parametrize("depth, broadcast_events", [(0, 1000), (2, 0), (3, 12)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    strained, depth, broadcast_events
):
    training_texts = [
        "abracadabra Abracadabra",
        "abra cadabra",
        "banana bandana é",
        "banana bandana é",
        "",
    ]
    texts = [*training_texts, "ABRA banana", "zèbre 🙂", None]
    rows = by_id(
        score_texts(
            documents(strained, texts),
            col("doc_id") < len(training_texts),
            depth,
            broadcast_events,
        )
    )
    expected = [reference_score(text, training_texts, depth) for text in texts]
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-8)


def test_unigram_scores_match_brute_force_and_in_domain_text_needs_fewer_bits(spark):
    texts = [
        generate_text(100, 200),
        generate_text(100, 200)[::-1],
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 200) for seed in range(30)),
    ]
    rows = by_id(
        score_texts(documents(spark, texts), col("doc_id") > 1, broadcast_events=300)
    )
    tokenized_texts = [
        [*split_on_whitespace(reference_lower_ascii(text)), None] for text in texts
    ]
    counts = Counter(token for tokens in tokenized_texts[2:] for token in tokens)
    total = counts.total()
    for row, tokens in zip(rows, tokenized_texts, strict=True):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        expected = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(expected, rel=1e-9)
    assert rows[0].bits_per_byte < 2.5 < 5 < rows[1].bits_per_byte


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = score_texts(
        documents(spark, ["two words"]), lit(None).cast("boolean"), 1
    ).first()
    assert (row.bits_per_byte, row.n_known, row.train_tokens, row.base_score) == (
        pytest.approx(8),
        0,
        0,
        0,
    )


def test_log_gamma_is_accurate_for_small_and_large_counts(spark):
    values = [0.5, 1.0, 1.5, 7.5, 1e3, 1e14]
    row = (
        spark.range(1)
        .select(*(context_tree.log_gamma(lit(value)) for value in values))
        .first()
    )
    assert list(row) == pytest.approx(
        list(map(math.lgamma, values)), rel=1e-12, abs=1e-10
    )
