"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import itertools
import re

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from playledger.llm import pii
from playledger.llm.hash_index import HashIndex
from playledger.llm.pii_examples import ASSIGNMENT_CUES, annotated_examples
from playledger.llm.pii_patterns import KINDS, Span, find_pattern_spans
from playledger.llm.skip_chain import UNOBSERVED, Graph, SkipChainModel
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, generate_text


def find_reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn_check(digits):
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    rules = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda match: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda match: max(
            map(int, match.split("."))
        )
        <= 255,
        r"[0-9]([ -]?[0-9])+": lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn_check(extract_digits(match)),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda match: 9 <= len(extract_digits(match)) <= 15,
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(KINDS, rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def redacted(text):
    return pii.redact(text, pii.find_spans(pii.default_tagger(), [text])[0])


FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    "é",
    "1",
    "25",
    "0256",
    "b.c",
    "10.0.",
    "4111 1111 1111 1111",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@example("a@b.c_d@e.f 999.1.1.1.1 0000255.1.1.1 +1 (407) 555-7710 ٣4111111111111111")
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_long_non_matching_input_is_scanned_in_linear_time():
    assert find_pattern_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1") == []


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Dr. Amara Okafor came. Later Okafor left; OKAFOR wrote.",
            "Dr. [NAME] came. Later [NAME] left; [NAME] wrote.",
        ),
        ("We met Okafor in New York.", "We met Okafor in New York."),
        ("🙂 Dupont? My name is Élise Dupont.", "🙂 [NAME]? My name is [NAME]."),
        ("jo_88@example.com: ask jo_88, not al_77", "[EMAIL]: ask [HANDLE], not al_77"),
        (
            "+1 (407) 555-7710 or 4075557710 but 4075551234",
            "[PHONE] or [NUMBER] but 4075551234",
        ),
        ('token = "3e3a2fc1175ddce81e12b0dbe88ca7be"', 'token = "[SECRET]"'),
        ('token = "fe3a2fc1175ddce81e12b0dbe88ca7be"', 'token = "[SECRET]"'),
        (
            "commit 3e3a2fc1175ddce81e12b0dbe88ca7be of 2024",
            "commit 3e3a2fc1175ddce81e12b0dbe88ca7be of 2024",
        ),
        ("Dear Sir, thank you.", "Dear Sir, thank you."),
        ("root@10.0.0.1 left", "[EMAIL] left"),
    ],
)
def test_labels_propagate_only_from_cues(text, expected):
    assert redacted(text) == expected


# These passwords, names and addresses are synthetic test data.
@pytest.mark.parametrize(
    "text, expected",
    [
        ("password: letmein", "password: [SECRET]"),
        (
            "username: alice and later alice, not bob",
            "username: [HANDLE] and later [HANDLE], not bob",
        ),
        (
            "john.smith@example.com or john.smith, not jane.doe",
            "[EMAIL] or [HANDLE], not jane.doe",
        ),
        ("Dr. Okafor came, and okafor left.", "Dr. [NAME] came, and [NAME] left."),
        (
            "The password is letmein the whole day.",
            "The password is [SECRET] the whole day.",
        ),
        (
            "The note is short and was written by the team.",
            "The note is short and was written by the team.",
        ),
        (
            "A password is required, and the username is not.",
            "A password is required, and the username is not.",
        ),
    ],
)
def test_redacts_lowercase_values_after_cues_and_in_repeat_mentions(text, expected):
    assert redacted(text) == expected


@pytest.mark.parametrize("kind, cue", ASSIGNMENT_CUES)
def test_redacts_lowercase_value_after_every_assignment_cue(kind, cue):
    # Synthetic values.
    for value in ("bob", "letmein", "john.smith", "correcthorsebatterystaple"):
        assert redacted(f"See, {cue}{value}") == f"See, {cue}[{kind.upper()}]"


def test_cue_propagates_to_distant_mentions_but_not_across_documents():
    mentions = " ".join(
        f"{generate_text(seed, 9)[:-1]} with Okafor there." for seed in range(300)
    )
    spans = pii.find_spans(
        pii.default_tagger(),
        [mentions, f"{mentions} Ask Mrs. Okafor.", "ask Mrs.", mentions],
    )
    assert [len(doc_spans) for doc_spans in spans] == [0, 301, 0, 0]


def test_held_out_examples_are_tagged_accurately():
    texts, annotations = zip(*annotated_examples(150, seed=99))
    predicted = {
        (doc_id, span)
        for doc_id, doc_spans in enumerate(pii.find_spans(pii.default_tagger(), texts))
        for span in doc_spans
    }
    predicted = {(doc_id, span) for doc_id, span in predicted if span.kind not in KINDS}
    expected = {
        (doc_id, span)
        for doc_id, doc_spans in enumerate(annotations)
        for span in doc_spans
    }
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    "skips, tolerance",
    [([[0], [3]], 1e-5), ([[0, 1], [3, 4]], 0.03)],
    ids=["tree", "loop"],
)
def test_message_passing_matches_exact_enumeration(skips, tolerance):
    nodes = np.arange(5, dtype=np.uint64)
    chain_edges = np.array([[0, 1, 3], [1, 2, 4]])
    edge_weights = np.array([0, 0.7, 1.1])
    scores = np.random.default_rng(1).normal(size=(3, 5))
    model = SkipChainModel(
        HashIndex.of(nodes), np.c_[scores, np.zeros(3)], edge_weights
    )
    exact = np.zeros_like(scores)
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        agreement_counts = [
            (labels[src] == labels[dst]).sum() for src, dst in (chain_edges, skips)
        ]
        exact[labels, range(5)] += np.exp(
            scores[labels, range(5)].sum() + edge_weights[1:] @ agreement_counts
        )
    graph = Graph(
        nodes[None],
        np.ones(5),
        nodes[None] + np.uint64(9),
        chain_edges,
        np.array(skips),
    )
    assert model.marginals(graph, np.full(5, UNOBSERVED)) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_scans_full_text_and_leaves_clean_documents_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 2000),
        EDGE_CASE_TEXTS[-1] + "é ann@example.org",
    ]
    df = documents(spark, texts)
    start = len(EDGE_CASE_TEXTS[-1]) + 2
    actual_spans = [
        [tuple(span) for span in row.spans] for row in by_id(pii.find_personal_data(df))
    ]
    assert actual_spans == [[]] * (len(texts) - 1) + [
        [Span("email", start, start + 15)]
    ]
    assert [row.text for row in by_id(pii.redact_personal_data(df))] == [
        *texts[:-1],
        EDGE_CASE_TEXTS[-1] + "é [EMAIL]",
    ]
