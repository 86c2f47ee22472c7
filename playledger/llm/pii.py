"""Detect and redact personally identifiable information (PII).

Regexes detect email addresses, IP addresses, card numbers and phone numbers. A skip-chain conditional
random field then adds names, user handles, identifying numbers and secrets. It treats the regex matches as
observed labels and propagates labels between matching tokens in a document: "Dr. Okafor" identifies a later
standalone "Okafor", and "jo_88@example.com" a standalone "jo_88". No shuffle is required.
"""

from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from playledger.llm import pii_patterns
from playledger.llm.batches import annotate
from playledger.llm.pii_examples import annotated_examples, lower_case_examples
from playledger.llm.pii_mentions import Mentions
from playledger.llm.pii_patterns import Span, find_pattern_spans
from playledger.llm.skip_chain import OUTSIDE, UNOBSERVED, SkipChainModel

LABELS = ("outside", "name", "handle", "number", "secret")
KINDS = (*pii_patterns.KINDS, *LABELS[1:])
GENERATED_EXAMPLES = 600

_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint>>"


def find_personal_data(
    documents: DataFrame, tagger: SkipChainModel | None = None
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` (code points, exclusive) of each PII span in the full text.

    Spans are ordered by kind, as in :data:`KINDS`, and then by start. Regex matches of different kinds may
    overlap; tagger spans never overlap another span. Null and empty texts have no spans. All rows are preserved,
    including duplicates and null ids. An existing ``spans`` column is replaced, and empty input produces no rows.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(
        tagger or default_tagger()
    )
    return annotate(
        documents,
        lambda texts: {
            "spans": find_spans(broadcast_tagger.value, _decode_texts(texts))
        },
        _SPANS_SCHEMA,
    )


def redact_personal_data(
    documents: DataFrame, tagger: SkipChainModel | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, such as ``[EMAIL]``. Overlapping spans use the first one's kind.

    All rows and other columns are preserved. Null texts and texts with no detected PII are unchanged.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(
        tagger or default_tagger()
    )

    def redact_batch(raw_texts: list[bytes]) -> dict:
        texts = _decode_texts(raw_texts)
        texts_with_spans = zip(texts, find_spans(broadcast_tagger.value, texts))
        return {
            "redacted": [
                redact(text, spans) if spans else None
                for text, spans in texts_with_spans
            ]
        }

    rows = annotate(
        documents.select(struct("*").alias("row")),
        redact_batch,
        "redacted string",
        "row.text",
    )
    return rows.select(
        col("row").withField("text", coalesce("redacted", "row.text")).alias("row")
    ).select("row.*")


def train_tagger(examples: Iterable[tuple[str, Sequence[Span]]]) -> SkipChainModel:
    """Train a tagger on texts annotated with the span kinds in :data:`LABELS`. The examples must fit in memory."""
    texts, annotations = zip(*examples)
    pattern_spans = [find_pattern_spans(text) for text in texts]
    mentions = Mentions(
        texts,
        [
            [*matched, *annotated]
            for matched, annotated in zip(pattern_spans, annotations)
        ],
    )
    observed = _labels_from_patterns(mentions, pattern_spans)
    labels = np.full(len(observed), OUTSIDE)
    for text_index, spans in enumerate(annotations):
        for span in spans:
            labels[mentions.covered_by(text_index, span)] = LABELS.index(span.kind)
    return SkipChainModel.fit(
        mentions.graph,
        np.where(observed == UNOBSERVED, labels, observed),
        observed,
        len(LABELS),
    )


@cache
def default_tagger() -> SkipChainModel:
    """Return a tagger trained on synthetic examples of common English context cues."""
    return train_tagger(
        [
            *annotated_examples(GENERATED_EXAMPLES),
            *lower_case_examples(GENERATED_EXAMPLES),
        ]
    )


def find_spans(tagger: SkipChainModel, texts: Sequence[str]) -> list[list[Span]]:
    """Return the PII spans detected by the regexes and the tagger in each text."""
    spans = [find_pattern_spans(text) for text in texts]
    mentions = Mentions(texts, spans, tagger.features)
    observed = _labels_from_patterns(mentions, spans)
    labels = np.where(
        observed == UNOBSERVED,
        tagger.marginals(mentions.graph, observed).argmax(axis=0),
        OUTSIDE,
    )
    prev_nodes, next_nodes = mentions.graph.chain
    continues_span = np.zeros(len(labels) + 1, bool)
    continues_span[next_nodes] = labels[prev_nodes] == labels[next_nodes]
    for label, kind in enumerate(LABELS[1:], 1):
        first_nodes, last_nodes = (
            np.flatnonzero((labels == label) & ~mask)
            for mask in (continues_span[:-1], continues_span[1:])
        )
        for text_index, start, end in zip(
            mentions.text[first_nodes],
            mentions.starts[first_nodes],
            mentions.ends[last_nodes],
        ):
            spans[text_index].append(
                Span(
                    kind,
                    int(start - mentions.offsets[text_index]),
                    int(end - mentions.offsets[text_index]),
                )
            )
    return spans


def redact(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _labels_from_patterns(
    mentions: Mentions, pattern_spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Derive observed labels from regex matches: handle for an email's local part, number for non-email matches."""
    observed = np.full(len(mentions.starts), UNOBSERVED)
    for text_index, spans in enumerate(pattern_spans):
        for span in spans:
            observed[mentions.covered_by(text_index, span)] = (
                OUTSIDE if span.kind == "email" else LABELS.index("number")
            )
            if span.kind == "email":
                local_part_end = (
                    mentions.joined.index(
                        "@", mentions.offsets[text_index] + span.start
                    )
                    - mentions.offsets[text_index]
                )
                observed[
                    mentions.covered_by(text_index, span._replace(end=local_part_end))
                ] = LABELS.index("handle")
    return observed


def _decode_texts(texts: Sequence[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]
