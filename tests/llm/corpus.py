"""Small test corpora. All texts are synthetic."""

import re
from random import Random

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Edge cases that tend to break text processing.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "ÉCOLE İstanbul \u212aelvin straße 日本語 🙂 e\u0301 no\u00a0break\u2003em\u0085next",
    "nul\x00byte\x1fand\x7fcontrols",
    "line\r\nline\r\n\n\nline\n",
    "x" * 70_000,
    "far and wide " * 50_000,
)


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(num_partitions)


def by_id(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


def generate_text(seed, num_words, vocabulary=3000):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = Random(seed)
    words = [_word(int(vocabulary ** rng.random())) for _ in range(num_words)]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
    return " ".join(sentences)


def reference_lower_ascii(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", reference_lower_ascii(text))


def _word(word_id):
    return "".join(
        ("ka", "lo", "mi", "ne", "su", "tar", "ve", "ri", "do", "pa")[int(digit)]
        for digit in str(word_id)
    )
