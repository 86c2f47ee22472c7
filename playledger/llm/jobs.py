"""Corpus jobs over a directory of ``documents``, ``labels``, ``benchmark`` and ``pages`` Parquet tables.

Each job applies one operator to a whole table and returns a compact report with a row for every input row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from playledger.llm import (
    decontamination,
    language_model,
    licenses,
    near_duplicates,
    packing,
    pii,
    pii_patterns,
    quality_classifier,
    quality_rules,
    token_counts,
    url_filter,
)
from playledger.llm.tables import (
    document_fold,
    label_is_held_out,
    read_table,
    training_labels,
)
from playledger.llm.tokenization import tokenizer_file

PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

# The crawl's site policy, as (verdict, host, path prefix) rules.
SITE_POLICY = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the addresses, card numbers and phone numbers in each document, and list all PII spans."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii_patterns.KINDS
        ),
        sha2(format_spans(filter_spans(*pii_patterns.KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Evaluate each document against fixed baseline rules and the thresholds for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_rules.judge_quality(
        read_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        array_join("failed_signals", ",").alias("failed_signals"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site policy ``rule``, falling back to a wildcard ``category``."""
    policy = url_filter.build_site_rules(SITE_POLICY)
    classified = url_filter.classify_urls(
        read_table(spark, corpus_dir, "pages"), [*policy, *url_filter.BLOCKLIST_RULES]
    )
    rule, is_policy_rule = col("rule"), col("rule").isin([rule.name for rule in policy])
    return classified.select(
        "page_id",
        "host",
        "path",
        when(is_policy_rule, rule).alias("rule"),
        "verdict",
        when(~is_policy_rule, rule).alias("category"),
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words covered by benchmark passages and the matching benchmark items for each document."""
    documents = read_table(spark, corpus_dir, "documents")
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(
    spark: SparkSession,
    corpus_dir: str,
    min_score: float = quality_classifier.MIN_SCORE,
) -> DataFrame:
    """Train the quality classifier and score every document, flagging those whose label was held out."""
    documents = read_table(spark, corpus_dir, "documents")
    model = quality_classifier.train_classifier(
        documents, training_labels(spark, corpus_dir)
    )
    return quality_classifier.score_quality(documents, model).select(
        "doc_id",
        label_is_held_out().alias("held_out"),
        "score",
        (col("score") >= min_score).cast("int").alias("predicted"),
    )


def packing_layout(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, returning one row per chunk with a checksum instead of token ids."""
    documents = read_table(spark, corpus_dir, "documents")
    vocabulary = tokenizer_file(PACKING_VOCABULARY, tokenizer_dir)
    return packing.pack_documents(
        documents, vocabulary, END_OF_DOCUMENT, keep_ids=False
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's licenses and the positions of exact license phrase matches."""
    return licenses.scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def duplicate_groups(
    spark: SparkSession, corpus_dir: str, min_percent: int = 85
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), min_percent
    )


def language_model_scores(
    spark: SparkSession, corpus_dir: str, depth: int = language_model.DEPTH
) -> DataFrame:
    """Train the language models on six of seven folds and score every document."""
    held_out = document_fold(7) == 2
    return language_model.score_texts(
        read_table(spark, corpus_dir, "documents"), ~held_out, depth
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def token_lengths(
    spark: SparkSession,
    corpus_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    documents = read_table(spark, corpus_dir, "documents")
    counts = token_counts.count_tokens(
        documents, tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )
