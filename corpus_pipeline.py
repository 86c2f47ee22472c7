"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the previous stage's output and the corpus directory containing its auxiliary tables.
All stages except the last preserve the input columns. The first stage drops null and empty texts;
later stages handle them as documented by their operators. Empty input produces empty output throughout.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from playledger.llm import (
    decontamination,
    jobs,
    near_duplicates,
    packing,
    pii,
    quality_classifier,
)
from playledger.llm.tables import read_table, training_labels
from playledger.llm.tokenization import tokenizer_file
from playledger.sources.scratch import output_dir, save


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter by quality score."""
    model = quality_classifier.train_classifier(docs, training_labels(spark, sf_dir))
    return quality_classifier.filter_by_quality_score(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists."""
    redacted = pii.redact_personal_data(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its token ids, a position in a training sequence."""
    return packing.pack_documents(
        docs, tokenizer_file(jobs.PACKING_VOCABULARY), jobs.END_OF_DOCUMENT
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a new Parquet directory and reading it back.

    Directories are named after their stage and created under ``out_dir``, which defaults to shared scratch space.
    """
    base_dir = output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{base_dir}/{name}", mode="error")
    return docs
