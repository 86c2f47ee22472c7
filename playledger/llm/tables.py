"""Parquet readers and train/test split helpers for a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from playledger.operators.skew import estimate_source_bytes

# A single file in this size range may have only one row group, which Spark would read in a single task.
_REPARTITION_BYTE_RANGE = range(4 << 20, 256 << 20)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<corpus_dir>/<name>.parquet``, which may be a file or a directory."""
    df = spark.read.parquet(f"{corpus_dir}/{name}.parquet")
    if (
        estimate_source_bytes(df) in _REPARTITION_BYTE_RANGE
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def document_fold(num_folds: int) -> Column:
    """Return the document's fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds


def label_is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out to evaluate the classifier."""
    return document_fold(5) == 0


def training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels in the training split."""
    return read_table(spark, corpus_dir, "labels").filter(~label_is_held_out())
